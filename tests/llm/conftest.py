import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture()
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) rows, in several partitions."""
    def build(rows: list[tuple], partitions: int = 3) -> DataFrame:
        full = [(doc_id, text, "en", "src0", None if text is None else len(text)) for doc_id, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(partitions)
    return build
