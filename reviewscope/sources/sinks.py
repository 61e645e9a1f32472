"""Writing reports and tables.

Reports are small (one row, two rows, one row per city) and are written as one file in a Spark
output folder, replaced on every run. Tables are written as Parquet folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def summary_json(summary: DataFrame, year: int = 2018) -> DataFrame:
    """The review summary as one line of JSON text, keys in report order and each top list as
    ``[[id, count], ...]``."""
    def pairs(name: str, key: str):
        return F.transform(name, lambda s: F.array(s[key].cast("variant"), s["n_review"].cast("variant")))

    body = F.struct(
        F.col("n_review"), F.col(f"n_review_{year}"), F.col("n_user"),
        pairs("top10_user", "user_id").alias("top10_user"),
        F.col("n_business"),
        pairs("top10_business", "business_id").alias("top10_business"))
    return summary.select(F.to_json(body).alias("value"))


def write_summary_json(summary: DataFrame, path: str, year: int = 2018) -> None:
    """Write the one-row summary as a single JSON object; a rerun replaces the output."""
    summary_json(summary, year).coalesce(1).write.mode("overwrite").text(path)


def layout_json(report: DataFrame) -> DataFrame:
    """The two-row layout report as one JSON object {default: {...}, customized: {...}}."""
    entry = F.struct("n_partition", "n_items", "exe_time")
    body = F.struct(*[F.first(F.when(F.col("layout") == name, entry), ignorenulls=True).alias(name)
                      for name in ("default", "customized")])
    return report.agg(F.to_json(body).alias("value"))


def write_layout_json(report: DataFrame, path: str) -> None:
    """Write the two-row layout report as one JSON object; a rerun replaces the output."""
    layout_json(report).coalesce(1).write.mode("overwrite").text(path)


# CSV options that keep city names exactly: quote with '"', escape quotes by doubling, trim
# nothing, write the empty city as "" and null as an empty field.
CITY_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_city_csv(ranked: DataFrame, path: str) -> None:
    """Write ``city,stars`` with a header, one line per city in ``position`` order.

    The ranking has one row per city, so it is written as a single file from one task. A report that
    is there is replaced as by :func:`write_table`.
    """
    new = f"{path.rstrip('/')}-new-{uuid.uuid4().hex[:12]}"
    (ranked.select("city", "stars", "position").coalesce(1).sortWithinPartitions("position")
     .select("city", "stars").write.options(**CITY_CSV_OPTIONS).csv(new))
    _take_place(ranked.sparkSession, new, path)


def read_city_csv(spark, path: str) -> DataFrame:
    """Read a city ranking written by :func:`write_city_csv`; the empty city stays distinct
    from null, and a city may hold line breaks."""
    return (spark.read.options(**CITY_CSV_OPTIONS).option("multiLine", True).option("nullValue", None)
            .schema("city string, stars double").csv(path))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's ``Path`` class and the file system that holds ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path(path))


def partition_names(spark: SparkSession, path: str, name: str) -> list[str]:
    """The values of the partition column ``name`` of the table at ``path``, if there is one, as text."""
    hadoop_path, files = _file_system(spark, path)
    found = files.globStatus(hadoop_path(f"{path}/{name}=*")) or []
    return [status.getPath().getName().split("=", 1)[1] for status in found]


def partition_values(spark: SparkSession, path: str, name: str) -> list[int]:
    """The values of the whole-number partition column ``name`` of the table at ``path``, if there is one."""
    return sorted(map(int, partition_names(spark, path, name)))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as the partition ``version`` of the table at ``path``; it appears in one step, complete.

    A version is never replaced: if another job has written it in the meantime, this one fails.
    """
    new, final = f"{path}/new-{uuid.uuid4().hex[:12]}", f"{path}/version={version}"
    df.write.parquet(new)
    hadoop_path, files = _file_system(df.sparkSession, path)
    if files.exists(hadoop_path(final)) or not files.rename(hadoop_path(new), hadoop_path(final)):
        raise OSError(f"cannot write {final}, which another job may have written; the new output is {new}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the Parquet table at ``path``; ``df`` may read the table that is there.

    The table is written beside ``path`` and takes its place only when complete, so a failed job
    leaves the old table as it was. A replaced table stays under ``<path>-replaced-<id>``.
    """
    new = f"{path.rstrip('/')}-new-{uuid.uuid4().hex[:12]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(new)
    _take_place(df.sparkSession, new, path)


def _take_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the complete output ``new`` to ``path``; what was there stays under ``<path>-replaced-<id>``."""
    path = path.rstrip("/")
    hadoop_path, files = _file_system(spark, path)
    replaced = f"{path}-replaced-{new.rsplit('-', 1)[1]}"
    if files.exists(hadoop_path(path)) and not files.rename(hadoop_path(path), hadoop_path(replaced)):
        raise OSError(f"cannot replace {path}; the new output is {new}")
    if not files.rename(hadoop_path(new), hadoop_path(path)):
        raise OSError(f"cannot move {new} to {path}")
