"""The three report jobs run over a folder of Parquet tables.

Each writes its report to a fresh folder under the shared working folder (or ``output_path``)
and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.plans import jobs
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import read_city_csv
from reviewscope.sources.tables import table_path


def review_summary_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The review summary, written as one JSON object and read back from it."""
    out = output_path or new_output_dir(spark, "review_summary")
    jobs.review_summary_job(spark, table_path(tables_dir, "reviews"), out, fmt="parquet")
    return jobs.read_summary_json(spark, out)


def write_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review summary's JSON text as written (one row, one column ``value``)."""
    out = new_output_dir(spark, "review_summary")
    jobs.review_summary_job(spark, table_path(tables_dir, "reviews"), out, fmt="parquet")
    return spark.read.text(out)


def city_ratings_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every city's mean rating with its position; also written as ``city,stars`` CSV."""
    out = output_path or new_output_dir(spark, "city_ratings")
    return jobs.city_ratings_job(spark, table_path(tables_dir, "reviews"), table_path(tables_dir, "businesses"),
                                 out, fmt="parquet")


def write_city_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city ranking as read back from its CSV file."""
    out = new_output_dir(spark, "city_ratings")
    jobs.city_ratings_job(spark, table_path(tables_dir, "reviews"), table_path(tables_dir, "businesses"),
                          out, fmt="parquet")
    return read_city_csv(spark, out)


def top_cities_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The ten best-rated cities with their positions; also written as CSV."""
    out = output_path or new_output_dir(spark, "top_cities")
    return jobs.top_cities_job(spark, table_path(tables_dir, "reviews"), table_path(tables_dir, "businesses"),
                               out, fmt="parquet")


def layout_comparison_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          n: int = 8, strategy: str = "first_char") -> DataFrame:
    """The default and the first-character layout with 8 partitions, written as JSON and read
    back as two rows."""
    out = output_path or new_output_dir(spark, "layout_comparison")
    jobs.layout_comparison_job(spark, table_path(tables_dir, "reviews"), out, n, strategy, fmt="parquet")
    return jobs.read_layout_json(spark, out)


def compare_layouts(spark: SparkSession, tables_dir: str, n: int = 8, strategy: str = "first_char") -> DataFrame:
    """The two-row layout report without writing it."""
    reviews = jobs.read_reviews_input(spark, table_path(tables_dir, "reviews"), "parquet")
    return jobs.compare_layouts(spark, reviews, n, strategy)


def write_layout_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layout report's JSON text as written (one row, one column ``value``)."""
    out = new_output_dir(spark, "layout_comparison")
    jobs.layout_comparison_job(spark, table_path(tables_dir, "reviews"), out, 8, "first_char", fmt="parquet")
    return spark.read.text(out)
