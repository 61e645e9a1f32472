"""Reading the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Parquet keeps the
schema, so nothing is inferred, and its scan takes pushed-down filters and reads only the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.schemas import REVIEW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews table with its nine record columns in record order."""
    return load_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS)


def load_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The businesses table."""
    return load_table(spark, tables_dir, "businesses")


def load_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review feed, one row per line."""
    return load_table(spark, tables_dir, "review_lines")


def load_clean_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review feed that its sender checked, one row per line."""
    return load_table(spark, tables_dir, "clean_review_lines")


def load_clean_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business feed that its sender checked, one row per line."""
    return load_table(spark, tables_dir, "clean_business_lines")


def load_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw business feed, one row per line."""
    return load_table(spark, tables_dir, "business_lines")
