"""End-to-end jobs: read input files, compute a report, write it.

Each job takes input and output paths, so it can be run by ``spark-submit`` through
``python -m reviewscope`` or called from code with an existing session. Inputs are
line-delimited JSON files (parsed with a declared schema, failing on any bad line) or, with
``fmt="parquet"``, Parquet tables with the same columns.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.operators import cities, counts, layout
from reviewscope.operators.ranking import count_then_key, top_k
from reviewscope.schemas import BUSINESS_CITY_FIELDS, REVIEW_COLUMNS, REVIEW_FIELDS
from reviewscope.session import work_dir
from reviewscope.sources import sinks
from reviewscope.sources.feeds import read_json_lines


def read_reviews_input(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Reviews from line-delimited JSON (declared nine-field schema) or Parquet."""
    if fmt == "parquet":
        return spark.read.parquet(path).select(*REVIEW_COLUMNS)
    return read_json_lines(spark, path, REVIEW_FIELDS)


def read_businesses_input(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """(business_id, city) from line-delimited JSON (other fields ignored) or Parquet."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("business_id", "city")
    return read_json_lines(spark, path, BUSINESS_CITY_FIELDS)


def review_summary_job(spark: SparkSession, reviews_path: str, output_path: str, year: int = 2018,
                       k: int = 10, fmt: str = "json") -> DataFrame:
    """Write the review summary of ``reviews_path`` as one JSON object to ``output_path``."""
    summary = counts.review_summary(read_reviews_input(spark, reviews_path, fmt), year, k)
    sinks.write_summary_json(summary, output_path, year)
    return summary


def city_ratings_job(spark: SparkSession, reviews_path: str, businesses_path: str, output_path: str,
                     fmt: str = "json") -> DataFrame:
    """Write every city's mean rating, best first, as ``city,stars`` CSV to ``output_path``."""
    reviews = read_reviews_input(spark, reviews_path, fmt)
    businesses = read_businesses_input(spark, businesses_path, fmt)
    ranked = cities.rank_cities(reviews, businesses)  # stored once, while it is numbered
    sinks.write_city_csv(ranked, output_path)
    return ranked


def top_cities_job(spark: SparkSession, reviews_path: str, businesses_path: str, output_path: str,
                   k: int = 10, fmt: str = "json") -> DataFrame:
    """Write the k best-rated cities as ``city,stars`` CSV to ``output_path``."""
    reviews = read_reviews_input(spark, reviews_path, fmt)
    businesses = read_businesses_input(spark, businesses_path, fmt)
    work_dir(spark)
    top = cities.top_cities(reviews, businesses, k).checkpoint(eager=True)
    sinks.write_city_csv(top, output_path)
    return top


LAYOUT_REPORT_SCHEMA = T.StructType([
    T.StructField("layout", T.StringType()),
    T.StructField("n_partition", T.LongType()),
    T.StructField("n_items", T.ArrayType(T.LongType())),
    T.StructField("exe_time", T.DoubleType()),
])


def measure_layout(spark: SparkSession, reviews: DataFrame, strategy: str, n: int | None) -> tuple:
    """(n_partition, n_items, exe_time) of the per-business counts under ``strategy``.

    The placed counts are checkpointed to the shared folder, so the partition count, the
    per-partition sizes and the timing all describe one execution. ``exe_time`` covers counting,
    placing and storing the table and taking its top 10.
    """
    work_dir(spark)
    start = time.perf_counter()
    placed = layout.place(reviews, strategy, n).checkpoint(eager=True)
    top_k(placed, count_then_key("n_review", "business_id"), 10).collect()
    exe_time = time.perf_counter() - start
    n_partition = placed.rdd.getNumPartitions()
    profile = layout.partition_profile(spark, placed, n_partition)
    sizes = profile.agg(F.sort_array(F.collect_list(F.struct("partition_id", "n_items"))).alias("p"))
    n_items = [row["n_items"] for row in sizes.first()["p"]]
    return n_partition, n_items, exe_time


def compare_layouts(spark: SparkSession, reviews: DataFrame, n: int, strategy: str = "first_char") -> DataFrame:
    """Two rows, ``default`` and ``customized``: the per-business counts as Spark places them
    and under ``strategy`` with n partitions, each with n_partition, n_items and exe_time."""
    rows = [("default", *measure_layout(spark, reviews, "default", None)),
            ("customized", *measure_layout(spark, reviews, strategy, n))]
    return spark.createDataFrame(rows, LAYOUT_REPORT_SCHEMA)


def layout_comparison_job(spark: SparkSession, reviews_path: str, output_path: str, n: int,
                          strategy: str = "first_char", fmt: str = "json") -> DataFrame:
    """Write the layout comparison of ``reviews_path`` as one JSON object to ``output_path``."""
    report = compare_layouts(spark, read_reviews_input(spark, reviews_path, fmt), n, strategy)
    sinks.write_layout_json(report, output_path)
    return report


def read_layout_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a layout report written by :func:`layout_comparison_job` back into two rows."""
    entry = "struct<n_partition: bigint, n_items: array<bigint>, exe_time: double>"
    raw = spark.read.schema(f"default {entry}, customized {entry}").json(path)
    stacked = raw.select(F.explode(F.array(
        F.struct(F.lit("default").alias("layout"), F.col("default").alias("e")),
        F.struct(F.lit("customized").alias("layout"), F.col("customized").alias("e")))).alias("r"))
    return stacked.select(F.col("r.layout").alias("layout"), "r.e.n_partition", "r.e.n_items", "r.e.exe_time")


def read_summary_json(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Read a summary written by :func:`review_summary_job` back into one typed row."""
    text = spark.read.text(path)
    parsed = text.select(F.parse_json("value").alias("j"))

    def pairs(name: str, key: str):
        items = F.variant_get("j", f"$.{name}", "array<array<variant>>")
        return F.transform(items, lambda p: F.struct(F.try_variant_get(p[0], "$", "string").alias(key),
                                                     F.try_variant_get(p[1], "$", "bigint").alias("n_review")))

    return parsed.select(
        F.variant_get("j", "$.n_review", "bigint").alias("n_review"),
        F.variant_get("j", f"$.n_review_{year}", "bigint").alias(f"n_review_{year}"),
        F.variant_get("j", "$.n_user", "bigint").alias("n_user"),
        pairs("top10_user", "user_id").alias("top10_user"),
        F.variant_get("j", "$.n_business", "bigint").alias("n_business"),
        pairs("top10_business", "business_id").alias("top10_business"))
