"""Layout queries: where the per-business counts land under each partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import layout
from reviewscope.sources.tables import load_reviews

# First code point of the business id modulo 8; null and empty ids in partition 0.
_BUCKET_SQL = "CASE WHEN business_id IS NULL OR business_id = '' THEN 0 ELSE unicode(business_id) % {n} END"


def layout_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review, partition_id) with counts placed as Spark chooses."""
    return layout.layout_default(load_reviews(spark, tables_dir))


def layout_hash(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """(business_id, n_review, partition_id) with counts hash-placed in n partitions."""
    return layout.layout_hash(load_reviews(spark, tables_dir), n)


def layout_first_char(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """(business_id, n_review, partition_id) with counts placed by the id's first character modulo n."""
    return layout.layout_first_char(load_reviews(spark, tables_dir), n)


LAYOUT_FIRST_CHAR_SQL = f"""
SELECT business_id, count(*) AS n_review, CAST({_BUCKET_SQL.format(n=8)} AS INTEGER) AS partition_id
FROM reviews GROUP BY business_id
"""


def layout_range(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """(business_id, n_review, partition_id) with counts in n ordered ranges of the ranking."""
    return layout.layout_range(load_reviews(spark, tables_dir), n)


def partition_profile(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """(partition_id, n_items): businesses in each partition of the first-character layout."""
    placed = layout.layout_first_char(load_reviews(spark, tables_dir), n).drop("partition_id")
    return layout.partition_profile(spark, placed, n)


PARTITION_PROFILE_SQL = f"""
SELECT CAST(i AS INTEGER) AS partition_id, count(b.business_id_key) AS n_items
FROM range(8) t(i)
LEFT JOIN (SELECT DISTINCT business_id, 1 AS business_id_key, {_BUCKET_SQL.format(n=8)} AS bucket FROM reviews) b
  ON b.bucket = t.i
GROUP BY i
"""


def layout_sweep(spark: SparkSession, tables_dir: str, n_min: int = 2, n_max: int = 32) -> DataFrame:
    """(n, n_empty, max_items, max_reviews, skew) of the first-character layout for n from 2 to 32."""
    return layout.layout_sweep(load_reviews(spark, tables_dir), n_min, n_max)


LAYOUT_SWEEP_SQL = """
WITH per_business AS (
  SELECT CASE WHEN business_id IS NULL OR business_id = '' THEN 0 ELSE unicode(business_id) END AS cp,
         count(*) AS n_review
  FROM reviews GROUP BY business_id
),
per_bucket AS (
  SELECT n, cp % n AS bucket, count(*) AS items, sum(n_review) AS rows_
  FROM per_business, range(2, 33) s(n) GROUP BY n, bucket
)
SELECT CAST(n AS INTEGER) AS n, n - count(*) AS n_empty, max(items) AS max_items,
       CAST(max(rows_) AS BIGINT) AS max_reviews, max(rows_) / (sum(rows_) / n) AS skew
FROM per_bucket GROUP BY n
"""
