"""Approximate counts and quantiles in one pass with small, mergeable state.

* Distinct counts use HyperLogLog. Per-city distinct users are built from one HLL sketch per
  business, merged after the join, so the hot business is one sketch rather than a tenth of the
  review rows crossing the join.
* Quantiles use KLL sketches the same way (one per business, merged per city), or Spark's
  ``percentile_approx`` for a single global quantile list.
* Heavy hitters use Spark's frequent-items sketch, which keeps a bounded number of candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.functions.text import code_point_length
from reviewscope.operators.cities import business_cities


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).alias(name))


def approx_users_per_city(reviews: DataFrame, businesses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(city, n_user_approx): estimated distinct non-null reviewers of each city's joined rows."""
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id")
                    .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_users")))
    joined = per_business.join(business_cities(businesses), "business_id", "inner")
    return (joined.groupBy("city")
            .agg(F.hll_union_agg("_users", True).alias("_users"))
            .select("city", F.hll_sketch_estimate("_users").cast("long").alias("n_user_approx")))


def approx_median_stars_per_city(reviews: DataFrame, businesses: DataFrame, k: int = 1000) -> DataFrame:
    """(city, median_stars): an approximate median of each city's joined non-null ratings.

    Cities whose joined ratings are all null are absent. With k = 1000 the KLL rank error is
    well under 1% of the city's row count.
    """
    per_business = (reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
                    .groupBy("business_id")
                    .agg(F.kll_sketch_agg_double("stars", k).alias("_stars")))
    joined = per_business.join(business_cities(businesses), "business_id", "inner")
    merged = joined.groupBy("city").agg(F.kll_merge_agg_double("_stars", k).alias("_stars"))
    return merged.select("city", F.kll_sketch_get_quantile_double("_stars", F.lit(0.5)).alias("median_stars"))


def approx_text_length_quantiles(reviews: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """(q, length_at_q) for each q: an approximate quantile of text length in code points over
    rows with non-null text. Rank error is about 1/accuracy of the row count."""
    qs = [float(q) for q in quantiles]
    values = reviews.where(F.col("text").isNotNull()).agg(
        F.percentile_approx(code_point_length("text"), qs, accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return (values.select(F.explode(pairs).alias("_p"))
            .select(F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias("length_at_q")))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """(key, est_count) of values holding at least ``support`` of all rows, in bounded memory.

    A frequent-items sketch of ``tracked`` counters, merged from task to task. Its estimates are
    off by at most 3.5 / ``tracked`` of all rows, so every value with at least ``support`` is
    returned and none with less than half of it. Nulls count as rows but are never reported.
    """
    k = min(tracked, round(2 / support))
    counted = df.agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("_top"), F.count("*").alias("_rows"))
    return (counted.select(F.explode("_top").alias("_item"), "_rows")
            .where(F.col("_item.item").isNotNull() & (F.col("_item.count") >= 0.75 * support * F.col("_rows")))
            .select(F.col("_item.item").alias(key), F.col("_item.count").alias("est_count")))
