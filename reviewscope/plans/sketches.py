"""Approximate and sampling queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import sampling, sketches
from reviewscope.sources.tables import load_businesses, load_reviews


def approx_count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_user_approx``, estimated distinct reviewers (HyperLogLog)."""
    return sketches.approx_distinct(load_reviews(spark, tables_dir), "user_id", "n_user_approx")


def approx_count_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_business_approx``, estimated distinct reviewed businesses."""
    return sketches.approx_distinct(load_reviews(spark, tables_dir), "business_id", "n_business_approx")


def approx_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, n_user_approx): estimated distinct reviewers of every city."""
    return sketches.approx_users_per_city(load_reviews(spark, tables_dir), load_businesses(spark, tables_dir))


def approx_heavy_businesses(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """(business_id, est_count) of businesses holding at least 1% of all reviews."""
    return sketches.heavy_hitters(load_reviews(spark, tables_dir), "business_id", support)


def approx_median_stars_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, median_stars): approximate median rating of every city."""
    return sketches.approx_median_stars_per_city(load_reviews(spark, tables_dir),
                                                 load_businesses(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(q, length_at_q): approximate quartiles and 99th percentile of text length."""
    return sketches.approx_text_length_quantiles(load_reviews(spark, tables_dir))


def sample_reviews(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of review rows (1% by default)."""
    return sampling.sample_reviews(load_reviews(spark, tables_dir), fraction, seed)
