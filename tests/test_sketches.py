"""Approximate answers against exact ones, within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import cities, sampling, sketches
from reviewscope.functions.dates import review_year
from reviewscope.functions.text import code_point_length
from reviewscope.sources.tables import load_businesses, load_reviews
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return load_reviews(spark, data_dir(request.param)), load_businesses(spark, data_dir(request.param))


def test_approx_distinct(tables):
    reviews, _ = tables
    for col, name in [("user_id", "n_user_approx"), ("business_id", "n_business_approx")]:
        exact = reviews.where(F.col(col).isNotNull()).select(col).distinct().count()
        est = sketches.approx_distinct(reviews, col, name).first()[name]
        assert abs(est - exact) <= 0.05 * exact


def test_approx_users_per_city(tables):
    reviews, businesses = tables
    joined = reviews.join(cities.business_cities(businesses), "business_id")
    exact = {r["city"]: r["n"] for r in joined.groupBy("city").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r["city"]: r["n_user_approx"] for r in sketches.approx_users_per_city(reviews, businesses).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= max(0.1 * n, 2)


def test_approx_median_per_city(tables):
    reviews, businesses = tables
    joined = reviews.join(cities.business_cities(businesses), "business_id").where(F.col("stars").isNotNull())
    values = {}
    for r in joined.select("city", "stars").collect():
        values.setdefault(r["city"], []).append(r["stars"])
    est = {r["city"]: r["median_stars"] for r in sketches.approx_median_stars_per_city(reviews, businesses).collect()}
    assert set(est) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == est[city]]
        assert ranks and ranks[0] - slack <= n / 2 <= ranks[-1] + slack


def test_text_length_quantiles(tables):
    reviews, _ = tables
    lengths = sorted(r[0] for r in reviews.where(F.col("text").isNotNull())
                     .select(code_point_length("text")).collect())
    n = len(lengths)
    for r in sketches.approx_text_length_quantiles(reviews).collect():
        positions = [i + 1 for i, v in enumerate(lengths) if v == r["length_at_q"]]
        assert positions
        target = r["q"] * n
        assert positions[0] - max(1, 0.01 * n) <= target <= positions[-1] + max(1, 0.01 * n)


@pytest.mark.parametrize("partitions", [1, 6])
def test_heavy_hitters(spark, tables, partitions):
    reviews, _ = tables
    data = reviews.repartition(partitions)
    n = data.count()
    exact = {r["business_id"]: r["n"] for r in data.groupBy("business_id").agg(F.count("*").alias("n")).collect()}
    got = {r["business_id"]: r["est_count"] for r in sketches.heavy_hitters(data, "business_id", 0.01).collect()}
    for key, count in exact.items():
        if key is not None and count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert key is not None and exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.005 * n


def test_sample_is_reproducible_and_sized(spark, tables):
    reviews, _ = tables
    n = reviews.count()
    first = sampling.sample_reviews(reviews, 0.01, 42)
    again = sampling.sample_reviews(reviews, 0.01, 42)
    rows = sorted(map(repr, first.collect()))
    assert rows == sorted(map(repr, again.collect()))
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert rows == sorted(map(repr, sampling.sample_reviews(reviews, 0.01, 42).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    bound = 4 * math.sqrt(n * 0.01 * 0.99)
    assert abs(len(rows) - n * 0.01) <= bound
    years = dict(reviews.groupBy(review_year("date").alias("y")).count().collect())
    sampled = dict(first.groupBy(review_year("date").alias("y")).count().collect())
    for year, count in years.items():
        assert abs(sampled.get(year, 0) - count * 0.01) <= 4 * math.sqrt(count * 0.01 * 0.99) + 1
