"""Placement of the per-business counts under each layout, and the ranking helpers."""

import random

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import counts, layout
from reviewscope.operators.ranking import count_then_key, with_position
from reviewscope.plans import jobs
from reviewscope.sources.tables import load_reviews
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def reviews(spark):
    return load_reviews(spark, data_dir("sf0.01"))


def per_business(reviews):
    return sorted(((r["business_id"], r["n_review"]) for r in counts.reviews_per_business(reviews).collect()), key=repr)


def test_hash_layout_places_by_hash(spark, reviews):
    placed = layout.layout_hash(reviews, 8)
    assert placed.rdd.getNumPartitions() == 8
    wrong = placed.where(F.col("partition_id") != F.pmod(F.hash("business_id"), F.lit(8))).count()
    assert wrong == 0
    assert sorted(((r[0], r[1]) for r in placed.select("business_id", "n_review").collect()), key=repr) == \
        per_business(reviews)


def test_range_layout_is_ordered(spark, reviews):
    rows = layout.layout_range(reviews, 8).collect()
    key = [(-r["n_review"], r["business_id"] is None, r["business_id"] or "") for r in rows]
    parts = [r["partition_id"] for r in rows]
    by_partition = {}
    for k, p in zip(key, parts):
        by_partition.setdefault(p, []).append(k)
    for p, ks in by_partition.items():
        assert ks == sorted(ks)
    ordered = sorted(by_partition)
    for a, b in zip(ordered, ordered[1:]):
        assert max(by_partition[a]) < min(by_partition[b])


def test_first_char_layout_places_exactly(spark, reviews):
    placed = layout.layout_first_char(reviews, 8)
    assert placed.rdd.getNumPartitions() == 8
    for r in placed.collect():
        cp = ord(r["business_id"][0]) if r["business_id"] else 0
        assert r["partition_id"] == cp % 8


def test_profile_counts_every_partition(spark, reviews):
    placed = layout.place(reviews, "first_char", 16)
    profile = layout.partition_profile(spark, placed, 16).orderBy("partition_id").collect()
    assert [r["partition_id"] for r in profile] == list(range(16))
    assert sum(r["n_items"] for r in profile) == len(per_business(reviews))


def test_compare_layouts_laws(spark, reviews):
    report = {r["layout"]: r for r in jobs.compare_layouts(spark, reviews, 8, "hash").collect()}
    n_business = len(per_business(reviews))
    for row in report.values():
        assert len(row["n_items"]) == row["n_partition"] and sum(row["n_items"]) == n_business
        assert min(row["n_items"]) >= 0 and row["exe_time"] > 0
    assert report["customized"]["n_partition"] == 8


def test_layout_sweep_matches_brute_force(spark, reviews):
    pairs = per_business(reviews)
    sweep = {r["n"]: r for r in layout.layout_sweep(reviews, 2, 32).collect()}
    total = sum(n for _, n in pairs)
    for n in range(2, 33):
        items, rows = [0] * n, [0] * n
        for b, c in pairs:
            p = (ord(b[0]) if b else 0) % n
            items[p] += 1
            rows[p] += c
        r = sweep[n]
        assert (r["n_empty"], r["max_items"], r["max_reviews"]) == (items.count(0), max(items), max(rows))
        assert r["skew"] == pytest.approx(max(rows) / (total / n))


def test_with_position_over_many_partitions(spark):
    rng = random.Random(7)
    data = [(f"k{rng.randrange(10_000)}" if i % 97 else None, rng.randrange(5)) for i in range(3000)]
    df = spark.createDataFrame(data, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    ranked = with_position(df, count_then_key("n", "key"), num_partitions=7).collect()
    expected = sorted(((r["key"], r["n"]) for r in df.collect()),
                      key=lambda t: (-t[1], t[0] is None, t[0] or ""))
    got = sorted(((r["key"], r["n"], r["position"]) for r in ranked), key=lambda t: t[2])
    assert [(k, n) for k, n, _ in got] == expected
    assert [p for _, _, p in got] == list(range(1, len(expected) + 1))


def test_profile_without_a_partition_count(spark, reviews):
    placed = layout.place(reviews, "hash", 5)
    profile = layout.partition_profile(spark, placed).orderBy("partition_id").collect()
    assert [r["partition_id"] for r in profile] == list(range(5))
    assert sum(r["n_items"] for r in profile) == len(per_business(reviews))


def test_explicit_layouts_keep_n_partitions_whatever_the_session(spark, reviews):
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for setting in ("200", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", setting)
            for strategy in ("hash", "first_char", "range"):
                placed = layout.place(reviews, strategy, 8).withColumn("p", F.spark_partition_id())
                assert placed.rdd.getNumPartitions() == 8
                assert placed.select("p").distinct().count() <= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
