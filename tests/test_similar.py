"""Shared reviewers and recommendations, on rows made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewscope.operators.similar import _best_of_block, recommend_businesses, similar_businesses


def brute_force(rows, k):
    users = {}
    for user, business in rows:
        if user and business:
            users.setdefault(business, set()).add(user)
    found = {}
    for a, b in permutations(users, 2):
        if users[a] & users[b]:
            found.setdefault(a, []).append((-len(users[a] & users[b]) / len(users[a] | users[b]), b, len(users[a] & users[b])))
    return {(a, n + 1): (b, shared, pytest.approx(-s)) for a, others in found.items() for n, (s, b, shared) in enumerate(sorted(others)[:k])}


@pytest.mark.parametrize("busy", [300, 6, 0])
def test_similar_businesses_equal_brute_force(spark, busy):
    rng = random.Random(busy)
    rows = [(rng.choice([None, *(f"u{n}" for n in range(70))]), rng.choice([None, *(f"b{n}" for n in range(50))])) for _ in range(260)]
    rows += [("everywhere", f"b{n}") for n in range(120)] + [("often", f"b{n}") for n in range(0, 120, 3)] + rows[:9]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string")
    found = {(r.business_id, r.position): (r.other_business_id, r.n_shared, r.similarity) for r in similar_businesses(reviews, 4, busy).collect()}
    assert found == brute_force(rows, 4)


def test_a_busy_reviewer_makes_few_pairs(spark):
    """One reviewer with a third of all rows: what is scored grows with the businesses, not with their pairs."""
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, "everywhere").otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("user_id"),
                                    F.concat(F.lit("b"), (F.col("id") % 1000).cast("string")).alias("business_id"))
    found = similar_businesses(rows, 10, 100)
    assert found.count() == 10_000 and found.where("similarity <> 1 / 5").isEmpty()


def test_many_sets_of_busy_reviewers(spark):
    """Seven reviewers of half of all businesses each, so that nearly every set of them occurs."""
    rng = random.Random(1)
    rows = [(f"busy{user}", f"b{n}") for user in range(7) for n in range(600) if rng.random() < 0.5] + [(f"u{n}-{m}", f"b{n}") for n in range(600) for m in range(rng.randrange(4))]
    found = similar_businesses(spark.createDataFrame(rows, "user_id string, business_id string"), 4, 100).collect()
    assert {(r.business_id, r.position): (r.other_business_id, r.n_shared, r.similarity) for r in found} == brute_force(rows, 4)


def test_odd_ids_and_rows(spark):
    """Ties go by code point; rows without an id and repeated rows change nothing."""
    ids = ["a", "B", "10", "9", "é", "\uffee", "\U0001f35c", " a"]
    rows = [("u", b) for b in ids] + [("v", b) for b in ids[:3]] + [("alone", "alone"), ("u", "a"), ("u", None), (None, "a"), (None, None)]
    for busy in (300, 2):
        found = similar_businesses(spark.createDataFrame(rows, "user_id string, business_id string"), 5, busy).collect()
        assert {(r.business_id, r.position): (r.other_business_id, r.n_shared, r.similarity) for r in found} == brute_force(rows, 5)
        assert len(found) == 8 * 5
    assert similar_businesses(spark.createDataFrame(rows[-3:], "user_id string, business_id string")).collect() == []


def test_pairs_are_shuffled_once_to_be_counted_and_without_ids(spark):
    found = similar_businesses(spark.createDataFrame([("u", "a"), ("u", "b")], "user_id string, business_id string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(business#\d+, other#\d+,", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(business_id#\d+, other", plan)


def test_recommendations_follow_taste(spark):
    """Reviewers who like one of four kinds of business get the rest of that kind, before the businesses that everybody reviews."""
    rng = random.Random(3)
    rows, held_out = [], set()
    for user in range(240):
        liked = rng.sample(range(user % 4, 80, 4), 9)
        held_out.add((f"u{user}", f"b{liked.pop()}"))
        rows += [(f"u{user}", f"b{b}", 5.0) for b in liked] + [(f"u{user}", f"b{rng.choice([80, 81, 82])}", rng.choice([2.0, 3.0, None]))]
    reviews = spark.createDataFrame(rows + [(None, "b1", 5.0), ("u1", None, 5.0)], "user_id string, business_id string, stars double")
    found = recommend_businesses(reviews, 10, rank=6, block=50).collect()
    seen = {row[:2] for row in rows}
    assert Counter(r.user_id for r in found) == {f"u{user}": 10 for user in range(240)}
    assert not seen & {(r.user_id, r.business_id) for r in found}
    popular = [b for b, _ in Counter(row[1] for row in rows).most_common()]
    by_count = {(f"u{user}", b) for user in range(240) for b in [b for b in popular if (f"u{user}", b) not in seen][:10]}
    hits = len(held_out & {(r.user_id, r.business_id) for r in found})
    assert hits > 150 and hits > 2 * len(held_out & by_count)


@pytest.mark.parametrize("popularity", [0.0, 10.0])
def test_best_of_a_block_without_all_its_scores(popularity):
    """Equal to scoring every pair, in a fraction of the memory that all pairs take."""
    rng = np.random.default_rng(5)
    tastes, offers = (rng.normal(size=(6000, 5)).astype("float32") for _ in range(2))
    tastes[:, -1], offers[:, -1] = popularity, rng.random(6000) ** 8
    scores = tastes @ offers.T
    seen = np.argsort(-scores[:3000], axis=1)[:, :2]  # half of the users have seen their two best
    rows = pd.concat([pd.DataFrame({"kind": "user", "user": range(6000), "factors": list(tastes)}), pd.DataFrame({"kind": "business", "business": range(6000), "factors": list(offers)}),
                      pd.DataFrame({"kind": "seen", "user": np.repeat(np.arange(3000), 2), "business": seen.ravel()})], ignore_index=True)
    np.put_along_axis(scores[:3000], seen, -np.inf, 1)
    tracemalloc.start()
    found = _best_of_block(10)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < scores.nbytes
    found = found.sort_values(["user", "score"], ascending=[True, False])
    assert np.allclose(found.score.to_numpy().reshape(6000, 10), -np.sort(-scores, axis=1)[:, :10], rtol=1e-4, atol=1e-5)
    assert np.allclose(found.score, scores[found.user.astype(int), found.business.astype(int)], rtol=1e-4, atol=1e-5)


def test_recommendations_without_reviews(spark):
    assert recommend_businesses(spark.createDataFrame([(None, "b", 1.0)], "user_id string, business_id string, stars double")).collect() == []
    alone = spark.createDataFrame([("u", "b", 1.0)], "user_id string, business_id string, stars double")
    assert recommend_businesses(alone).collect() == []
