"""Laws that hold on any input, checked on the awkward tables and on generated rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewscope.operators import counts, layout
from reviewscope.schemas import REVIEW_SCHEMA
from reviewscope.sources.tables import load_reviews
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def reviews(spark):
    return load_reviews(spark, data_dir("odd"))


def test_group_counts_sum_to_rows(reviews):
    n = reviews.count()
    for df in (counts.reviews_per_user(reviews), counts.reviews_per_business(reviews), counts.reviews_per_year(reviews)):
        assert df.agg(F.sum("n_review")).first()[0] == n


def test_top_k_is_a_prefix_of_the_ranking(reviews):
    ranked = [(r["user_id"], r["n_review"]) for r in counts.rank_users(reviews).orderBy("position").collect()]
    top = [(r["user_id"], r["n_review"]) for r in counts.top_users(reviews, 10).collect()]
    assert top == ranked[:10]
    summary = counts.review_summary(reviews).first()
    assert [tuple(p) for p in summary["top10_user"]] == ranked[:10]


def test_all_layouts_hold_the_same_rows(spark, reviews):
    expected = sorted(map(repr, counts.reviews_per_business(reviews).collect()))
    for name in ("default", "hash", "first_char", "range"):
        placed = layout.place(reviews, name, 6)
        assert sorted(map(repr, placed.select("business_id", "n_review").collect())) == expected
        if name != "default":
            profile = layout.partition_profile(spark, placed, 6).collect()
            assert len(profile) == 6 and sum(r["n_items"] for r in profile) == len(expected)


IDS = st.sampled_from(["a", "B", "-c", "_d", "9e", "", None])
DATES = st.sampled_from(["2018-01-01 00:00:00", "2018-13-45", " 2018-02-02", "20180109", "2017-12-31 23:59:59",
                         "2018/01/09", "not a date", "", None])
ROWS = st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), IDS, IDS,
                          st.sampled_from([1.0, 3.0, 5.0, None]), DATES), max_size=25)


def python_summary(rows, year=2018, k=10):
    def year_of(d):
        if d is None:
            return None
        head = d.split("-", 1)[0].strip()
        try:
            return int(head)
        except ValueError:
            return None

    def top(index):
        tally = {}
        for r in rows:
            tally[r[index]] = tally.get(r[index], 0) + 1
        ordered = sorted(tally.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        return ordered[:k], len(tally)

    users, n_user = top(1)
    businesses, n_business = top(2)
    return (len(rows), sum(1 for r in rows if year_of(r[4]) == year), n_user, users, n_business, businesses)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_summary_matches_python(spark, rows):
    full = [(r[0], r[1], r[2], r[3], 0, 0, 0, "text", r[4]) for r in rows]
    df = spark.createDataFrame(full, REVIEW_SCHEMA)
    got = counts.review_summary(df).first()
    assert (got["n_review"], got["n_review_2018"], got["n_user"], [tuple(p) for p in got["top10_user"]],
            got["n_business"], [tuple(p) for p in got["top10_business"]]) == python_summary(rows)
