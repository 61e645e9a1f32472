"""Physical plans: top-k stays bounded, filters and columns reach the scan, city figures join
pre-aggregated rows, and no plan evaluates Python."""

import pytest

from reviewscope.operators import cities, counts, layout
from reviewscope.plans import cities as city_plans, layouts, reviews as review_plans
from reviewscope.sources.tables import load_businesses, load_reviews
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return load_reviews(spark, data_dir("sf0.01")), load_businesses(spark, data_dir("sf0.01"))


def test_top_k_is_take_ordered(tables):
    reviews, _ = tables
    assert "TakeOrderedAndProject" in plan_of(counts.top_users(reviews, 10))


def test_prefix_filter_and_columns_reach_the_scan(tables):
    reviews, _ = tables
    plan = plan_of(counts.filter_date_prefix(reviews.select("review_id", "date"), "2018"))
    assert "StringStartsWith(date,2018)" in plan
    assert "ReadSchema: struct<review_id:string,date:string>" in plan


def test_city_join_reads_aggregated_reviews(tables):
    reviews, businesses = tables
    plan = plan_of(cities.city_avg_stars(reviews, businesses))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"), plan.find("ShuffledHashJoin"))
                  if i >= 0)
    below = plan[join_at:]
    assert "HashAggregate(keys=[business_id" in below


@pytest.mark.parametrize("fn", [review_plans.review_summary, city_plans.rank_cities, layouts.partition_profile,
                                review_plans.rank_users])
def test_no_python_in_core_plans(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_summary_scans_reviews_once(spark):
    df = review_plans.review_summary(spark, data_dir("sf0.01"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_long_top_lists_stay_bounded(tables):
    reviews, _ = tables
    summary = counts.review_summary(reviews, k=1500)
    assert "Window" not in plan_of(summary)
    want = [tuple(r) for r in counts.top_users(reviews, 1500).collect()]
    assert [tuple(r) for r in summary.first()["top10_user"]] == want


@pytest.mark.parametrize("strategy", ["hash", "first_char", "range"])
def test_layouts_add_one_exchange_after_the_count(tables, strategy):
    reviews, _ = tables
    base = plan_of(counts.reviews_per_business(reviews)).split("== Initial Plan ==")[-1].count("Exchange")
    placed = plan_of(layout.place(reviews, strategy, 8)).split("== Initial Plan ==")[-1].count("Exchange")
    assert placed == base + 1
