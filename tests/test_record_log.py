"""Current records kept as a log of files: withdrawals, repeats and stops, and changes between two dates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import merge
from reviewscope.plans import current, feeds, record_log
from reviewscope.schemas import REVIEW_FIELDS
from reviewscope.sources.tables import load_business_lines, load_review_lines
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def test_withdrawn_files_leave_no_trace(spark, scratch, monkeypatch):
    lines = load_review_lines(spark, data_dir("sf0.01"))
    early = lines.where("arrived_at < '2021-01-01'")
    read = lambda: rows(record_log.read_current(spark, scratch, REVIEW_FIELDS, "review_id"))
    assert read() == []
    record_log.apply_new_files(early, REVIEW_FIELDS, "review_id", scratch)
    months = [early.where(F.month("arrived_at") == month) for month in (3, 6)]
    for part in (months[1], months[0], months[1]):  # one by one, one of them twice
        record_log.withdraw_files(part.select("file_name").distinct(), scratch)
    rest = early.where(~F.month("arrived_at").isin(3, 6))
    assert read() == rows(merge.upsert_reviews(rest)) != rows(merge.upsert_reviews(early))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(record_log, "write_version", stop)
        with pytest.raises(KeyboardInterrupt):
            record_log.apply_new_files(lines, REVIEW_FIELDS, "review_id", scratch)
    assert read() == rows(merge.upsert_reviews(rest))
    later = lines.where("arrived_at >= '2021-01-01'")  # merges into the corrected records
    record_log.apply_new_files(later, REVIEW_FIELDS, "review_id", scratch, fold_after=1)
    assert read() == rows(merge.upsert_reviews(rest.unionByName(later)))
    record_log.apply_new_files(months[0], REVIEW_FIELDS, "review_id", scratch)
    assert read() == rows(merge.upsert_reviews(rest.unionByName(later).unionByName(months[0])))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdrawal_job(spark, scale):
    lines = load_review_lines(spark, data_dir(scale))
    kept = lines.where(~F.month("arrived_at").isin(3, 6, 9, 12))
    assert rows(feeds.withdraw_review_files_job(spark, data_dir(scale))) == rows(merge.upsert_reviews(kept))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_changes_equal_two_states(spark, scale):
    states = []
    for time in ("2019-01-01", "2022-01-01"):
        reviews, businesses = (load(spark, data_dir(scale)).where(F.col("arrived_at") < time) for load in (load_review_lines, load_business_lines))
        cities = {r.business_id: r.city for r in merge.upsert_businesses(businesses).collect()}
        states.append({r.review_id: (cities[r.business_id], r.stars) for r in merge.upsert_reviews(reviews).collect() if r.business_id in cities})
    before, after = states
    want = {city: [0] * 3 for city, _ in [*before.values(), *after.values()]}
    for review in before.keys() | after.keys():
        was, now = before.get(review), after.get(review)
        if was and now and was[0] == now[0]:
            want[now[0]][2] += was[1] != now[1]
        else:
            if was:
                want[was[0]][1] += 1
            if now:
                want[now[0]][0] += 1
    found = {r.city: r for r in current.city_rating_changes_job(spark, data_dir(scale)).collect()}
    assert {city: [r.n_added, r.n_removed, r.n_restarred] for city, r in found.items()} == want and want
    for state, count, mean in ((before, "n_before", "stars_before"), (after, "n_after", "stars_after")):
        sizes = Counter(city for city, _ in state.values())
        for city, r in found.items():
            rated = [stars for own, stars in state.values() if own == city and stars is not None]
            assert r[count] == sizes[city] and r[mean] == (pytest.approx(sum(rated) / len(rated)) if rated else None)
