"""Stored tables that follow the raw feeds: whole runs, runs file by file and repeated runs agree."""

import json
from datetime import datetime

from reviewscope.plans import current
from reviewscope.sources.sinks import read_city_csv
from reviewscope.sources.tables import load_business_lines, load_review_lines
from tests.conftest import data_dir


def feed(spark, *rows):
    """Made-up feed lines, one file per day."""
    return spark.createDataFrame(
        [(n, f"file-{day}", n, datetime(2020, 1, day), json.dumps(value)) for n, (day, value) in enumerate(rows)],
        "line_id long, file_name string, line_no long, arrived_at timestamp, value string")


def test_history_is_the_same_file_by_file_and_when_repeated(spark, scratch):
    def shop(city, is_open=1):
        return {"business_id": "a", "name": "A", "city": city, "state": "X", "is_open": is_open}
    lines = feed(spark, (1, shop(None)), (1, {k: v for k, v in shop(None).items() if k != "city"}), (2, shop("b")),
                 (3, shop("b")), (4, shop(None)), (4, {"name": "no id"}), (5, shop(None, 0)))
    expected = [(1, None, 1, 1, 2), (2, "b", 1, 2, 4), (3, None, 1, 4, 5), (4, None, 0, 5, None)]
    for name, days in {"whole": [range(1, 6)], "parts": [[1], [2], [2, 3], [4], [1, 2, 3, 4, 5], [5]]}.items():
        for part in days:
            current.update_business_history(spark, lines.where(lines.file_name.isin([f"file-{d}" for d in part])), f"{scratch}/{name}")
        found = spark.read.parquet(f"{scratch}/{name}").orderBy("version").collect()
        assert [(r.version, r.city, r.is_open, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == expected
    # A stop after the table was written but before its files were listed applies them again.
    history = spark.read.parquet(f"{scratch}/whole")
    again = current.extend_history(history, current.merge.feed_objects(lines, current.BUSINESS_MERGE_FIELDS))
    assert sorted(map(str, again.drop("seen").collect())) == sorted(map(str, history.drop("seen").collect()))


def test_city_ratings_follow_both_feeds(spark, scratch):
    tables = data_dir("sf0.001")
    whole = current.current_city_ratings_job(spark, tables, f"{scratch}/whole").collect()
    reviews, businesses = load_review_lines(spark, tables), load_business_lines(spark, tables)
    early = "arrived_at < '2019-01-01'"
    current.update_city_ratings(spark, reviews.where(early), businesses.where(early), f"{scratch}/parts")
    for _ in range(2):
        parts = current.update_city_ratings(spark, reviews, businesses, f"{scratch}/parts").collect()
        assert sorted(map(str, parts)) == sorted(map(str, whole))
    report = read_city_csv(spark, f"{scratch}/parts/report").collect()
    assert [r.city for r in report] == [r.city for r in sorted(whole, key=lambda r: r.position)]
    assert sum(r.n_review for r in whole) > 0


def test_ratings_stay_with_the_version_of_their_time(spark):
    def shop(city):
        return {"business_id": "a", "name": "A", "city": city, "state": "X", "is_open": 1}
    history = current.extend_history(None, current.merge.feed_objects(
        feed(spark, (5, shop("old")), (8, shop("passing")), (8, shop("new")), (9, {"business_id": "b"})), current.BUSINESS_MERGE_FIELDS))
    posted = [("a", "2020-01-04 23:59:59", 1.0), ("a", "2020-01-05 00:00:00", 2.0), ("a", "2020-01-07 12:00:00", None), ("a", "2020-01-08 00:00:00", 4.0),
              ("a", "2020-01-08 00:00:00", 4.0), ("a", "2020-02-30 00:00:00", 5.0), ("a", None, 5.0), ("b", "2020-01-01 00:00:00", None), ("c", "2020-01-09 00:00:00", 5.0)]
    found = current.ratings_by_version(spark.createDataFrame(posted, "business_id string, date string, stars double"), history).collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("a", 0, None, None, 1, 1.0), ("a", 1, "A", "old", 2, 2.0), ("a", 3, "A", "new", 2, 4.0), ("b", 0, None, None, 1, None)]
