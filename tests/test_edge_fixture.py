"""Reports on a small invented fixture with the awkward cases: a repeated review id, year
boundaries, an impossible date, an integer rating, a null user, ties across character classes,
a business missing from the business table, cities differing only in case, a comma in a city,
an empty city, a repeated business row and a business with no reviews."""

import json
import os

import pytest

from reviewscope.operators import cities, counts, layout
from reviewscope.plans import jobs
from reviewscope.sources import sinks

REVIEW_LINES = [
    {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5.0, "date": "2018-01-01 00:00:00"},
    {"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 4.0, "date": "2018-12-31 23:59:59"},
    {"review_id": "r3", "user_id": "u1", "business_id": "B2", "stars": 4.0, "date": "2017-12-31 23:59:59"},
    {"review_id": "r4", "user_id": "U2", "business_id": "B2", "stars": 5, "date": "2019-01-01 00:00:00"},
    {"review_id": "r4", "user_id": "U2", "business_id": "-b3", "stars": 3.0, "date": "2018-06-15 12:00:00"},
    {"review_id": "r6", "user_id": "_u3", "business_id": "-b3", "stars": 4.0, "date": "2016-02-29 08:00:00"},
    {"review_id": "r7", "user_id": "_u3", "business_id": "-b3", "stars": 4.0, "date": "2016-03-01 08:00:00"},
    {"review_id": "r8", "user_id": "-u4", "business_id": "_b4", "stars": 5.0, "date": "2015-05-05 05:05:05"},
    {"review_id": "r9", "user_id": None, "business_id": "b5", "stars": 2.0, "date": "2018-13-45"},
    {"review_id": "r10", "user_id": "-u4", "business_id": "b6", "stars": 1.0, "date": "2014-04-04 04:04:04"},
    {"review_id": "r11", "user_id": "9u", "business_id": "b6", "stars": 1.0, "date": "2013-03-03 03:03:03"},
    {"review_id": "r12", "user_id": "9u", "business_id": "b7", "stars": 4.0, "date": "2012-02-02 02:02:02"},
]
BUSINESS_LINES = [
    {"business_id": "b1", "city": "Zeta", "extra": {"ignored": True}},
    {"business_id": "B2", "city": "alpha"},
    {"business_id": "-b3", "city": "Oak, North"},
    {"business_id": "_b4", "city": "Alpha"},
    {"business_id": "b5", "city": ""},
    {"business_id": "b7", "city": "Alpha"},
    {"business_id": "b7", "city": "Alpha"},
    {"business_id": "b8", "city": "Nowhere"},
]
EXPECTED_JSON = ('{"n_review":12,"n_review_2018":4,"n_user":6,'
                 '"top10_user":[["u1",3],["-u4",2],["9u",2],["U2",2],["_u3",2],[null,1]],"n_business":7,'
                 '"top10_business":[["-b3",3],["B2",2],["b1",2],["b6",2],["_b4",1],["b5",1],["b7",1]]}')


def write_lines(folder, name, records, extra_lines=()):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        for record in records:
            f.write(json.dumps(record) + "\n")
        for line in extra_lines:
            f.write(line + "\n")
    return path


@pytest.fixture()
def fixture_paths(scratch):
    reviews = write_lines(scratch, "reviews.json", REVIEW_LINES, extra_lines=["", "   "])
    businesses = write_lines(scratch, "businesses.json", BUSINESS_LINES)
    return reviews, businesses


@pytest.fixture()
def fixture_frames(spark, fixture_paths):
    reviews_path, businesses_path = fixture_paths
    return jobs.read_reviews_input(spark, reviews_path), jobs.read_businesses_input(spark, businesses_path)


def test_summary_values(fixture_frames):
    reviews, _ = fixture_frames
    row = counts.review_summary(reviews).first()
    assert (row["n_review"], row["n_review_2018"], row["n_user"], row["n_business"]) == (12, 4, 6, 7)
    assert [tuple(p) for p in row["top10_user"]] == [("u1", 3), ("-u4", 2), ("9u", 2), ("U2", 2), ("_u3", 2), (None, 1)]
    assert [tuple(p) for p in row["top10_business"]] == [
        ("-b3", 3), ("B2", 2), ("b1", 2), ("b6", 2), ("_b4", 1), ("b5", 1), ("b7", 1)]


def test_summary_job_writes_exact_json(spark, fixture_paths, scratch):
    reviews_path, _ = fixture_paths
    out = os.path.join(scratch, "summary")
    jobs.review_summary_job(spark, reviews_path, out)
    jobs.review_summary_job(spark, reviews_path, out)
    text = [r["value"] for r in spark.read.text(out).collect()]
    assert text == [EXPECTED_JSON]
    back = jobs.read_summary_json(spark, out).first()
    assert back["n_review"] == 12 and back["top10_user"][5]["user_id"] is None


def test_top_k_cuts_inside_a_tie(fixture_frames):
    reviews, _ = fixture_frames
    top = [tuple(r) for r in counts.top_users(reviews, 3).collect()]
    assert top == [("u1", 3), ("-u4", 2), ("9u", 2)]


def test_summary_of_empty_input(spark, fixture_frames):
    reviews, _ = fixture_frames
    row = counts.review_summary(reviews.limit(0)).first()
    assert (row["n_review"], row["n_review_2018"], row["n_user"], row["n_business"]) == (0, 0, 0, 0)
    assert row["top10_user"] == [] and row["top10_business"] == []


def test_join_and_city_ranking(fixture_frames):
    reviews, businesses = fixture_frames
    assert cities.join_review_city(reviews, businesses).count() == 11
    ranked = [(r["city"], r["stars"], r["position"]) for r in
              cities.rank_cities(reviews, businesses).orderBy("position").collect()]
    assert ranked == [("Zeta", 4.5, 1), ("alpha", 4.5, 2), ("Alpha", 13 / 3, 3), ("Oak, North", 11 / 3, 4), ("", 2.0, 5)]
    top = [r["city"] for r in cities.top_cities(reviews, businesses, 2).orderBy("position").collect()]
    assert top == ["Zeta", "alpha"]


def test_city_csv_round_trip(spark, fixture_paths, scratch):
    reviews_path, businesses_path = fixture_paths
    out = os.path.join(scratch, "cities")
    jobs.city_ratings_job(spark, reviews_path, businesses_path, out)
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "city,stars"
    assert lines[1:3] == ["Zeta,4.5", "alpha,4.5"]
    assert lines[4].startswith('"Oak, North",') and lines[5] == '"",2.0'
    back = [(r["city"], r["stars"]) for r in sinks.read_city_csv(spark, out).collect()]
    assert back[-1] == ("", 2.0) and len(back) == 5


def test_first_char_profile(spark, fixture_frames):
    reviews, _ = fixture_frames
    placed = layout.layout_first_char(reviews, 4)
    assert placed.rdd.getNumPartitions() == 4
    profile = layout.partition_profile(spark, placed.drop("partition_id"), 4)
    assert [r["n_items"] for r in profile.orderBy("partition_id").collect()] == [0, 1, 5, 1]


def test_layout_job_json(spark, fixture_paths, scratch):
    reviews_path, _ = fixture_paths
    out = os.path.join(scratch, "layout")
    jobs.layout_comparison_job(spark, reviews_path, out, 4)
    raw = json.loads(spark.read.text(out).first()["value"])
    assert list(raw) == ["default", "customized"]
    assert raw["customized"]["n_partition"] == 4 and raw["customized"]["n_items"] == [0, 1, 5, 1]
    assert sum(raw["default"]["n_items"]) == 7 and len(raw["default"]["n_items"]) == raw["default"]["n_partition"]
    assert raw["default"]["exe_time"] > 0
    report = jobs.read_layout_json(spark, out).collect()
    assert [r["layout"] for r in report] == ["default", "customized"]


def test_truncated_line_fails(spark, scratch):
    # A truncated JSON line, made up for the test.
    path = write_lines(scratch, "bad.json", REVIEW_LINES[:2], extra_lines=['{"review_id":"r99","user_id":"u'])
    with pytest.raises(Exception, match="malformed"):
        jobs.read_reviews_input(spark, path).collect()


def test_wrong_type_fails(spark, scratch):
    # A rating written as text, made up for the test.
    path = write_lines(scratch, "bad.json", REVIEW_LINES[:2] + [dict(REVIEW_LINES[2], stars="four")])
    with pytest.raises(Exception, match="wrong_type"):
        jobs.read_reviews_input(spark, path).collect()


def test_unknown_layout_is_refused(fixture_frames):
    reviews, _ = fixture_frames
    with pytest.raises(ValueError):
        layout.place(reviews, "round_robin", 4)
