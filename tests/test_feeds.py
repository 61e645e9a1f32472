"""Feed parsing against a brute-force reading of every line with Python's json module."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import merge
from reviewscope.plans import feeds as feed_plans
from reviewscope.plans import record_log
from reviewscope.schemas import BUSINESS_CITY_FIELDS, BUSINESS_MERGE_FIELDS, FEED_LINE_SCHEMA, REVIEW_FIELDS
from reviewscope.sources import feeds
from reviewscope.sources.tables import load_business_lines, load_review_lines
from tests.conftest import data_dir

KINDS = {"string": str, "integer": int, "number": (int, float)}


def brute_force(value, fields, allow_arrays=True):
    """(outcome, objects) of one line, read with Python's json module."""
    if value is None or value.strip() == "":
        return "blank", []
    try:
        parsed = json.loads(value)
    except ValueError:
        return "malformed", []
    if isinstance(parsed, dict):
        objects = [parsed]
    elif allow_arrays and isinstance(parsed, list) and parsed and all(isinstance(o, dict) for o in parsed):
        objects = parsed
    else:
        return "not_object", []
    for obj in objects:
        for name, kind in fields:
            v = obj.get(name)
            if v is None:
                continue
            if isinstance(v, bool) or not isinstance(v, KINDS[kind]):
                return "wrong_type", []
    return "good", objects


def typed(obj, fields):
    out = []
    for name, kind in fields:
        v = obj.get(name)
        out.append(float(v) if kind == "number" and v is not None else v)
    return tuple(out)


# Feed lines made up for the test: blank, malformed, arrays, wrong types, extra fields.
ODD_LINES = [
    "",
    "   \t ",
    '{"review_id":"a","stars":5,"useful":2,"extra":{"x":[1,2]}}',
    '{"review_id":"b","stars":4.5,"text":"line\\nbreak \\u00e9 \\ud83d\\ude00"}',
    '[{"review_id":"c","stars":3.0},{"review_id":"d","stars":null}]',
    '[{"review_id":"e"},2]',
    "[]",
    '"just a string"',
    "42",
    "null",
    '{"review_id":"f","stars":"4"}',
    '{"review_id":"g","useful":"3"}',
    '{"review_id":"h","useful":3.5}',
    '{"review_id":7}',
    '{"review_id":"i",}',
    "{'review_id':'j'}",
    '{"review_id":"k"',
    '{"review_id":"l"} trailing',
    '{"user_id":null,"business_id":null}',
    '  {"review_id":"m","date":"2016/04/17 10:00:00"}  ',
]


@pytest.fixture()
def odd_lines(spark):
    rows = [(i + 1, "incoming/reviews/2020-01/batch-test.json", i + 1, None, v) for i, v in enumerate(ODD_LINES)]
    stamp = datetime.datetime(2020, 1, 31, 12, 0, 0)
    return spark.createDataFrame([r[:3] + (stamp,) + r[4:] for r in rows], FEED_LINE_SCHEMA)


def check_against_brute_force(lines, fields, allow_arrays=True):
    got = {r["line_id"]: r["outcome"] for r in feeds.line_outcomes(lines, fields, allow_arrays).collect()}
    values = {r["line_id"]: r["value"] for r in lines.select("line_id", "value").collect()}
    want = {k: brute_force(v, fields, allow_arrays)[0] for k, v in values.items()}
    assert got == want
    rows, quarantine = feeds.parse_quarantine(lines, fields, allow_arrays)
    expected_rows = sorted((k,) + typed(o, fields) for k, v in values.items()
                           for o in brute_force(v, fields, allow_arrays)[1])
    got_rows = sorted(tuple(r) for r in rows.collect())
    assert got_rows == expected_rows
    bad = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    assert bad == {k: o for k, o in want.items() if o not in ("good", "blank")}


def test_odd_lines(odd_lines):
    check_against_brute_force(odd_lines, REVIEW_FIELDS)


def test_odd_lines_business_fields(odd_lines):
    check_against_brute_force(odd_lines, BUSINESS_CITY_FIELDS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_feed(spark, scale):
    check_against_brute_force(load_review_lines(spark, data_dir(scale)), REVIEW_FIELDS)


def test_strict_read_fails_on_bad_line(spark, odd_lines):
    with pytest.raises(Exception, match="bad feed line"):
        feeds.read_reviews_feed(odd_lines).collect()
    good = odd_lines.where(F.col("line_id").isin(1, 2, 3, 4, 5))
    rows = feeds.read_reviews_feed(good).collect()
    assert [r["review_id"] for r in rows] == ["a", "b", "c", "d"]
    assert rows[0]["stars"] == 5.0 and rows[1]["text"] == "line\nbreak é \U0001F600"


def test_extract_fields_refuses_arrays(spark, odd_lines):
    one_array = odd_lines.where(F.col("line_id").isin(3, 5))
    with pytest.raises(Exception, match="not_object"):
        feeds.extract_json_fields(one_array, feed_plans.RATING_FIELDS).collect()
    objects = feeds.extract_json_fields(odd_lines.where(F.col("line_id").isin(1, 3, 4)), feed_plans.RATING_FIELDS)
    assert sorted(tuple(r) for r in objects.collect()) == [(3, None, 5.0), (4, None, 4.5)]


def test_quarantine_job_writes_both_tables(spark, odd_lines, scratch):
    rows_path, quarantine_path = feed_plans.write_quarantined_feed(odd_lines, REVIEW_FIELDS, scratch)
    rows = feed_plans.read_quarantined_rows(spark, rows_path, REVIEW_FIELDS)
    quarantine = feed_plans.read_quarantine(spark, quarantine_path)
    non_blank = sum(1 for v in ODD_LINES if v.strip())
    assert rows.select("line_id").distinct().count() + quarantine.count() == non_blank
    assert set(r["reason"] for r in quarantine.collect()) == {"malformed", "not_object", "wrong_type"}


def test_feed_file_report_law(spark):
    report = feed_plans.review_feed_file_report(spark, data_dir("sf0.01"))
    bad = report.where(F.col("n_blank") + F.col("n_good") + F.col("n_bad") != F.col("n_lines")).count()
    assert bad == 0
    total = report.agg(F.sum("n_lines")).first()[0]
    assert total == load_review_lines(spark, data_dir("sf0.01")).count()


def latest_by_brute_force(lines, fields, key):
    latest = {}
    for r in sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        outcome, objects = brute_force(r["value"], fields)
        if outcome != "good":
            continue
        for obj in objects:
            if obj.get(key) is not None:
                latest[obj[key]] = typed(obj, fields) + (r["line_id"],)
    return latest


def test_upsert_reviews_matches_brute_force(spark):
    lines = load_review_lines(spark, data_dir("sf0.01"))
    want = latest_by_brute_force(lines.collect(), REVIEW_FIELDS, "review_id")
    got = {r["review_id"]: tuple(r)[:-1] for r in merge.upsert_reviews(lines).collect()}
    assert got == want


def test_merging_batches_is_idempotent_and_order_free(spark):
    lines = load_review_lines(spark, data_dir("sf0.01"))
    objects = merge.feed_objects(lines, REVIEW_FIELDS)
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    table = merge.merge_batch(None, objects.where(F.col("file_name").isin(first)), "review_id",
                              merge.REVIEW_VALUE_COLUMNS)
    table = merge.merge_batch(table, objects.where(F.col("file_name").isin(second)), "review_id",
                              merge.REVIEW_VALUE_COLUMNS)
    table = merge.merge_batch(table, objects.where(F.col("file_name").isin(second)), "review_id",
                              merge.REVIEW_VALUE_COLUMNS)
    once = merge.upsert_reviews(lines)
    cols = merge.REVIEW_TABLE_COLUMNS
    assert sorted(map(tuple, table.select(*cols).collect())) == sorted(map(tuple, once.select(*cols).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_business_feed(spark, scale):
    check_against_brute_force(load_business_lines(spark, data_dir(scale)), BUSINESS_CITY_FIELDS)


def test_upsert_businesses_matches_brute_force(spark):
    lines = load_business_lines(spark, data_dir("sf0.01"))
    want = latest_by_brute_force(lines.collect(), BUSINESS_MERGE_FIELDS, "business_id")
    got = {r["business_id"]: tuple(r)[:-1] for r in merge.upsert_businesses(lines).collect()}
    assert got == want


def test_a_rejected_feed_raises_and_leaves_the_table(spark, odd_lines, scratch):
    out = os.path.join(scratch, "strict")
    clean = odd_lines.where(F.col("line_id").isin(1, 3, 4, 5))
    kept = feed_plans.strict_table(spark, feeds.read_reviews_feed(clean), out)
    assert sorted(r["review_id"] for r in kept.collect()) == ["a", "b", "c", "d"]
    with pytest.raises(Exception, match="bad feed line"):
        feed_plans.strict_table(spark, feeds.read_reviews_feed(odd_lines), out)
    assert sorted(r["review_id"] for r in spark.read.parquet(out).collect()) == ["a", "b", "c", "d"]


def test_joined_objects_and_repeated_keys(spark):
    # Deliberately corrupted lines, made up for the test.
    values = ['{"review_id":"a"}{"review_id":"b"}', '{"review_id":"a"} junk {"review_id":"b"}', '[{"review_id":"a"}][{"review_id":"b"}]',
              '{"review_id":"a"},{"review_id":"b"}', '{"review_id":"a","review_id":"b"}']
    lines = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    outcomes = [r["outcome"] for r in feeds.line_outcomes(lines, REVIEW_FIELDS).orderBy("line_id").collect()]
    assert outcomes == ["malformed"] * 4 + ["good"]
    assert feeds.read_reviews_feed(lines.where("line_id = 4")).first()["review_id"] == "b"


def test_batches_merge_into_a_stored_table(spark, scratch):
    lines = load_review_lines(spark, data_dir("sf0.01"))
    want = sorted(map(repr, merge.upsert_reviews(lines).collect()))
    parts, path = feed_plans.arrival_batches(lines, 4), os.path.join(scratch, "current")
    assert sum(part.count() for part in parts) == lines.count() and len(parts) == 4
    for part in [*parts[:2], parts[1], *parts[2:], parts[0]]:  # one batch applied twice, one again after a restart
        record_log.apply_new_files(part, REVIEW_FIELDS, "review_id", path, fold_after=2)
    assert sorted(map(repr, record_log.read_current(spark, path, REVIEW_FIELDS, "review_id").collect())) == want
    assert sorted(map(repr, feed_plans.upsert_reviews(spark, data_dir("sf0.01")).collect())) == want


def test_business_feed_file_report(spark):
    report = feed_plans.business_feed_file_report(spark, data_dir("sf0.01"))
    rows = report.collect()
    assert all(r["n_blank"] + r["n_good"] + r["n_bad"] == r["n_lines"] for r in rows)
    lines = load_business_lines(spark, data_dir("sf0.01")).collect()
    assert sum(r["n_lines"] for r in rows) == len(lines)
    assert sum(r["n_good"] for r in rows) == sum(1 for r in lines if brute_force(r["value"], BUSINESS_CITY_FIELDS)[0] == "good")
