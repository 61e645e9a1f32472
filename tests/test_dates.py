"""The date rules: numeric year, valid posting time, epoch seconds and UTC month."""

import calendar
import datetime

import pytest

from reviewscope.functions.dates import is_valid_posting_time, posting_epoch_seconds, review_year, utc_month

CASES = [
    # (date text, year, valid posting time)
    ("2018-01-01 00:00:00", 2018, True),
    ("2016-02-29 23:59:59", 2016, True),
    ("2015-02-29 12:00:00", 2015, False),
    ("2000-02-29 12:00:00", 2000, True),
    ("1900-02-29 12:00:00", 1900, False),
    ("2016-02-30 12:00:00", 2016, False),
    ("2016-13-45", 2016, False),
    ("2016-06-31T08:15:00Z", 2016, False),
    ("2016-04-17 24:00:00", 2016, False),
    ("2016-04-17 23:60:00", 2016, False),
    (" 2016-04-17 10:00:00", 2016, False),
    ("2016-04-17 10:00:00 ", 2016, False),
    ("2016/04/17 10:00:00", None, False),
    ("20160417", 20160417, False),
    ("not a date", None, False),
    ("", None, False),
    ("2018-01-09 10:00:00\n", 2018, False),
    ("2018-01-09 10:00:00\r\n", 2018, False),
    ("\t2019-01-01 00:00:00", 2019, False),
    (None, None, False),
]


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in CASES], "date string")
    rows = df.select("date", review_year("date").alias("year"), is_valid_posting_time("date").alias("valid"),
                     posting_epoch_seconds("date").alias("epoch")).collect()
    return {r["date"]: r for r in rows}


@pytest.mark.parametrize("date,year,valid", CASES)
def test_date_rules(evaluated, date, year, valid):
    row = evaluated[date]
    assert row["year"] == year
    assert row["valid"] is valid
    if valid:
        parsed = datetime.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
        assert row["epoch"] == calendar.timegm(parsed.timetuple())
    else:
        assert row["epoch"] is None


def test_utc_month_ignores_the_session_zone(spark):
    instant = datetime.datetime(2020, 1, 31, 23, 30, tzinfo=datetime.timezone.utc)
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "ts timestamp")
            assert df.select(utc_month("ts")).first()[0] == "2020-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
