"""The rating log: whole, file by file, after stops and after compaction it gives the same figures."""

import os

import pytest
from pyspark.sql import functions as F

from reviewscope.functions.dates import utc_month
from reviewscope.operators.merge import feed_objects
from reviewscope.plans import rating_log
from reviewscope.schemas import REVIEW_FIELDS
from reviewscope.sources.tables import load_review_lines
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.select("arrival_month", "business_id", "n_review", "n_rated", "sum_stars").collect()))


def expected(lines):
    return rows(feed_objects(lines, REVIEW_FIELDS).groupBy(utc_month("arrived_at").alias("arrival_month"), "business_id").agg(
        F.count("*").alias("n_review"), F.count("stars").alias("n_rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("sum_stars")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_equals_the_feed(spark, scale):
    found = rating_log.compact_rating_log_job(spark, data_dir(scale))
    assert rows(found) == expected(load_review_lines(spark, data_dir(scale)))


def test_stops_repeats_and_compaction_change_no_figure(spark, scratch, monkeypatch):
    lines = load_review_lines(spark, data_dir("sf0.001"))
    early = lines.where("line_id % 2 = 0")  # every other line, given new file names: two files for most months
    late = lines.where("line_id % 2 = 1").withColumn("file_name", F.concat("file_name", F.lit("-b")))
    assert rating_log.log_changes(early, scratch) and not rating_log.log_changes(early, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:  # changes are written, but no manifest names them
        stopped.setattr(rating_log, "write_version", stop)
        with pytest.raises(KeyboardInterrupt):
            rating_log.log_changes(early.unionByName(late), scratch)
    assert rows(rating_log.read_rating_log(spark, scratch)) == expected(early)
    rating_log.log_changes(early.unionByName(late), scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(rating_log, "write_version", stop)
        with pytest.raises(KeyboardInterrupt):
            rating_log.compact(spark, scratch)
    want = expected(early.unionByName(late))
    assert rows(rating_log.read_rating_log(spark, scratch)) == want

    before = set(rating_log._live_partitions(rating_log.read_manifest(spark, scratch)[1], scratch))
    rating_log.compact(spark, scratch)
    after = set(rating_log._live_partitions(rating_log.read_manifest(spark, scratch)[1], scratch))
    months = [path.rsplit("=", 1)[1] for path in after]
    assert len(months) == len(set(months)) < len(before)
    for path in before - after:  # folded changes are not opened again
        os.rename(path, f"{path}-gone")
    assert rows(rating_log.read_rating_log(spark, scratch)) == want
    version = rating_log.read_manifest(spark, scratch)[0]
    rating_log.compact(spark, scratch)
    assert rating_log.read_manifest(spark, scratch)[0] == version
    rating_log.log_changes(early.withColumn("file_name", F.concat("file_name", F.lit("-c"))), scratch)
    rating_log.compact(spark, scratch)
    found = rating_log.read_rating_log(spark, scratch)
    assert found.agg(F.sum("n_review")).first()[0] == sum(feed_objects(x, REVIEW_FIELDS).count() for x in (early, early, late))
