"""Raw feed queries: strict reads, quarantine, per-file report and latest-arrival merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.dates import utc_month
from reviewscope.functions.json_objects import BLANK, GOOD
from reviewscope.plans import record_log
from reviewscope.schemas import BUSINESS_CITY_FIELDS, BUSINESS_MERGE_FIELDS, REVIEW_FIELDS
from reviewscope.session import new_output_dir
from reviewscope.sources import feeds
from reviewscope.sources.sinks import write_table
from reviewscope.sources.tables import (load_business_lines, load_clean_business_lines, load_clean_review_lines,
                                        load_review_lines)

# Fields whose JSON kind is checked when pulling the join key and rating out of review lines.
RATING_FIELDS = [("business_id", "string"), ("stars", "number")]


def strict_table(spark: SparkSession, rows: DataFrame, output_dir: str) -> DataFrame:
    """Write the rows of a strict feed read as a table, and return the table.

    A bad feed line fails the job with an error; what was in ``output_dir`` then stays as it was.
    """
    write_table(rows, output_dir)
    return spark.read.parquet(output_dir).select(*rows.columns)


def read_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed review rows of the checked review feed, written as a table. Any bad line fails the
    job and nothing is written."""
    rows = feeds.read_reviews_feed(load_clean_review_lines(spark, tables_dir))
    return strict_table(spark, rows, output_dir or new_output_dir(spark, "reviews"))


def read_businesses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(line_id, business_id, city) of the checked business feed, written as a table. Any bad
    line fails the job and nothing is written."""
    rows = feeds.read_businesses_feed(load_clean_business_lines(spark, tables_dir))
    return strict_table(spark, rows, output_dir or new_output_dir(spark, "businesses"))


def extract_json_fields(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(line_id, business_id, stars) of every non-blank line of the checked review feed, written
    as a table. Any bad line fails the job and nothing is written."""
    rows = feeds.extract_json_fields(load_clean_review_lines(spark, tables_dir), RATING_FIELDS)
    return strict_table(spark, rows, output_dir or new_output_dir(spark, "ratings"))


def write_quarantined_feed(lines: DataFrame, fields, output_dir: str, allow_arrays: bool = True) -> tuple[str, str]:
    """Parse a feed and write its good rows and its quarantine in one pass over the feed.

    Both land in one Parquet folder partitioned by ``table`` (``rows`` or ``quarantine``); the
    two returned paths are the partitions to read. Bad lines never fail the job.
    """
    entries = feeds.feed_entries(lines, fields, feeds.LINE_COLUMNS, allow_arrays)
    tagged = entries.withColumn("table", F.when(F.col("outcome") == GOOD, "rows").otherwise("quarantine"))
    write_table(tagged, output_dir, partition_by=["table"])
    return f"{output_dir}/table=rows", f"{output_dir}/table=quarantine"


def read_quarantined_rows(spark: SparkSession, path: str, fields) -> DataFrame:
    """Good rows written by :func:`write_quarantined_feed`: ``line_id`` and the typed fields."""
    return spark.read.parquet(path).select("line_id", *[name for name, _ in fields])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Bad lines written by :func:`write_quarantined_feed`: line_id, file_name, line_no, reason."""
    return spark.read.parquet(path).select("line_id", "file_name", "line_no", F.col("outcome").alias("reason"))


def quarantine_review_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Good review rows of the raw feed, after writing them and the quarantine of bad lines."""
    out = output_dir or new_output_dir(spark, "review_feed")
    rows_path, _ = write_quarantined_feed(load_review_lines(spark, tables_dir), REVIEW_FIELDS, out)
    return read_quarantined_rows(spark, rows_path, REVIEW_FIELDS)


def quarantine_business_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Good (business_id, city) rows of the raw business feed, after writing them and the
    quarantine of bad lines."""
    out = output_dir or new_output_dir(spark, "business_feed")
    rows_path, _ = write_quarantined_feed(load_business_lines(spark, tables_dir), BUSINESS_CITY_FIELDS, out)
    return read_quarantined_rows(spark, rows_path, BUSINESS_CITY_FIELDS)


def feed_file_report(lines: DataFrame, fields=REVIEW_FIELDS) -> DataFrame:
    """Per feed file: arrival time, lines, and blank, good and bad lines."""
    outcomes = feeds.line_outcomes(lines, fields)
    return outcomes.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("outcome") == BLANK).alias("n_blank"),
        F.count_if(F.col("outcome") == GOOD).alias("n_good"),
        F.count_if(~F.col("outcome").isin(BLANK, GOOD)).alias("n_bad"))


def review_feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the raw review feed: arrival time and blank, good and bad lines."""
    return feed_file_report(load_review_lines(spark, tables_dir))


def business_feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the raw business feed: arrival time and blank, good and bad lines, good and
    bad as in the business quarantine."""
    return feed_file_report(load_business_lines(spark, tables_dir), BUSINESS_CITY_FIELDS)


def arrival_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """The feed in up to ``batches`` parts of about equal size, by time of arrival.

    Files that arrive together stay together; lines without a time come first.
    """
    arrival = F.unix_micros("arrived_at")
    cuts = lines.agg(F.percentile_approx(arrival, [k / batches for k in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        after = F.lit(True) if low is None else arrival > low
        until = F.lit(True) if high is None else arrival <= high
        first = arrival.isNull() if low is None else F.lit(False)
        parts.append(lines.where(first | (after & until)))
    return parts


def upsert_reviews(spark: SparkSession, tables_dir: str, log_dir: str | None = None, batches: int = 3) -> DataFrame:
    """The current reviews, after merging the review feed into a stored log batch by batch."""
    log_dir = log_dir or new_output_dir(spark, "current_reviews")
    for lines in arrival_batches(load_review_lines(spark, tables_dir), batches):
        record_log.apply_new_files(lines, REVIEW_FIELDS, "review_id", log_dir)
    return record_log.read_current(spark, log_dir, REVIEW_FIELDS, "review_id")


def upsert_businesses(spark: SparkSession, tables_dir: str, log_dir: str | None = None, batches: int = 3) -> DataFrame:
    """The current businesses, after merging the business feed into a stored log batch by batch."""
    log_dir = log_dir or new_output_dir(spark, "current_businesses")
    for lines in arrival_batches(load_business_lines(spark, tables_dir), batches):
        record_log.apply_new_files(lines, BUSINESS_MERGE_FIELDS, "business_id", log_dir)
    return record_log.read_current(spark, log_dir, BUSINESS_MERGE_FIELDS, "business_id")


def withdraw_review_files_job(spark: SparkSession, tables_dir: str, months: tuple[int, ...] = (3, 6, 9, 12), log_dir: str | None = None) -> DataFrame:
    """The current reviews as if no file had ever arrived in ``months`` (UTC, of any year), after merging all and withdrawing those."""
    log_dir = log_dir or new_output_dir(spark, "current_reviews")
    lines = load_review_lines(spark, tables_dir)
    record_log.apply_new_files(lines, REVIEW_FIELDS, "review_id", log_dir)
    faulty = F.substring(utc_month("arrived_at"), 6, 2).cast("int").isin(list(months))
    record_log.withdraw_files(lines.where(faulty).select("file_name").distinct(), log_dir)
    return record_log.read_current(spark, log_dir, REVIEW_FIELDS, "review_id")
