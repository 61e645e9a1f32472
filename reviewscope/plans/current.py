"""Jobs that keep stored tables up to date with the raw feeds, reading only files not yet applied."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import changes, cities, merge
from reviewscope.operators.history import HISTORY_COLUMNS, extend_history, ratings_by_version
from reviewscope.operators.ranking import with_position
from reviewscope.plans import record_log
from reviewscope.plans.feeds import RATING_FIELDS, arrival_batches
from reviewscope.plans.file_log import lines_of_new_files
from reviewscope.schemas import BUSINESS_CITY_FIELDS, BUSINESS_MERGE_FIELDS, REVIEW_FIELDS
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import table_exists, write_city_csv, write_table
from reviewscope.sources.tables import load_business_lines, load_review_lines, load_reviews


def apply_new_files(lines: DataFrame, applied_dir: str, apply: Callable[[DataFrame], None]) -> None:
    """Hand the lines of files that the table ``applied_dir`` does not list to ``apply``, then list them.

    After a stop between the two, the files are applied again, which ``apply`` must allow for.
    """
    files, spark = lines.select("file_name").distinct(), lines.sparkSession
    if table_exists(spark, applied_dir):
        applied = spark.read.parquet(applied_dir)
        found = lines_of_new_files(lines, applied)
        if found is None:
            return
        lines, files = found
        files = files.unionByName(applied)
    apply(lines)
    write_table(files, applied_dir)


def update_city_ratings(spark: SparkSession, review_lines: DataFrame, business_lines: DataFrame, state_dir: str) -> DataFrame:
    """Add new feed files to the current tables under ``state_dir``, then rank the cities.

    Returns (city, stars, n_review, position), each current review counted once in the current city of
    its business, and writes ``city,stars`` as CSV to ``state_dir/report``.
    """
    current = []
    for lines, fields, read, key, name in ((review_lines, REVIEW_FIELDS, RATING_FIELDS, "review_id", "reviews"),
                                           (business_lines, BUSINESS_MERGE_FIELDS, BUSINESS_CITY_FIELDS, "business_id", "businesses")):
        record_log.apply_new_files(lines, fields, key, f"{state_dir}/{name}")
        current.append(record_log.read_current(spark, f"{state_dir}/{name}", [(key, "string"), *(f for f in read if f[0] != key)], key))
    rated = cities.city_review_stats(*current).selectExpr("city", "avg_stars as stars", "n_review")
    ranked = with_position(rated, cities.city_order())
    write_city_csv(ranked, f"{state_dir}/report")
    return ranked


def current_city_ratings_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """(city, stars, n_review, position): every city's mean rating from the current state of both raw feeds."""
    return update_city_ratings(spark, load_review_lines(spark, tables_dir), load_business_lines(spark, tables_dir),
                               state_dir or new_output_dir(spark, "current_city_ratings"))


def update_business_history(spark: SparkSession, lines: DataFrame, table_dir: str) -> None:
    """Extend the stored history at ``table_dir`` by the feed files that it does not have yet."""
    def extend(new: DataFrame) -> None:
        history = spark.read.parquet(table_dir) if table_exists(spark, table_dir) else None
        write_table(extend_history(history, merge.feed_objects(new, BUSINESS_MERGE_FIELDS)), table_dir)
    apply_new_files(lines, f"{table_dir}-files", extend)


def business_history_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None, batches: int = 3) -> DataFrame:
    """(business_id, version, name, city, state, is_open, valid_from, valid_to): each business's history from
    the raw feed, stored as a table that is extended batch by batch."""
    table_dir = table_dir or new_output_dir(spark, "business_history")
    for lines in arrival_batches(load_business_lines(spark, tables_dir), batches):
        update_business_history(spark, lines, table_dir)
    return spark.read.parquet(table_dir).select(*HISTORY_COLUMNS)


def ratings_by_business_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, version, name, city, n_review, avg_stars): ratings under the name and city of their time."""
    return ratings_by_version(load_reviews(spark, tables_dir), business_history_job(spark, tables_dir, batches=1))


def city_rating_changes_job(spark: SparkSession, tables_dir: str, start: str = "2019-01-01 00:00:00", end: str = "2022-01-01 00:00:00") -> DataFrame:
    """Per city, its reviews and mean rating at two dates and how many reviews came, went or changed their stars in between."""
    objects = [merge.feed_objects(load(spark, tables_dir), fields) for load, fields in ((load_review_lines, REVIEW_FIELDS), (load_business_lines, BUSINESS_MERGE_FIELDS))]
    return changes.city_rating_changes(*objects, start, end)
