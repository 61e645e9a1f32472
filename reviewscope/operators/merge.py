"""Latest-arrival merges of a feed into a current table keyed by id.

Every feed object carries its arrival order: (arrived_at, file_name, line_no, object_pos). The
current version of a key is its object with the greatest order. ``max_by`` over that order is an
aggregate that combines inside each task, so merging is associative and idempotent: merging a
batch twice, or merging batches one by one instead of all at once, gives the same table. The
stored table keeps the order columns so the next batch can be merged the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.schemas import BUSINESS_MERGE_FIELDS, REVIEW_FIELDS
from reviewscope.sources.feeds import parse_quarantine

ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no", "object_pos"]


def feed_objects(lines: DataFrame, fields) -> DataFrame:
    """Good objects of a feed with their line columns and position in the line."""
    rows, _ = parse_quarantine(lines, fields, with_position=True)
    return rows


def merge_latest(objects: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: ``value_columns`` of its latest object by arrival order,
    plus the order columns and ``line_id``.

    The key comes from the grouping itself, so Spark knows that the rows lie together by key, and
    what is then grouped by key needs no shuffle of its own."""
    carried = value_columns + [c for c in ["line_id"] + ARRIVAL_ORDER if c not in value_columns]
    latest = (objects.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*carried), F.struct(*ARRIVAL_ORDER)).alias("_latest")))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in carried])


def merge_batch(current: DataFrame | None, batch_objects: DataFrame, key: str,
                value_columns: list[str]) -> DataFrame:
    """The stored table after merging one batch of feed objects into ``current``."""
    carried = value_columns + [c for c in ["line_id"] + ARRIVAL_ORDER if c not in value_columns]
    incoming = batch_objects.select(*carried)
    combined = incoming if current is None else current.select(*carried).unionByName(incoming)
    return merge_latest(combined, key, value_columns)


REVIEW_VALUE_COLUMNS = [name for name, _ in REVIEW_FIELDS]
BUSINESS_VALUE_COLUMNS = [name for name, _ in BUSINESS_MERGE_FIELDS]
REVIEW_TABLE_COLUMNS = REVIEW_VALUE_COLUMNS + ["line_id", "arrived_at"]
BUSINESS_TABLE_COLUMNS = BUSINESS_VALUE_COLUMNS + ["line_id", "arrived_at"]


def upsert_reviews(review_lines: DataFrame) -> DataFrame:
    """Current reviews from a whole review feed: one row per review id, its latest arrival."""
    merged = merge_latest(feed_objects(review_lines, REVIEW_FIELDS), "review_id", REVIEW_VALUE_COLUMNS)
    return merged.select(*REVIEW_TABLE_COLUMNS)


def upsert_businesses(business_lines: DataFrame) -> DataFrame:
    """Current businesses from a whole business feed: one row per business id, latest arrival.
    Only the merged fields are type-checked; other fields are ignored."""
    merged = merge_latest(feed_objects(business_lines, BUSINESS_MERGE_FIELDS), "business_id",
                          BUSINESS_VALUE_COLUMNS)
    return merged.select(*BUSINESS_TABLE_COLUMNS)
