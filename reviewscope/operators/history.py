"""Version history of businesses, extended batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.dates import posting_epoch_seconds
from reviewscope.operators.merge import ARRIVAL_ORDER

VERSIONED = ["name", "city", "state", "is_open"]
HISTORY_COLUMNS = ["business_id", "version", *VERSIONED, "valid_from", "valid_to"]


def extend_history(history: DataFrame | None, objects: DataFrame) -> DataFrame:
    """``history`` after the feed ``objects`` that arrived later than what it holds.

    A version begins where name, city, state or open status differ from the object before (null
    equals null). Of earlier versions only the open end changes. ``seen`` is the place in the feed of
    the last object applied: objects up to there are skipped, so applying a batch again changes nothing.
    Objects without an id are ignored.
    """
    state = F.struct(*VERSIONED).alias("fields")
    rows = objects.where("business_id is not null").select(
        "business_id", state, F.struct(*ARRIVAL_ORDER).alias("seen"), F.col("arrived_at").alias("valid_from"),
        F.lit(None).cast("long").alias("version"))
    if history is not None:
        rows = history.where("valid_to is null").select("business_id", state, "seen", "valid_from", "version").unionByName(rows)
    business = Window.partitionBy("business_id")
    in_order = business.orderBy("seen")
    known = F.col("version").isNotNull()
    rows = (rows.withColumn("applied", F.max(F.when(known, F.col("seen"))).over(business))
            .where(known | F.col("applied").isNull() | (F.col("seen") > F.col("applied")))
            .withColumn("before", F.lag("fields").over(in_order)).withColumn("last", F.max("seen").over(business))
            .where(known | F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("fields"))))
    versions = rows.select(
        "business_id", (F.coalesce(F.max("version").over(business), F.lit(1)) + F.row_number().over(in_order) - 1).alias("version"),
        "fields.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), F.col("last").alias("seen"))
    return versions if history is None else history.where("valid_to is not null").unionByName(versions)


def ratings_by_version(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """(business_id, version, name, city, n_review, avg_stars): reviews under the version of their business that held when posted.

    Reviews from before the first version are version 0, without name and city. Reviews without a valid posting
    time or of a business without versions are left out. Each business is one row with the starts of its
    versions when it meets its reviews, which are then added up before they move again.
    """
    starts = history.groupBy("business_id").agg(F.collect_list(F.unix_micros("valid_from")).alias("starts"))
    dated = reviews.select("business_id", "stars", (posting_epoch_seconds("date") * 1_000_000).alias("posted")).where("posted is not null")
    version = F.size(F.filter("starts", lambda start: start <= F.col("posted"))).cast("bigint")
    rated = dated.join(starts, "business_id").groupBy("business_id", version.alias("version")).agg(F.count("*").alias("n_review"), F.avg("stars").alias("avg_stars"))
    named = history.select("business_id", F.col("version").cast("bigint").alias("version"), "name", "city")
    return rated.join(named, ["business_id", "version"], "left").select("business_id", "version", "name", "city", "n_review", "avg_stars")
