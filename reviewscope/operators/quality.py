"""Cleaning checks on the review and business tables.

Rows are "equal" when every column is equal, null equal to null and text compared byte for byte;
that is Spark's own grouping equality, so deduplication is a ``groupBy`` over all columns, which
combines repeats inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.dates import is_valid_posting_time, readable_posting_time
from reviewscope.functions.text import city_key
from reviewscope.schemas import REVIEW_COLUMNS


def _row_key() -> list[Column]:
    """Every review column, with the text by its digest: equal texts meet without being shuffled."""
    return [F.sha2(c, 256).alias("_text") if c == "text" else F.col(c) for c in REVIEW_COLUMNS]


def exact_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, date, n_copies) of every distinct review row occurring two or more times."""
    copies = reviews.groupBy(*_row_key()).agg(F.count("*").alias("n_copies"))
    return copies.where(F.col("n_copies") > 1).select("review_id", "date", "n_copies")


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """(review_id, n_rows, n_versions) of review ids on two or more rows; ``n_versions`` counts
    the distinct rows among them.

    Rows are first reduced to distinct rows with their copy counts, then to ids; the second
    shuffle carries only ids and counts.
    """
    versions = reviews.groupBy(*_row_key()).agg(F.count("*").alias("_copies"))
    per_id = versions.groupBy("review_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count("*").alias("n_versions"))
    return per_id.where(F.col("n_rows") > 1)


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """One row per review id: the version with the latest readable posting time.

    Unreadable or null dates rank below readable ones; remaining ties go to the greater text,
    then the greater stars, useful, funny, cool, user_id, business_id and date (null lowest).
    ``max`` of a struct compares its fields in order with null lowest, and as an aggregate it
    combines inside each task, so a review id repeated on a third of all rows is still cheap.
    """
    tie_break = ["text", "stars", "useful", "funny", "cool", "user_id", "business_id", "date"]
    key = F.struct(readable_posting_time("date").alias("_when"),
                   *[F.col(c) for c in tie_break])
    latest = reviews.groupBy("review_id").agg(F.max(key).alias("_best"))
    return latest.select(*[F.col("review_id" if c == "review_id" else f"_best.{c}").alias(c) for c in REVIEW_COLUMNS])


def invalid_review_dates(reviews: DataFrame) -> DataFrame:
    """(review_id, date) of every row whose date is null or not a valid posting time."""
    return reviews.where(~is_valid_posting_time("date")).select("review_id", "date")


def distinct_business_rows(businesses: DataFrame) -> DataFrame:
    """Each distinct business row once, all columns unchanged."""
    return businesses.distinct()


def conflicting_business_rows(businesses: DataFrame) -> DataFrame:
    """(business_id, n_rows, cities) of ids whose rows hold two or more distinct cities.

    Null counts as a city value; ``cities`` is sorted by code point with null last.
    """
    per_id = businesses.groupBy("business_id").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set("city")).alias("_cities"),
        F.max(F.col("city").isNull().cast("int")).alias("_has_null"))
    cities = F.when(F.col("_has_null") == 1, F.concat(F.col("_cities"), F.array(F.lit(None).cast("string")))
                    ).otherwise(F.col("_cities"))
    with_cities = per_id.withColumn("cities", cities)
    return with_cities.where(F.size("cities") >= 2).select("business_id", "n_rows", "cities")


def city_name_variants(businesses: DataFrame) -> DataFrame:
    """(city_key, variants, n_business) for normal forms shared by two or more raw spellings.

    The normal form trims outer white space, makes inner runs one space and lower-cases; empty
    and null cities are left out.
    """
    keyed = (businesses.where(F.col("city").isNotNull())
             .withColumn("city_key", city_key("city"))
             .where(F.col("city_key") != ""))
    grouped = keyed.groupBy("city_key").agg(
        F.array_sort(F.collect_set("city")).alias("variants"),
        F.count_distinct("business_id").alias("n_business"))
    return grouped.where(F.size("variants") >= 2)
