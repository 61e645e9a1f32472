"""What reviewers have in common: their strictness, their loyalty and their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.dates import is_valid_posting_time


def reviewer_adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """(business_id, n_review, avg_stars, adjusted_stars): ratings corrected for strict or kind reviewers.

    The adjusted rating is the mean of all reviews plus the business's mean deviation from what its
    reviewers give on average. Rows without user, business or rating are left out. Reviews are
    reduced to one row per reviewer and business before they meet the reviewers' averages.
    """
    rated = reviews.select("user_id", "business_id", "stars").where("user_id is not null and business_id is not null and stars is not null")
    pairs = rated.groupBy("user_id", "business_id").agg(F.count("*").alias("rows"), F.sum("stars").alias("total"))
    levels = rated.groupBy("user_id").agg(F.avg("stars").alias("level"))
    n_review, total = F.sum("rows"), F.sum("total")
    return pairs.join(levels, "user_id").groupBy("business_id").agg(
        n_review.alias("n_review"), (total / n_review).alias("avg_stars"),
        ((total - F.sum(F.col("rows") * F.col("level"))) / n_review).alias("deviation"),
    ).select("business_id", "n_review", "avg_stars",
             (rated.agg(F.avg("stars")).scalar() + F.col("deviation")).alias("adjusted_stars"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """(cohort, year, n_user, share): reviewers by first year of writing who write in a later year.

    Rows without a user or a valid posting time are left out. The set of years of a reviewer is as
    small as the calendar, so each reviewer is one row after a single shuffle.
    """
    dated = reviews.where(F.col("user_id").isNotNull() & is_valid_posting_time())
    years = dated.groupBy("user_id").agg(F.collect_set(F.substring("date", 1, 4).cast("int")).alias("years"))
    counts = (years.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
              .groupBy("cohort", "year").agg(F.count("*").alias("n_user")))
    started = F.max(F.when(F.col("year") == F.col("cohort"), F.col("n_user"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("n_user") / started)


def word_ratings(reviews: DataFrame) -> DataFrame:
    """(word, n_review, avg_stars) of every word: the reviews that use it and their mean rating.

    A word is a longest run of letters, in lower case, and counts once in a review. Rows without
    text or rating are left out.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower))
    return (reviews.where("text is not null and stars is not null").select("stars", F.explode(words).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n_review"), F.avg("stars").alias("avg_stars")))
