"""Counting reviews: totals, per key, per year, and the review summary.

All counts are exact and keep repeated rows; a null key is one group. Every grouping here plans
as a partial aggregation before the shuffle and a final one after it, so a key holding a third
of all rows is combined inside each task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.dates import is_valid_posting_time, review_year
from reviewscope.functions.text import code_point_length, is_blank
from reviewscope.operators.ranking import count_then_key, top_k, top_k_with_position, with_position
from reviewscope.schemas import REVIEW_COLUMNS


def distinct_count_with_null(col) -> Column:
    """Exact number of distinct values of ``col``, null counting as one value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("long")), F.lit(0))


def project_ratings(reviews: DataFrame) -> DataFrame:
    """(business_id, stars) of every review; duplicates and nulls stay."""
    return reviews.select("business_id", "stars")


def with_review_year(reviews: DataFrame, name: str = "year") -> DataFrame:
    """Reviews with a ``year`` column: the numeric year of the date text, or null."""
    return reviews.withColumn(name, review_year("date"))


def review_years(reviews: DataFrame) -> DataFrame:
    """(review_id, year) of every review; the year is null where the date has none."""
    return reviews.select("review_id", review_year("date").alias("year"))


def filter_year(reviews: DataFrame, year: int = 2018) -> DataFrame:
    """Reviews whose numeric year equals ``year``."""
    return reviews.where(review_year("date") == F.lit(year))


def filter_date_prefix(reviews: DataFrame, prefix: str = "2018") -> DataFrame:
    """Reviews whose date text starts with ``prefix`` exactly; this test reaches the Parquet
    scan as a pushed filter."""
    return reviews.where(F.col("date").startswith(prefix))


def count_reviews(reviews: DataFrame) -> DataFrame:
    """One row: ``n_review``, the number of review rows, repeats included."""
    return reviews.agg(F.count("*").alias("n_review"))


def count_reviews_in_year(reviews: DataFrame, year: int = 2018) -> DataFrame:
    """One row: ``n_review_<year>``, the rows whose numeric year equals ``year``."""
    return reviews.agg(F.count_if(review_year("date") == F.lit(year)).alias(f"n_review_{year}"))


def count_users(reviews: DataFrame) -> DataFrame:
    """One row: ``n_user``, the exact number of distinct user ids, null counting as one."""
    return reviews.agg(distinct_count_with_null("user_id").alias("n_user"))


def count_businesses(reviews: DataFrame) -> DataFrame:
    """One row: ``n_business``, the exact number of distinct business ids, null counting as one."""
    return reviews.agg(distinct_count_with_null("business_id").alias("n_business"))


def reviews_per_key(reviews: DataFrame, key: str) -> DataFrame:
    """(key, n_review): review rows per distinct value of ``key``, null one group."""
    return reviews.groupBy(key).agg(F.count("*").alias("n_review"))


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """(user_id, n_review) for every distinct reviewer, null one group."""
    return reviews_per_key(reviews, "user_id")


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """(business_id, n_review) for every distinct reviewed business, null one group."""
    return reviews_per_key(reviews, "business_id")


def top_users(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, n_review) of the k most active reviewers, ties by id, cut at k."""
    return top_k(reviews_per_user(reviews), count_then_key("n_review", "user_id"), k)


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, n_review) of the k most reviewed businesses, ties by id, cut at k."""
    return top_k(reviews_per_business(reviews), count_then_key("n_review", "business_id"), k)


def rank_businesses(reviews: DataFrame) -> DataFrame:
    """Every reviewed business with its review count and its position in the ranking."""
    return with_position(reviews_per_business(reviews), count_then_key("n_review", "business_id"))


def rank_users(reviews: DataFrame) -> DataFrame:
    """Every reviewer with their review count and position in the ranking."""
    return with_position(reviews_per_user(reviews), count_then_key("n_review", "user_id"))


def top_in_year(reviews: DataFrame, key: str, year: int = 2018, k: int = 10) -> DataFrame:
    """The k keys with the most reviews in ``year``, numbered from 1."""
    counts = reviews_per_key(filter_year(reviews, year), key)
    return top_k_with_position(counts, count_then_key("n_review", key), k)


def key_counts(reviews: DataFrame, year: int = 2018) -> DataFrame:
    """(kind, key, n_review, n_in_year): review counts per user (kind 'user') and per business
    (kind 'business') from one scan and one shuffle.

    Each review becomes two rows, one per key kind, so both groupings share the input scan
    (and, for JSON input, the parse); partial aggregation combines them inside each task.
    """
    in_year = (review_year("date") == F.lit(year)).cast("int")
    keyed = reviews.select(F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key"), in_year.alias("in_year")),
        F.struct(F.lit("business").alias("kind"), F.col("business_id").alias("key"), in_year.alias("in_year")),
    )).alias("k")).select("k.*")
    return keyed.groupBy("kind", "key").agg(
        F.count("*").alias("n_review"), F.coalesce(F.sum("in_year"), F.lit(0)).cast("long").alias("n_in_year"))


def summary_from_key_counts(state: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """The review summary from a :func:`key_counts` table.

    No part filters the table, so all read the same aggregate and Spark computes it once: the
    totals are conditional sums over it, and each top list takes the first k rows with the other
    kind sorted last, so that every task passes on k rows at most.
    """
    is_user = F.col("kind") == "user"
    totals = state.agg(
        F.coalesce(F.sum(F.when(is_user, F.col("n_review"))), F.lit(0)).cast("long").alias("n_review"),
        F.coalesce(F.sum(F.when(is_user, F.col("n_in_year"))), F.lit(0)).cast("long").alias(f"n_review_{year}"),
        F.count_if(is_user).alias("n_user"),
        F.count_if(~is_user).alias("n_business"))

    def top_list(kind: str, key: str) -> DataFrame:
        first = top_k(state, [F.col("kind") != kind, *count_then_key("n_review", "key")], k)
        # The item carries n_in_year so that all parts need the same aggregate columns; the
        # aggregates are then identical and Spark computes them once.
        item = F.struct((-F.col("n_review")).alias("_count_desc"), F.col("key").isNull().alias("_key_null"),
                        F.col("key").alias(key), F.col("n_review").alias("n_review"),
                        F.col("n_in_year").alias("_n_in_year"))
        packed = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, item)))
        pairs = F.transform(packed, lambda x: F.struct(x[key].alias(key), x["n_review"].alias("n_review")))
        return first.agg(pairs.alias(f"top10_{kind}"))

    users, businesses = top_list("user", "user_id"), top_list("business", "business_id")
    columns = ["n_review", f"n_review_{year}", "n_user", "top10_user", "n_business", "top10_business"]
    schema = {f.name: f.dataType for p in (totals, users, businesses) for f in p.schema.fields}

    def padded(part: DataFrame) -> DataFrame:
        have = set(part.columns)
        return part.select(*[F.col(c) if c in have else F.lit(None).cast(schema[c]).alias(c) for c in columns])

    return padded(totals).unionByName(padded(users)).unionByName(padded(businesses)).agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def review_summary(reviews: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """One row: n_review, n_review_<year>, n_user, top10_user, n_business, top10_business.

    One grouped count of (kind, key) pairs carries everything; see :func:`key_counts` and
    :func:`summary_from_key_counts`.
    """
    return summary_from_key_counts(key_counts(reviews, year), year, k)


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Per year of posting: review count and mean of non-null stars."""
    return (with_review_year(reviews).groupBy("year")
            .agg(F.count("*").alias("n_review"), F.avg("stars").alias("avg_stars")))


def review_counts_per_month(reviews: DataFrame) -> DataFrame:
    """Per posting month (yyyy-MM of reviews with a valid posting time): rows and mean rating."""
    dated = reviews.where(is_valid_posting_time("date"))
    return (dated.groupBy(F.substring("date", 1, 7).alias("month"))
            .agg(F.count("*").alias("n_review"), F.avg("stars").alias("avg_stars")))


def summary_by_year(reviews: DataFrame) -> DataFrame:
    """Per year: reviews, distinct users and distinct businesses (null counting as one)."""
    return (with_review_year(reviews).groupBy("year")
            .agg(F.count("*").alias("n_review"),
                 distinct_count_with_null("user_id").alias("n_user"),
                 distinct_count_with_null("business_id").alias("n_business")))


def business_star_stats(reviews: DataFrame) -> DataFrame:
    """Per business: rows, rows with a rating, and the mean rating."""
    return reviews.groupBy("business_id").agg(
        F.count("*").alias("n_review"), F.count("stars").alias("n_rated"), F.avg("stars").alias("avg_stars"))


def vote_totals_per_business(reviews: DataFrame) -> DataFrame:
    """Per business: sums of useful, funny and cool votes (0 when there is none)."""
    return reviews.groupBy("business_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("useful", "funny", "cool")])


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Per rating value (null one value): rows and their share of all rows."""
    per_star = reviews.groupBy("stars").agg(F.count("*").alias("n_review"))
    total = reviews.agg(F.count("*")).scalar()
    return per_star.select("stars", "n_review", (F.col("n_review") / total).alias("share"))


def text_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per rating value: rows, rows with text, mean and greatest text length in code points."""
    length = code_point_length("text")
    return reviews.groupBy("stars").agg(
        F.count("*").alias("n_review"), F.count("text").alias("n_text"),
        F.avg(length).alias("avg_length"), F.max(length).alias("max_length"))


def business_skew_profile(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses holding the most rows, with their share and cumulative share."""
    top = top_k_with_position(reviews_per_business(reviews), count_then_key("n_review", "business_id"), k)
    total = reviews.agg(F.count("*")).scalar()
    with_share = top.withColumn("share", F.col("n_review") / total)
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return with_share.select("business_id", "n_review", "position", "share",
                             F.sum("share").over(running).alias("cum_share"))


def column_null_profile(reviews: DataFrame) -> DataFrame:
    """Per review column: rows, nulls, and non-null values that are empty or white space.

    One aggregate computes all counts in a single scan; a stack turns them into rows.
    """
    aggs = [F.count("*").alias("_rows")]
    for name in REVIEW_COLUMNS:
        dtype = dict(reviews.dtypes)[name]
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"_null_{name}"))
        blank = F.count_if(is_blank(name)) if dtype == "string" else F.lit(0).cast("long")
        aggs.append(blank.alias(f"_blank_{name}"))
    counts = reviews.agg(*aggs)
    entries = ", ".join(f"'{n}', _null_{n}, _blank_{n}" for n in REVIEW_COLUMNS)
    return counts.selectExpr(
        f"stack({len(REVIEW_COLUMNS)}, {entries}) AS (column_name, n_null, n_blank)", "_rows AS n_rows"
    ).select("column_name", "n_rows", "n_null", "n_blank")
