"""Review counting and ranking queries over a folder of Parquet tables.

Each function takes a session and the folder holding ``reviews.parquet`` (and the other
tables), and returns the query's DataFrame. Where the answer is exactly defined, a SQL constant
beside it states the same query in plain SQL over tables of the same names; the tests run it in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.functions.pairs import pairs_as_json, ranked_pairs as fold_pairs
from reviewscope.operators import counts
from reviewscope.sources.tables import load_reviews

# The numeric year of a review: the integer before the first '-' of its date text.
YEAR_SQL = "TRY_CAST(split_part(date, '-', 1) AS INTEGER)"
# A valid posting time: the exact shape yyyy-MM-dd HH:mm:ss on a real calendar day.
VALID_DATE_SQL = ("(regexp_full_match(date, '\\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\\d|3[01]) "
                  "([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def review_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, year) of every review row."""
    return counts.review_years(load_reviews(spark, tables_dir))


REVIEW_YEAR_SQL = f"SELECT review_id, {YEAR_SQL} AS year FROM reviews"


def filter_year(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Review rows whose numeric year is ``year`` (2018)."""
    return counts.filter_year(load_reviews(spark, tables_dir), year)


FILTER_YEAR_SQL = f"SELECT * FROM reviews WHERE {YEAR_SQL} = 2018"


def filter_date_prefix(spark: SparkSession, tables_dir: str, prefix: str = "2018") -> DataFrame:
    """Review rows whose date text starts with ``prefix`` ('2018')."""
    return counts.filter_date_prefix(load_reviews(spark, tables_dir), prefix)


FILTER_DATE_PREFIX_SQL = "SELECT * FROM reviews WHERE starts_with(date, '2018')"


def project_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, stars) of every review row."""
    return counts.project_ratings(load_reviews(spark, tables_dir))


PROJECT_RATINGS_SQL = "SELECT business_id, stars FROM reviews"


def count_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of review rows."""
    return counts.count_reviews(load_reviews(spark, tables_dir))


COUNT_REVIEWS_SQL = "SELECT count(*) AS n_review FROM reviews"


def count_reviews_in_year(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """One row: the number of review rows in ``year`` (2018)."""
    return counts.count_reviews_in_year(load_reviews(spark, tables_dir), year)


COUNT_REVIEWS_IN_YEAR_SQL = f"SELECT count(*) FILTER (WHERE {YEAR_SQL} = 2018) AS n_review_2018 FROM reviews"


def count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of distinct reviewers."""
    return counts.count_users(load_reviews(spark, tables_dir))


COUNT_USERS_SQL = "SELECT count(*) AS n_user FROM (SELECT DISTINCT user_id FROM reviews)"


def count_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of distinct reviewed businesses."""
    return counts.count_businesses(load_reviews(spark, tables_dir))


COUNT_BUSINESSES_SQL = "SELECT count(*) AS n_business FROM (SELECT DISTINCT business_id FROM reviews)"


def reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, n_review) for every reviewer."""
    return counts.reviews_per_user(load_reviews(spark, tables_dir))


REVIEWS_PER_USER_SQL = "SELECT user_id, count(*) AS n_review FROM reviews GROUP BY user_id"


def reviews_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review) for every reviewed business."""
    return counts.reviews_per_business(load_reviews(spark, tables_dir))


REVIEWS_PER_BUSINESS_SQL = "SELECT business_id, count(*) AS n_review FROM reviews GROUP BY business_id"


def top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(user_id, n_review) of the ten most active reviewers."""
    return counts.top_users(load_reviews(spark, tables_dir), k)


TOP_USERS_SQL = ("SELECT user_id, count(*) AS n_review FROM reviews GROUP BY user_id "
                 "ORDER BY n_review DESC, user_id ASC NULLS LAST LIMIT 10")


def top_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(business_id, n_review) of the ten most reviewed businesses."""
    return counts.top_businesses(load_reviews(spark, tables_dir), k)


TOP_BUSINESSES_SQL = ("SELECT business_id, count(*) AS n_review FROM reviews GROUP BY business_id "
                      "ORDER BY n_review DESC, business_id ASC NULLS LAST LIMIT 10")


def rank_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review, position) for every reviewed business."""
    return counts.rank_businesses(load_reviews(spark, tables_dir))


RANK_BUSINESSES_SQL = """
SELECT business_id, n_review,
       row_number() OVER (ORDER BY n_review DESC, business_id ASC NULLS LAST) AS position
FROM (SELECT business_id, count(*) AS n_review FROM reviews GROUP BY business_id)
"""


def rank_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, n_review, position) for every reviewer."""
    return counts.rank_users(load_reviews(spark, tables_dir))


RANK_USERS_SQL = """
SELECT user_id, n_review,
       row_number() OVER (ORDER BY n_review DESC, user_id ASC NULLS LAST) AS position
FROM (SELECT user_id, count(*) AS n_review FROM reviews GROUP BY user_id)
"""


def top_users_in_year(spark: SparkSession, tables_dir: str, year: int = 2018, k: int = 10) -> DataFrame:
    """(user_id, n_review, position) of the ten most active reviewers in ``year``."""
    return counts.top_in_year(load_reviews(spark, tables_dir), "user_id", year, k)


TOP_USERS_IN_YEAR_SQL = f"""
SELECT user_id, n_review,
       row_number() OVER (ORDER BY n_review DESC, user_id ASC NULLS LAST) AS position
FROM (SELECT user_id, count(*) AS n_review FROM reviews WHERE {YEAR_SQL} = 2018 GROUP BY user_id)
ORDER BY position LIMIT 10
"""


def top_businesses_in_year(spark: SparkSession, tables_dir: str, year: int = 2018, k: int = 10) -> DataFrame:
    """(business_id, n_review, position) of the ten most reviewed businesses in ``year``."""
    return counts.top_in_year(load_reviews(spark, tables_dir), "business_id", year, k)


TOP_BUSINESSES_IN_YEAR_SQL = f"""
SELECT business_id, n_review,
       row_number() OVER (ORDER BY n_review DESC, business_id ASC NULLS LAST) AS position
FROM (SELECT business_id, count(*) AS n_review FROM reviews WHERE {YEAR_SQL} = 2018 GROUP BY business_id)
ORDER BY position LIMIT 10
"""


def review_summary(spark: SparkSession, tables_dir: str, year: int = 2018, k: int = 10) -> DataFrame:
    """The one-row review summary: totals, distinct counts and the two top-10 lists."""
    return counts.review_summary(load_reviews(spark, tables_dir), year, k)


REVIEW_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM reviews) AS n_review,
  (SELECT count(*) FROM reviews WHERE {YEAR_SQL} = 2018) AS n_review_2018,
  (SELECT count(*) FROM (SELECT DISTINCT user_id FROM reviews)) AS n_user,
  (SELECT coalesce(list({{'user_id': user_id, 'n_review': n_review}}
                        ORDER BY n_review DESC, user_id ASC NULLS LAST), [])
   FROM (SELECT user_id, count(*) AS n_review FROM reviews GROUP BY user_id
         ORDER BY n_review DESC, user_id ASC NULLS LAST LIMIT 10)) AS top10_user,
  (SELECT count(*) FROM (SELECT DISTINCT business_id FROM reviews)) AS n_business,
  (SELECT coalesce(list({{'business_id': business_id, 'n_review': n_review}}
                        ORDER BY n_review DESC, business_id ASC NULLS LAST), [])
   FROM (SELECT business_id, count(*) AS n_review FROM reviews GROUP BY business_id
         ORDER BY n_review DESC, business_id ASC NULLS LAST LIMIT 10)) AS top10_business
"""


def reviews_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, n_review, avg_stars) per numeric year, null year one group."""
    return counts.reviews_per_year(load_reviews(spark, tables_dir))


REVIEWS_PER_YEAR_SQL = f"""
SELECT {YEAR_SQL} AS year, count(*) AS n_review, avg(stars) AS avg_stars FROM reviews GROUP BY 1
"""


def review_counts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(month, n_review, avg_stars) per yyyy-MM of valid posting times."""
    return counts.review_counts_per_month(load_reviews(spark, tables_dir))


REVIEW_COUNTS_PER_MONTH_SQL = f"""
SELECT substr(date, 1, 7) AS month, count(*) AS n_review, avg(stars) AS avg_stars
FROM reviews WHERE {VALID_DATE_SQL} GROUP BY 1
"""


def summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, n_review, n_user, n_business) per numeric year."""
    return counts.summary_by_year(load_reviews(spark, tables_dir))


SUMMARY_BY_YEAR_SQL = f"""
SELECT {YEAR_SQL} AS year, count(*) AS n_review,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_user,
       count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) AS n_business
FROM reviews GROUP BY 1
"""


def business_star_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review, n_rated, avg_stars) for every reviewed business."""
    return counts.business_star_stats(load_reviews(spark, tables_dir))


BUSINESS_STAR_STATS_SQL = """
SELECT business_id, count(*) AS n_review, count(stars) AS n_rated, avg(stars) AS avg_stars
FROM reviews GROUP BY business_id
"""


def vote_totals_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, useful, funny, cool): vote sums per reviewed business."""
    return counts.vote_totals_per_business(load_reviews(spark, tables_dir))


VOTE_TOTALS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful,
       CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny, CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool
FROM reviews GROUP BY business_id
"""


def star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stars, n_review, share) per rating value."""
    return counts.star_distribution(load_reviews(spark, tables_dir))


STAR_DISTRIBUTION_SQL = """
SELECT stars, count(*) AS n_review, count(*) / (SELECT count(*) FROM reviews) AS share
FROM reviews GROUP BY stars
"""


def text_length_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stars, n_review, n_text, avg_length, max_length) per rating value."""
    return counts.text_length_by_stars(load_reviews(spark, tables_dir))


TEXT_LENGTH_BY_STARS_SQL = """
SELECT stars, count(*) AS n_review, count(text) AS n_text, avg(length(text)) AS avg_length,
       CAST(max(length(text)) AS BIGINT) AS max_length
FROM reviews GROUP BY stars
"""


def business_skew_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(business_id, n_review, position, share, cum_share) of the ten largest businesses."""
    return counts.business_skew_profile(load_reviews(spark, tables_dir), k)


BUSINESS_SKEW_PROFILE_SQL = """
SELECT business_id, n_review, position, share,
       sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM (
  SELECT business_id, n_review,
         row_number() OVER (ORDER BY n_review DESC, business_id ASC NULLS LAST) AS position,
         n_review / (SELECT count(*) FROM reviews) AS share
  FROM (SELECT business_id, count(*) AS n_review FROM reviews GROUP BY business_id)
  ORDER BY position LIMIT 10
)
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, n_rows, n_null, n_blank) for each review column."""
    return counts.column_null_profile(load_reviews(spark, tables_dir))


def _null_profile_sql() -> str:
    text_columns = ["review_id", "user_id", "business_id", "text", "date"]
    parts = []
    for name in ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]:
        blank = (f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if name in text_columns
                 else "CAST(0 AS BIGINT)")
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {blank} AS n_blank FROM reviews")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def ranked_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most active reviewers as the JSON text ``[["id", count], ...]``."""
    top = counts.top_users(load_reviews(spark, tables_dir), k)
    folded = fold_pairs(top, "user_id", name="pairs")
    return folded.select(pairs_as_json("pairs", "user_id").alias("top10_user"))


RANKED_PAIRS_SQL = """
SELECT '[' || coalesce(string_agg('[' || CASE WHEN user_id IS NULL THEN 'null' ELSE '"' || user_id || '"' END
                                  || ',' || n_review || ']', ',' ORDER BY n_review DESC, user_id ASC NULLS LAST), '')
       || ']' AS top10_user
FROM (SELECT user_id, count(*) AS n_review FROM reviews GROUP BY user_id
      ORDER BY n_review DESC, user_id ASC NULLS LAST LIMIT 10)
"""
