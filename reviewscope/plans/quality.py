"""Cleaning queries over the review and business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import quality
from reviewscope.plans.reviews import VALID_DATE_SQL
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import write_table
from reviewscope.sources.tables import load_businesses, load_reviews

_ALL_REVIEW_COLUMNS = "review_id, user_id, business_id, stars, useful, funny, cool, text, date"


def exact_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, date, n_copies) of review rows repeated exactly."""
    return quality.exact_duplicate_reviews(load_reviews(spark, tables_dir))


EXACT_DUPLICATE_REVIEWS_SQL = f"""
SELECT review_id, date, count(*) AS n_copies FROM reviews
GROUP BY {_ALL_REVIEW_COLUMNS} HAVING count(*) > 1
"""


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, n_rows, n_versions) of review ids on two or more rows."""
    return quality.duplicate_review_ids(load_reviews(spark, tables_dir))


DUPLICATE_REVIEW_IDS_SQL = f"""
SELECT review_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT {_ALL_REVIEW_COLUMNS}, count(*) AS copies FROM reviews GROUP BY ALL)
GROUP BY review_id HAVING sum(copies) > 1
"""


def latest_review_versions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The deduplicated reviews, written as a table and read back from it."""
    latest = quality.latest_review_versions(load_reviews(spark, tables_dir))
    path = output_path or new_output_dir(spark, "latest_reviews")
    write_table(latest, path)
    return spark.read.parquet(path)


LATEST_REVIEW_VERSIONS_SQL = f"""
SELECT {_ALL_REVIEW_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY CASE WHEN {VALID_DATE_SQL} THEN date END DESC NULLS LAST,
             text DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST,
             cool DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST,
             date DESC NULLS LAST) AS rn
  FROM reviews
) WHERE rn = 1
"""


def invalid_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, date) of rows whose date is not a valid posting time."""
    return quality.invalid_review_dates(load_reviews(spark, tables_dir))


INVALID_REVIEW_DATES_SQL = f"SELECT review_id, date FROM reviews WHERE date IS NULL OR NOT {VALID_DATE_SQL}"


def distinct_business_rows(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The business table without exact repeats, written as a table and read back from it."""
    distinct = quality.distinct_business_rows(load_businesses(spark, tables_dir))
    path = output_path or new_output_dir(spark, "distinct_businesses")
    write_table(distinct, path)
    return spark.read.parquet(path)


DISTINCT_BUSINESS_ROWS_SQL = "SELECT DISTINCT * FROM businesses"


def conflicting_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_rows, cities) of business ids whose rows disagree on the city."""
    return quality.conflicting_business_rows(load_businesses(spark, tables_dir))


CONFLICTING_BUSINESS_ROWS_SQL = """
SELECT business_id, count(*) AS n_rows, list_sort(list(DISTINCT city), 'ASC', 'NULLS LAST') AS cities
FROM businesses GROUP BY business_id
HAVING count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) >= 2
"""


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city_key, variants, n_business) of city spellings that differ only in case or white space."""
    return quality.city_name_variants(load_businesses(spark, tables_dir))


CITY_NAME_VARIANTS_SQL = """
SELECT city_key, list_sort(list(DISTINCT city)) AS variants, count(DISTINCT business_id) AS n_business
FROM (SELECT business_id, city,
             lower(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS city_key
      FROM businesses WHERE city IS NOT NULL)
WHERE city_key <> ''
GROUP BY city_key HAVING count(DISTINCT city) >= 2
"""
