"""Queries about reviewers, words and categories, and an audit of the business table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import businesses, cities, merge, periods, reviewers, rings
from reviewscope.plans.reviews import VALID_DATE_SQL
from reviewscope.sources.tables import load_business_lines, load_businesses, load_reviews


def reviewer_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review, avg_stars, adjusted_stars): ratings corrected for how strict the reviewers are."""
    return reviewers.reviewer_adjusted_ratings(load_reviews(spark, tables_dir))


REVIEWER_ADJUSTED_RATINGS_SQL = """
WITH rated AS (SELECT user_id, business_id, stars FROM reviews
               WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
     leveled AS (SELECT *, avg(stars) OVER (PARTITION BY user_id) AS level FROM rated)
SELECT business_id, count(*) AS n_review, avg(stars) AS avg_stars,
       (SELECT avg(stars) FROM rated) + avg(stars - level) AS adjusted_stars
FROM leveled GROUP BY business_id
"""


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort, year, n_user, share): how many reviewers who started in a year still write in each later year."""
    return reviewers.reviewer_retention(load_reviews(spark, tables_dir))


REVIEWER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date[1:4] AS INTEGER) AS year FROM reviews
                WHERE user_id IS NOT NULL AND {VALID_DATE_SQL}),
     started AS (SELECT user_id, min(year) AS cohort FROM active GROUP BY user_id),
     sizes AS (SELECT cohort, count(*) AS size FROM started GROUP BY cohort)
SELECT cohort, year, count(*) AS n_user, count(*) / any_value(size) AS share
FROM active JOIN started USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, year
"""


def word_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_review, avg_stars): the reviews that use each word and their mean rating."""
    return reviewers.word_ratings(load_reviews(spark, tables_dir))


WORD_RATINGS_SQL = r"""
SELECT word, count(*) AS n_review, avg(stars) AS avg_stars
FROM (SELECT stars, unnest(list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)))) AS word
      FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL)
GROUP BY word
"""


def category_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category, n_review, n_business, avg_stars): joined reviews and mean rating of each business category."""
    return businesses.category_ratings(load_reviews(spark, tables_dir), load_businesses(spark, tables_dir))


CATEGORY_RATINGS_SQL = r"""
WITH listed AS (SELECT business_id, unnest(list_distinct(list_transform(
                    string_split(categories, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')))) AS category
                FROM businesses)
SELECT category, count(*) AS n_review, count(DISTINCT business_id) AS n_business, avg(stars) AS avg_stars
FROM reviews JOIN listed USING (business_id) WHERE category <> '' GROUP BY category
"""


def reconcile_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, status, n_table_row): businesses missing from the table or its feed, or that differ."""
    current = merge.upsert_businesses(load_business_lines(spark, tables_dir))
    return businesses.reconcile_businesses(load_businesses(spark, tables_dir), current)


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, ring_id, n_member, n_link): reviewers who keep rating the same businesses at about the same time."""
    return rings.reviewer_rings(load_reviews(spark, tables_dir))


def rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, period, first_day, last_day, n_review, avg_stars): when each business's level of rating shifted."""
    return periods.rating_periods(load_reviews(spark, tables_dir))


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and reach by state, city and year with all subtotals."""
    return cities.rating_cube(load_reviews(spark, tables_dir), load_businesses(spark, tables_dir))


#: The same subtotals with exact numbers of reviewers.
RATING_CUBE_SQL = """
SELECT grouping(state) = 0 AS by_state, grouping(city) = 0 AS by_city, grouping(year) = 0 AS by_year, state, city, year,
       count(*) AS n_review, avg(stars) AS avg_stars, count(DISTINCT user_id) AS n_user
FROM (SELECT b.state, b.city, TRY_CAST(split_part(date, '-', 1) AS INTEGER) AS year, stars, user_id FROM reviews JOIN businesses b USING (business_id))
GROUP BY CUBE (state, city, year)
"""
