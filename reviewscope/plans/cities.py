"""City queries: reviews joined to the business table, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import cities
from reviewscope.plans.reviews import YEAR_SQL
from reviewscope.sources.tables import load_businesses, load_reviews

# Every review joined to every business row with its id.
_JOINED = "(SELECT r.*, b.city FROM reviews r JOIN businesses b ON r.business_id = b.business_id)"


def _inputs(spark: SparkSession, tables_dir: str):
    return load_reviews(spark, tables_dir), load_businesses(spark, tables_dir)


def join_review_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, stars, city) for every review joined to every business row with its id."""
    return cities.join_review_city(*_inputs(spark, tables_dir))


JOIN_REVIEW_CITY_SQL = f"SELECT business_id, stars, city FROM {_JOINED}"


def city_avg_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, stars): mean rating of every city's joined reviews."""
    return cities.city_avg_stars(*_inputs(spark, tables_dir))


CITY_AVG_STARS_SQL = f"SELECT city, avg(stars) AS stars FROM {_JOINED} GROUP BY city"


def rank_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, stars, position): every city, best mean rating first."""
    return cities.rank_cities(*_inputs(spark, tables_dir))


RANK_CITIES_SQL = f"""
SELECT city, stars, row_number() OVER (ORDER BY stars DESC NULLS LAST, city ASC NULLS LAST) AS position
FROM ({CITY_AVG_STARS_SQL})
"""


def top_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(city, stars, position) of the ten best-rated cities."""
    return cities.top_cities(*_inputs(spark, tables_dir), k)


TOP_CITIES_SQL = f"SELECT * FROM ({RANK_CITIES_SQL}) ORDER BY position LIMIT 10"


def city_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, n_review, n_business, avg_stars) over every city's joined reviews."""
    return cities.city_review_stats(*_inputs(spark, tables_dir))


CITY_REVIEW_STATS_SQL = f"""
SELECT city, count(*) AS n_review, count(DISTINCT business_id) AS n_business, avg(stars) AS avg_stars
FROM {_JOINED} GROUP BY city
"""


def city_key_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city_key, n_review, n_spellings, avg_stars) per normalised city name."""
    return cities.city_key_ratings(*_inputs(spark, tables_dir))


CITY_KEY_RATINGS_SQL = f"""
SELECT city_key, count(*) AS n_review, count(DISTINCT city) AS n_spellings, avg(stars) AS avg_stars
FROM (SELECT *, lower(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS city_key
      FROM {_JOINED} WHERE city IS NOT NULL)
WHERE city_key <> ''
GROUP BY city_key
"""


def business_open_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(is_open, n_review, n_business, avg_stars): joined reviews of open and closed businesses."""
    return cities.business_open_ratings(*_inputs(spark, tables_dir))


BUSINESS_OPEN_RATINGS_SQL = """
SELECT b.is_open, count(*) AS n_review, count(DISTINCT r.business_id) AS n_business, avg(r.stars) AS avg_stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.is_open
"""


def city_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, stars, n_review): joined reviews per city and rating value."""
    return cities.city_star_histogram(*_inputs(spark, tables_dir))


CITY_STAR_HISTOGRAM_SQL = f"SELECT city, stars, count(*) AS n_review FROM {_JOINED} GROUP BY city, stars"


def city_year_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, year, n_review, avg_stars): joined reviews and mean rating per city and year."""
    return cities.city_year_ratings(*_inputs(spark, tables_dir))


CITY_YEAR_RATINGS_SQL = f"""
SELECT city, {YEAR_SQL} AS year, count(*) AS n_review, avg(stars) AS avg_stars
FROM {_JOINED} GROUP BY 1, 2
"""


def top_businesses_per_city(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """(city, business_id, n_review, position): the three most reviewed businesses of each city."""
    return cities.top_businesses_per_city(*_inputs(spark, tables_dir), k)


TOP_BUSINESSES_PER_CITY_SQL = f"""
SELECT city, business_id, n_review, position FROM (
  SELECT city, business_id, n_review,
         row_number() OVER (PARTITION BY city ORDER BY n_review DESC, business_id ASC NULLS LAST) AS position
  FROM (SELECT city, business_id, count(*) AS n_review FROM {_JOINED} GROUP BY city, business_id)
) WHERE position <= 3
"""


def top_cities_by_review_count(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(city, n_review, position) of the ten cities with the most joined reviews."""
    return cities.top_cities_by_review_count(*_inputs(spark, tables_dir), k)


TOP_CITIES_BY_REVIEW_COUNT_SQL = f"""
SELECT city, n_review, row_number() OVER (ORDER BY n_review DESC, city ASC NULLS LAST) AS position
FROM (SELECT city, count(*) AS n_review FROM {_JOINED} GROUP BY city)
ORDER BY position LIMIT 10
"""


def user_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, n_review, n_business, n_city) for every reviewer."""
    return cities.user_reach(*_inputs(spark, tables_dir))


USER_REACH_SQL = f"""
SELECT u.user_id, u.n_review, u.n_business, coalesce(c.n_city, 0) AS n_city
FROM (SELECT user_id, count(*) AS n_review,
             count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) AS n_business
      FROM reviews GROUP BY user_id) u
LEFT JOIN (SELECT user_id, count(DISTINCT city) AS n_city FROM {_JOINED} GROUP BY user_id) c
  ON u.user_id IS NOT DISTINCT FROM c.user_id
"""


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, n_review) of reviewed ids missing from the business table, null included."""
    return cities.orphan_reviews(*_inputs(spark, tables_dir))


ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_review FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
GROUP BY business_id
"""


def unreviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id) of every business with no review."""
    return cities.unreviewed_businesses(*_inputs(spark, tables_dir))


UNREVIEWED_BUSINESSES_SQL = """
SELECT DISTINCT business_id FROM businesses b
WHERE business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
"""
