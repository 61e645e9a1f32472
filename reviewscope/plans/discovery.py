"""Queries that help people find businesses: alike, recommended, nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import nearby, similar
from reviewscope.sources.tables import load_businesses, load_reviews


def similar_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, position, other_business_id, n_shared, similarity): people who reviewed this also reviewed these ten."""
    return similar.similar_businesses(load_reviews(spark, tables_dir))


SIMILAR_BUSINESSES_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
     sizes AS (SELECT business_id, count(*) AS n FROM pairs GROUP BY business_id),
     shared AS (SELECT a.business_id, b.business_id AS other_business_id, count(*) AS n_shared
                FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
     scored AS (SELECT shared.*, n_shared / (a.n + b.n - n_shared) AS similarity
                FROM shared JOIN sizes a USING (business_id) JOIN sizes b ON b.business_id = other_business_id)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_business_id) AS position,
       other_business_id, n_shared, similarity
FROM scored QUALIFY position <= 10
"""


def recommend_businesses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, position, business_id, score): ten businesses that each reviewer hasn't reviewed and would like."""
    return similar.recommend_businesses(load_reviews(spark, tables_dir))


def nearby_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, position, other_business_id, avg_stars, distance_km): the ten best-rated others within 50 km."""
    return nearby.nearby_businesses(load_reviews(spark, tables_dir), load_businesses(spark, tables_dir))


NEARBY_BUSINESSES_SQL = """
WITH located AS (SELECT DISTINCT business_id, latitude, longitude FROM businesses
                 WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
     rated AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews GROUP BY business_id HAVING avg(stars) IS NOT NULL),
     measured AS (
         SELECT a.business_id, b.business_id AS other_business_id, any_value(avg_stars) AS avg_stars,
                min(2 * 6371.0088 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ** 2 +
                    cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)))) AS distance_km
         FROM located a JOIN located b ON a.business_id <> b.business_id JOIN rated ON rated.business_id = b.business_id GROUP BY ALL)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY avg_stars DESC, other_business_id) AS position,
       other_business_id, avg_stars, distance_km
FROM measured WHERE distance_km <= 50 QUALIFY position <= 10
"""
