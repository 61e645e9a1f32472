"""Each query against the same query written in SQL, run by DuckDB over the same Parquet tables."""

import pytest

from reviewscope.plans import cities, discovery, insights, layouts, quality, reviews
from tests.conftest import data_dir
from tests.oracle import compare

CASES = [
    (reviews, "project_ratings", "PROJECT_RATINGS_SQL"),
    (reviews, "review_year", "REVIEW_YEAR_SQL"),
    (reviews, "filter_year", "FILTER_YEAR_SQL"),
    (reviews, "filter_date_prefix", "FILTER_DATE_PREFIX_SQL"),
    (reviews, "count_reviews", "COUNT_REVIEWS_SQL"),
    (reviews, "count_reviews_in_year", "COUNT_REVIEWS_IN_YEAR_SQL"),
    (reviews, "count_users", "COUNT_USERS_SQL"),
    (reviews, "count_businesses", "COUNT_BUSINESSES_SQL"),
    (reviews, "reviews_per_user", "REVIEWS_PER_USER_SQL"),
    (reviews, "reviews_per_business", "REVIEWS_PER_BUSINESS_SQL"),
    (reviews, "top_users", "TOP_USERS_SQL"),
    (reviews, "top_businesses", "TOP_BUSINESSES_SQL"),
    (reviews, "rank_businesses", "RANK_BUSINESSES_SQL"),
    (reviews, "rank_users", "RANK_USERS_SQL"),
    (reviews, "top_users_in_year", "TOP_USERS_IN_YEAR_SQL"),
    (reviews, "top_businesses_in_year", "TOP_BUSINESSES_IN_YEAR_SQL"),
    (reviews, "review_summary", "REVIEW_SUMMARY_SQL"),
    (reviews, "ranked_pairs", "RANKED_PAIRS_SQL"),
    (reviews, "reviews_per_year", "REVIEWS_PER_YEAR_SQL"),
    (reviews, "summary_by_year", "SUMMARY_BY_YEAR_SQL"),
    (reviews, "review_counts_per_month", "REVIEW_COUNTS_PER_MONTH_SQL"),
    (reviews, "business_star_stats", "BUSINESS_STAR_STATS_SQL"),
    (reviews, "vote_totals_per_business", "VOTE_TOTALS_PER_BUSINESS_SQL"),
    (reviews, "star_distribution", "STAR_DISTRIBUTION_SQL"),
    (reviews, "text_length_by_stars", "TEXT_LENGTH_BY_STARS_SQL"),
    (reviews, "business_skew_profile", "BUSINESS_SKEW_PROFILE_SQL"),
    (reviews, "column_null_profile", "COLUMN_NULL_PROFILE_SQL"),
    (cities, "join_review_city", "JOIN_REVIEW_CITY_SQL"),
    (cities, "city_avg_stars", "CITY_AVG_STARS_SQL"),
    (cities, "rank_cities", "RANK_CITIES_SQL"),
    (cities, "top_cities", "TOP_CITIES_SQL"),
    (cities, "city_review_stats", "CITY_REVIEW_STATS_SQL"),
    (cities, "city_star_histogram", "CITY_STAR_HISTOGRAM_SQL"),
    (cities, "city_key_ratings", "CITY_KEY_RATINGS_SQL"),
    (cities, "business_open_ratings", "BUSINESS_OPEN_RATINGS_SQL"),
    (cities, "city_year_ratings", "CITY_YEAR_RATINGS_SQL"),
    (cities, "top_businesses_per_city", "TOP_BUSINESSES_PER_CITY_SQL"),
    (cities, "top_cities_by_review_count", "TOP_CITIES_BY_REVIEW_COUNT_SQL"),
    (cities, "user_reach", "USER_REACH_SQL"),
    (cities, "orphan_reviews", "ORPHAN_REVIEWS_SQL"),
    (cities, "unreviewed_businesses", "UNREVIEWED_BUSINESSES_SQL"),
    (layouts, "layout_first_char", "LAYOUT_FIRST_CHAR_SQL"),
    (layouts, "partition_profile", "PARTITION_PROFILE_SQL"),
    (layouts, "layout_sweep", "LAYOUT_SWEEP_SQL"),
    (quality, "exact_duplicate_reviews", "EXACT_DUPLICATE_REVIEWS_SQL"),
    (quality, "duplicate_review_ids", "DUPLICATE_REVIEW_IDS_SQL"),
    (quality, "latest_review_versions", "LATEST_REVIEW_VERSIONS_SQL"),
    (quality, "invalid_review_dates", "INVALID_REVIEW_DATES_SQL"),
    (quality, "distinct_business_rows", "DISTINCT_BUSINESS_ROWS_SQL"),
    (quality, "conflicting_business_rows", "CONFLICTING_BUSINESS_ROWS_SQL"),
    (quality, "city_name_variants", "CITY_NAME_VARIANTS_SQL"),
    (insights, "reviewer_adjusted_ratings", "REVIEWER_ADJUSTED_RATINGS_SQL"),
    (insights, "reviewer_retention", "REVIEWER_RETENTION_SQL"),
    (insights, "word_ratings", "WORD_RATINGS_SQL"),
    (insights, "category_ratings", "CATEGORY_RATINGS_SQL"),
    (discovery, "similar_businesses", "SIMILAR_BUSINESSES_SQL"),
    (discovery, "nearby_businesses", "NEARBY_BUSINESSES_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, scale, module, name, sql_name):
    problem = compare(spark, getattr(module, name), getattr(module, sql_name), data_dir(scale))
    assert problem is None, problem
