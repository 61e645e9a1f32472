"""Text model queries: train on reviews up to 2020, score the held-out later reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import text_models
from reviewscope.sources.tables import load_reviews


def stars_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, predicted_stars) for every review id posted after 2020."""
    train, test = text_models.split_by_year(load_reviews(spark, tables_dir))
    model = text_models.fit_star_regressor(train)
    return text_models.predict_stars(model, test)


def positive_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, p_positive) for every review id posted after 2020; positive is 4 stars or more."""
    train, test = text_models.split_by_year(load_reviews(spark, tables_dir))
    model = text_models.fit_positive_classifier(train)
    return text_models.predict_positive(model, test)
