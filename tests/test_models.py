"""Held-out accuracy of the text models: trained on reviews up to 2020, scored on later ones."""

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import text_models
from reviewscope.sources.tables import load_reviews
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split(spark):
    return text_models.split_by_year(load_reviews(spark, data_dir("sf0.01")))


def test_star_predictions_beat_the_mean(split):
    train, test = split
    predictions = text_models.predict_stars(text_models.fit_star_regressor(train), test)
    truth = text_models.truth_per_id(test)
    mean = train.agg(F.avg("stars")).first()[0]
    scored = predictions.join(truth, "review_id")
    row = scored.agg(F.avg(F.abs(F.col("predicted_stars") - F.col("truth"))).alias("mae"),
                     F.avg(F.abs(F.lit(mean) - F.col("truth"))).alias("baseline"),
                     F.min("predicted_stars").alias("low"), F.max("predicted_stars").alias("high")).first()
    assert row["mae"] <= 0.75 * row["baseline"]
    assert 1.0 <= row["low"] and row["high"] <= 5.0
    assert predictions.count() == test.select("review_id").distinct().count()


def test_positive_classifier_auc(split):
    train, test = split
    scores = text_models.predict_positive(text_models.fit_positive_classifier(train), test)
    rows = scores.join(text_models.truth_per_id(test, 4.0), "review_id").collect()
    positives = [r["p_positive"] for r in rows if r["truth"] == 1.0]
    negatives = [r["p_positive"] for r in rows if r["truth"] == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in positives for q in negatives)
    assert wins / (len(positives) * len(negatives)) >= 0.85
    assert all(0.0 <= r["p_positive"] <= 1.0 for r in rows)


@pytest.mark.parametrize("fit", [text_models.fit_star_regressor, text_models.fit_positive_classifier])
def test_each_training_text_is_read_once(spark, fit):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    texts = [("good food", 5.0), ("bad food", 1.0), ("good, good place", 4.0), ("a bad place", 2.0)] * 5
    train = spark.createDataFrame(texts, "text string, stars double").withColumn("text", noted.asNondeterministic()("text"))
    fit(train, max_iter=3, num_features=64)
    assert read.value == len(texts)
