"""Text models of review ratings, trained and scored with Spark ML.

Reviews posted up to a cutoff year train the model; reviews of later years are scored, and the
model sees only their text. Features are hashed word and word-pair counts weighted by inverse
document frequency: hashing needs no vocabulary pass and keeps the model a fixed size however
large the data grows. Fitting runs as distributed tree-aggregated gradient steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.dates import review_year
from reviewscope.operators.term_counts import TermCounts

NUM_FEATURES = 1 << 16


def split_by_year(reviews: DataFrame, last_training_year: int = 2020) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows): rated reviews with text up to ``last_training_year``, and
    reviews with text from later years (their ratings are kept only for scoring)."""
    with_year = reviews.where(F.col("text").isNotNull()).withColumn("_year", review_year("date"))
    train = with_year.where(F.col("stars").isNotNull() & (F.col("_year") <= last_training_year))
    test = with_year.where(F.col("_year") > last_training_year)
    return train.drop("_year"), test.drop("_year")


def _spread(reviews: DataFrame) -> DataFrame:
    """The reviews over all cores, as a large file may be a single scan task."""
    return reviews.hint("rebalance")


def _fit(train: DataFrame, learner, num_features: int) -> PipelineModel:
    """The learner on the weighted terms of ``text``; every pass over the data reads the terms counted once.

    They are kept on disk, as the learner goes through its own copy in memory many more times.
    """
    terms = TermCounts(inputCol="text", outputCol="_tf", numFeatures=num_features)
    counts = terms.transform(_spread(train.select("text", "label"))).select("_tf", "label").persist(StorageLevel.DISK_ONLY)
    fitted = Pipeline(stages=[IDF(inputCol="_tf", outputCol="features", minDocFreq=2), learner]).fit(counts)
    counts.unpersist()
    return PipelineModel([terms, *fitted.stages])


def fit_star_regressor(train: DataFrame, reg_param: float = 0.3, max_iter: int = 20,
                       num_features: int = NUM_FEATURES):
    """A model predicting stars from text (least squares with a ridge penalty)."""
    label = train.withColumn("label", F.col("stars").cast("double"))
    return _fit(label, LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                                        maxIter=max_iter), num_features)


def fit_positive_classifier(train: DataFrame, threshold: float = 4.0, reg_param: float = 0.01,
                            max_iter: int = 20, num_features: int = NUM_FEATURES):
    """A model of P(stars >= threshold) from text (logistic regression)."""
    label = train.withColumn("label", (F.col("stars") >= threshold).cast("double"))
    return _fit(label, LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                          maxIter=max_iter), num_features)


def predict_stars(model, test: DataFrame) -> DataFrame:
    """(review_id, predicted_stars): the mean prediction over an id's rows, held to 1..5."""
    scored = model.transform(_spread(test.select("review_id", "text")))
    per_id = scored.groupBy("review_id").agg(F.avg("prediction").alias("_p"))
    held = F.least(F.greatest(F.col("_p"), F.lit(1.0)), F.lit(5.0))
    return per_id.select("review_id", held.alias("predicted_stars"))


def predict_positive(model, test: DataFrame) -> DataFrame:
    """(review_id, p_positive): the mean probability over an id's rows."""
    scored = model.transform(_spread(test.select("review_id", "text")))
    positive = vector_to_array("probability")[1]
    return scored.groupBy("review_id").agg(F.avg(positive).alias("p_positive"))


def truth_per_id(test: DataFrame, threshold: float | None = None) -> DataFrame:
    """(review_id, truth): mean of non-null stars over an id's test rows (ids without one are
    dropped); with ``threshold``, 1.0 when that mean reaches it and 0.0 otherwise."""
    mean = test.groupBy("review_id").agg(F.avg("stars").alias("truth")).where(F.col("truth").isNotNull())
    if threshold is None:
        return mean
    return mean.withColumn("truth", (F.col("truth") >= threshold).cast("double"))

