"""Business categories, and the business table held against its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["name", "city", "state", "is_open"]


def category_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(category, n_review, n_business, avg_stars) over the joined reviews of each category.

    Categories are the trimmed, non-empty entries of a comma-separated list, each counted once per
    business row. A business row that is repeated repeats its reviews. Both sides are reduced to
    one row per business (and category) before the join, so a much reviewed business is one row.
    """
    ratings = reviews.where("business_id is not null").groupBy("business_id").agg(
        F.count("*").alias("rows"), F.count("stars").alias("rated"), F.sum("stars").alias("total"))
    trimmed = F.transform(F.split("categories", ","), lambda entry: F.regexp_replace(entry, r"(?U)^\s+|\s+$", ""))
    listed = (businesses.select("business_id", F.explode(F.array_distinct(trimmed)).alias("category"))
              .where("category <> ''").groupBy("business_id", "category").agg(F.count("*").alias("copies")))
    return ratings.join(listed, "business_id").groupBy("category").agg(
        F.sum(F.col("rows") * F.col("copies")).alias("n_review"), F.count("*").alias("n_business"),
        F.try_divide(F.sum(F.col("total") * F.col("copies")), F.sum(F.col("rated") * F.col("copies"))).alias("avg_stars"))


def reconcile_businesses(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """(business_id, status, n_table_row) of every business in the table or in ``current``, the feed's state.

    The status is ``feed_only``, ``table_only``, ``same`` if a table row has the feed's name, city,
    state and open status (null equals null), else ``differs``. A missing id matches nothing.
    """
    table = businesses.groupBy("business_id").agg(
        F.count("*").alias("n_table_row"), F.collect_set(F.struct(*COMPARED)).alias("versions"))
    feed = current.select("business_id", F.struct(*COMPARED).alias("fed"))
    same = F.exists("versions", lambda version: version.eqNullSafe(F.col("fed")))
    status = (F.when(F.col("versions").isNull(), "feed_only").when(F.col("fed").isNull(), "table_only")
              .when(same, "same").otherwise("differs"))
    return table.join(feed, "business_id", "full").select(
        "business_id", status.alias("status"), F.coalesce("n_table_row", F.lit(0)).alias("n_table_row"))
