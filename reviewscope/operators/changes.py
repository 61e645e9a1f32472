"""What changed between two states of the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.merge import ARRIVAL_ORDER


def _states(objects: DataFrame, key: str, fields: list[str], start: Column, end: Column) -> DataFrame:
    """(key, before, after): each record's ``fields`` as last delivered before ``start`` and before ``end``, null if not there yet."""
    order = F.struct(*ARRIVAL_ORDER)
    return objects.where(F.col(key).isNotNull() & (F.col("arrived_at") < end)).groupBy(key).agg(
        F.max_by(F.struct(*fields), F.when(F.col("arrived_at") < start, order)).alias("before"), F.max_by(F.struct(*fields), order).alias("after"))


def city_rating_changes(reviews: DataFrame, businesses: DataFrame, start: str, end: str) -> DataFrame:
    """How each city's reviews and mean rating changed from ``start`` to ``end`` (``yyyy-MM-dd HH:mm:ss``, UTC).

    Takes the objects of both feeds. A state has the current reviews of known businesses, in their business's
    current city; null is a city. Returns ``city``, ``n_before``, ``n_after``, ``stars_before``, ``stars_after``, ``n_added``
    (reviews that are new in the city), ``n_removed`` and ``n_restarred`` (reviews that stayed but have other stars).
    Each feed is read once for both states.
    """
    start, end = (F.lit(f"{time} UTC").cast("timestamp") for time in (start, end))
    found = _states(reviews, "review_id", ["business_id", "stars"], start, end)
    cities = _states(businesses, "business_id", ["city"], start, end)
    for state in ("before", "after"):
        in_city = cities.where(F.col(state).isNotNull()).select(F.col("business_id").alias(f"{state}_id"), F.col(state).alias(f"{state}_city"))
        found = found.join(in_city, F.col(f"{state}.business_id") == F.col(f"{state}_id"), "left")

    was, now = F.col("before_city").isNotNull(), F.col("after_city").isNotNull()
    stayed = was & now & F.col("before_city").eqNullSafe(F.col("after_city"))
    restarred = ~F.col("before.stars").eqNullSafe(F.col("after.stars"))

    def part(city: str, before: bool, after: bool, changed: Column) -> Column:
        none = F.lit(None).cast("double")
        return F.struct(F.col(f"{city}.city").alias("city"), F.lit(before).alias("before"), F.lit(after).alias("after"), changed.alias("restarred"),
                        (F.col("before.stars") if before else none).alias("stars_before"), (F.col("after.stars") if after else none).alias("stars_after"))

    moved = F.array(F.when(was, part("before_city", True, False, F.lit(False))), F.when(now, part("after_city", False, True, F.lit(False))))
    parts = F.when(stayed, F.array(part("after_city", True, True, restarred))).otherwise(F.array_compact(moved))
    return found.select(F.explode(parts).alias("part")).select("part.*").groupBy("city").agg(
        F.count_if("before").alias("n_before"), F.count_if("after").alias("n_after"), F.avg("stars_before").alias("stars_before"), F.avg("stars_after").alias("stars_after"),
        F.count_if(F.col("after") & ~F.col("before")).alias("n_added"), F.count_if(F.col("before") & ~F.col("after")).alias("n_removed"), F.count_if("restarred").alias("n_restarred"))

