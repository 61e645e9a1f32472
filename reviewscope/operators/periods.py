"""How a business's reviews run over time: bursts of reviews, and lasting shifts of its rating.

Both work on one row per business and calendar day, so that a business is never more rows than the calendar has days,
however many reviews it gets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.dates import posting_epoch_seconds

_POSTING = ["review_id", "business_id", "date", "stars"]


def postings(objects: DataFrame) -> DataFrame:
    """Distinct postings among feed objects with a review, a business and a valid posting time. Re-deliveries add none."""
    return objects.where(F.col("review_id").isNotNull() & F.col("business_id").isNotNull() & posting_epoch_seconds("date").isNotNull()).select(*_POSTING).distinct()


def review_bursts(posted: DataFrame, gap_days: int = 7, least: int = 3) -> DataFrame:
    """(business_id, started_at, ended_at, n_review, avg_stars): runs of at least ``least`` postings of one business.

    A run goes on while the next posting comes at most ``gap_days`` after the one before, which must be one or more. Postings of
    one day always belong together.
    """
    time = posting_epoch_seconds("date")
    days = posted.withColumn("time", time).groupBy("business_id", F.floor(F.col("time") / 86400).alias("day")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("total"))
    in_order = Window.partitionBy("business_id").orderBy("day")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_days * 86400, F.lit(True))
    runs = days.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order)).groupBy("business_id", "run").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"), F.sum("n").alias("n_review"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_stars"))
    return runs.where(F.col("n_review") >= least).drop("run")


def best_division(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float, block: int = 16) -> list[int]:
    """Where the periods start if the days' values are divided at the lowest cost.

    The cost is the squared distance of all values to their period's mean, plus ``penalty`` for each period after
    the first. A start that is dearer now than the best division up to here can never be the best again. The distances
    within all periods that end in the same ``block`` of days are worked out together.
    """
    n, total, square = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, sums, squares))
    best, before, starts = np.full(len(n), -penalty), np.zeros(len(n), int), np.array([], int)
    for first in range(1, len(n), block):
        ends = np.arange(first, min(first + block, len(n)))
        older, starts = len(starts), np.concatenate([starts, ends - 1])
        to = ends[:, None]
        within = square[to] - square[starts] - (total[to] - total[starts]) ** 2 / np.maximum(n[to] - n[starts], 1)
        dropped = np.zeros(len(starts), bool)
        for row, end in enumerate(ends.tolist()):
            past = slice(older + row + 1)
            cost = np.where(dropped[past], np.inf, best[starts[past]] + within[row, past])
            least = cost.argmin()
            best[end], before[end] = cost[least] + penalty, starts[least]
            dropped[past] = ~(cost <= best[end] + 1e-9)
        starts = starts[~dropped]
    edges = [int(before[-1])]
    while edges[-1]:
        edges.append(int(before[edges[-1]]))
    return edges[::-1]


def rating_periods(reviews: DataFrame, penalty: float = 20.0) -> DataFrame:
    """(business_id, period, first_day, last_day, n_review, avg_stars): each business's periods of steady rating.

    Reviews without a business, stars or a valid posting time are left out; repeated rows count. See
    :func:`best_division` for what the division into periods minimises.
    """
    rated = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull() & posting_epoch_seconds("date").isNotNull())
    days = rated.groupBy("business_id", F.to_date(F.substring("date", 1, 10)).alias("day")).agg(
        F.count("*").alias("n"), F.sum("stars").alias("total"), F.sum(F.col("stars") * F.col("stars")).alias("squares"))

    def divide(rows: pa.Table) -> pa.Table:
        day, n, total, squares = (rows[name].to_numpy() for name in ("day", "n", "total", "squares"))
        order = np.argsort(day)
        day, n, total, squares = day[order], n[order], total[order], squares[order]
        starts = best_division(n, total, squares, penalty)
        ends = np.array([*starts[1:], len(day)]) - 1
        counts, sums = np.add.reduceat(n, starts), np.add.reduceat(total, starts)
        return pa.table({"business_id": pa.repeat(rows["business_id"][0], len(starts)), "period": np.arange(1, len(starts) + 1), "first_day": day[starts],
                         "last_day": day[ends], "n_review": counts, "avg_stars": sums / counts})

    # Most businesses have few days, so what each of them costs besides the search counts. Arrow tables cost a fraction of data frames.
    return days.groupBy("business_id").applyInArrow(divide, "business_id string, period bigint, first_day date, last_day date, n_review bigint, avg_stars double")
