"""Ordering, top-k and numbered rankings.

Every ranking here orders by a measure descending, then by a key ascending with null last, so
ties have one answer. Top-k cuts at k rows even inside a tie.

* :func:`top_k` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those reach the final task, so the cost does not grow with the number of groups.
* :func:`with_position` numbers a whole table without a one-partition window: it range-partitions
  on the order, numbers rows inside each partition, stores that table once, and adds the number
  of rows in all earlier partitions, taken from a table with one row per partition.
* :func:`top_k_per_group` keeps k rows per group with a partitioned window; Spark inserts a
  per-task group limit before the shuffle, so a large group sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import work_dir


def count_then_key(count: str, key: str) -> list[Column]:
    """Order: ``count`` descending, then ``key`` ascending with null last."""
    return [F.col(count).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_with_position(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first k rows in ``order``, numbered from 1 in a BIGINT column ``name``.

    The numbering window sees only the k rows that survive the limit.
    """
    top = top_k(df, order, k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` numbered from 1 in ``order`` (BIGINT column ``name``).

    ``order`` must be a total order on the rows (ties would get arbitrary distinct numbers).
    Rows are range-partitioned on the order, sorted within each partition and tagged with their
    partition and index; that tagged table is stored once with ``checkpoint()`` in the shared
    folder, so the numbers and the partition sizes come from the same rows. A row's number is
    its index inside its partition plus the sizes of all earlier partitions; the size table has
    one row per partition, so broadcasting it is safe at any data size.
    """
    parts = (df.repartitionByRange(num_partitions, *order) if num_partitions
             else df.repartitionByRange(*order))
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the row's
    # index within its partition in the lower 33 bits.
    tagged = parts.sortWithinPartitions(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_row_id", 33))
              .withColumn("_index", F.col("_row_id") - F.shiftleft(F.col("_part"), 33))
              .drop("_row_id"))
    work_dir(df.sparkSession)
    stored = tagged.checkpoint(eager=True)
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("long"))
            .drop("_part", "_index", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "position") -> DataFrame:
    """The first k rows of each group in ``order``, numbered from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)
