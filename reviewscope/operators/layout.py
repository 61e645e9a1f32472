"""Partition layouts of the per-business review counts, and how evenly they spread.

These operators place the table of review counts per business in partitions and report where
each business landed, so a user can choose a layout for a table and see its balance. They use
Spark's own repartitioning; the counting itself always runs first, with map-side combining, so
only one row per business (not every review) moves to the chosen layout.

* default: as Spark places the aggregate (adaptive execution may coalesce partitions);
* hash: Murmur3 hash of the id modulo n (the placement of ``repartition(n, business_id)``),
  given as an explicit partition id: a plain hash repartition on the aggregation key is
  dropped by the planner as redundant, and the aggregate's own shuffle may then be coalesced
  by adaptive execution to fewer than n partitions;
* first_char: partition = first code point of the id modulo n (null and empty ids in 0), placed
  exactly with ``repartitionById``;
* range: ``repartitionByRange`` on the ranking order, so partitions hold consecutive ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.counts import reviews_per_business
from reviewscope.operators.ranking import count_then_key
from reviewscope.session import work_dir

LAYOUTS = ("default", "hash", "first_char", "range")


def first_char_bucket(key="business_id", n: int = 8) -> Column:
    """First code point of ``key`` modulo n; null and empty keys give 0."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.coalesce(F.ascii(c), F.lit(0)), F.lit(n)).cast("int")


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_id", F.spark_partition_id())


def layout_default(reviews: DataFrame) -> DataFrame:
    """Per-business counts as Spark places them, with the partition holding each row."""
    return _with_partition(reviews_per_business(reviews))


def hash_bucket(key="business_id", n: int = 8) -> Column:
    """Murmur3 hash of ``key`` modulo n, the partition Spark's hash partitioning picks."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(c), F.lit(n)).cast("int")


def layout_hash(reviews: DataFrame, n: int = 8) -> DataFrame:
    """Per-business counts hash-partitioned on the id into exactly n partitions."""
    return _with_partition(place(reviews, "hash", n))


def layout_first_char(reviews: DataFrame, n: int = 8) -> DataFrame:
    """Per-business counts in n partitions chosen by the first character of the id."""
    counts = reviews_per_business(reviews)
    placed = counts.repartitionById(n, first_char_bucket("business_id", n))
    return _with_partition(placed)


def layout_range(reviews: DataFrame, n: int = 8) -> DataFrame:
    """Per-business counts in n ordered ranges of the ranking, sorted inside each partition."""
    order = count_then_key("n_review", "business_id")
    placed = reviews_per_business(reviews).repartitionByRange(n, *order).sortWithinPartitions(*order)
    return _with_partition(placed)


def place(reviews: DataFrame, layout: str, n: int | None = None) -> DataFrame:
    """Per-business counts under ``layout`` (one of LAYOUTS), without the partition column."""
    if layout == "default":
        return reviews_per_business(reviews)
    if layout == "hash":
        return reviews_per_business(reviews).repartitionById(n, hash_bucket("business_id", n))
    if layout == "first_char":
        return reviews_per_business(reviews).repartitionById(n, first_char_bucket("business_id", n))
    if layout == "range":
        order = count_then_key("n_review", "business_id")
        return reviews_per_business(reviews).repartitionByRange(n, *order).sortWithinPartitions(*order)
    raise ValueError(f"unknown layout {layout!r}; choose one of {LAYOUTS}")


def partition_profile(spark: SparkSession, placed: DataFrame, n: int | None = None) -> DataFrame:
    """(partition_id, n_items): rows in each of the n partitions of ``placed``, empty ones as 0.

    ``n`` must be the real partition count of ``placed``. Without it, ``placed`` is first
    stored with ``checkpoint()`` in the shared folder and its stored partitions are counted, so
    the count and the profile describe the same execution. The counts are grouped by the
    partition that holds each row; a range of n ids supplies the empty partitions.
    """
    if n is None:
        work_dir(spark)
        placed = placed.checkpoint(eager=True)
        n = placed.rdd.getNumPartitions()
    counts = placed.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count("*").alias("n_items"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(F.broadcast(counts), "partition_id", "left")
            .select("partition_id", F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items")))


def layout_sweep(reviews: DataFrame, n_min: int = 2, n_max: int = 32) -> DataFrame:
    """Balance of the first-character layout for every n from ``n_min`` to ``n_max``.

    Per n: partitions holding no business, the most businesses in one partition, the most
    review rows in one partition, and that maximum over the mean rows per partition. Counts are
    first reduced to one row per first character, a table bounded by the alphabet of ids, and
    each of those rows is expanded to one row per n.
    """
    per_char = (reviews_per_business(reviews)
                .groupBy(F.coalesce(F.ascii("business_id"), F.lit(0)).alias("_cp"))
                .agg(F.count("*").alias("_items"), F.sum("n_review").alias("_rows")))
    expanded = per_char.withColumn("n", F.explode(F.sequence(F.lit(n_min), F.lit(n_max))))
    per_bucket = (expanded.groupBy("n", F.pmod(F.col("_cp"), F.col("n")).alias("_bucket"))
                  .agg(F.sum("_items").alias("_items"), F.sum("_rows").alias("_rows")))
    return (per_bucket.groupBy("n")
            .agg(F.count("*").alias("_filled"), F.max("_items").cast("long").alias("max_items"),
                 F.max("_rows").cast("long").alias("max_reviews"), F.sum("_rows").alias("_total"))
            .select(F.col("n").cast("int").alias("n"),
                    (F.col("n") - F.col("_filled")).cast("long").alias("n_empty"),
                    "max_items", "max_reviews",
                    (F.col("max_reviews") / (F.col("_total") / F.col("n"))).alias("skew")))
