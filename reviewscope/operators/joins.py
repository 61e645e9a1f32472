"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of the fact rows
makes one task do a third of the work. :func:`skew_split_join` first finds the hot keys (an
exact count per key, combined inside each task). There are at most ``1 / hot_share`` of them,
so their values are brought to the driver and sent back as a literal set. Each hot key's fact
rows are then spread over ``salts`` tasks by a salt taken from the row's position, and the
matching dimension rows are copied once per salt. Cold keys join as usual. The result is the
same as a plain inner join.

With adaptive execution and its skew-join handling on (the default in Spark 4), Spark splits an
oversized join partition into several tasks at run time, at no extra cost. :func:`balanced_join`
therefore salts only when that handling is off, unless asked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.001) -> DataFrame:
    """Non-null values of ``key`` on at least ``hot_share`` of the rows of ``df``: at most
    ``1 / hot_share`` rows."""
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    # The total comes from the same grouped count (null keys included).
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_rows") >= F.lit(hot_share) * total)).select(key)


def hot_key_values(df: DataFrame, key: str, hot_share: float = 0.001) -> list:
    """The hot keys of ``df`` as a list; its length is at most ``1 / hot_share``."""
    return [row[key] for row in hot_keys(df, key, hot_share).collect()]


def skew_split_join(fact: DataFrame, dim: DataFrame, key: str, hot_share: float = 0.001,
                    salts: int = 32, how: str = "inner") -> DataFrame:
    """Equi-join (``how`` is 'inner' or 'left') of ``fact`` and ``dim`` on ``key`` with hot
    keys spread over ``salts`` tasks. Output columns: those of ``fact`` followed by the other
    columns of ``dim``. Each fact row meets every dimension row of its key exactly once, in the
    copy that carries its salt, so a left join keeps unmatched fact rows once."""
    hot = hot_key_values(fact, key, hot_share)
    if not hot:
        return fact.join(dim, key, how).select(*fact.columns, *_rest(fact, dim, key))
    is_hot = F.col(key).isin(hot)
    # The salt comes from the row's position in its partition, so a retried task assigns the
    # same salts again.
    salt = F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(salts))).otherwise(F.lit(0))
    fact_salted = fact.withColumn("_salt", salt.cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    dim_salted = dim.withColumn("_salt", F.explode(copies))
    joined = fact_salted.join(dim_salted, [key, "_salt"], how)
    return joined.select(*fact.columns, *_rest(fact, dim, key))


def _rest(fact: DataFrame, dim: DataFrame, key: str) -> list[str]:
    return [c for c in dim.columns if c != key and c not in fact.columns]


def adaptive_skew_handling(spark) -> bool:
    """True when adaptive execution will split skewed join partitions at run time."""
    def on(name: str, default: str) -> bool:
        return str(spark.conf.get(name, default)).lower() == "true"
    return on("spark.sql.adaptive.enabled", "true") and on("spark.sql.adaptive.skewJoin.enabled", "true")


def balanced_join(fact: DataFrame, dim: DataFrame, key: str, salt: bool | None = None,
                  hot_share: float = 0.001, salts: int = 32, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` (``how`` is 'inner' or 'left') that no hot key can unbalance.

    ``salt=None`` salts hot keys only when the session does not split skewed partitions itself;
    True or False forces the choice. Output columns: ``fact``'s, then the rest of ``dim``'s.
    """
    if salt is None:
        salt = not adaptive_skew_handling(fact.sparkSession)
    if salt:
        return skew_split_join(fact, dim, key, hot_share, salts, how)
    return fact.join(dim, key, how).select(*fact.columns, *_rest(fact, dim, key))
