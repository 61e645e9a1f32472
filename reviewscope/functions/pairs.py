"""Folding a small ranked table into one ordered list, and writing it as JSON pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked_pairs(top: DataFrame, key: str, count: str = "n_review", name: str | None = None) -> DataFrame:
    """One row holding ``top`` as an array of (key, count) structs, count descending, then key
    ascending with null last.

    ``top`` must already be cut to k rows: the list is built by one aggregate, so its size is
    the size of ``top``.
    """
    order_and_value = F.struct(
        (-F.col(count)).alias("_count_desc"),
        F.col(key).isNull().alias("_key_null"),
        F.col(key).alias(key),
        F.col(count).alias(count),
    )
    packed = F.sort_array(F.collect_list(order_and_value))
    pairs = F.transform(packed, lambda s: F.struct(s[key].alias(key), s[count].alias(count)))
    return top.agg(pairs.alias(name or f"top_{key}"))


def pairs_as_json(pairs, key: str, count: str = "n_review") -> Column:
    """JSON text ``[[id, count], ...]`` for an array of (key, count) structs.

    Each pair becomes a two-element JSON array of mixed types, built from variant values; a
    null id is written as JSON null.
    """
    col = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.to_json(F.transform(col, lambda s: F.array(s[key].cast("variant"), s[count].cast("variant"))))
