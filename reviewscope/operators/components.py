"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import work_dir


def _towards_least(links: DataFrame, of_self: bool) -> DataFrame:
    """``links`` with ``least``: the smallest neighbour of ``u``, or ``u`` itself if ``of_self``.

    The minimum is an aggregate with a partial phase and returns by a join, which adaptive
    execution splits, so a node with very many neighbours never has them all in one task.
    """
    least = F.least(F.min("v"), F.col("u")) if of_self else F.min("v")
    return links.join(links.groupBy("u").agg(least.alias("least")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (u, v); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours (and itself). Every component ends as a star around
    its smallest node, after a number of steps that grows with the logarithm of the node count.
    Repeated edges and loops are harmless; an edge with a null end is no edge; no edges, no rows.
    """
    work_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u is not null and v is not null and u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both, True).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _towards_least(down, False)
        edges = (small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(small.select("u", F.col("least").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
