"""The prefix tree of conversations: what every shared beginning is worth to a prompt cache.

Each distinct sequence of first turns is a node; the conversations that start with it are its members. Turns
are compared by a 128-bit hash, so a conversation is a short string of bytes. The distinct strings are
sorted, which puts the members of a node next to each other, and dealt out in that order. Within a range of
strings, the common prefixes of neighbours are edges, taken in descending depth by a union-find: components
that merge at some depth have a branching node there, and between two merges a component stands for one node
at each depth. Only nodes on a range's first or last string can have members in other ranges. Each range
knows its neighbours' nearest strings, so that it counts nothing that an earlier range counts, and adding up
the figures of equal nodes merges the trees of all ranges.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import new_output_dir

#: Bytes of a turn's hash in a path.
TURN_BYTES = 16

_SUMS = ["n_convs", "n_children", "n_leaves", "saved"]
_COLUMNS = ["depth", "conv_id", "end_id", "parent_id", *_SUMS]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, lengths) of every conversation: the hashes of its turns in a row, and their texts' lengths.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` names conversations by ``conv_id`` that may
    have no turns. Turns without a number come first; turns with the same number follow each other by role
    and then by hash. A null role or text is an empty one; lengths are in code points. A task holds 20 bytes for
    each turn of a conversation, whatever the texts.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    found = turns.select("conv_id", F.struct("turn", role.alias("role"), content.alias("content"), F.length(text).alias("length")).alias("found"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = found.groupBy("conv_id").agg(F.array_sort(F.collect_list("found")).alias("found"))
    return ordered.select("conv_id", F.unhex(F.array_join("found.content", "")).alias("path"), F.col("found.length").alias("lengths"))


def _common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    size = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    if a[:size] == b[:size]:
        return size // TURN_BYTES
    return int(np.argmax(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))) // TURN_BYTES


class _Component:
    """Neighbouring paths ``first`` to ``last`` that share a node at ``depth``, and the figures of that node."""

    def __init__(self, place: int, depth: int, conv_id: int | None, n_convs: int, is_leaf: bool):
        self.first = self.last = place
        self.depth, self.conv_id, self.end_id = depth, conv_id, conv_id
        self.n_convs, self.n_children, self.n_leaves, self.below = n_convs, 0, int(is_leaf), 0
        self.children: list[int] = []  # rows of nodes that wait for their parent's conv_id


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def range_nodes(paths: list[bytes], lengths: list[list[int]], conv_ids: list[int | None], counts: list[int],
                before: bytes | None = None, after: bytes | None = None) -> dict[str, list]:
    """The nodes of sorted distinct ``paths``, each path with its smallest ``conv_id`` and number of conversations.

    ``before`` and ``after`` are the neighbouring ranges' nearest paths. Nodes that those have too carry a key
    (``node``), and nodes under them the key of their ``parent``; their figures are this range's part.
    """
    depths = [len(path) // TURN_BYTES for path in paths]
    common = [_common_turns(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)]
    left = -1 if before is None else _common_turns(before, paths[0])
    right = -1 if after is None else _common_turns(paths[-1], after)
    followed = [*common, right]
    keys = {}  # (whether on the last path, depth): key, for nodes that other ranges may have
    for on_last, path, shared in ((False, paths[0], left), (True, paths[-1], right)):
        digest = md5()
        for depth in range(shared + 1):
            digest.update(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b"")
            keys[on_last, depth] = digest.digest()
    rows: dict[str, list] = {name: [] for name in [*_COLUMNS, "node", "parent"]}

    def key(part: _Component) -> bytes | None:
        return (keys.get((False, part.depth)) if part.first == 0 else None) or (keys.get((True, part.depth)) if part.last == len(paths) - 1 else None)

    def climb(part: _Component, depth: int) -> None:
        """Write the component's nodes below ``depth``, whose node then has one child."""
        while part.depth > depth:
            own = part.first > 0 or part.depth > left  # else an earlier range counts this node
            length = lengths[part.first][part.depth - 1] if part.depth else 0
            part.below += length * (part.n_convs - own)
            node = key(part)
            for child in part.children:
                rows["parent_id"][child], rows["parent"][child] = part.conv_id, node
            part.children = [len(rows["depth"])]
            for name, value in zip(rows, (part.depth, part.conv_id, part.end_id, None, part.n_convs, part.n_children, part.n_leaves, part.below,
                                          node, None), strict=True):
                rows[name].append(value)
            part.depth, part.end_id, part.n_children = part.depth - 1, None, int(own)

    parts = [_Component(k, depths[k], conv_ids[k], counts[k], followed[k] < depths[k]) for k in range(len(paths))]
    leader = list(range(len(paths)))

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = k = leader[leader[k]]
        return k

    for edge in np.argsort(-np.array(common, int), kind="stable").tolist():
        a, b = find(edge), find(edge + 1)
        one, other = parts[a], parts[b]
        climb(one, common[edge])
        climb(other, common[edge])
        if len(one.children) < len(other.children):
            one.children, other.children = other.children, one.children
        one.children += other.children
        one.last, one.conv_id, one.end_id = other.last, _least(one.conv_id, other.conv_id), _least(one.end_id, other.end_id)
        for name in ("n_convs", "n_children", "n_leaves", "below"):
            setattr(one, name, getattr(one, name) + getattr(other, name))
        leader[b] = a
    climb(parts[find(0)], -1)
    return rows


def prefix_tree(paths: DataFrame) -> DataFrame:
    """Every node of the prefix tree of ``paths`` (see :func:`conversation_paths`).

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node; ``parent_conv_id`` is its
    parent's (null for the root, which has no turns and all conversations as members). ``end_id`` is the smallest
    conversation that ends at the node, null if none does. ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` the childless nodes of its subtree. ``saved`` is the text that a prompt cache need not read again
    in the subtree: for each node, its last text's length once for every member but one. No conversations, no nodes.
    """
    spark = paths.sparkSession
    distinct = paths.groupBy("path").agg(F.first("lengths").alias("lengths"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = new_output_dir(spark, "conversation-paths")
    distinct.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()).write.parquet(stored)
    distinct = spark.read.parquet(stored)

    # One row per range: its neighbours' nearest paths, added to its own paths with a count of -1 and -2.
    in_order = Window.orderBy("range")
    ends = distinct.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    beside = ends.select("range", F.explode(F.array(F.struct(F.col("before").alias("path"), F.lit(-1).cast("bigint").alias("n")),
                                                    F.struct(F.col("after").alias("path"), F.lit(-2).cast("bigint").alias("n")))).alias("found"))
    beside = beside.select("range", "found.*").where("path is not null")
    nodes = distinct.unionByName(beside, allowMissingColumns=True).groupBy("range").applyInArrow(
        _nodes, ", ".join(f"{name} bigint" for name in _COLUMNS) + ", node binary, parent binary")
    stored = new_output_dir(spark, "prefix-tree-ranges")
    nodes.write.parquet(stored)
    nodes = spark.read.parquet(stored)

    shared = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), *(F.min(name).alias(name) for name in ("depth", "conv_id", "end_id", "parent_id")), *(F.sum(name).alias(name) for name in _SUMS))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_id"))
    return nodes.where("node is null").unionByName(shared).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("shared_id", "parent_id").alias("parent_conv_id"), "end_id", *_SUMS)


def _nodes(table: pa.Table) -> pa.Table:
    paths, counts = table.column("path").to_pylist(), table.column("n").to_pylist()
    beside = {n: path for path, n in zip(paths, counts, strict=True) if n < 0}
    order = sorted((k for k, n in enumerate(counts) if n > 0), key=paths.__getitem__)
    lengths, conv_ids = (table.column(name).to_pylist() for name in ("lengths", "conv_id"))
    rows = range_nodes(*([column[k] for k in order] for column in (paths, lengths, conv_ids, counts)), beside.get(-1), beside.get(-2))
    return pa.table({name: pa.array(values, pa.binary() if name in ("node", "parent") else pa.int64()) for name, values in rows.items()})
