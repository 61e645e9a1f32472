"""Near-duplicate embeddings: vectors linked by a cosine of 0.9 or more, and the groups that links form.

The vectors are dealt out to shards of bounded size. Each shard gets a small-world graph, in which vectors that
are all linked with each other, being within half the link's angle of one node, share that node as a ball.
An audit then searches each graph for vectors at exactly the link's angle and widens the beam until nearly all
are found. Every pair of shards is searched once: the vectors of one in the graph of the other. A beam that ends
before the cosines fall below what could still be a link is widened for its vector. All links are decided on
the cosine in double precision, save those that the angles to a ball's node prove.

Links are only counted, never written as pairs: a vector adds one link between balls for the components, however
many vectors the balls hold. So a group of copies costs time in proportion to its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.small_world import LINKS, SmallWorld
from reviewscope.operators.components import connected_components
from reviewscope.session import new_output_dir

COSINE = 0.9
SHARD_VECTORS = 20_000
#: Share of links that an audit must find, and on how many vectors of a graph it is measured.
AUDIT_RECALL, AUDIT_VECTORS = 0.995, 1000
FIRST_BEAM = 32
_BLOCK = 256
#: Room for rounding where angles decide, and in the graph's single precision.
_SLACK, _FLOAT_SLACK = 1e-9, 1e-5


def _units(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def audited_beam(graph: SmallWorld, units: np.ndarray, cosine: float) -> int:
    """The beam, doubled until the graph finds enough nodes from vectors at ``cosine`` to them; as wide as the graph if need be."""
    random, beam = np.random.default_rng(12), FIRST_BEAM
    nodes = random.choice(len(graph.order), min(AUDIT_VECTORS, len(graph.order)), replace=False)
    start = units[graph.order[nodes]]
    aside = random.normal(size=start.shape)
    aside -= (aside * start).sum(axis=1, keepdims=True) * start
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    probes = cosine * start + math.sqrt(1 - cosine**2) * aside
    while beam < len(graph.order) and (graph.search(probes, beam)[0] == nodes[:, None]).any(axis=1).mean() < AUDIT_RECALL:
        beam *= 2
    return beam


def _graph_rows(cosine: float):
    """Turns a shard's vectors into rows of its graph, one a vector: its ball, and for a node its place and links."""
    def build(table: pa.Table) -> pa.Table:
        units = _units(table.column("embedding"))
        graph = SmallWorld.build(units, math.cos(math.acos(cosine) / 2) + _FLOAT_SLACK)
        beam = audited_beam(graph, units, cosine)
        place, links = np.full(len(units), -1), np.full(len(units), None, object)
        place[graph.order] = np.arange(len(graph.order))
        for at, k in enumerate(graph.order.tolist()):
            links[k] = b"".join(level[at].tobytes() for level in reversed(graph.levels) if at < len(level))
        columns = [table.column(name) for name in ("length", "shard", "row", "embedding")]
        return pa.table([*columns, table.column("row").take(pa.array(graph.order[graph.ball])), pa.array(graph.ball, pa.int32()), pa.array(place, pa.int32()),
                         pa.array(links, pa.binary()), pa.array(np.full(len(units), beam), pa.int32())],
                        ["length", "shard", "row", "embedding", "node", "ball", "place", "links", "beam"])
    return build


def _stored_graph(table: pa.Table, units: np.ndarray) -> SmallWorld:
    """The graph that a shard's rows hold."""
    place, ball = (table.column(name).to_numpy() for name in ("place", "ball"))
    order = np.argsort(place, kind="stable")[np.count_nonzero(place < 0):]
    links = [np.frombuffer(table.column("links")[k].as_py(), np.int32).reshape(-1, LINKS) for k in order.tolist()]
    levels = [np.stack([own[level] for own in links if len(own) > level]) for level in range(max(map(len, links)))]
    return SmallWorld(units, order, levels[::-1], ball)


def count_links(units: np.ndarray, graph: SmallWorld, members: np.ndarray, beam: int, cosine: float, own: bool) -> tuple[np.ndarray, np.ndarray, list]:
    """Links of each of ``units``, links of each of the graph's vectors ``members`` with them, and linked (unit, node) pairs.

    With ``own``, ``units`` are the graph's vectors themselves, each in its ball.
    """
    angle = math.acos(cosine)
    centres = members[graph.order]
    away = np.arccos(np.clip((members * centres[graph.ball]).sum(axis=1), -1, 1))
    radius, sizes = np.zeros(len(centres)), np.bincount(graph.ball, minlength=len(centres))
    np.maximum.at(radius, graph.ball, np.where(graph.order[graph.ball] == np.arange(len(members)), 0, away))
    by_ball = np.argsort(graph.ball, kind="stable")
    begins = np.cumsum(sizes) - sizes
    least = math.cos(min(math.pi, angle + radius.max() + _SLACK)) - _FLOAT_SLACK
    of_unit, of_ball, of_member, linked = np.zeros(len(units), np.int64), np.zeros(len(centres), np.int64), np.zeros(len(members), np.int64), []
    for first in range(0, len(units), _BLOCK):
        block = units[first:first + _BLOCK]
        pairs, left, width = [], np.arange(len(block)), beam
        while len(left):
            found, near = graph.search(block[left], width)
            more = near[:, -1] >= least if width < len(centres) else np.zeros(len(left), bool)
            row, column = np.nonzero((near >= least) & (found >= 0) & ~more[:, None])
            pairs.append(np.column_stack([left[row], found[row, column]]))
            left, width = left[more], 2 * width
        if own:
            pairs.append(np.column_stack([np.arange(len(block)), graph.ball[first:first + len(block)]]))
        unit, ball = np.unique(np.concatenate(pairs), axis=0).T
        cosines = np.einsum("nd,nd->n", block[unit], centres[ball])
        apart = np.arccos(np.clip(cosines, -1, 1))
        alone = radius[ball] == 0
        sure = np.where(alone, cosines >= cosine, apart + radius[ball] <= angle - _SLACK)
        np.add.at(of_unit, first + unit[sure], sizes[ball[sure]])
        np.add.at(of_ball, ball[sure], 1)
        linked.append(np.column_stack([first + unit[sure], ball[sure]]))
        open_ = ~sure & ~alone & (apart - radius[ball] <= angle + _SLACK)
        for one in np.unique(ball[open_]).tolist():
            near_it = unit[open_ & (ball == one)]
            inside = by_ball[begins[one]:begins[one] + sizes[one]]
            hits = block[near_it] @ members[inside].T >= cosine
            of_unit[first + near_it] += hits.sum(axis=1)
            of_member[inside] += hits.sum(axis=0)
            near_it = near_it[hits.any(axis=1)]
            linked.append(np.column_stack([first + near_it, np.full(len(near_it), one)]))
    return of_unit, of_member + of_ball[graph.ball], linked


def _linked_rows(cosine: float):
    """Searches one shard's vectors in the graph of another, or of their own."""
    def search(key: tuple, graph_rows: pa.Table, vectors: pa.Table) -> pa.Table:
        own = key[1].as_py() == key[2].as_py()
        if own:
            vectors = graph_rows
        members, units = _units(graph_rows.column("embedding")), _units(vectors.column("embedding"))
        graph = _stored_graph(graph_rows, members)
        of_unit, of_member, linked = count_links(units, graph, members, graph_rows.column("beam")[0].as_py(), cosine, own)
        rows, counts = [vectors.column("row").to_numpy()], [of_unit - own]
        if not own:
            rows, counts = [*rows, graph_rows.column("row").to_numpy()], [*counts, of_member]
        rows, counts = np.concatenate(rows), np.concatenate(counts)
        unit, ball = np.concatenate(linked).T
        nodes = vectors.column("node").to_numpy()[unit], graph_rows.column("row").to_numpy()[graph.order[ball]]
        ends = np.unique(np.column_stack(nodes)[nodes[0] != nodes[1]], axis=0)
        some, none = counts > 0, [None] * len(ends)
        return pa.table([pa.array([*rows[some].tolist(), *none], pa.int64()), pa.array([*counts[some].tolist(), *none], pa.int64()),
                         *(pa.array([*[None] * int(some.sum()), *side.tolist()], pa.int64()) for side in ends.T)], ["row", "n", "u", "v"])
    return search


def near_vector_groups(embeddings: DataFrame, cosine: float = COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Every vector's links and group.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors at ``cosine`` or more), ``component_id`` (the smallest ``vec_id`` it is linked with, directly or
    through others, itself included) and ``kept`` (it is that one). A vector that is null, empty or all zeros, or
    holds a null or a value that is not finite, is linked with nothing; so are vectors of different lengths. A
    null ``vec_id`` names no group that has another id. Rows that repeat a ``vec_id`` are vectors of their own.
    """
    spark = embeddings.sparkSession
    usable = (F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))) & F.exists("embedding", lambda c: c != 0))
    path = new_output_dir(spark, "vectors")
    embeddings.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    vectors = spark.read.parquet(path)
    lengths = {r["length"]: -(-r["count"] // shard_vectors) for r in vectors.where("usable").groupBy(F.size("embedding").alias("length")).count().collect()}
    shards = F.create_map(*(F.lit(x) for pair in lengths.items() for x in pair)) if lengths else F.create_map(F.lit(0), F.lit(1))
    dealt = vectors.where("usable").withColumn("length", F.size("embedding")).withColumn(
        "shard", F.pmod(F.xxhash64("row"), shards[F.col("length")]).cast("int"))
    element = vectors.schema["embedding"].dataType.simpleString()
    path = new_output_dir(spark, "vector-graphs")
    dealt.select("length", "shard", "row", "embedding").groupBy("length", "shard").applyInArrow(
        _graph_rows(cosine), f"length int, shard int, row bigint, embedding {element}, node bigint, ball int, place int, links binary, beam int").write.parquet(path)
    graphs = spark.read.parquet(path)

    # The graph of shard a meets the vectors of every shard b up to a.
    last = shards[F.col("length")].cast("int") - 1
    graph_side = graphs.withColumn("other", F.explode(F.sequence(F.lit(0), "shard"))).groupBy("length", "shard", "other")
    vector_side = (graphs.where(F.col("shard") < last).select("length", F.explode(F.sequence(F.col("shard") + 1, last)).alias("shard"), F.col("shard").alias("other"), "row", "embedding", "node")
                   .groupBy("length", "shard", "other"))
    path = new_output_dir(spark, "vector-links")
    graph_side.cogroup(vector_side).applyInArrow(_linked_rows(cosine), "row bigint, n bigint, u bigint, v bigint").write.parquet(path)
    found = spark.read.parquet(path)

    groups = connected_components(found.where("u is not null").select("u", "v"))
    counts = found.where("row is not null").groupBy("row").agg(F.sum("n").alias("n_links"))
    placed = (vectors.select("vec_id", "row").join(graphs.select("row", "node"), "row", "left").join(counts, "row", "left")
              .join(groups, "node", "left").withColumn("group", F.coalesce("component", "node", "row")))
    names = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "group").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
