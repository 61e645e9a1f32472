import numpy as np
import pytest

from reviewscope.llm.near_vectors import audited_beam, near_vector_groups
from reviewscope.llm.small_world import SmallWorld

SCHEMA = "vec_id bigint, embedding array<float>, node string, row int"


def table(spark, vectors):
    """Made-up embeddings with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(k, v, "x", 1) for k, v in vectors], SCHEMA).repartition(3)


def brute_force(vectors, cosine=0.9):
    """(n_links, component_id) of every vector by comparing all pairs."""
    x = np.array([v for _, v in vectors], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    group = np.array([k for k, _ in vectors])
    while True:
        least = np.where(linked, group, group.max()).min(axis=1)
        if (least == group).all():
            return {k: (int(n) - 1, int(g), k == g) for (k, _), n, g in zip(vectors, linked.sum(axis=1), group, strict=True)}
        group = least


def made_up_vectors(count, groups, dims=24, seed=4):
    """Random vectors, among them groups of copies with more or less noise, and chains that reach across groups."""
    rng = np.random.default_rng(seed)
    rows = [rng.normal(size=(count, dims))]
    for size, noise in groups:
        base = rng.normal(size=dims)
        rows.append(base * rng.uniform(0.1, 9, (size, 1)) + noise * np.linalg.norm(base) / np.sqrt(dims) * rng.normal(size=(size, dims)))
    a, b = rng.normal(size=(2, dims))
    rows.append(np.array([a * np.cos(t) + b * np.sin(t) for t in np.arange(0, 2, 0.3)]))
    rows = np.concatenate(rows)
    return list(zip(rng.permutation(len(rows)).tolist(), rows.tolist(), strict=True))


@pytest.mark.parametrize("shard_vectors", [20_000, 150])
def test_links_and_groups_equal_brute_force(spark, shard_vectors):
    vectors = made_up_vectors(250, [(2, 0.1), (40, 0), (150, 0.15), (60, 0.3), (60, 0.8)])
    found = near_vector_groups(table(spark, vectors), shard_vectors=shard_vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(vectors) and len(found) == len(vectors)


def test_unusable_and_repeated_vectors(spark):
    near = [1.0, 2.0, 3.0]
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 3.0]), (5, [float("nan"), 2.0, 3.0]), (6, [float("inf"), 2.0, 3.0]),
            (7, near), (8, [1e30, 2e30, 3e30]), (8, near), (None, near), (None, [-1.0, 0.0, 0.0]), (9, [1.0, 2.0])]
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vector_groups(table(spark, rows)).collect())
    assert found == [(0, 0, 0, True), (0, 3, 7, False), *((k, 0, k, True) for k in range(1, 7)), (7, 3, 7, True), (8, 3, 7, False), (8, 3, 7, False), (9, 0, 9, True)]


def test_no_vectors(spark):
    assert near_vector_groups(table(spark, [])).collect() == []
    assert [r.n_links for r in near_vector_groups(table(spark, [(1, None)])).collect()] == [0]


def test_graph_finds_most_of_what_brute_force_finds():
    rng = np.random.default_rng(8)
    units = rng.normal(size=(4000, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = SmallWorld.build(units, 0.97)
    assert len(graph.levels) == 2 and len(graph.order) == 4000
    beam = audited_beam(graph, units, 0.9)
    near = units[:500] + 0.05 * rng.normal(size=(500, 32))
    best = graph.order[np.argmax(near @ units[graph.order].T, axis=1)]
    assert (graph.order[graph.search(near, beam)[0][:, 0]] == best).mean() > 0.98
