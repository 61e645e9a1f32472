import itertools
import random

import numpy as np
import pytest

from reviewscope.llm.whitening import cross_products, fit_whitening, integer_vectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, row int"


def table(spark, vectors):
    """Made-up embeddings with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("spread", [1, 90, 2**50])
def test_cross_products_are_exact(spread):
    rng = random.Random(spread)
    x = [[rng.randrange(-spread, spread + 1) for _ in range(5)] for _ in range(131)]
    exact = [[sum(row[i] * row[j] for row in x) for j in range(5)] for i in range(5)]
    assert cross_products(np.array(x)).tolist() == exact


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    unusable = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = integer_vectors(table(spark, [*vectors, *vectors[:40], vectors[0], *unusable]))
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    distinct = np.array(sorted(set(map(tuple, x.tolist()))))
    model = fit_whitening(rows, 4)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct) and model.sums == distinct.sum(axis=0).tolist()
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9) and model.identity_error < 1e-9
    found = {r.row.vec_id: r for r in whiten(rows, model).collect()}
    assert sorted(found) == list(range(341))
    expected = (x - distinct.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([found[k].whitened for k in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-7)
    for k in range(300):
        assert int(found[k].deviation) == sum((model.n * a - s) ** 2 for a, s in zip(x[k].tolist(), model.sums, strict=True))
    assert found[300].whitened == found[0].whitened and found[340].row.x == "x"


def test_few_and_extreme_vectors(spark):
    assert fit_whitening(integer_vectors(table(spark, []))) is None
    alone = integer_vectors(table(spark, [[0.5, 1.0]] * 3))
    model = fit_whitening(alone)
    assert model.n == 1 and len(model.variances) == 0
    assert [(r.deviation, r.whitened) for r in whiten(alone, model).collect()] == [(0, [])] * 3
    flat = [[float(a), float(a), 3e38 * b] for a, b in itertools.product(range(4), [0, 1])]
    rows = integer_vectors(table(spark, flat))
    model = fit_whitening(rows)
    assert model.n == 8 and 1 <= len(model.variances) <= 2
    assert len(whiten(rows, model).collect()) == 8
