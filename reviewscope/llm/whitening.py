"""Whitened embeddings: projections on the principal components, each with variance one.

Vectors are first rounded to integers, so that their sums and cross-products are exact whatever the order
in which tasks are added up. A task cuts each dimension into bit planes and packs every plane across rows
into 64-bit words; counting the ones in the AND of two planes, weighted by the planes' place values, gives
the cross-product of two dimensions. Covariances are centred as integers and only then become doubles.
Repeated vectors count once, so a group of copies has no more weight than a single vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

#: An entry c becomes floor(SCALE * c) + OFFSET; integers are limited to LARGEST on either side.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 2**52
COMPONENTS = 16
#: Rows whose bit planes are compared at once.
BLOCK_ROWS = 8192


@dataclass
class Whitening:
    """Principal components of ``n`` distinct integer vectors with per-dimension sums ``sums``.

    ``explained`` is each component's share of the total variance and ``identity_error`` the largest
    entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(embeddings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(row, x): rows with a usable vector, whole or only their columns ``keep``, and the vector's integers.

    A vector is left out if it is null or empty, or holds a null or a value that is not finite. So are
    vectors whose length is not the table's most common one (the greater of two as common).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = embeddings.where((F.size("embedding") > 0) & usable)
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (common["length"] if common else 0)).select(
        F.struct(*keep or ["*"]).alias("row"), F.transform("embedding", _integer).alias("x"))


def _integer(c: Column) -> Column:
    scaled = F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return F.floor(scaled) + OFFSET


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact integer matrix ``x.T @ x`` of an integer matrix, as Python integers."""
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    bits, (rows, dims) = max(1, int(shifted.max()).bit_length()), x.shape
    flags = np.zeros((bits, dims, -(-rows // 64) * 64), bool)
    for bit in range(bits):
        flags[bit, :, :rows] = (shifted >> np.uint64(bit) & np.uint64(1)).T
    planes = np.packbits(flags, axis=2).reshape(bits * dims, -1).view(np.uint64)
    both = np.stack([np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64) for plane in planes]).reshape(bits, dims, bits, dims)
    total = sum(both[a, :, b].astype(object) << (a + b) for a in range(bits) for b in range(bits))
    least, sums = least.astype(object), shifted.astype(object).sum(axis=0)
    return total + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _task_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upper half of the task's cross-products. Dimension 0 is constantly one, which gives row count and sums."""
    total = None
    for batch in batches:
        x = _matrix(batch.column("x"))
        for first in range(0, len(x), BLOCK_ROWS):
            block = x[first:first + BLOCK_ROWS]
            products = cross_products(np.column_stack([np.ones(len(block), np.int64), block]))
            total = products if total is None else total + products
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], ["i", "j", "total"])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of the distinct vectors ``x`` of greatest variance, or None if there are no vectors.

    Directions in which the vectors don't vary are no components, so there may be fewer than asked for.
    The driver gets one number per pair of dimensions.
    """
    parts = vectors.select("x").distinct().mapInArrow(_task_products, "i int, j int, total decimal(38,0)")
    totals = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not totals:
        return None
    dims = max(r["i"] for r in totals)
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, total in totals:
        products[i, j] = products[j, i] = int(total)
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > dims * np.finfo(float).eps * variances[-1]]
    variances, directions = variances[order], directions[:, order]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0)
    return Whitening(n, list(sums), variances, directions, variances / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(row, deviation, whitened) of every row of ``vectors``.

    ``whitened`` has one value per component. ``deviation`` is the exact squared distance to the mean,
    times ``n`` squared.
    """
    sums, scaled = np.array(model.sums, object), model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            # Python's integers take over where 64 bits might not hold the sum of squares.
            fits = len(x) and float(model.n) ** 2 * float((np.abs(x - OFFSET).max() + abs(sums / model.n - OFFSET).max() + 1) ** 2 * len(sums)) < 2**62
            far = model.n * x - sums.astype(np.int64) if fits else model.n * x.astype(object) - sums
            whitened = (far / model.n).astype(float) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(map(Decimal, (far * far).sum(axis=1).tolist()), pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["row", "deviation", "whitened"])

    return vectors.mapInArrow(project, StructType([vectors.schema["row"], StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))]))
