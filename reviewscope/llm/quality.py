"""A quality classifier: random Fourier features, ridge regression and isotonic calibration.

Each text is described by a few statistics. Random Fourier features of these approximate a Gaussian
kernel, so ridge regression on them is a smooth non-linear model whose normal equations are plain
sums: tasks add up their rows and only the sums, whose size is fixed, leave them. The raw
scores are then calibrated by isotonic regression over a histogram of the training scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.text_blocks import NOT_SPACE, Block, text_blocks, word_hashes

FEATURES = 256
BANDWIDTH = 4.0
RIDGE = 1e-4
SCORE_BINS = 1000

# Kinds of bytes whose shares describe a text.
_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" ", b"\n", b".,;:?'\"()-", b"!"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[0x80:0xC0], _KINDS[0xC0:] = 8, 9
_NOT_LINE_END = np.ones(256, bool)
_NOT_LINE_END[0x0A] = False

STATISTICS = ("lower", "upper", "digits", "spaces", "line ends", "punctuation", "exclamation", "symbols",
              "continuation bytes", "non-ascii", "log bytes", "mean word length", "distinct words", "distinct lines")


def _distinct(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The share of distinct values in each row, 1 for rows without any."""
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((hashes, rows))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    counts = np.bincount(rows[order][new], minlength=len(begins) - 1)
    return np.where(np.diff(begins) > 0, counts / np.maximum(np.diff(begins), 1), 1.0)


def text_statistics(block: Block) -> np.ndarray:
    """A row of ``STATISTICS`` for each text of the block; an empty text has shares of 0."""
    sizes = np.diff(block.offsets)
    rows = np.repeat(np.arange(len(block)) * 10, sizes)
    counts = np.bincount(rows + _KINDS[block.data], minlength=len(block) * 10).reshape(-1, 10)
    words, word_begins = word_hashes(block, NOT_SPACE)
    lines, line_begins = word_hashes(block, _NOT_LINE_END)
    n_words = np.maximum(np.diff(word_begins), 1)
    return np.column_stack([
        counts / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p((sizes - counts[:, 3] - counts[:, 4]) / n_words),
        _distinct(words, word_begins), _distinct(lines, line_begins)])


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the random projection, its weights and the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(16)
        directions = rng.normal(size=(statistics.shape[1], FEATURES)) / BANDWIDTH
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.knots, self.levels), 0, 1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            values = text_statistics(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, len(block)), pa.array(list(values), pa.list_(pa.float64()))],
                ["doc_id", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing levels closest to ``totals / counts``, weighted by ``counts``."""
    merged: list[list[float]] = []  # total, count, places
    for total, count in zip(totals.tolist(), counts.tolist(), strict=True):
        merged.append([total, count, 1])
        while len(merged) > 1 and merged[-2][0] * merged[-1][1] >= merged[-1][0] * merged[-2][1]:
            total, count, places = merged.pop()
            merged[-1] = [merged[-1][0] + total, merged[-1][1] + count, merged[-1][2] + places]
    return np.repeat([total / count for total, count, _ in merged], [places for *_, places in merged])


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to every labelled document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows without either, or without a document,
    are left out, and repeated labels count as often as they occur. With no usable label every
    score is 0.5, with labels of one kind that kind's value.
    """
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where("doc_id is not null and quality is not null")
    rows = (documents.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, statistics array<double>")
            .join(labels, "doc_id").select("statistics", "quality").checkpoint())
    size = len(STATISTICS)
    moments = rows.agg(*(f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(size)), F.avg("quality")).first()
    if moments[-1] is None or moments[-1] in (0.0, 1.0):
        level = 0.5 if moments[-1] is None else moments[-1]
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.array([0.0]), np.array([level]))
    model = QualityModel(np.array(moments[:size]), np.maximum(moments[size:-1], 1e-3))
    upper = np.triu_indices(FEATURES + 2)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            full = np.column_stack([model.features(_matrix(batch)), batch.column("quality").to_numpy()])
            total += full.T @ full
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = rows.mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    places = cells.column("cell").to_numpy()
    total[upper[0][places], upper[1][places]] = cells.column("value").to_numpy()
    total = np.triu(total) + np.triu(total, 1).T
    penalty = np.diag([*[RIDGE * total[FEATURES, FEATURES] + 1e-2] * FEATURES, 1e-9])
    model.weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.floor(model.raw(_matrix(batch)) * SCORE_BINS), -SCORE_BINS, 2 * SCORE_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("quality")], ["bin", "quality"])

    histogram = (rows.mapInArrow(scored, "bin bigint, quality double").groupBy("bin")
                 .agg(F.sum("quality").alias("total"), F.count("*").alias("n")).orderBy("bin").toArrow())
    model.knots = (histogram.column("bin").to_numpy() + 0.5) / SCORE_BINS
    model.levels = isotonic(histogram.column("total").to_numpy(), histogram.column("n").to_numpy())
    return model


def quality_scores(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``document`` (a struct of its columns, or of those in ``keep``) and ``score`` from 0 to 1 for every row.

    The score depends on the text alone; a null text scores as an empty one.
    """
    table = documents.select(F.struct(*(keep or documents.columns)).alias("document"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(block.first, len(block)), pa.array(model.score(text_statistics(block)))],
                    ["document", "score"])

    return table.mapInArrow(score, table.select("document", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is one of the third that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
