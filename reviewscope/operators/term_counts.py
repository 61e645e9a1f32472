"""Hashed counts of the words and word pairs of a text, as sparse vectors.

The vectors are those of Spark ML's RegexTokenizer, NGram and HashingTF in a row, without making a
string of every word and every pair: Spark puts one space between the words of a text, so that each
word and each pair is a stretch of its bytes, and NumPy hashes all stretches of many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasNumFeatures, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_IN_WORDS = r"[^\p{L}\p{N}']+"
#: Texts hashed at once, which bounds the memory of a task.
_TEXTS = 1000
_SEED = 42  # that of HashingTF


def _scrambled(part: np.ndarray) -> np.ndarray:
    part = part * np.uint32(0xCC9E2D51)
    return (part << np.uint32(15) | part >> np.uint32(17)) * np.uint32(0x1B873593)


def _murmur3(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 of each stretch of ``data``, which has at least 4 more bytes at its end."""
    parts = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    hashes = np.full(len(starts), _SEED, np.uint32)
    whole = sizes // 4
    left, done = np.flatnonzero(whole), 0
    while len(left):
        mixed = hashes[left] ^ _scrambled(parts[starts[left] + 4 * done])
        hashes[left] = (mixed << np.uint32(13) | mixed >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        done += 1
        left = left[whole[left] > done]
    rest = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[sizes % 4]
    hashes ^= _scrambled(parts[starts + 4 * whole] & rest)
    hashes ^= sizes.astype(np.uint32)
    hashes = (hashes ^ hashes >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> np.uint32(16)


def _count(texts: pa.Array, num_features: int) -> pa.Array:
    """Sparse vectors of the terms of texts whose words have one space between them."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])  # a space follows each text
    data = np.frombuffer(" ".join(texts.to_pylist()).encode() + b" " * 5, np.uint8)
    change = np.flatnonzero(np.diff(data != 0x20, prepend=False))
    starts, ends = change[::2], change[1::2]
    rows = np.searchsorted(edges, starts, "right") - 1
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    hashes = _murmur3(data, np.concatenate([starts, starts[pairs]]), np.concatenate([ends - starts, ends[pairs + 1] - starts[pairs]]))
    keys = np.sort(np.concatenate([rows, rows[pairs]]) * num_features + hashes.view(np.int32) % num_features)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys)).astype(np.float64)
    rows, indices = np.divmod(keys[first], num_features)
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(texts), np.int8)), pa.array(np.full(len(texts), num_features, np.int32)),
         pa.ListArray.from_arrays(offsets, pa.array(indices, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts))],
        ["type", "size", "indices", "values"])


def term_counts(text: Column, num_features: int) -> Column:
    """How often each hashed word and word pair of a text occurs; a null text has none."""
    @F.arrow_udf(VectorUDT())
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_count(texts[k:k + _TEXTS], num_features) for k in range(0, max(1, len(texts)), _TEXTS)])

    return count(F.coalesce(F.regexp_replace(F.lower(text), NOT_IN_WORDS, " "), F.lit("")))


class TermCounts(Transformer, HasInputCol, HasOutputCol, HasNumFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """``term_counts`` as a stage of a pipeline."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, numFeatures: int = 1 << 18):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), term_counts(F.col(self.getInputCol()), self.getNumFeatures()))
