"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its size follows
the text's and each hash is kept or dropped alike in every document. Fingerprints of parts merge into
that of the whole by union, and the share of one that lies in another estimates containment. Shingles
are eight consecutive bytes. The smallest hash is always kept, so that short texts have one too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.text_blocks import Block, mix, text_blocks

SHINGLE_BYTES = 8
#: One hash in so many is kept.
SCALE = 16
#: Rows that Spark hands to Python at a time; each may carry several long texts.
BATCH_ROWS = 1000
_LIMIT = np.uint32(2**32 // SCALE)


def _fingerprints(block: Block) -> list[str]:
    """Base64 of the sorted kept 32-bit hashes (little-endian) of each text; empty texts have none."""
    padded = np.append(block.data, np.zeros(SHINGLE_BYTES, np.uint8))
    grams = np.ndarray(len(block.data), "<u8", padded, strides=(1,))
    hashes = (mix(grams + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
    low = np.flatnonzero(hashes < _LIMIT)
    found = []
    for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
        last = end - SHINGLE_BYTES + 1  # after the last place where a shingle starts
        if start == end:
            kept = np.zeros(0, np.uint32)
        elif last <= start:  # one shingle: the whole text and its length
            whole = int.from_bytes(block.data[start:end].tobytes(), "little") | (end - start) << 56
            kept = (mix(np.array([whole], np.uint64)) >> np.uint64(32)).astype(np.uint32)
        else:
            kept = np.unique(hashes[low[slice(*np.searchsorted(low, [start, last]))]])
            kept = kept if len(kept) else hashes[start:last].min(keepdims=True)
        found.append(base64.b64encode(kept.astype("<u4").tobytes()).decode())
    return found


def with_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``table`` with a fingerprint column for each text column: ``columns`` maps text to new name.

    The new names must not be columns of the table yet. Null texts count as empty; the text columns
    themselves are left out of the result. Batches of more than ``BATCH_ROWS`` rows are made smaller for
    the whole session.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(table.sparkSession.conf.get(rows)) <= BATCH_ROWS:
        table.sparkSession.conf.set(rows, str(BATCH_ROWS))
    taken = set(columns.values()) & set(table.columns)
    if taken:
        raise ValueError(f"columns exist already: {sorted(taken)}")
    kept = [name for name in table.columns if name not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([x for block in text_blocks(batch.column(text)) for x in _fingerprints(block)], pa.string())
                     for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *found], [*kept, *columns.values()])

    fields = [*table.select(*kept).schema, *(T.StructField(name, T.StringType()) for name in columns.values())]
    return table.mapInArrow(add, T.StructType(fields))


def _hashes(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def _similarity(a: str | None, b: str | None) -> float:
    a, b = _hashes(a), _hashes(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def _containment(a: str | None, b: str | None) -> float:
    a, b = _hashes(a), _hashes(b)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def _merge(a: str | None, b: str | None) -> str:
    """The union; a hash above the limit, kept only for want of others, gives way to any below it."""
    both = np.union1d(_hashes(a), _hashes(b))
    low = both[both < _LIMIT]
    return base64.b64encode((low if len(low) else both[:1]).tobytes()).decode()


def _of_pairs(function, kind: str):
    @F.pandas_udf(kind)
    def each(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([function(x, y) for x, y in zip(a, b, strict=True)], dtype=object if kind == "string" else float)
    return each


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts by their fingerprints; 1 for two empty texts."""
    return _of_pairs(_similarity, "double")(a, b)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first is empty."""
    return _of_pairs(_containment, "double")(a, b)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, without the shingles across their seam."""
    return _of_pairs(_merge, "string")(a, b)
