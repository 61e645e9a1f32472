"""Benchmark decontamination: suffix arrays of the training text searched for benchmark passages.

The training text is cut into shards of a few megabytes. Each shard gets a suffix array over its
words, and every suffix of every benchmark text is looked up in it by binary search; a suffix is
compared over its first 13 words, which decides whether a window occurs. Only suffixes that start
with as many benchmark words in a row as the shortest possible match are sorted, since no other can
match. The benchmark is loaded in blocks of bounded size; each block passes over all documents
without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.text_blocks import WORD_CHARACTERS, text_blocks, word_hashes

WINDOW_WORDS = 13
#: Benchmark text that tasks hold in memory at a time.
BENCHMARK_BLOCK_BYTES = 4 << 20
#: A document is contaminated if at least one word in so many lies in a benchmark window.
WORDS_PER_HIT = 20

_SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]))


def _prefixes(ranks: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` word ranks from each start as byte strings that sort like the ranks."""
    rows = ranks[starts[:, None] + np.arange(width)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


class _Benchmark:
    """The windows of one block of benchmark texts, by their number of words."""

    def __init__(self, items: pa.Table):
        ids = items.column("item_id").to_pylist()
        texts: list[tuple[object, np.ndarray]] = []
        row = 0
        for block in text_blocks(items.column("text")):
            words, begins = word_hashes(block, WORD_CHARACTERS)
            for begin, end in zip(begins[:-1], begins[1:], strict=True):
                texts.append((ids[row], words[begin:end]))
                row += 1
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in texts)]))
        by_width: dict[int, dict[bytes, set]] = {}
        for item, words in texts:
            if len(words):
                width = min(WINDOW_WORDS, len(words))
                ranks = np.searchsorted(self.vocabulary, words) + 1
                for window in _prefixes(ranks, np.arange(len(words) - width + 1), width).tolist():
                    by_width.setdefault(width, {}).setdefault(window, set()).add(item)
        self.windows = {width: (np.array(sorted(found), f"S{4 * width}"), [found[w] for w in sorted(found)])
                        for width, found in by_width.items()}

    def search(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[tuple[int, set]]]:
        """Which words lie in a window, and (row, items) for each window found in a row."""
        hit = np.zeros(len(words) + 1, np.int64)
        found: list[tuple[int, set]] = []
        if not len(words) or not self.windows:
            return hit[:-1] > 0, found
        ranks = np.searchsorted(self.vocabulary, words)
        ranks[ranks == len(self.vocabulary)] = 0
        known = self.vocabulary[ranks] == words
        ranks += 1
        stops = np.unique(np.concatenate([np.flatnonzero(~known), begins[1:]]))
        places = np.flatnonzero(known)
        # The words known from each place on, up to the next unknown word or the end of the text.
        run = stops[np.searchsorted(stops, places, "right")] - places
        for width, (windows, items) in self.windows.items():
            starts = places[run >= width]
            if not len(starts):
                continue
            keys = _prefixes(ranks, starts, width)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            low, high = np.searchsorted(keys, windows, "left"), np.searchsorted(keys, windows, "right")
            for k in np.flatnonzero(high > low).tolist():
                at = starts[order[low[k]:high[k]]]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + width, -1)
                found += [(row, items[k]) for row in np.unique(np.searchsorted(begins, at, "right") - 1).tolist()]
        return np.cumsum(hit[:-1]) > 0, found


def _searcher(benchmark: _Benchmark) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds one benchmark block's hits to the spans and items that each row already has."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first, len(block))
                words, begins = word_hashes(block, WORD_CHARACTERS)
                hit, found = benchmark.search(words, begins)
                items = [set(x) for x in part.column("items").to_pylist()]
                for row, names in found:
                    items[row] |= names
                spans = part.column("spans").to_pylist()
                for row in {row for row, _ in found}:
                    own = hit[begins[row]:begins[row + 1]]
                    for span in spans[row]:
                        own[span["first_word"]:span["first_word"] + span["n_words"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                    spans[row] = [{"first_word": a, "n_words": b - a} for a, b in edges.reshape(-1, 2).tolist()]
                columns = {"n_words": pa.array(np.diff(begins)),
                           "items": pa.array([sorted(x, key=lambda v: (v is None, v)) for x in items], part.schema.field("items").type),
                           "spans": pa.array(spans, part.schema.field("spans").type)}
                yield pa.RecordBatch.from_arrays([columns.get(name, part.column(name)) for name in part.schema.names], part.schema.names)
    return search


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Where benchmark texts occur in each document.

    Takes documents with a ``text`` and a benchmark of ``item_id`` and ``text``. Words are runs of
    ASCII letters, digits and non-ASCII characters, capitals A-Z lowered. A benchmark text of 13
    words or more is matched by each 13 consecutive words, a shorter one as a whole, one without
    words never. Returns one row per document: ``document`` (a struct of its columns, or of those
    in ``keep``), ``n_words``, ``spans`` (the maximal runs of matched words, by first word and
    number of words), ``items`` (the sorted distinct ids found), ``n_hit`` (matched words) and
    ``contaminated`` (some word is matched, and at least one in 20). Null texts have no words.
    """
    # The 13-word windows need about 60 times the memory of their text at most.
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BENCHMARK_BLOCK_BYTES))
    item_type = benchmark.schema["item_id"].dataType
    found = documents.select(
        F.struct(*(keep or documents.columns)).alias("document"), "text", F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"), F.array().cast(T.ArrayType(item_type)).alias("items"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        found = found.mapInArrow(_searcher(_Benchmark(part.select("item_id", "text").toArrow())), found.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["n_words"])
    return (found.drop("text").withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return benchmark_matches(documents, benchmark).where("not contaminated").select("document.*")
