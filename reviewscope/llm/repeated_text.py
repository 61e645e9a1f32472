"""Removing long passages that occur more than once anywhere in a corpus, byte by byte.

A byte is removed if a string of 400 bytes that covers it also starts anywhere else. Every such string
(a window) has an anchor: of the 64-byte strings in it, the one with the smallest hash. Equal windows
have equal anchors, so windows need to be compared only under the same anchor. Consecutive windows of a
text mostly share an anchor; such a run is one row with a hash of its content:

1. runs whose anchor occurs once hold no repeated window and are dropped;
2. runs with equal content repeat as a whole;
3. the other runs are compared window by window, on one copy of each content.

Passages of short words are long to a reader before they reach 400 bytes. The same steps therefore also
work on texts as sequences of word hashes, with windows of 51 words and anchors of 16.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.text_blocks import BLOCK_BYTES, NOT_SPACE, Block, mix, text_blocks, word_hashes
from reviewscope.session import new_output_dir


@dataclass(frozen=True)
class Unit:
    """What texts are compared by: so many units make a window, and so many an anchor."""

    window: int
    anchor: int
    kind: type

    def read(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The units of a block and the n + 1 offsets of its rows."""
        return (block.data, block.offsets) if self.kind is np.uint8 else word_hashes(block, NOT_SPACE)


BYTES = Unit(400, 64, np.uint8)
#: Words are split at white space; capitals A-Z count as lower case.
WORDS = Unit(51, 16, np.uint64)
#: Contents under one anchor that a task compares in memory; Spark compares more by a shuffle of windows.
CONTENTS_IN_MEMORY = 20_000

_PLACE_BITS = 24
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)
_RUN = "doc_key bigint, text_hash int, anchor bigint, content bigint, start bigint, windows int, copies int"
_RANGES = "array<struct<start: bigint, windows: bigint>>"


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring strings from the hashes of each."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _string_hashes(data: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchor and of the window from each place on, as far as they fit."""
    size = 8 if unit.kind is np.uint8 else 1
    hashes = {size: mix((np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) if size == 8 else data) + np.uint64(1))}
    while 2 * size <= unit.window:
        hashes[2 * size] = _join(hashes[size][:-size], hashes[size][size:])
        size *= 2
    count = len(data) - unit.window + 1
    windows, done = hashes[size][:count], size
    for size in sorted(hashes, reverse=True)[1:]:
        if done + size <= unit.window:
            windows = _join(windows, hashes[size][done:done + count])
            done += size
    return hashes[unit.anchor], windows


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def _runs(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> list[tuple[int, int, int, int, int, int]]:
    """(row, anchor, content, start, windows, copies) of all runs of windows with the same anchor.

    A run that repeats at once, as in a text of one character, is one row with its number of copies.
    """
    if len(data) < unit.window:
        return []
    anchors, _ = _string_hashes(data, unit)
    places = np.arange(len(anchors), dtype=np.uint64)
    at = (_least(anchors & ~_PLACES | places, unit.window - unit.anchor + 1) & _PLACES).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = np.arange(len(at)) + unit.window <= offsets[rows + 1]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(starts, len(at)))
    kept = inside[starts]
    starts, windows = starts[kept], windows[kept]
    text = memoryview(np.ascontiguousarray(data))
    found: list = []
    before = None
    for row, start, own, count, anchor in zip(
            rows[starts].tolist(), (starts - offsets[rows[starts]]).tolist(), starts.tolist(), windows.tolist(),
            anchors[at[starts]].view(np.int64).tolist(), strict=True):
        content = xxhash.xxh3_64_intdigest(text[own:own + count + unit.window - 1])
        now = (row, anchor, content, count)
        if now == before:
            found[-1][-1] += 1
        else:
            found.append([row, anchor, content - 2**63, start, count, 1])
        before = now
    return found


def _anchored_runs(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            data, offsets = unit.read(block)
            # A very long text is taken in pieces; each window starts in one of them.
            for first in range(0, max(1, len(data)), 2 * BLOCK_BYTES):
                piece = data[first:first + 2 * BLOCK_BYTES + unit.window - 1]
                found = list(zip(*_runs(piece, offsets if len(block) > 1 else np.array([0, len(piece)]), unit), strict=True))
                if found:
                    rows = pa.array(found[0], pa.int64())
                    columns = [pa.array(x, kind) for x, kind in zip(found[1:], kinds, strict=True)]
                    columns[2] = pa.array(np.array(found[3]) + first)
                    part = batch.slice(block.first, len(block))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_key").take(rows), part.column("text_hash").take(rows), *columns],
                        ["doc_key", "text_hash", "anchor", "content", "start", "windows", "copies"])


def _contents(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The units of each run, cut out of its text, as bytes."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            part = batch.slice(block.first, len(block))
            data, offsets = unit.read(block)
            spans = zip(offsets[:-1].tolist(), part.column("start").to_pylist(), part.column("windows").to_pylist(), strict=True)
            found = [data[own + start:own + start + windows + unit.window - 1].tobytes() for own, start, windows in spans]
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in ("anchor", "content")), pa.array(found, pa.binary())],
                                             ["anchor", "content", "bytes"])


def _windows(batch: pa.RecordBatch, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every content in a batch: its row, its place in the run and its hash."""
    parts = batch.column("bytes").to_pylist()
    sizes = np.array([len(x) for x in parts]) // np.dtype(unit.kind).itemsize
    counts = sizes - unit.window + 1
    _, hashes = _string_hashes(np.frombuffer(b"".join(parts), unit.kind), unit)
    rows = np.repeat(np.arange(len(parts)), counts)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, places, hashes[places + np.repeat(np.cumsum(sizes) - sizes, counts)]


def _ranges(places: np.ndarray) -> list[dict]:
    """Sorted places as runs of consecutive ones."""
    edges = np.flatnonzero(np.diff(places) > 1) + 1
    return [{"start": int(x[0]), "windows": len(x)} for x in np.split(places, edges)]


def _compare(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contents sorted by anchor to (anchor, content, ranges): their windows that others under it have too."""
    def compared(rest: pa.Table) -> pa.RecordBatch:
        batch = rest.combine_chunks().to_batches()[0]
        rows, places, hashes = _windows(batch, unit)
        keys = _join(batch.column("anchor").to_numpy().view(np.uint64)[rows], hashes)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        hit = np.flatnonzero(repeated)
        own, starts = np.unique(rows[hit], return_index=True)
        found = [_ranges(x) for x in np.split(places[hit], starts[1:])] if len(own) else []
        kind = pa.list_(pa.struct([("start", pa.int64()), ("windows", pa.int64())]))
        return pa.RecordBatch.from_arrays([*(batch.column(x).take(pa.array(own)) for x in ("anchor", "content")), pa.array(found, kind)],
                                          ["anchor", "content", "ranges"])

    waiting, size = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            if size > 2 * BLOCK_BYTES:  # all anchors but the last are complete
                rest = pa.Table.from_batches(waiting)
                anchors = rest.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield compared(rest.slice(0, cut))
                    waiting = rest.slice(cut).to_batches()
                    size = sum(x.column("bytes").nbytes for x in waiting)
            waiting.append(part)
            size += part.column("bytes").nbytes
    if size:
        yield compared(pa.Table.from_batches(waiting))


def _window_rows(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            rows, places, hashes = _windows(part, unit)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(x).take(pa.array(rows)) for x in ("anchor", "content")), pa.array(places), pa.array(hashes.view(np.int64))],
                ["anchor", "content", "start", "window"])


def _shared_windows(contents: DataFrame, unit: Unit) -> DataFrame:
    """(anchor, content, ranges) by a shuffle of single windows, for anchors with very many contents."""
    windows = contents.mapInArrow(partial(_window_rows, unit), "anchor bigint, content bigint, start bigint, window bigint")
    repeated = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    one = F.struct("start", F.lit(1).cast("bigint").alias("windows"))
    return windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "content").agg(F.collect_list(one).alias("ranges"))


def _stored(table: DataFrame, label: str) -> DataFrame:
    path = new_output_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def repeated_ranges(documents: DataFrame, unit: Unit = BYTES) -> DataFrame:
    """(doc_key, text_hash, ranges): the windows of each text that also start elsewhere.

    Takes those two columns, which together tell texts apart, and ``text``.
    """
    runs = _stored(documents.mapInArrow(partial(_anchored_runs, unit), _RUN), "anchored-runs")
    repeated = runs.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    runs = _stored(runs.join(repeated, "anchor"), "repeated-runs")

    # One copy of each content, under anchors that have several of which some occur once.
    contents = runs.groupBy("anchor", "content").agg(
        F.sum("copies").alias("n"), F.min(F.struct("doc_key", "text_hash", "start", "windows")).alias("at"))
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("n").alias("least")).where("contents > 1 and least = 1")
    places = contents.join(mixed.select("anchor", "contents"), "anchor").select("anchor", "content", "contents", "at.*")
    text = (places.join(documents, ["doc_key", "text_hash"]).select("anchor", "content", "contents", "start", "windows", "text"))
    few, many = (text.where(x).mapInArrow(partial(_contents, unit), "anchor bigint, content bigint, bytes binary")
                 for x in (f"contents <= {CONTENTS_IN_MEMORY}", f"contents > {CONTENTS_IN_MEMORY}"))
    found = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_compare, unit), f"anchor bigint, content bigint, ranges {_RANGES}")
    if mixed.where(f"contents > {CONTENTS_IN_MEMORY}").limit(1).count():
        found = found.unionByName(_shared_windows(many, unit))

    whole = contents.where("n > 1").select("anchor", "content", F.lit(None).cast(_RANGES).alias("ranges"))
    single = found.join(contents.where("n = 1").select("anchor", "content"), ["anchor", "content"])
    all_windows = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), (F.col("windows") * F.col("copies")).cast("bigint").alias("windows")))
    ranges = F.transform(F.coalesce("ranges", all_windows), lambda x: F.struct((x["start"] + F.col("start")).alias("start"), x["windows"].alias("windows")))
    return (runs.join(whole.unionByName(single), ["anchor", "content"]).select("doc_key", "text_hash", ranges.alias("ranges"))
            .groupBy("doc_key", "text_hash").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def _word_edges(data: bytes) -> tuple[list[int], list[int]]:
    """Where each word of a text starts and ends."""
    inside = np.concatenate([[False], NOT_SPACE[np.frombuffer(data, np.uint8)], [False]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside)).tolist()
    return edges[::2], edges[1::2]


def without_repeats(documents: DataFrame, keep: list[str] | None = None, as_text: bool = False, by_words: bool = False) -> DataFrame:
    """Every document without the passages that occur more than once in the corpus.

    Takes ``doc_id`` and ``text``. Returns a row for each input row: ``document`` (a struct of its
    columns, or of those in ``keep``), ``n_bytes``, ``removed`` (the maximal removed runs, as ``start``
    and ``length`` in bytes) and ``kept`` (the remaining bytes, joined; ``as_text`` gives them as a string,
    without characters of which a part was removed). ``by_words`` also removes every run of 51 or more
    words that starts anywhere else, however few bytes it has. Matches are judged on the input:
    of texts that occur twice, both lose their bytes. A null text is empty; texts of under 400 bytes
    lose nothing, unless by words; repeated rows are copies of each other, with or without ``doc_id``.
    """
    table = documents.select(F.struct(*(keep or documents.columns)).alias("document"), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("doc_key"),
                             F.hash("text").alias("text_hash"), "text")
    # Both searches read the same texts, so that Spark deals these out only once.
    texts = table.select("doc_key", "text_hash", "text").where(F.octet_length("text") >= (2 * WORDS.window - 1 if by_words else BYTES.window))
    ranges = repeated_ranges(texts)
    if by_words:
        words = repeated_ranges(texts, WORDS).withColumnRenamed("ranges", "word_ranges")
        ranges = (ranges.unionByName(words, allowMissingColumns=True).groupBy("doc_key", "text_hash")
                  .agg(*(F.first(x, ignorenulls=True).alias(x) for x in ("ranges", "word_ranges"))))
    else:
        ranges = ranges.withColumn("word_ranges", F.lit(None).cast(_RANGES))
    joined = table.join(ranges, ["doc_key", "text_hash"], "left").select("document", "text", "ranges", "word_ranges")
    removed_spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sizes, removed, kept = [], [], []
                for text, found, words in zip(*(part.column(x).to_pylist() for x in ("text", "ranges", "word_ranges")), strict=True):
                    data = (text or "").encode()
                    spans = [(x["start"], x["start"] + x["windows"] + BYTES.window - 1) for x in found or []]
                    if words:
                        starts, ends = _word_edges(data)
                        spans += [(starts[x["start"]], ends[x["start"] + x["windows"] + WORDS.window - 2]) for x in words]
                    gone: list[list[int]] = []
                    for start, end in sorted(spans):
                        if gone and start <= gone[-1][1]:
                            gone[-1][1] = max(end, gone[-1][1])
                        else:
                            gone.append([start, end])
                    edges = [0, *(edge for span in gone for edge in span), len(data)]
                    sizes.append(len(data))
                    removed.append([{"start": a, "length": b - a} for a, b in gone])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                rest = pa.array([x.decode(errors="ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(sizes, pa.int64()), pa.array(removed, kind), rest],
                    ["document", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(remove, T.StructType([
        table.schema["document"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", removed_spans), T.StructField("kept", T.StringType() if as_text else T.BinaryType())]))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``, and ``n_chars``, if there, counted anew.

    A passage is long enough with 400 bytes or with 51 words.
    """
    cut = without_repeats(documents, as_text=True, by_words=True)
    text = F.when(F.col("document.text").isNotNull(), F.col("kept"))
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*(columns.get(name, F.col("document")[name]).alias(name) for name in documents.columns))
