"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two documents are linked if the Jaccard similarity of their five-word shingle sets is at least the
threshold. A signature holds 64 MinHash values of 16 bits; its distance to another is the number of
values that differ. The values are cut into 16 chunks of four. Two signatures at distance 31 or
less must, by the pigeonhole principle, have a chunk with at most one differing value, so each chunk
is indexed four times, each time leaving one value out: equal keys find every such pair. A pair at
similarity 0.75 exceeds distance 31 about once in 100,000 times. Every candidate is confirmed on the
full shingle sets.

Large groups of copies stay cheap. Documents with the same set are one class throughout. Each class
is first compared only with the smallest class it shares a key with; pairs are then formed only
between classes that this has not already put into one group. Documents that share a long passage can
be many without being near duplicates, so each pair is formed under one common key alone, and only if a
finer signature of 1024 one-bit values says that it may reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.text_blocks import mix, shingle_sets, text_blocks
from reviewscope.operators.components import connected_components
from reviewscope.session import new_output_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CHUNKS, CHUNK_VALUES = 16, 4
VALUES = CHUNKS * CHUNK_VALUES

#: One-bit MinHash values of the finer signature, and how many of them may differ. At similarity 0.75 an
#: eighth of them do; more than 173 differ about twice in 100,000 times.
BITS, MAX_DIFFERENT_BITS = 1024, 173

#: The first longs of the finer signature settle most pairs: of these 384 bits, more than 78 differ less than
#: once in 100,000 times at similarity 0.75, but nearly always at 0.5.
FIRST_LONGS, MAX_DIFFERENT_FIRST_BITS = 6, 78

_seeds = np.random.default_rng(75)
_XOR = _seeds.integers(1, 2**63, VALUES + BITS, dtype=np.uint64)
_FACTORS = _seeds.integers(1, 2**63, VALUES + BITS, dtype=np.uint64) | np.uint64(1)

_NODE = "struct<doc_id: bigint, set_hash: bigint>"


def _least_hashes(sets: list[np.ndarray], first: int, count: int) -> np.ndarray:
    """MinHash values ``first`` to ``first + count`` of each non-empty shingle set, well mixed."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), count), np.uint64)
    for k in range(count):
        least[:, k] = np.minimum.reduceat((joined ^ _XOR[first + k]) * _FACTORS[first + k], starts)
    return mix(least)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit MinHash values per non-empty shingle set."""
    return (_least_hashes(sets, 0, VALUES) >> np.uint64(48)).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = shingle_sets(block, SHINGLE_WORDS)
            full = [k for k, found in enumerate(sets) if len(found)]
            signatures: list = [None] * len(sets)
            hashes: list = [None] * len(sets)
            if full:
                for k, signature in zip(full, _signatures([sets[k] for k in full]), strict=True):
                    signatures[k] = signature.tobytes()
                    hashes[k] = set_hash(sets[k])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).slice(block.first, len(block)) for name in ("doc_id", "text_hash")),
                 pa.array(map(len, sets), pa.int64()), pa.array(hashes, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_hash", "signature"])


def set_hash(found: np.ndarray) -> int:
    """One signed 64-bit hash of a whole shingle set."""
    return int(mix(mix(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, node) for every chunk of a signature and every value of it left out."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
            chunks = values.reshape(part.num_rows, CHUNKS, CHUNK_VALUES).astype(np.uint64)
            keys = np.empty((part.num_rows, CHUNKS, CHUNK_VALUES), np.uint64)
            for out in range(CHUNK_VALUES):
                a, b, c = (chunks[:, :, k] for k in range(CHUNK_VALUES) if k != out)
                place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out)
                keys[:, :, out] = a << np.uint64(48) | b << np.uint64(32) | c << np.uint64(16) | place
            rows = pa.array(np.repeat(np.arange(part.num_rows), VALUES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), part.column("node").take(rows)], ["key", "node"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        texts = [[found for block in text_blocks(batch.column(side)) for found in shingle_sets(block, SHINGLE_WORDS)]
                 for side in ("u_text", "v_text")]
        keep = []
        for a, b in zip(*texts, strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that later steps start from files."""
    path = new_output_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (u, v) pairs of classes whose shingle sets reach the similarity."""
    sides = [texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")) for side in "uv"]
    return pairs.join(sides[0], "u").join(sides[1], "v").mapInArrow(_linked, f"u {_NODE}, v {_NODE}")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Every document's group of near duplicates.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest ``doc_id`` it is
    linked with, directly or through others, itself included), ``kept`` (it is that one) and
    ``text_hash`` (Spark's ``xxhash64`` of the text, to find the row again where ids repeat).

    Words are runs of anything but white space, with ASCII capitals lowered. A text of one to four
    words has its whole sequence as its only shingle. A null, empty or blank text has no shingle
    and is linked with nothing. A null ``doc_id`` never names a group that has another id; rows
    that repeat a ``doc_id`` are documents of their own, linked only if their texts are similar.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = _stored(documents.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash bigint, signature binary"), "near-duplicate-sketches")

    # One class per distinct shingle set, named by its smallest doc_id; a missing id sorts last.
    last = F.lit(2**63 - 1)
    classes = (sketches.where("set_hash is not null").groupBy("set_hash")
               .agg(F.min(F.struct(F.coalesce("doc_id", last).alias("doc_id"), "text_hash")).alias("own"), F.first("signature").alias("signature"))
               .select(F.struct("own.doc_id", "set_hash").alias("node"), "own.text_hash", "signature"))
    classes = _stored(classes, "near-duplicate-classes")
    keys = classes.mapInArrow(_keys, f"key bigint, node {_NODE}")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("centre")).where("n > 1").drop("n")
    keys = _stored(keys.join(shared, "key"), "near-duplicate-keys")

    # Texts of the classes that share a key with another, found by one document of the class. Many
    # documents may have no id, so its text counts too.
    found = classes.join(keys.select("node").distinct(), "node", "left_semi").select("node", "node.doc_id", "text_hash")
    texts = (documents.select(F.coalesce("doc_id", last).alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).join(found, ["doc_id", "text_hash"])
             .mapInArrow(_own_texts, f"node {_NODE}, text string, n_shingles bigint, chunks array<bigint>, bits array<bigint>")
             .dropDuplicates(["node"]))
    texts = _stored(texts, "near-duplicate-texts")

    nearest = (keys.where("node <> centre").groupBy("node").agg(F.min("centre").alias("v"))
               .withColumnRenamed("node", "u"))
    links = _stored(_confirm(nearest, texts), "near-duplicate-links")
    groups = connected_components(links)

    grouped = keys.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key"))
    grouped = _stored(grouped.join(mixed, "key").join(_flat_signatures(texts), "node"), "near-duplicate-mixed-keys")
    sides = [grouped.select("key", *(F.col(name).alias(f"{side}_{name}") for name in grouped.columns if name != "key")) for side in "uv"]
    pairs = (sides[0].join(sides[1], "key").where("u_component < v_component").where(_may_be_linked()).where(_first_common_key())
             .select(F.col("u_node").alias("u"), F.col("v_node").alias("v")))
    links = links.unionByName(_confirm(pairs, texts))
    groups = connected_components(links).select("node.set_hash", F.col("component.doc_id").alias("linked_id"))

    alone = classes.select("node.set_hash", F.col("node.doc_id").alias("least_id"))
    named = alone.join(groups, "set_hash", "left").select("set_hash", F.coalesce("linked_id", "least_id").alias("group_id"))
    component = F.when(F.col("group_id") < last, F.col("group_id"))
    return (sketches.drop("signature").join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_hash").isNull(), F.col("doc_id")).otherwise(component).alias("component_id"), "text_hash")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Documents without words all stay, and so do different texts of a group that has no id at all. Rows
    that repeat both ``doc_id`` and text count once.
    """
    groups = near_duplicate_groups(documents)
    alone = F.col("component_id").isNull() | (F.col("n_shingles") == 0)
    own = F.struct("doc_id", "text_hash")
    kept = (groups.where(F.col("kept") & ~alone).groupBy("component_id").agg(F.min(own).alias("own")).select("own.*")
            .unionByName(groups.where(alone).select("doc_id", "text_hash")))
    # A key without nulls, so that both steps below need the documents dealt out only once.
    key = F.struct(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.col("text_hash").alias("text"))
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash")).select("document", key.alias("key"))
    return rows.join(kept.select(key.alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has the shingle set of their class, as ids may repeat with other texts, with its signatures."""
    for batch in batches:
        wanted = batch.column("node").field("set_hash").to_pylist()
        for block in text_blocks(batch.column("text")):
            sets = shingle_sets(block, SHINGLE_WORDS)
            own = [k for k, found in enumerate(sets) if len(found) and set_hash(found) == wanted[block.first + k]]
            if not own:
                continue
            sets = [sets[k] for k in own]
            bits = np.packbits((_least_hashes(sets, VALUES, BITS) >> np.uint64(63)).astype(bool), axis=1)
            part = batch.select(["node", "text"]).take(pa.array([block.first + k for k in own]))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(list(map(len, sets)), pa.int64()), pa.array(list(_signatures(sets).view(np.int64)), longs),
                 pa.array(list(bits.view(np.int64)), longs)], ["node", "text", "n_shingles", "chunks", "bits"])


def _flat_signatures(texts: DataFrame) -> DataFrame:
    """Classes with the longs of their finer signature as columns, which pairs compare faster than arrays."""
    return texts.select("node", "n_shingles", "chunks", *(F.col("bits")[k].alias(f"bits{k}") for k in range(BITS // 64)))


def _may_be_linked() -> str:
    """Whether sizes and finer signatures leave room for the similarity."""
    different = [f"bit_count(u_bits{k} ^ v_bits{k})" for k in range(BITS // 64)]
    return (f"100 * least(u_n_shingles, v_n_shingles) >= {SIMILARITY_PERCENT} * greatest(u_n_shingles, v_n_shingles) "
            f"and {' + '.join(different[:FIRST_LONGS])} <= {MAX_DIFFERENT_FIRST_BITS} "
            f"and {' + '.join(different)} <= {MAX_DIFFERENT_BITS}")


def _first_common_key() -> str:
    """Whether the key is the first of those that the two classes share.

    A chunk is a long of four 16-bit values. Folding the bits that differ into the lowest of each value
    counts the values that differ.
    """
    differing = "zip_with(u_chunks, v_chunks, (a, b) -> a ^ b)"
    for shift in (8, 4, 2, 1):
        differing = f"transform({differing}, x -> x | shiftrightunsigned(x, {shift}))"
    counts = f"transform({differing}, x -> bit_count(x & {0x0001000100010001}))"
    chunk, out = f"cast((key & {VALUES - 1}) / {CHUNK_VALUES} as int)", f"key & {CHUNK_VALUES - 1}"
    # Equal chunks share all of their keys, others only the one that leaves out the value that differs.
    return f"array_position(transform({counts}, n -> n <= 1), true) = {chunk} + 1 and (({out}) = 0 or {counts}[{chunk}] = 1)"
