"""Packing pieces of text into as few fixed-length training sequences as possible.

Bin completion works on the number of pieces of each length, so the search sees at most as many
figures as a sequence has tokens, whatever the corpus. It takes the longest piece left and enumerates,
longest first, the ways to fill the rest of its sequence, skipping those that another way dominates;
the one that wastes least so far prunes the others by their least possible waste. The best filling is
repeated while the pieces for it last. Best-fit decreasing gives a first plan, which the search has to
beat. Spark then numbers the pieces of each length and each number
says where the piece goes.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.session import new_output_dir

#: Rows numbered together in one task.
CHUNK_ROWS = 100_000


def best_filling(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The lengths, with how many of each, that fill ``room`` with the least waste."""
    lengths = sorted((length for length, n in counts.items() if n and length <= room), reverse=True)
    best, least = {}, room
    tried = set()
    # For each place in lengths: the tokens of that and all shorter pieces, which bound what can still be filled.
    left = np.cumsum([length * min(counts[length], room // length) for length in reversed(lengths)])[::-1].tolist()
    stack: list[tuple[int, int, tuple]] = [(room, 0, ())]
    while stack and least:
        rest, place, chosen = stack.pop()
        if rest < least:
            best, least = dict(chosen), rest
        while place < len(lengths) and lengths[place] > rest:
            place += 1
        # A state reached before, with the same pieces to come, is dominated by its first visit.
        if place == len(lengths) or (rest, place) in tried or rest - left[place] >= least:
            continue
        tried.add((rest, place))
        length = lengths[place]
        for n in range(min(counts[length], rest // length) + 1):  # the most of the longest is taken up first
            stack.append((rest - n * length, place + 1, (*chosen, (length, n)) if n else chosen))
    return best


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """A plan that puts each piece, longest first, where it leaves the least room; equal sequences are one entry."""
    groups: list[tuple[int, int, dict[int, int]]] = []  # (room, sequences, filling), least room first
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            at = bisect.bisect_left(groups, length, key=lambda x: x[0])
            room, times, filling = groups.pop(at) if at < len(groups) else (capacity, n, {})
            # A sequence that took a piece has the least room for the next one too, until it is full.
            each = min(n, room // length)
            used = min(times, n // each)
            if filling and used < times:
                bisect.insort(groups, (room, times - used, filling), key=lambda x: x[0])
            bisect.insort(groups, (room - each * length, used, {**filling, length: each}), key=lambda x: x[0])
            n -= used * each
    return [(times, filling) for _, times, filling in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, {length: pieces of it in each}) that hold all pieces."""
    counts = {length: n for length, n in counts.items() if n}
    first_plan = best_fit_decreasing(counts, capacity)
    to_beat, sequences = sum(times for times, _ in first_plan), 0
    tokens = sum(length * n for length, n in counts.items())
    plan = []
    while counts:
        if sequences - (-tokens // capacity) >= to_beat:
            return first_plan
        longest = max(counts)
        counts[longest] -= 1
        filling = best_filling(capacity - longest, counts)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in filling.items())
        for length, n in filling.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
            tokens -= times * n * length
        sequences += times
        plan.append((times, filling))
    return plan if sequences < to_beat else first_plan


def _placer(plan: list[tuple[int, dict[int, int]]]):
    """Turns (length, number within that length) into a sequence and an offset in it."""
    used: dict[int, int] = {}
    rows, sequence = [], 0  # length, first number, first sequence, pieces in each, offset of the first
    for times, filling in plan:
        offset = 0
        for length, n in filling.items():
            rows.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + times * n
            offset += n * length
        sequence += times
    rows.sort()
    length, first, sequences, each, offsets = np.array(rows, np.int64).reshape(-1, 5).T
    order = length << 44 | first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = np.searchsorted(order, own << 44 | number, "right") - 1
            turn, within = np.divmod(number - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array(sequences[at] + turn), pa.array(offsets[at] + within * own)],
                ["piece", "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Where each piece goes, in as few sequences of ``capacity`` as bin completion finds.

    Takes any table with a ``length`` from 1 to ``capacity``. Returns ``piece`` (a struct of its
    columns), ``sequence_id`` (from 0) and ``offset``; the pieces of a sequence leave no gaps.
    Repeated rows are pieces of their own. A length that is null or out of range is an error.
    """
    spark = pieces.sparkSession
    path = new_output_dir(spark, "pieces")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("bigint")).otherwise(
        F.raise_error(F.lit(f"lengths must be from 1 to {capacity}")).cast("bigint"))
    pieces.select(F.struct("*").alias("piece"), length.alias("length")).write.parquet(path)
    rows = spark.read.parquet(path).select(
        "piece", "length", F.col("_metadata.row_index").alias("row"),
        F.concat_ws("/", "_metadata.file_path", F.floor(F.col("_metadata.row_index") / CHUNK_ROWS)).alias("chunk"))
    sizes = rows.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not counts:
        plan: list = []
    else:
        plan = plan_sequences(counts, capacity)
    # A piece's number: those of its length in earlier chunks, then those before it in its own chunk.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    earlier = sizes.select("length", "chunk", F.coalesce(before, F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("row")) - 1
    numbered = (rows.withColumn("within", within).join(earlier, ["length", "chunk"])
                .select("piece", "length", (F.col("earlier") + F.col("within")).cast("bigint").alias("number")))
    schema = T.StructType([numbered.schema["piece"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(_placer(plan), schema)
