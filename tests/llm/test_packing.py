import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewscope.llm.packing import pack, plan_sequences
from reviewscope.llm.tokens import default_ranks_path, token_pieces


def fewest(lengths, capacity):
    """The fewest sequences, by trying every assignment."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for n, room in enumerate(rooms):
            if room >= lengths[k]:
                place(k + 1, [*rooms[:n], room - lengths[k], *rooms[n + 1:]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_plans_are_near_the_fewest():
    rng = random.Random(4)
    extra = 0
    for _ in range(60):
        lengths = sorted(rng.choices(range(1, 21), k=8), reverse=True)
        plan = plan_sequences({x: lengths.count(x) for x in lengths}, 20)
        packed = list(itertools.chain(*([length] * (n * times) for times, filling in plan for length, n in filling.items())))
        assert sorted(packed, reverse=True) == lengths
        assert all(sum(length * n for length, n in filling.items()) <= 20 for _, filling in plan)
        extra += sum(times for times, _ in plan) - fewest(lengths, 20)
    assert extra <= 3


def test_pieces_of_few_lengths_take_no_more_than_best_fit_decreasing():
    counts = {382: 306, 210: 138, 141: 116}
    plan = plan_sequences(counts, 1024)
    assert sum(times for times, _ in plan) <= 168
    assert {length: sum(times * filling.get(length, 0) for times, filling in plan) for length in counts} == counts


def test_many_pieces_reach_the_lower_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(6, 1, 50_000).astype(int) + 1, 1024)
    plan = plan_sequences({int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}, 1024)
    bound = max(-(-int(lengths.sum()) // 1024), int((lengths > 512).sum()))
    assert sum(times for times, _ in plan) <= 1.002 * bound + 1


def test_round_trip_of_token_ids(documents):
    rng = random.Random(9)
    texts = [None, "", "a", "it's <|endoftext|> \n\n  Größe 123", *("word " * rng.randrange(120) for _ in range(40)), "x" * 5000]
    table = documents([(k // 2, text) for k, text in enumerate(texts)])
    packed = pack(token_pieces(table, default_ranks_path(), 64, 2), 64)
    rows = packed.select("piece.document.text", "piece.*", "sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts)
    found, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault((r.document.doc_id, r.text), []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == 64 or r.piece == 0
    assert sorted(found.values()) == whole
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in itertools.pairwise(places)) and sum(places[-1]) <= 64


def test_empty_table_and_wrong_lengths(spark, documents):
    assert pack(token_pieces(documents([]), default_ranks_path(), 64, 2), 64).count() == 0
    with pytest.raises(Exception, match="lengths must be"):
        pack(spark.range(1).select(F.lit(65).alias("length")), 64)
