import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewscope.llm import repeated_text
from reviewscope.llm.repeated_text import remove_repeats, without_repeats


def brute_force(rows):
    """What is left of each text, by counting every string of 400 bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(text[k:k + 400] for text in texts for k in range(len(text) - 399))
    left = []
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if counts[text[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        spans = sum(1 for k in range(len(gone)) if gone[k] and (k == 0 or not gone[k - 1]))
        left.append((len(text), sum(gone), spans, bytes(x for x, y in zip(text, gone, strict=True) if not y)))
    return sorted(left)


def made_up_rows():
    rng = random.Random(21)
    new = lambda size: "".join(rng.choices("abcdefgh é", k=size))
    passages = [new(size) for size in (398, 399, 400, 401, 900, 2500)]
    rows = [(k, new(rng.choice([10, 390, 800])) + rng.choice(passages) + new(rng.choice([0, 300])) + rng.choice(passages)[rng.choice([0, 3]):]) for k in range(25)]
    near = new(3000)
    rows += [(100 + k, near[:at] + "X" + near[at + 1:]) for k, at in enumerate([5, 700, 701, 1090, 1500, 2995])]
    return rows + [(200, near), (200, near), (201, None), (202, ""), (None, passages[4]), (None, None), (203, "x" * 401), (204, "ab" * 700),
                   (205, "y" * 400), (206, new(37) * 40)]


@pytest.mark.parametrize("in_memory", [20_000, 2])
def test_equals_brute_force(documents, monkeypatch, in_memory):
    monkeypatch.setattr(repeated_text, "CONTENTS_IN_MEMORY", in_memory)
    rows = made_up_rows()
    found = without_repeats(documents(rows)).collect()
    assert sorted((r.n_bytes, sum(x.length for x in r.removed), len(r.removed), bytes(r.kept)) for r in found) == brute_force(rows)


def test_a_passage_across_the_pieces_of_a_very_long_text(documents):
    rng = random.Random(4)
    new = lambda size: "".join(rng.choices("abcdefghijklmnop", k=size))
    passage, edge = new(1000), 2 * repeated_text.BLOCK_BYTES
    found = without_repeats(documents([(1, new(edge - 600) + passage + new(5000)), (2, "!" + passage + "?")]), ["doc_id"]).collect()
    assert {r.document.doc_id: [tuple(x) for x in r.removed] for r in found} == {1: [(edge - 600, 1000)], 2: [(1, 1000)]}


def test_documents_keep_their_columns(documents):
    passage = "é" * 100 + "abc" * 100
    rows = {r.doc_id: r for r in remove_repeats(documents([(1, "ü" + passage), (2, "x" + passage + "end"), (3, None), (4, "")])).collect()}
    assert {k: (r.text, r.n_chars, r.lang) for k, r in rows.items()} == {1: ("ü", 1, "en"), 2: ("xend", 4, "en"), 3: (None, None, "en"), 4: ("", 0, "en")}


@pytest.mark.parametrize("in_memory", [20_000, 2])
def test_repeated_runs_of_51_words_go_however_short(documents, monkeypatch, in_memory):
    monkeypatch.setattr(repeated_text, "CONTENTS_IN_MEMORY", in_memory)
    rng = random.Random(51)
    new = lambda size: ["".join(rng.choices("abcdef", k=4)) for _ in range(size)]
    passages = [new(size) for size in (50, 51, 52, 65)]
    texts = [new(rng.choice([0, 30, 90])) + passages[k % 4][k % 3 // 2:] + new(rng.choice([0, 40])) for k in range(24)]
    counts = Counter(tuple(text[k:k + 51]) for text in texts for k in range(len(text) - 50))
    want = {}
    for doc_id, text in enumerate(texts):
        gone = {k + n for k in range(len(text) - 50) if counts[tuple(text[k:k + 51])] > 1 for n in range(51)}
        want[doc_id] = [word for k, word in enumerate(text) if k not in gone]
    assert sum(map(len, want.values())) < sum(map(len, texts))
    rows = [(doc_id, (" ", "\n ")[doc_id % 2].join(text)) for doc_id, text in enumerate(texts)]
    assert {r.doc_id: r.text.split() for r in remove_repeats(documents(rows)).collect()} == want


def test_empty_table(documents):
    assert without_repeats(documents([])).count() == 0
    assert remove_repeats(documents([])).count() == 0


def test_texts_without_id_are_told_apart_when_their_hashes_agree(spark, documents):
    rng = random.Random(9)
    passage, own = (" ".join(rng.choices("abcdefgh", k=300)) for _ in range(2))
    texts = [spark.range(120_000).select(F.concat(F.lit(text), F.col("id").cast("string")).alias(name)).withColumn("hash", F.hash(name))
             for text, name in ((passage, "repeating"), (own, "unique"))]
    pair = texts[0].join(texts[1], "hash").orderBy("repeating", "unique").first()
    found = without_repeats(documents([(None, pair.repeating), (None, pair.unique), (1, passage)]), ["text"]).collect()
    assert {r.document.text: bytes(r.kept).decode() for r in found} == {
        pair.repeating: pair.repeating[len(passage):], pair.unique: pair.unique, passage: ""}
