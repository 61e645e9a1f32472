import random
import re

import pytest

from reviewscope.llm import decontamination
from reviewscope.llm.decontamination import benchmark_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        want = words(passage)
        width = min(13, len(want))
        for k in range(len(want) - width + 1) if want else ():
            for at in range(len(own) - width + 1):
                if own[at:at + width] == want[k:k + width]:
                    hit |= set(range(at, at + width))
                    found.add(item)
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_matches_equal_brute_force(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    pool = [f"word{k}" for k in range(30)] + ["é", "Straße", "x9"]
    items = [(k, " ".join(rng.choices(pool, k=rng.choice([1, 4, 12, 13, 14, 40])))) for k in range(12) if k != 3]
    items += [(3, ""), (50, None), (51, "-- !"), (52, items[5][1])]
    items = [x for x in items if len(words(x[1])) != 1] + [(60, "Solitaire")]
    rows = []
    for k in range(60):
        text = rng.choices(pool, k=rng.choice([0, 5, 30, 300]))
        if rng.random() < .6:
            passage = words(rng.choice(items)[1])
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[rng.choice([0, 0, 1]):]
        rows.append((k, rng.choice([" ", ", ", "\n"]).join(text).title() if k % 3 else " ".join(text)))
    rows += [(100, None), (101, ""), (102, "solitaire"), (102, "solitaire")]
    found = benchmark_matches(documents(rows), spark.createDataFrame(items, "item_id bigint, text string"), ["doc_id"])
    got = sorted((r.document.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect())
    assert got == sorted((doc_id, *brute_force(text, items)) for doc_id, text in rows)


def test_filter_keeps_the_columns_of_clean_documents(spark, documents):
    passage = " ".join(f"t{k}" for k in range(15))
    table = documents([(1, passage), (2, "clean text"), (3, None)]).withColumnRenamed("source", "items")
    benchmark = spark.createDataFrame([(9, passage)], "item_id bigint, text string")
    kept = remove_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert remove_contaminated(table, benchmark.limit(0)).count() == 3
    assert remove_contaminated(table.limit(0), benchmark).count() == 0
