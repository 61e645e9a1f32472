import random

import pytest
from pyspark.sql import functions as F

from reviewscope.llm.fingerprints import containment, merged, similarity, with_fingerprints


def shingles(text):
    data = text.encode()
    return {data[k:k + 8] for k in range(max(1, len(data) - 7))} if data else set()


def test_estimates_follow_the_full_sets(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnop éß"
    rows = []
    for k in range(40):
        a = "".join(rng.choices(letters, k=20_000))
        cut = rng.randrange(len(a))
        rows.append((k, a, a[cut:] + "".join(rng.choices(letters, k=rng.randrange(5000)))))
    table = with_fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), {"a": "fa", "b": "fb"})
    found = table.select("id", similarity("fa", "fb").alias("s"), containment("fb", "fa").alias("c")).collect()
    for r in found:
        a, b = map(shingles, rows[r.id][1:])
        assert abs(r.s - len(a & b) / len(a | b)) < .07
        assert abs(r.c - len(a & b) / len(b)) < .12


def test_short_empty_and_equal_texts(spark):
    texts = [None, "", "a", "aa", "a\0", "12345678", "some short text", "some short text"]
    rows = with_fingerprints(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string"), {"text": "f"})
    found = [r.f for r in rows.orderBy("id").collect()]
    assert found[0] == found[1] == "" and found[6] == found[7] and len(set(found)) == 6
    pairs = rows.alias("l").join(rows.alias("r"), F.expr("l.id = r.id - 1")).orderBy("l.id").select(similarity("l.f", "r.f").alias("s"))
    assert [r.s for r in pairs.collect()] == [1, 0, 0, 0, 0, 0, 1]


def test_parts_merge_into_the_whole(spark):
    text = "".join(random.Random(1).choices("abcdef", k=4000))
    table = with_fingerprints(spark.createDataFrame([(text[:2007], text[2000:], text)], "a string, b string, c string"), {"a": "a_", "b": "b_", "c": "c_"})
    row = table.select(merged("a_", "b_").alias("m"), "c_").first()
    assert row.m == row.c_


def test_clashing_names(spark):
    with pytest.raises(ValueError):
        with_fingerprints(spark.createDataFrame([("a", "b")], "text string, f string"), {"text": "f"})
