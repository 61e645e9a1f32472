import random

import numpy as np

from reviewscope.llm.quality import held_out, isotonic, quality_scores, train_quality_model


def made_up_texts(n):
    """Invented sentences (quality 1) and invented noise (quality 0)."""
    rng = random.Random(2)
    for k in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 120))]
        good = rng.random() < .7
        yield k, " ".join(words) + "." if good else " | ".join(w.upper() + "%%" for w in words), int(good)


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rows = list(made_up_texts(600))
    table = documents([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "no id"), (1002, "x" * 3_000_000)])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (7777, 0)], "doc_id bigint, quality int")
    model = train_quality_model(table, labels.where(~held_out()))
    found = {r.doc_id: r for r in quality_scores(table, model, ["doc_id"]).select("document.doc_id", "score", held_out("document.doc_id").alias("held_out")).collect()}
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found.values())
    assert found[1000].score == found[1001].score
    tested = [(found[k].score >= .5) == bool(label) for k, _, label in rows if found[k].held_out]
    assert len(tested) > 150 and np.mean(tested) > .97


def test_without_usable_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    table = documents([(1, "some text")])
    assert quality_scores(table, train_quality_model(table, labels)).first().score == 0.5
    assert quality_scores(table.limit(0), train_quality_model(table.limit(0), labels)).count() == 0


def test_isotonic_levels():
    assert isotonic(np.array([0., 3, 1, 4]), np.array([2, 3, 4, 4])).tolist() == [0, 4 / 7, 4 / 7, 1]
