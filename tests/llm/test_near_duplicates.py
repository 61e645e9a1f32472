import itertools
import random
import re

from reviewscope.llm import near_duplicates
from reviewscope.operators.components import connected_components
from reviewscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(rows):
    """Groups by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(sets[k]), least[group[k]], rows[k][0] == least[group[k]]) for k in range(len(rows)))


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows, next_id = [], itertools.count(1)
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([1, 3, 5, 9, 40, 200]))
        rows.append((next(next_id), " ".join(base)))
        for _ in range(rng.randrange(6)):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            rows.append((next(next_id), rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < .3 else " ".join(copy)))
    return [*rows, (900, None), (901, ""), (902, " \t\n"), (903, "Ä ä"), (904, "ä ä"), (905, "  x")]


def test_groups_equal_brute_force(documents):
    rows = made_up_rows()
    found = near_duplicate_groups(documents(rows)).drop("text_hash").collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_repeated_and_missing_ids(documents):
    text = " ".join(f"word{k}" for k in range(30))
    found = near_duplicate_groups(documents([(None, text), (7, text), (7, "another text"), (7, "another text"), (None, "alone")])).collect()
    assert sorted((r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (1, 0, True), (1, 7, True), (1, 7, True), (26, 7, False), (26, 7, True)]


def test_one_of_each_group_stays(documents):
    text = " ".join(f"word{k}" for k in range(30))
    rows = [(3, text), (3, text), (2, f"{text} more"), (2, f"{text} else"), (None, text), (5, "alone"), (6, None), (7, ""), (None, "no id")]
    table = documents(rows)
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    found = sorted((r.doc_id or 0, (r.text or "")[-5:]) for r in kept.collect())
    assert found[1][0] == 2 and [*found[:1], *found[2:]] == [(0, "no id"), (5, "alone"), (6, ""), (7, "")]


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 150)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u int, v int")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in range(100, 150)}}


def test_documents_without_id_are_not_joined_with_each_others_classes(spark, documents, monkeypatch):
    rng = random.Random(9)
    rows = []
    for _ in range(40):
        words = [f"w{rng.randrange(10_000)}" for _ in range(100)]
        rows += [(None, " ".join(words)), (None, " ".join([*words, "more"]))]
    joined, own_texts = spark.sparkContext.accumulator(0), near_duplicates._own_texts

    def counted(batches):
        def passed():
            for batch in batches:
                joined.add(batch.num_rows)
                yield batch
        yield from own_texts(passed())

    monkeypatch.setattr(near_duplicates, "_own_texts", counted)
    found = near_duplicate_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    assert 0 < joined.value <= len(rows)
