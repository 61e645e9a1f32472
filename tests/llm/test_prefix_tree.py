import random

import pytest

from reviewscope.llm.prefix_tree import conversation_paths, prefix_tree


def plain_tree(conversations):
    """Every node's figures, from the members of each distinct sequence of first turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, ids in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [leaf for leaf in subtree if not any(len(other) == len(leaf) + 1 and other[:len(leaf)] == leaf for other in subtree)]
        ends = [c for c in ids if len(conversations[c]) == len(node)]
        found[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, min(ends, default=None), len(ids), len(children), len(leaves),
                                      sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other))
    return found


def made_up_conversations(seed, count, words, longest):
    rng = random.Random(seed)
    return {c: [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randrange(longest + 1))] for c in rng.sample(range(1000), count)}


def built(spark, conversations):
    turns = spark.createDataFrame([(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = prefix_tree(conversation_paths(turns, ids)).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("conversations", [
    made_up_conversations(1, 60, ["", "a", "é👍"], 5),
    made_up_conversations(2, 150, [f"text {k}" for k in range(40)], 3),
    # A third of all conversations are the same, and the rest share its first turn.
    {c: [("user", "hello")] * (1 + (c % 3 > 0) * (c % 9)) for c in range(90)},
    {5: []}, {}], ids=["few texts", "many texts", "large groups", "no turns", "no conversations"])
def test_tree_equals_plain_reading(spark, conversations):
    assert built(spark, conversations) == plain_tree(conversations)


def test_one_very_long_conversation(spark):
    long = [("user", str(k)) for k in range(3000)]
    found = built(spark, {1: long, 2: long[:2000], 3: [*long[:2999], ("user", "other")]})
    assert len(found) == 3002
    assert found[1, 2000] == (1, 2, 3, 1, 2, 4 * 999 + 8) and found[1, 2001] == (1, None, 2, 1, 2, 4 * 999)


def test_missing_values(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (3, 5, "user", "b"), (3, 5, "a", "b")]
    tree = prefix_tree(conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in tree.collect()) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1), (3, 2, 1)]
