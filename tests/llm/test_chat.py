import itertools
import random

from hypothesis import given
from hypothesis import strategies as st

from reviewscope.llm import chat
from reviewscope.llm.chat import escape, fold_events, learned_text, parse_chat, render_chats, unescape

EVENT = "conv_id bigint, sequence bigint, turn bigint, kind string, role string, text string, start bigint, length bigint"
MARKS = ["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "\n", "<", "[", "user", "é", "|>", "s>"]


@given(st.lists(st.sampled_from(MARKS)).map("".join))
def test_escaping_is_reversible(text):
    hidden = escape(text)
    assert unescape(hidden) == text
    assert not any(mark in hidden for mark in MARKS[:6])


def test_events_fold_and_render(spark):
    # Invented conversations.
    rng = random.Random(6)
    want, events = {}, []
    for conv in range(30):
        sequence = itertools.count()
        turns = []
        for turn in range(rng.randrange(1, 7)):
            role, text = ["user", "assistant", "sys\\n\ntem"][turn % 3], ""
            for _ in range(rng.randrange(1, 9)):
                kind, piece = rng.choice(["delta", "delta", "edit", "regenerate"]), "".join(rng.choices(MARKS, k=2))
                start, length = rng.randrange(len(text) + 1), rng.randrange(4)
                events.append((conv, next(sequence), turn, kind, role, piece, start, length))
                text = {"delta": text + piece, "edit": text[:start] + piece + text[start + length:], "regenerate": piece}[kind]
            turns.append((role, text))
        want[conv] = turns
    log = spark.createDataFrame(events, EVENT).repartition(5)
    rows = render_chats(fold_events(log)).collect()
    assert {r.conv_id: parse_chat(r.formatted) for r in rows} == want
    for r in rows:
        assert learned_text(r.formatted, r.loss_spans) == "".join(text for role, text in want[r.conv_id] if role == "assistant")


def test_nulls_and_an_empty_log(spark):
    rows = [(None, 1, None, "delta", None, None, None, None), (None, 1, None, "delta", None, "x", None, None), (1, 0, 0, "edit", "assistant", "new", None, None)]
    found = render_chats(fold_events(spark.createDataFrame(rows, EVENT))).collect()
    assert {r.conv_id: parse_chat(r.formatted) for r in found} == {None: [("", "x")], 1: [("assistant", "new")]}
    assert render_chats(fold_events(spark.createDataFrame([], EVENT))).count() == 0


def test_a_long_conversation_is_folded_by_several_tasks(spark, monkeypatch):
    # Invented messages.
    events = spark.createDataFrame([(1, 2 * turn + k, turn, "delta", "user", f"{turn}.", None, None) for turn in range(100) for k in range(2)], EVENT)
    tasks, fold = spark.sparkContext.accumulator(0), chat._fold

    def counted(batches):
        folded = list(fold(batches))
        tasks.add(bool(folded))
        yield from folded

    monkeypatch.setattr(chat, "_fold", counted)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        [row] = fold_events(events).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [m.text for m in row.messages] == [f"{turn}.{turn}." for turn in range(100)]
    assert tasks.value > 1
