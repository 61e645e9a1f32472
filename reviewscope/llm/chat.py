r"""Chat transcripts from event logs: fold each conversation's events, then render it for training.

A log row is one event: ``conv_id``, ``sequence`` (order within the conversation), ``turn`` (the
message it is about), ``kind``, ``role``, ``text``, ``start`` and ``length``. The kinds are

* ``delta``: ``text`` is added to the message;
* ``edit``: ``text`` replaces ``length`` characters of the message from ``start`` on;
* ``regenerate``: what the message held is discarded, and later events write it anew.

A rendered message is ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line end. A
control string inside a text gets a backslash after its first character (``<\|im_end|>``), one more if
it has some already, which reading back takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that chat templates use as marks; none is left as it is inside a text.
_CONTROL = re.compile(r"([<\[])(\\*)(\|\w*\|>|/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|\w*\|>|/?s>|/?INST\]|</?SYS>>)")
_MESSAGE = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Message:
    """The pieces of a message's text so far; they are joined only for an edit or at the end."""

    def __init__(self):
        self.role, self.parts = "", []

    def text(self) -> str:
        self.parts = ["".join(self.parts)]
        return self.parts[0]

    def apply(self, event: dict) -> None:
        text = event["text"] or ""
        self.role = event["role"] or self.role
        if event["kind"] == "regenerate":
            self.parts = [text]
        elif event["kind"] == "edit":
            old, start = self.text(), event["start"] or 0
            self.parts = [old[:start], text, old[start + (event["length"] or 0):]]
        elif event["kind"] == "delta":
            self.parts.append(text)
        else:
            raise ValueError(f"unknown kind of event: {event['kind']}")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted events to one row per message; a message's events may run over several batches."""
    schema, current, message = None, None, None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [schema.field("conv_id").type, schema.field("turn").type, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["conv_id", "turn", "role", "text"])

    for batch in batches:
        schema, rows = batch.schema, []
        for event in batch.to_pylist():
            if message is None or (event["conv_id"], event["turn"]) != current:
                if message:
                    rows.append((*current, message.role, message.text()))
                current, message = (event["conv_id"], event["turn"]), _Message()
            message.apply(event)
        if rows:
            yield finished(rows)
    if message:
        yield finished([(*current, message.role, message.text())])


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, messages): the final messages of every conversation, by turn.

    An event changes only the message of its turn, so each message is folded on its own, event by event,
    and only finished messages are brought together. A null text is empty, a role stays until an event
    names another, events of equal sequence apply in order of kind and text, and events without
    ``conv_id`` are one conversation.
    """
    kinds = [events.schema[name].dataType.simpleString() for name in ("conv_id", "turn")]
    messages = (events.select("conv_id", "sequence", "turn", "kind", "role", "text", "start", "length").repartition("conv_id", "turn")
                .sortWithinPartitions("conv_id", "turn", "sequence", "kind", "text")
                .mapInArrow(_fold, f"conv_id {kinds[0]}, turn {kinds[1]}, role string, text string"))
    # A missing turn comes last.
    in_order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")))
    return messages.groupBy("conv_id").agg(F.transform(in_order, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("messages"))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = [], []
        for messages in batch.column("messages").to_pylist():
            parts, own, size = [], [], 0
            for message in messages or []:
                head = f"<|im_start|>{_escape_role(message['role'] or '')}\n"
                text = escape(message["text"] or "")
                if message["role"] == "assistant":
                    own.append({"start": size + len(head), "end": size + len(head) + len(text)})
                parts += [head, text, "<|im_end|>\n"]
                size += len(head) + len(text) + len(parts[-1])
            texts.append("".join(parts))
            spans.append(own)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, kind)],
                                         ["conv_id", "formatted", "loss_spans"])


def render_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of conversations with ``messages``.

    ``loss_spans`` are the characters of ``formatted`` that a model learns to write: the texts of the
    assistant, without marks. A null role or text is empty; no messages give an empty string.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.select("conv_id", "messages").mapInArrow(
        _render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a rendered conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


def learned_text(formatted: str, loss_spans: list[dict]) -> str:
    """All text under the loss mask, as the assistant wrote it."""
    return "".join(unescape(formatted[span["start"]:span["end"]]) for span in loss_spans)
