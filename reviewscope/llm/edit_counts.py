"""Token counts that follow edits by encoding only what they touch.

A text is cut into segments at single spaces between other characters. No token crosses such a space,
so the text's tokens are those of its segments. Each document keeps a segment tree: its leaves hold the
characters and tokens of the segments, every other node the sums of the two below it. An edit finds its
segments by descending the tree, encodes them anew with the neighbours whose border it may move, and
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.tokens import load_encoding

SEGMENT_CHARACTERS = 512
_BORDER = re.compile(r"(?<=\S) (?=\S)")

TREE = T.StructType([T.StructField("characters", T.ArrayType(T.LongType())), T.StructField("tokens", T.ArrayType(T.LongType()))])


def _segments(text: str) -> list[str]:
    """The text cut at the first border after every ``SEGMENT_CHARACTERS`` characters."""
    cuts = [0]
    while found := _BORDER.search(text, cuts[-1] + SEGMENT_CHARACTERS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """Characters and tokens of a text's segments, as heap-ordered trees: node k sums 2k and 2k + 1."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        segments = _segments(text)
        leaves = 1 << (len(segments) - 1).bit_length()
        tree = cls([0] * 2 * leaves, [0] * 2 * leaves)
        tree.characters[leaves:leaves + len(segments)] = map(len, segments)
        tree.tokens[leaves:leaves + len(segments)] = [len(encoding.encode_ordinary(x)) for x in segments]
        for k in range(leaves - 1, 0, -1):
            tree._sum(k)
        return tree

    def _sum(self, k: int) -> None:
        self.characters[k] = self.characters[2 * k] + self.characters[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last one with any, if past the end) and its start."""
        k, start = 1, 0
        place = max(0, min(place, self.characters[1] - 1))
        while k < len(self.characters) // 2:
            k *= 2
            if place >= start + self.characters[k]:
                start += self.characters[k]
                k += 1
        return k, start

    def edit(self, text: str, start: int, length: int, new: str, encoding: tiktoken.Encoding) -> tuple[str, int]:
        """Replace ``length`` characters from ``start``; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        # A border stays one as long as its space and the characters beside it stay together.
        first, a = self._leaf(start - 2)
        last, b = self._leaf(end + 1)
        b += self.characters[last]
        changed = text[a:start] + new + text[end:b]
        text = text[:start] + new + text[end:]
        segments = _segments(changed)
        if len(segments) > 2 * (last - first + 1) + 8:  # so much is new that the leaves would grow out of size
            tree = TokenTree.of(text, encoding)
            self.characters, self.tokens = tree.characters, tree.tokens
            return text, len(text)
        counts = [(len(x), len(encoding.encode_ordinary(x))) for x in segments]
        for leaf in range(first, last + 1):
            own = counts[:1] if leaf < last else counts
            counts = counts[len(own):]
            self.characters[leaf], self.tokens[leaf] = sum(x for x, _ in own), sum(x for _, x in own)
        while first > 1:
            first, last = first // 2, last // 2
            for k in range(first, last + 1):
                self._sum(k)
        return text, len(changed)


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, text, tree, n_tokens) of every row; a null text counts as empty. Control strings are plain text."""
    kind = documents.schema["doc_id"].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                trees = [TokenTree.of(text or "", encoding) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), _trees(trees), pa.array([x.n_tokens for x in trees], pa.int64())],
                    ["doc_id", "text", "tree", "n_tokens"])

    fields = [T.StructField("doc_id", kind), T.StructField("text", T.StringType()), T.StructField("tree", TREE), T.StructField("n_tokens", T.LongType())]
    return documents.select("doc_id", "text").mapInArrow(count, T.StructType(fields))


def _trees(trees: list[TokenTree]) -> pa.Array:
    numbers = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array([x.characters for x in trees], numbers), pa.array([x.tokens for x in trees], numbers)], ["characters", "tokens"])


def apply_edits(counted: DataFrame, ranks_path: str) -> DataFrame:
    """Counted documents after their edits, with ``n_encoded``: the characters that were encoded for them.

    Takes rows of ``count_tokens`` with ``edits``: an array of (``start``, ``length``, ``text``) in the
    order to apply, each replacing ``length`` characters from ``start`` on. Places past the end mean the
    end, a null text is empty and no edits leave a document as it is.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts, trees, encoded = [], [], []
                for row in part.select(["text", "tree", "edits"]).to_pylist():
                    text, tree, size = row["text"] or "", TokenTree(row["tree"]["characters"], row["tree"]["tokens"]), 0
                    for edit in row["edits"] or []:
                        text, n = tree.edit(text, edit["start"] or 0, edit["length"] or 0, edit["text"] or "", encoding)
                        size += n
                    texts.append(text)
                    trees.append(tree)
                    encoded.append(size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), _trees(trees), pa.array([x.n_tokens for x in trees], pa.int64()), pa.array(encoded, pa.int64())],
                    ["doc_id", "text", "tree", "n_tokens", "n_encoded"])

    table = counted.select("doc_id", "text", "tree", "edits")
    return table.mapInArrow(apply, T.StructType([*table.select("doc_id", "text", "tree").schema, T.StructField("n_tokens", T.LongType()), T.StructField("n_encoded", T.LongType())]))
