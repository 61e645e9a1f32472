"""Token ids of texts, by a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's pre-tokenizer splits texts; no token crosses such a part.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The vocabulary in ``ranks_path``; it is read once by each Python process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def default_ranks_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names; every executor needs it at that path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_pieces(documents: DataFrame, ranks_path: str, most: int, end_id: int, keep: list[str] | None = None) -> DataFrame:
    """The token ids of every document, each ended by ``end_id``, in pieces of at most ``most``.

    A document that fits is one piece. A longer one is cut into pieces of ``most`` tokens, except that
    the first has what remains. Returns ``document`` (a struct of its columns, or of those in
    ``keep``), ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text is one piece that holds ``end_id`` alone.
    """
    table = documents.select(F.struct(*(keep or documents.columns)).alias("document"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, pieces, starts, lengths, parts = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    bounds = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
                    for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        parts.append(ids[start:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("document").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                    ["document", "piece", "start", "length", "ids"])

    schema = T.StructType([table.schema["document"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return table.mapInArrow(cut, schema)
