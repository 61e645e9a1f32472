"""Text columns of Arrow batches as byte arrays, and hashes of their words.

Operators that read every byte of a corpus work on whole Arrow batches with NumPy. A batch is cut
into blocks of whole rows of a few megabytes, so working memory follows the block size (or the
longest single text), not the batch. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LANES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

#: ASCII upper case to lower case, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words that are runs of digits, lower-case ASCII letters and non-ASCII characters.
WORD_CHARACTERS = np.zeros(256, bool)
WORD_CHARACTERS[0x30:0x3A] = WORD_CHARACTERS[0x61:0x7B] = WORD_CHARACTERS[0x80:] = True


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a batch: their UTF-8 bytes and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, values = column.buffers()
    if len(column) == 0 or values is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(starts, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of whole rows of about ``block_bytes``; a longer text is a block of its own."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(block: Block, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the block's lower-cased words, and the n + 1 word offsets of its rows.

    ``characters`` tells which lower-cased bytes belong to words. Words never cross rows.
    """
    lowered = LOWER[block.data]
    inside = characters[lowered]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    row_starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    before[row_starts] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(block) + 1, np.int64)
    begins = np.searchsorted(starts, block.offsets)
    letters = lowered[inside]
    places = np.cumsum(inside)[starts] - 1  # of each word's first byte among the letters
    lengths = np.diff(np.append(places, len(letters)))
    within = np.arange(len(letters)) - np.repeat(places, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers[within], places)), begins


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes; runs may cross rows."""
    runs = len(words) - size + 1
    if runs < 1:
        return np.zeros(0, np.uint64)
    total = words[:runs] * _LANES[0]
    for place in range(1, size):
        total += words[place:place + runs] * _LANES[place]
    return mix(total + np.uint64(size))


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles, words split at white space.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words, begins = word_hashes(block, NOT_SPACE)
    runs = shingle_hashes(words, size)
    sets = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if end - begin >= size:
            found = np.sort(runs[begin:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > begin:
            sets.append(shingle_hashes(words[begin:end], end - begin))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
