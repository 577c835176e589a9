"""Words of UTF-8 text as numpy arrays, many documents at a time.

A word is a maximal run of bytes other than the space and the control
characters 9 to 13.  Texts arrive as Arrow string columns; nothing here makes
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; a longer single document forms its own chunk

_SPACE = np.zeros(256, np.bool_)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so no power of it loses bits


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes, and where each row's text starts."""

    first_row: int
    data: np.ndarray      # uint8, all texts one after another
    starts: np.ndarray    # int64, one more entry than rows

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``chunk_bytes``; null counts as empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Words of a chunk in text order: 64-bit codes of their bytes, positions, and words per row."""

    codes: np.ndarray     # uint64, equal for equal words
    starts: np.ndarray    # int64, byte position in the chunk
    ends: np.ndarray
    per_row: np.ndarray   # int64

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted within the chunk."""
        return np.repeat(np.arange(len(self.per_row)), self.per_row)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection, so distinct codes stay distinct)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Find and code every word of a chunk; ``lower`` folds A-Z first."""
    data = _LOWER[texts.data] if lower else texts.data
    filled = np.empty(len(data) + 1, np.bool_)
    filled[-1] = False
    np.logical_not(_SPACE[data], out=filled[:-1])
    begins = filled[:-1].copy()
    begins[1:] &= ~filled[:-2]
    ends = filled[:-1] & ~filled[1:]
    edges = texts.starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = filled[edges]            # a word never runs on into the next text
    ends[edges - 1] = filled[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    per_row = np.diff(np.searchsorted(first, texts.starts))
    if not len(first):
        return Words(np.zeros(0, np.uint64), first, last, per_row)
    lengths = last - first
    letters = data[filled[:-1]]
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    codes = np.add.reduceat(BYTE_CODES[letters] * powers[place], at)
    return Words(mix(codes + lengths.astype(np.uint64)), first, last, per_row)


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` consecutive word codes, in order."""
    count = max(0, len(codes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(0xD1342543DE82EF95)
        out += codes[k:k + count]
    return mix(out)
