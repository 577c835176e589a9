"""Repetition within a document, found with a suffix array over its words.

Neighbouring suffixes with a long common prefix mark repeated word sequences.
The longest repeat that starts at each word gives a span; the union of those
spans is the repeated part of the document.  A document is rejected when that
part covers too much of it, or when one repeat alone is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.suffixes import common_prefix, suffix_array
from tablewright.llm.words import Texts, Words, mix, text_chunks, words_of

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, np.bool_)
_IS_SYMBOL[list(SYMBOLS)] = True
_LEADS = (np.arange(256) & 0xC0) != 0x80                       # first byte of a character
_LEADS[[9, 10, 11, 12, 13, 32]] = False

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


@dataclass(frozen=True)
class Limits:
    """When a document counts as too short or too repetitive."""

    min_words: int = 20
    repeat_words: int = 8              # shortest repeat that counts, in words
    max_base_percent: int = 30         # repeated words, as a first coarse rule
    max_covered: float = 0.25          # repeated words, as the stricter suffix-array rule
    max_longest: float = 0.1           # words of the longest repeat, as a share of the document
    long_repeat: int = 50              # shorter repeats never count as too long


def repeats(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row: words inside repeats of at least ``shortest`` words, and the longest repeat.

    Rows of the chunk share one suffix array; a word's first key holds its row,
    so equal sequences of two documents never match.
    """
    rows = words.rows
    covered = np.zeros(len(words.per_row), np.int64)
    longest = np.zeros(len(words.per_row), np.int64)
    if not len(rows):
        return covered, longest
    order, _, levels = suffix_array(mix(words.codes + mix(rows.astype(np.uint64))))
    near = np.flatnonzero(_tied(levels, order, shortest))
    length = common_prefix(levels, order[near], order[near + 1])
    kept = length >= shortest
    near, length = near[kept], length[kept]
    reach = np.zeros(len(order), np.int64)          # longest repeat that starts at each word
    np.maximum.at(reach, order[near], length)
    np.maximum.at(reach, order[near + 1], length)
    np.maximum.at(longest, rows, reach)
    ends = np.maximum.accumulate(np.where(reach > 0, np.arange(len(reach)) + reach, 0))
    np.add.at(covered, rows, ends > np.arange(len(reach)))
    return covered, longest


def _tied(levels: list, order: np.ndarray, shortest: int) -> np.ndarray:
    """Slots whose suffix shares at least the deepest sorted prefix up to ``shortest`` with the next."""
    _, rank = [level for level in levels if level[0] <= shortest][-1]
    sorted_ranks = rank[order]
    return sorted_ranks[1:] == sorted_ranks[:-1]


def _per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[starts])


def _repeated_lines(texts: Texts) -> list[int]:
    raw, out = texts.data.tobytes(), []
    for start, end in zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist()):
        lines = [line for line in raw[start:end].split(b"\n") if line.strip()]
        out.append(len(lines) - len(set(lines)))
    return out


def measure(texts: Texts, shortest: int) -> dict[str, np.ndarray]:
    """The counts of ``COLUMNS`` for every row of a chunk."""
    words = words_of(texts)
    covered, longest = repeats(words, shortest)
    return {
        "n_words": words.per_row,
        "word_chars": _per_row(_LEADS[texts.data], texts.starts),
        "n_symbols": _per_row(_IS_SYMBOL[texts.data], texts.starts),
        "n_dup_lines": np.array(_repeated_lines(texts), np.int64),
        "n_repeat_words": covered,
        "longest_repeat": longest,
    }


def judge_repetition(docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Count words, symbols, repeated lines and repeated passages of each document, and judge it.

    Returns one row per input row: the key, the counts, ``base_failed`` (too few
    words, or too many of them repeated) and ``kept``.  A null or empty text has
    no words and is not kept.  Repeated rows and null keys are judged like any
    other row; other columns are ignored.
    """
    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    id_type = source.schema["key"].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found = measure(texts, limits.repeat_words)
                n, covered, longest = found["n_words"], found["n_repeat_words"], found["longest_repeat"]
                failed = (n < limits.min_words) | (100 * covered > limits.max_base_percent * n)
                kept = ~failed & (covered <= limits.max_covered * n) & (
                    (longest <= limits.long_repeat) | (longest <= limits.max_longest * n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(texts.first_row, texts.rows),
                     *(pa.array(found[name]) for name in COLUMNS), pa.array(failed), pa.array(kept)],
                    names=["key", *COLUMNS, "base_failed", "kept"])

    counts = ", ".join(f"{name} long" for name in COLUMNS)
    return source.mapInArrow(judged, f"key {id_type}, {counts}, base_failed boolean, kept boolean"
                             ).withColumnRenamed("key", key)
