"""Fill-in-middle training texts: a text's middle moves behind its beginning and end.

Two cuts split a text into prefix, middle and suffix at the ends of its lines,
words or characters.  The bytes of many texts are classed by what ends with
them, and a wavelet matrix over the classes counts the units before any place
and finds the place where the k-th unit ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import Texts, text_chunks

# What ends with a byte; a line's end also ends a word and a character.
CHARACTER, WORD, LINE = 1, 2, 3
UNITS = {"character": CHARACTER, "word": WORD, "line": LINE}
MARKERS = ("<P>", "<S>", "<M>")            # before the prefix, the suffix and the middle

_BLANK = np.isin(np.arange(256), [9, 11, 12, 13, 32])
_NEWLINE = 10


class WaveletMatrix:
    """Counts over a long sequence of small codes.

    Each level holds one bit of every code, in an order stably sorted by the
    higher bits, with the number of ones before every 64-bit word.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(np.bool_)
            packed = np.zeros((len(codes) // 64 + 1) * 8, np.uint8)
            packed[:-(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((bit, words, before, len(codes) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank_from(self, code: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` codes are ``code`` or larger."""
        low, high = np.zeros_like(places), places
        larger = np.zeros_like(places)
        for bit, words, before, zeros in self.levels:
            ones_low, ones_high = (
                before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                for at in (low, high))
            if code >> bit & 1:
                low, high = zeros + ones_low, zeros + ones_high
            else:
                larger += ones_high - ones_low
                low, high = low - ones_low, high - ones_high
        return larger + high - low

    def place_of(self, code: int, counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first places from ``low`` to ``high`` before which ``counts`` codes of that size lie, by bisection."""
        while np.any(low < high):
            middle = (low + high) // 2
            enough = self.rank_from(code, middle) >= counts
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def ends_of(texts: Texts) -> np.ndarray:
    """The class of every byte: 0 inside a character, else the largest unit that ends with it."""
    data = texts.data
    after = np.append(data[1:], np.uint8(_NEWLINE))
    ends = ((after & 0xC0) != 0x80).astype(np.uint8)
    ends[_BLANK[data] & ~_BLANK[after] & (after != _NEWLINE)] = WORD
    ends[data == _NEWLINE] = LINE
    ends[texts.starts[1:][np.diff(texts.starts) > 0] - 1] = LINE
    return ends


def cut_texts(texts: Texts, unit: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Per text: its units, and the characters before the first cut and between both cuts.

    The cuts lie after ``first`` and ``second`` units, each taken modulo the units plus one.
    """
    matrix = WaveletMatrix(ends_of(texts), 2)
    edges = matrix.rank_from(unit, texts.starts)
    units = np.diff(edges)
    cuts = np.sort([first % (units + 1), second % (units + 1)], axis=0)
    begins, stops = texts.starts[:-1], texts.starts[1:]
    places = [begins, *(matrix.place_of(unit, edges[:-1] + cut, begins, stops) for cut in cuts)]
    characters = [matrix.rank_from(CHARACTER, place) for place in places]
    return np.stack([units, characters[1] - characters[0], characters[2] - characters[1]])


def _cuts(unit: int) -> Callable[..., Column]:
    """``cut_texts`` as a column function of text and draws."""
    def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        first, second = (draw.to_numpy(zero_copy_only=False) for draw in (first, second))
        parts = [np.zeros((3, 0), np.int64)]
        for chunk in text_chunks(text):
            rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
            parts.append(cut_texts(chunk, unit, first[rows], second[rows]))
        return pa.StructArray.from_arrays([pa.array(part) for part in np.concatenate(parts, 1)],
                                          ["n", "prefix_chars", "middle_chars"])

    return F.arrow_udf(cuts, "n long, prefix_chars long, middle_chars long")


def _draw(key: Column, seed: int, number: int) -> Column:
    """An even 32-bit number that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", seed: int = 7,
                   changed_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange every whole text for fill-in-middle training.

    ``form`` says how: ``psm`` puts prefix, suffix and middle behind their markers,
    ``spm`` puts the suffix first, ``plain`` leaves the text as it is.  Plain are
    empty texts, texts that hold a marker themselves, and those beyond
    ``changed_percent``.  Cuts and forms depend on the seed and the key alone, so
    reruns and repeated rows agree; a null key counts as an empty one, a null text
    as an empty text.  Units are ``line``, ``word`` (with the blanks behind it) or
    ``character``.

    Returns one row per input row: the key, ``n`` (units), ``form``, ``prefix_chars``
    and ``middle_chars`` (null if plain) and ``output``.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    draws = [_draw(F.col("key"), seed, number) for number in range(4)]
    cut = rows.select("key", "text", _cuts(UNITS[unit])("text", draws[0], draws[1]).alias("cut"))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (draws[2] % 100 >= changed_percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    formed = cut.select("key", "text", "cut.*", form.alias("form"))
    before, between = F.col("prefix_chars"), F.col("middle_chars")
    prefix, middle, suffix = (F.concat(F.lit(marker), part) for marker, part in zip(MARKERS[::2] + MARKERS[1:2], (
        F.substring("text", F.lit(1), before), F.substring("text", before + 1, between),
        F.substring("text", before + between + 1, F.length("text")))))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    changed = F.col("form") != "plain"
    return formed.select(F.col("key").alias(key), "n", "form", F.when(changed, before).alias("prefix_chars"),
                         F.when(changed, between).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    def part(marker: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    before, after, between = MARKERS
    return (F.when(form == "psm", F.concat(part(before, after), part(between, None), part(after, between)))
            .when(form == "spm", F.concat(part(before, between), part(between, None), part(after, before)))
            .otherwise(output))
