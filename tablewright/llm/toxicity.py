"""Toxic text found by compression distance.

Two zstandard dictionaries differ only in what toxic text adds to ordinary text:
the words and phrases typical of it.  (A dictionary trained on whole toxic texts
holds mostly ordinary fragments, which hide the few words that matter.)
A window of words that the toxic dictionary compresses better than the ordinary
one speaks for toxicity; a small logistic model, calibrated on labelled texts
that the dictionaries have not seen, turns a document's gains into a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAMPLE_ROWS = 12_000          # most labelled texts that a fit reads, each whole,
SAMPLE_BYTES = 32 << 20       # and most bytes of text; the driver holds them
DICTIONARY_BYTES = 8192
WINDOW_WORDS = 8
LEVEL = 6
THRESHOLD = 0.3               # score from which a document counts as toxic
MOST_CLEAN_LOST = 0.05        # share of ordinary texts beyond a model's own cut
TIMES_USUAL = 12              # how much more frequent a typical piece of toxic text is there
_PIECE_BYTES = range(3, 41)
_GAP = bytes(_PIECE_BYTES.stop)                  # between texts, so that no piece runs over their ends
_IN_WORD = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
_FACTOR = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class ToxicityModel:
    """Raw dictionary contents of equal length, and the weights of a document's features."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray        # the first is the constant
    cut: float = THRESHOLD     # score from which a filter rejects texts, losing few ordinary ones

    def scores(self, features: np.ndarray) -> np.ndarray:
        sums = self.weights[0] + (features - self.centre) / self.scale @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                    write_checksum=False, write_dict_id=False).compress


def text_windows(text: str) -> list[bytes]:
    words = text.lower().encode().split()
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def features_of(text: str, ordinary: Callable[[bytes], bytes], toxic: Callable[[bytes], bytes]) -> list[float]:
    """Bytes that the toxic dictionary saves over a text's windows: largest, summed, mean and frequent."""
    gains = sorted((len(ordinary(w)) - len(toxic(w)) for w in text_windows(text)), reverse=True) or [0]
    saved = sum(g for g in gains if g > 0)
    return [gains[0], sum(gains[:3]), np.log1p(saved), saved / len(gains),
            sum(g >= 4 for g in gains) / len(gains), sum(g >= 6 for g in gains) / len(gains),
            np.log1p(len(gains))]


def _word_starts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, spaced as in windows, and the places where words start."""
    spaced = (b" ".join(text.lower().replace("\0", " ").encode().split()) for text in texts)
    data = np.frombuffer(_GAP + b"".join(text + _GAP for text in spaced), np.uint8)
    in_word = _IN_WORD[data]
    return data, np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1


def toxic_pieces(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words, word beginnings and phrases typical of toxic text, the most frequent last.

    A piece starts with a word and may run over several, so short words and
    phrases of ordinary words count too.  A use counts once for each different
    text before it, so copies of one text add nothing.  A piece is typical if it
    is ``TIMES_USUAL`` times as frequent as in ordinary texts and has more uses
    than chance gives to any piece; it is then extended while that loses few uses.
    """
    data, places = _word_starts(toxic)
    usual_data, usual_places = _word_starts(ordinary)
    if not len(places):
        return []
    ratio = (len(usual_places) + 1) / len(places)
    least = max(3, 2 * np.log(len(places)) / np.log(1 + ratio))
    before = np.zeros(len(places), np.uint64)
    for back in range(1, 7):
        before = before * np.uint64(257) + data[places - back]
    before *= _FACTOR
    codes, usual_codes = np.zeros(len(places), np.uint64), np.zeros(len(usual_places), np.uint64)
    uses: dict[bytes, int] = {}
    for size in range(1, _PIECE_BYTES.stop):                 # only frequent pieces are followed further
        codes = codes * _FACTOR + data[places + size - 1]
        usual_codes = usual_codes * _FACTOR + usual_data[usual_places + size - 1]
        _, first = np.unique(codes ^ before, return_index=True)
        found, counts = np.unique(codes[first], return_counts=True)
        found, counts = found[counts >= least], counts[counts >= least]
        if not len(found):
            break
        kinds = np.minimum(np.searchsorted(found, codes), len(found) - 1)
        on = (found[kinds] == codes) & (data[places + size - 1] != 0)
        places, codes, before, kinds = places[on], codes[on], before[on], kinds[on]
        usual_kinds = np.minimum(np.searchsorted(found, usual_codes), len(found) - 1)
        on = (found[usual_kinds] == usual_codes) & (usual_data[usual_places + size - 1] != 0)
        usual_places, usual_codes, usual_kinds = usual_places[on], usual_codes[on], usual_kinds[on]
        if size in _PIECE_BYTES:
            typical = np.bincount(usual_kinds, minlength=len(found)) * TIMES_USUAL < counts * ratio
            for kind, example in zip(*np.unique(kinds, return_index=True)):
                if typical[kind]:
                    uses[data[places[example]:places[example] + size].tobytes()] = int(counts[kind])
    longer: dict[bytes, list[bytes]] = {}
    for piece in uses:
        longer.setdefault(piece[:-1], []).append(piece)
    chosen = set()
    for piece in uses:
        if any(piece[:size] in uses for size in range(_PIECE_BYTES.start, len(piece))):
            continue
        while piece in longer:
            best = max(longer[piece], key=lambda other: (uses[other], other))
            if uses[best] < 0.8 * uses[piece]:
                break
            piece = best
        chosen.add(piece)
    return sorted((piece for piece in chosen if not any(b" " + other.rstrip() in piece for other in chosen)),
                  key=lambda piece: (uses[piece], piece))


def _trained(texts: list[str]) -> bytes:
    """A zstandard dictionary of the texts; their last bytes where they are too few to train one."""
    samples = [window for text in texts for window in text_windows(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _calibrated(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression with a small penalty, by Newton steps."""
    centre, scale = features.mean(0), features.std(0) + 1e-9
    inputs = np.c_[np.ones(len(features)), (features - centre) / scale]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (chance - labels) + weights)
    return centre, scale, weights


def fit_from_texts(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train dictionaries on every other text of each class and calibrate on the rest."""
    toxic = [text for text, label in zip(texts, labels) if label]
    ordinary = [text for text, label in zip(texts, labels) if not label]
    base = _trained(ordinary[::2])
    added = b" ".join([b"", *toxic_pieces(toxic[::2], ordinary[::2])])[-DICTIONARY_BYTES:]
    added += bytes(8)                                     # zstandard finds no match that starts in the last bytes
    contents = base + bytes(len(added)), base + added     # equal offsets, so shared parts cost the same
    held = toxic[1::2] + ordinary[1::2]
    if not held:
        return ToxicityModel(*contents, np.zeros(7), np.ones(7), np.array([-50.0, *[0.0] * 7]))
    pair = [_compressor(content or b"\0" * 8) for content in contents]
    features = np.array([features_of(text, *pair) for text in held])
    truth = np.r_[np.ones(len(toxic[1::2])), np.zeros(len(ordinary[1::2]))]
    model = ToxicityModel(*contents, *_calibrated(features, truth))
    usual = model.scores(features[truth == 0])
    return replace(model, cut=float(np.quantile(usual, 1 - MOST_CLEAN_LOST)) + 1e-9) if len(usual) else model


def held_out(key: Column) -> Column:
    """Rows whose labels no fit may use: a fixed quarter of all keys."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fit on labelled documents outside the held-out quarter: ``SAMPLE_ROWS`` and ``SAMPLE_BYTES`` at most.

    The sample follows a hash of the key, so it is the same again and spread
    over the table.  Rows without a key, label or text are left out; of repeated
    keys the highest label and the first text in sort order count.  Without
    labelled texts every score is 0.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    chosen = (known.where(F.col("key").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("key")))
              .groupBy("key").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS))
    rows = (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .join(F.broadcast(chosen), "key").where("text IS NOT NULL")
            .groupBy("key", "label").agg(F.min("text").alias("text"))
            .withColumn("upto", F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("key"), "key")))
            .where(F.col("upto") <= SAMPLE_BYTES).select("key", "label", "text").collect())
    rows.sort(key=lambda row: (zlib.crc32(str(row["key"]).encode()), str(row["key"])))
    return fit_from_texts([row["text"] for row in rows], [row["label"] for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Score every whole text.

    Returns one row per input row: the key and the columns in ``keep``, then
    ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).  Null and empty
    texts are scored as a text without windows.  Repeated rows get equal scores.
    """
    columns = list(dict.fromkeys([key, *keep]))
    source = docs.select(*(docs[name].alias(f"c{i}") for i, name in enumerate(columns)),
                         docs[text].cast("string").alias("scored_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [_compressor(content or b"\0" * 8) for content in (model.ordinary, model.toxic)]
        for batch in batches:
            if batch.num_rows:
                features = np.array([features_of(value.as_py() or "", *pair) for value in batch.column("scored_text")])
                scores = model.scores(features)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=[*batch.schema.names[:-1], "score", "predicted"])

    schema = StructType(source.schema.fields[:-1]).add("score", "double").add("predicted", "integer")
    return source.mapInArrow(scored, schema).toDF(*columns, "score", "predicted")
