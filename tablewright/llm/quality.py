"""Document quality learnt from preferences, as a Bradley-Terry ranking.

Every document gets a strength, a weighted sum of its text's features.  The
weights are fitted on pairs of labelled documents: the chance that the better
one is preferred is the logistic function of the difference in strength.  The
strength that cuts off the labelled share of poor documents becomes score 0.5;
a document's score is its chance to be preferred to one at that cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.words import Texts, text_chunks, windows, words_of

SAMPLE_ROWS = 12_000          # most labelled documents that a fit reads; only their features leave the executors
PARTNERS = 8                  # pairs that each labelled document enters, at least
BLOCK_WORDS = 24              # a text is judged as a whole and by its worst block
FEATURES = 34                 # three for each of 11 word traits, and the text's length
PENALTY = 1.0
THRESHOLD = 0.5

_CODE = np.arange(256)
_UPPER = (_CODE >= 65) & (_CODE <= 90)
_LOWER = ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 128)
_DIGIT = (_CODE >= 48) & (_CODE <= 57)
_STOP = np.isin(_CODE, list(b".,;:'-"))
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _STOP) & (_CODE > 32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the strength at which a score is 0.5."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        strength = (features - self.centre) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength, -50, 50)))


def _word_traits(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Traits between 0 and 1 of every word of a chunk, one column each, and the words per text."""
    words = words_of(texts, lower=True)
    length = np.maximum(words.ends - words.starts, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[texts.data])])
        return (sums[words.ends] - sums[words.starts]) / length

    rows = words.rows.astype(np.uint64)
    again = np.zeros(len(rows), np.bool_)
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    runs = windows(words.codes, 4) ^ rows[:max(0, len(rows) - 3)] * np.uint64(0x9E3779B97F4A7C15)
    seen = np.ones(len(rows), np.bool_)
    seen[np.unique(runs, return_index=True)[1]] = False
    seen[len(runs):] = False
    symbols, upper = share(_SYMBOL), share(_UPPER)
    traits = [symbols, symbols > 0, upper, upper > 0.6, share(_DIGIT), share(_STOP), again, seen,
              length <= 3, length >= 12, np.minimum(length, 40) / 40]
    return np.stack([np.asarray(trait, np.float64) for trait in traits], 1), words.per_row


def features_of(texts: Texts) -> np.ndarray:
    """Per text: the mean, largest and smallest block mean of every trait, and the number of words."""
    traits, per_row = _word_traits(texts)
    width = traits.shape[1]
    out = np.zeros((len(per_row), 3 * width + 1))
    filled = np.flatnonzero(per_row)
    if len(filled):
        count = per_row[filled]
        blocks = np.maximum(1, count // BLOCK_WORDS)          # even blocks, so that none is short
        owner = np.repeat(np.arange(len(filled)), blocks)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = (np.cumsum(count) - count)[owner] + -(-number * count[owner] // blocks[owner])
        sizes = np.diff(np.append(starts, len(traits)))
        sums = np.add.reduceat(traits, starts)
        means, first = sums / sizes[:, None], np.cumsum(blocks) - blocks
        out[filled, :width] = np.add.reduceat(sums, first) / count[:, None]
        out[filled, width:2 * width] = np.maximum.reduceat(means, first)
        out[filled, 2 * width:-1] = np.minimum.reduceat(means, first)
        out[filled, -1] = np.log1p(count)
    return out


def fit_from_features(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit strengths on pairs of a good and a poor document, by Newton steps.

    Every document of the larger class meets ``PARTNERS`` of the other class, so
    the pairs grow with the documents and not with their square.  With one class
    only there are no pairs, and every score is that class's label; without
    documents it is 0.
    """
    width = FEATURES
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels != 1)
    if not len(good) or not len(poor):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -50.0 if len(good) else 50.0)
    centre, scale = features.mean(0), features.std(0) + 1e-6
    inputs = (features - centre) / scale
    turns = np.arange(PARTNERS * max(len(good), len(poor)))
    steps = turns // max(len(good), len(poor))                # each round of turns shifts the partners
    gaps = inputs[good[(turns + steps * (len(good) <= len(poor))) % len(good)]] \
        - inputs[poor[(turns + steps * (len(good) > len(poor))) % len(poor)]]
    weights = np.zeros(width)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(gaps @ weights, -50, 50)))
        curve = (gaps * (chance * (1 - chance))[:, None]).T @ gaps + PENALTY * np.eye(width)
        step = np.linalg.solve(curve, gaps.T @ (1 - chance) - PENALTY * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    strengths = np.sort(inputs @ weights)
    cut = strengths[len(poor) - 1:len(poor) + 1].mean()       # the quantile at the share of poor documents
    return QualityModel(centre, scale, weights, float(cut))


def held_out(key: Column) -> Column:
    """Rows whose labels no fit may use: a fixed third of all keys."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents outside the held-out third.

    The sample follows a hash of the key, so it is the same again and spread
    over the table; texts are read whole.  Rows without a key or a label are left
    out, null texts count as empty.  Of repeated keys the highest label and the
    first text in sort order count.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    chosen = (known.where(F.col("key").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("key")))
              .groupBy("key").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS))
    texts = (docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "key")                # at most SAMPLE_ROWS keys and labels
             .groupBy("key", "label").agg(F.min("text").alias("text"))
             .select(F.xxhash64("key").alias("place"), "label", "text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                rows = batch.slice(chunk.first_row, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], pa.array(list(features_of(chunk)), pa.list_(pa.float64()))],
                    names=["place", "label", "features"])

    found = texts.mapInArrow(described, "place long, label int, features array<double>").toArrow()
    found = found.sort_by([("place", "ascending"), ("label", "ascending")])
    values = found["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_from_features(values.reshape(found.num_rows, FEATURES), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Score every whole text, however long.

    Returns one row per input row: the key and the columns in ``keep``, then
    ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).  Null and empty
    texts are scored as a text without words.  Repeated rows get equal scores.
    """
    columns = list(dict.fromkeys([key, *keep]))
    source = docs.select(*(docs[name].alias(f"c{i}") for i, name in enumerate(columns)),
                         docs[text].cast("string").alias("scored_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("scored_text")):
                scores = model.scores(features_of(chunk))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first_row, chunk.rows).columns[:-1], pa.array(scores),
                     pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=[*batch.schema.names[:-1], "score", "predicted"])

    schema = StructType(source.schema.fields[:-1]).add("score", "double").add("predicted", "integer")
    return source.mapInArrow(scored, schema).toDF(*columns, "score", "predicted")
