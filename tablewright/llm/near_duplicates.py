"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Documents with equal shingle sets form a class that one of them stands for.
Bands of minima propose groups; packed low bits of the minima estimate the
similarity of their members, corrected for chance agreement, and drop the clearly
different ones.  What remains linked is compared exactly, set by set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import Union, components, in_blocks, runs
from tablewright.llm.words import Texts, mix, text_chunks, windows, words_of
from tablewright.session import fresh_dir

SHINGLE_WORDS = 5
BAND_ROWS = 4
MISSED = 4e-7                 # chance that two sets at the threshold share no band
BITS = 4                      # kept of each minimum
BUCKET_ROWS = 2000            # members of a band or cluster compared in one task
CLUSTER_ROWS = 1000

_CHECK = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(0x1111111111111111)


@dataclass(frozen=True)
class Threshold:
    """The similarity from which documents are linked, and what the search derives from it."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(f"similarity must lie between 0 and 100 percent: {self.percent}")

    @property
    def bands(self) -> int:
        """Enough bands to miss a pair at the threshold with chance ``MISSED``; their low bits fill whole words."""
        needed = math.log(MISSED) / math.log1p(-(self.percent / 100) ** BAND_ROWS)
        return 4 * math.ceil(needed / 4)

    @property
    def least_estimate(self) -> float:
        """Five and a half standard errors of an estimate below the threshold."""
        chance = 2.0 ** -BITS
        agreeing = self.percent / 100 * (1 - chance) + chance
        error = math.sqrt(agreeing * (1 - agreeing) / (self.bands * BAND_ROWS)) / (1 - chance)
        return self.percent / 100 - 5.5 * error


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct codes of each row's word shingles; A-Z is folded.

    A row with fewer words than a shingle has one code for all of them.
    """
    words = words_of(texts, lower=True)
    ends = np.cumsum(words.per_row).tolist()
    codes = windows(words.codes, SHINGLE_WORDS)
    sets, start = [], 0
    for end in ends:
        count = end - start
        if count >= SHINGLE_WORDS:
            found = np.sort(codes[start:end - SHINGLE_WORDS + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            sets.append(windows(words.codes[start:end], count) if count else np.zeros(0, np.uint64))
        start = end
    return sets


def signatures(sets: list[np.ndarray], n_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band codes (int64) and packed low bits of the minima (uint64) of non-empty sets."""
    codes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(5).integers(1, 2**63, n_bands * BAND_ROWS, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    minima = np.empty((len(sets), len(factors)), np.uint64)
    for k, factor in enumerate(factors):
        minima[:, k] = np.minimum.reduceat(codes * factor, starts)
    minima = mix(minima)
    bands = np.zeros((len(sets), n_bands), np.uint64)
    for row in range(BAND_ROWS):
        bands = bands * np.uint64(0xD1342543DE82EF95) + minima[:, row * n_bands:(row + 1) * n_bands]
    per_word = 64 // BITS
    low = (minima & np.uint64(2**BITS - 1)).reshape(len(sets), -1, per_word)
    packed = np.bitwise_or.reduce(low << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)), axis=2)
    return mix(bands + np.arange(n_bands, dtype=np.uint64)).view(np.int64), packed


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others; unequal sets agree by chance in 1 of 2**BITS minima."""
    differing = one ^ others
    for shift in (1, 2):
        differing |= differing >> np.uint64(shift)
    agreeing = 1 - np.bitwise_count(differing & _LOW_BITS).sum(1) / (len(one) * (64 // BITS))
    chance = 2.0 ** -BITS
    return (agreeing - chance) / (1 - chance)


def _stars(keys: np.ndarray, sets: Union) -> pa.RecordBatch:
    """Edges from each member to the first of its set."""
    linked = sets.label != np.arange(len(keys))
    return pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[sets.label[linked]])], names=["a", "b"])


def _likely(least_estimate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            keys = table.column("key").to_numpy()
            packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(len(keys), -1)
            sets = Union(len(keys))
            for i in range(len(keys) - 1):
                if (sets.label[i + 1:] != sets.label[i]).any():
                    sets.join(np.r_[i, i + 1 + np.flatnonzero(estimates(packed[i], packed[i + 1:]) >= least_estimate)])
            yield _stars(keys, sets)

    return likely


def _confirmed(least_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links within each part: shared shingles of a document with all later ones at once."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            keys = table.column("key").to_numpy()
            found = [np.frombuffer(raw, np.uint64) for raw in table.column("shingles").to_pylist()]
            sizes = np.array([len(codes) for codes in found])
            starts = np.r_[0, np.cumsum(sizes)]
            distinct, ids = np.unique(np.concatenate(found), return_inverse=True)
            held, sets = np.zeros(len(distinct), np.bool_), Union(len(keys))
            for i in range(len(keys) - 1):
                if (sets.label[i + 1:] == sets.label[i]).all():
                    continue
                own = ids[starts[i]:starts[i + 1]]
                held[own] = True
                shared = np.add.reduceat(held[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
                held[own] = False
                near = 100 * shared >= least_percent * (sizes[i] + sizes[i + 1:] - shared)
                sets.join(np.r_[i, i + 1 + np.flatnonzero(near)])
            yield _stars(keys, sets)

    return confirmed


def _described(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, a 128-bit sum, band codes and packed minima of every shingle set."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                sets = shingle_sets(texts)
                sizes = np.array([len(codes) for codes in sets])
                filled = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sets)), np.uint64)
                bands, packed = [None] * len(sets), [None] * len(sets)
                if len(filled):
                    chosen = [sets[i] for i in filled]
                    codes, starts = np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])])
                    sums[0, filled] = np.add.reduceat(codes, starts)
                    sums[1, filled] = np.add.reduceat(mix(codes ^ _CHECK), starts)
                    band_codes, low = signatures(chosen, n_bands)
                    for i, codes_of, bits in zip(filled.tolist(), band_codes, low):
                        bands[i], packed[i] = codes_of, bits.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(texts.first_row, texts.rows), pa.array(sizes),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                    names=["key", "n_shingles", "sum1", "sum2", "bands", "packed"])

    return described


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            rows = batch.slice(texts.first_row, texts.rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("cluster"),
                 pa.array([codes.tobytes() for codes in shingle_sets(texts)], pa.binary())],
                names=["key", "cluster", "shingles"])


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least_percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``least_percent`` similar.

    Returns one row per input row: the key, ``n_shingles``, ``component_id`` (the
    smallest key that links lead to, its own included) and ``kept`` (true for
    that document).  Keys are integers.  Null, empty and wordless texts have no
    shingles and are linked with nothing; a null key has a null component and is
    kept.  Rows that repeat a key share its component; other columns are ignored.
    """
    threshold = Threshold(least_percent)
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    source = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    source.mapInArrow(_described(threshold.bands), (
        "key long, n_shingles long, sum1 long, sum2 long, bands array<long>, packed binary")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    same = ["sum1", "sum2", "n_shingles"]
    usable = sets.where("n_shingles > 0 AND key IS NOT NULL")
    (usable.groupBy(*same).agg(F.min(F.struct("key", "packed", "bands")).alias("first"))
     .select(*same, "first.*").write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    members = classes.select("key", "packed", F.explode("bands").alias("band"))
    likely = (in_blocks(members, "band", "key", BUCKET_ROWS).select("part", "key", "packed")
              .mapInArrow(_likely(threshold.least_estimate), "a long, b long"))
    clusters = components(likely).withColumnRenamed("component", "cluster")
    candidates = (source.join(clusters.withColumnRenamed("id", "key"), "key").dropDuplicates(["key"])
                  .select("key", "cluster", "text").mapInArrow(_with_shingles, "key long, cluster long, shingles binary"))
    candidates.write.parquet(f"{folder}/candidates")
    links = (in_blocks(spark.read.parquet(f"{folder}/candidates"), "cluster", "key", CLUSTER_ROWS)
             .select("part", "key", "shingles").mapInArrow(_confirmed(least_percent), "a long, b long"))
    joined = components(links)

    named = (classes.select(*same, "key").join(joined.withColumnRenamed("id", "key"), "key", "left")
             .select(*same, F.coalesce("component", "key").alias("component")))
    found = F.coalesce("component", "key")
    return (sets.select("key", *same).join(named, same, "left")
            .select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), found).alias("component_id"),
                    F.coalesce(F.col("key") == found, F.lit(True)).alias("kept")))
