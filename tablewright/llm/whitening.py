"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are rounded to whole steps, and their cross-products are counted
exactly.  Each dimension's steps are cut into bit planes, packed over the rows
into 64-bit words; the ones that two planes share, weighted by their bits, add
up to the dimensions' cross-product.  The covariance is centred in whole numbers
and becomes floating point only before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

STEPS = 64                    # whole steps per unit of an entry
MOST_STEPS = 2**44            # entries beyond this many steps count as this many
COMPONENTS = 32
_WHOLE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Count and exact sums of the fitted steps, and the projection onto whitened components."""

    count: int
    sums: list[int]            # per dimension
    projection: np.ndarray     # dimensions x components, already divided by each component's deviation
    explained: np.ndarray      # share of the whole variance, largest first


def stepped(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of whole steps; missing entries of shorter vectors, up to ``width`` at least, count as zero."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(int(lengths.max(initial=0)), width)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * STEPS), -MOST_STEPS, MOST_STEPS).astype(np.int64)


def cross_products(steps: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, a column of ones appended, as Python integers."""
    rows, width = steps.shape
    lowest = np.append(steps.min(0), 0)
    shifted = np.c_[steps, np.ones(rows, np.int64)] - lowest
    bits = int(shifted.max()).bit_length()
    planes = np.zeros((bits, width + 1, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[bit, :, :-(-rows // 8)] = np.packbits((shifted >> bit & 1).astype(np.bool_), axis=0).T
    planes = planes.view(np.uint64)
    shared = np.zeros((2 * bits - 1, width + 1, width + 1), np.int64)      # by the weight of the two bits
    for bit in range(bits):
        for column in np.flatnonzero(planes[bit].any(-1)):
            shared[bit:bit + bits, column] += np.bitwise_count(planes & planes[bit, column]).sum(-1, dtype=np.int64)
    products = sum(ones.astype(object) << weight for weight, ones in enumerate(shared))
    lowest, sums = lowest.astype(object), products[-1].copy()              # undo the shift
    return products + np.outer(lowest, sums) + np.outer(sums, lowest) + rows * np.outer(lowest, lowest)


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key and vector of the rows whose vector is there and holds only finite entries."""
    entries = vectors[vector].cast("array<double>")
    whole = F.forall(entries, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    return vectors.where(entries.isNotNull() & whole).select(vectors[key].alias("key"), entries.alias("entries"))


def fit_whitening(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  components: int = COMPONENTS) -> Whitening:
    """Fit on every usable vector; what reaches the driver is one number per pair of dimensions.

    Components without variance are left out, so equal vectors, or none, have no components.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            if batch.num_rows:
                found = cross_products(stepped(batch.column("entries"), len(total) - 1))
                grown = np.zeros_like(found)
                grown[:len(total) - 1, :len(total) - 1] = total[:-1, :-1]
                grown[-1, :len(total) - 1], grown[-1, -1] = total[-1, :-1], total[-1, -1]
                total = found + grown
        first, second = np.tril_indices(len(total))
        last = len(total) - 1                                  # the column of ones gets number -1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(first == last, -1, first), pa.int32()),
             pa.array(np.where(second == last, -1, second), pa.int32()),
             pa.array([Decimal(int(value)) for value in total[first, second]], _WHOLE)],
            names=["first", "second", "total"])

    sums = (_usable(vectors, key, vector).select("entries")
            .mapInArrow(summed, "first int, second int, total decimal(38,0)")
            .groupBy("first", "second").agg(F.sum("total").alias("total")).collect())
    width = max([row["first"] for row in sums], default=-1) + 1
    products = np.zeros((width + 1, width + 1), object)
    for row in sums:
        products[row["first"], row["second"]] = products[row["second"], row["first"]] = int(row["total"])
    count, sums = products[-1, -1], products[-1, :-1]
    if not count or not width:
        return Whitening(count, list(sums), np.zeros((width, 0)), np.zeros(0))
    centred = count * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(np.float64)       # whole numbers divide without intermediate rounding
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > width * np.finfo(float).eps * max(values[0], 0))[:components]
    return Whitening(count, list(sums), axes[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def _centred(column: pa.Array, model: Whitening) -> np.ndarray:
    """Steps times the fitted count, less the sums: exact, as Python integers."""
    return stepped(column, len(model.sums)).astype(object) * model.count - np.array(model.sums, object)


def identity_error(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> float:
    """Largest absolute difference between the covariance of the whitened fitted vectors and the identity."""
    size = model.projection.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = (_centred(batch.column("entries"), model) / model.count).astype(np.float64) @ model.projection
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())],
                                         names=["place", "total"])

    if not size:
        return 0.0
    sums = (_usable(vectors, key, vector).select("entries").mapInArrow(summed, "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    covariance = np.array([row["total"] for row in sums]).reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened components of every usable vector.

    Returns per input row: the key, ``deviation`` (the exact squared distance from
    the mean, in steps, times the squared count) and ``whitened``, one number per
    component.  Vectors that are null or hold null or non-finite entries are left
    out; shorter ones count as filled up with zeros; repeated rows stay.
    """
    source = _usable(vectors, key, vector)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = _centred(batch.column("entries"), model)
                white = (centred / model.count).astype(np.float64) @ model.projection
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([Decimal(int(value)) for value in (centred * centred).sum(1)], _WHOLE),
                     pa.array(list(white), pa.list_(pa.float64()))], names=["key", "deviation", "whitened"])

    schema = StructType(source.schema.fields[:1]).add("deviation", "decimal(38,0)").add("whitened", ArrayType(DoubleType()))
    return source.mapInArrow(projected, schema).withColumnRenamed("key", key)
