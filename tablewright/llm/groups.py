"""Groups of rows inside tasks, large groups in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Bring the rows of each group together, sorted by the new column ``part``.

    A group of more than ``most`` rows is dealt out by the hash of ``key`` into
    blocks, and each part holds two of them, so every two rows of a group still
    meet in some part.  Groups of one row are left out.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"),
                                    F.count("*").alias("members")).where("members > 1").drop("members")
    block = F.pmod(F.xxhash64(key, F.lit(11)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.join(sizes, group).withColumn("block", block).withColumn("other", other)
            .withColumn("part", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("block", "other", "blocks").repartition("part").sortWithinPartitions("part"))


def runs(batches: Iterable[pa.RecordBatch], column: str = "part") -> Iterator[pa.Table]:
    """The runs of equal values of a sorted column, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Union:
    """Disjoint sets over 0..size-1, each named by its smallest member."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, members: np.ndarray) -> None:
        """Put everything that the members belong to into one set."""
        old = np.unique(self.label[members])
        if len(old) > 1:
            self.label[np.isin(self.label, old)] = old[0]


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex reaches, as (id, component), from edges (a, b).

    Labels pass along edges and then jump to their own label's label, so their
    reach doubles each round.  Rounds are cut by checkpoints.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        met = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = met.join(jump, "next").select("id", "component", F.least("next", "beyond").alias("next")).checkpoint()
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return labels
