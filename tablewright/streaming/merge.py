"""Batches into tables, each exactly once: merged by key, in place of whole groups, or appended.

Two table layouts are supported:

* A sliced table (options ``SLICE_BY`` and ``SLICES``) keeps its rows in
  hash slices of the key, one partition per slice.  A batch rewrites only the
  slices its keys fall in: the stored rows of those slices and the batch are
  combined, one row per key wins, the result is written to new folders, and
  just those partitions are pointed at them.  The cost of a batch follows the
  slices it touches, not the size of the table; each slice switches
  atomically and no file is deleted, so running readers keep working.
* Any other table is merged copy-on-write: a whole new data version is
  written and the table is switched to it.

The last merged batch of each stream is stored with the table, so a batch that
is replayed after a failure changes nothing, and a second stream into the same
table counts its batches for itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables.catalog import point_slice, save_spec, switch_version, table_slices, table_spec
from tablewright.tables.loads import switching
from tablewright.tables.spec import SLICE_COLUMN, TableSpec
from tablewright.tables.writes import slice_id, write_version

# Makes the new rows of a table from its stored rows, a batch and the columns to keep.
Rule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def pick_one_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` values (ties: any one).

    ``max_by`` over a struct is a decomposable aggregate, so repeated keys
    are reduced map-side before the shuffle.
    """
    cols = [c for c in rows.columns]
    winner = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(*[F.col(f"`{o}`") for o in order]))
    return rows.groupBy(*keys).agg(winner.alias("__w")).select("__w.*")


def combine(current: DataFrame, batch: DataFrame, cols: Sequence[str], keys: Sequence[str],
            order: Sequence[str] = ()) -> DataFrame:
    """Stored rows and batch rows, one row per key, by the merge rule of :func:`merge_into`."""
    both = (current.select(*cols, F.lit(1).alias("__new_loses"))
            .unionByName(batch.select(*cols, F.lit(0).alias("__new_loses"))))
    if order:
        ranking = [*order, "__new_loses"]
    else:
        both = both.withColumn("__new_wins", 1 - F.col("__new_loses"))
        ranking = ["__new_wins"]
    return pick_one_per_key(both, keys, ranking).select(*cols)


def without_groups(current: DataFrame, batch: DataFrame, cols: Sequence[str], keys: Sequence[Column]) -> DataFrame:
    """The batch, and the stored rows of the groups that it does not hold; NULL equals NULL in ``keys``."""
    names = [f"__key{i}" for i in range(len(keys))]
    keyed = current.select(*cols, *[k.alias(n) for k, n in zip(keys, names)]).alias("stored")
    groups = batch.select(*[k.alias(n) for k, n in zip(keys, names)]).distinct().alias("groups")
    same = [F.col(f"stored.{n}").eqNullSafe(F.col(f"groups.{n}")) for n in names]
    return keyed.join(groups, same, "left_anti").select(*cols).unionByName(batch.select(*cols))


def running_stream(spark: SparkSession) -> str:
    """The id of the stream whose batch is being handled; it outlives restarts from the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def merge_into(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, keys: Sequence[str],
               order: Sequence[str] = (), stream: str | None = None) -> bool:
    """Merge a batch into a keyed table; returns False when the batch was merged before.

    A row of the batch replaces the stored row of its key when it is larger
    on ``order``; with equal ``order`` values the stored row stays, and without
    ``order`` the batch's row always wins.  ``stream`` names whose batches are
    counted (default: the running stream).
    """
    def one_per_key(current: DataFrame, batch: DataFrame, cols: Sequence[str]) -> DataFrame:
        # Rows of one key share their slice, so the slice may be one of the keys.
        return combine(current, batch, cols, [*keys, *({SLICE_COLUMN} & set(cols))], order)

    return _rewrite(spark, table, batch, batch_id, one_per_key, stream)


def replace_groups(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, keys: Sequence[Column],
                   stream: str | None = None) -> bool:
    """Put the batch in place of all stored rows of the groups that it holds.

    A group is made of the rows that are equal in ``keys``, expressions over the
    table's columns in which NULL equals NULL.  Groups that the batch does not hold
    keep their rows, and repeated rows stay repeated.  In a sliced table the keys
    must include the slice columns.  Returns False when the batch was taken before.
    """
    return _rewrite(spark, table, batch, batch_id,
                    lambda current, batch, cols: without_groups(current, batch, cols, keys), stream)


def _rewrite(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, rule: Rule, stream: str | None) -> bool:
    """Store what ``rule`` makes of the stored rows and the batch, once per batch."""
    spec = table_spec(spark, table)
    stream = running_stream(spark) if stream is None else stream
    if batch_id <= spec.last_batches.get(stream, -1):
        return False
    if spec.max_pending_rows:
        raise ValueError(f"{spec.name} compacts itself and takes appends only")
    with switching(spark, spec):                # a merge replaces what it has read, so nobody else may write
        spec = table_spec(spark, table)
        if spec.slices:
            return _rewrite_slices(spark, spec, batch, batch_id, rule, stream)
        current = spark.table(spec.quoted)
        folder = spec.new_folder()
        write_version(spark, spec, rule(current, batch, current.columns), f"{spec.root}/data/{folder}")
        spec.last_batches[stream] = batch_id
        switch_version(spark, spec, folder)
    return True


def append_once(spark: SparkSession, table: str, batch: DataFrame, batch_id: int,
                notes: dict[str, int | None] | None = None, stream: str | None = None) -> bool:
    """Append a batch to a table kept in tiers; returns False when it was appended before.

    The rows become a tier of their own, written to a folder that only this
    attempt uses.  One change of the table's specification then adds the tier,
    counts the batch and keeps ``notes``, so a batch counts whole or not at all.
    """
    stream = running_stream(spark) if stream is None else stream
    spec = table_spec(spark, table)
    if not spec.max_pending_rows:
        raise ValueError(f"{spec.name} is not kept in tiers; create it with COLUMN_MAX_DELTA_ROWS")
    if batch_id <= spec.last_batches.get(stream, -1):
        existing = table_slices(spark, spec)            # the run that ended here may have left its catalog behind
        for tier in sorted(set(map(int, spec.slice_locations)) - existing):
            point_slice(spark, spec, tier, spec.slice_locations[str(tier)], existing)
        return False
    location = write_version(spark, spec, batch, f"{spec.root}/slices/b{batch_id:09d}-{uuid.uuid4().hex[:8]}")
    with switching(spark, spec):
        spec = table_spec(spark, table)
        tier = spec.new_tier()
        spec.slice_locations[str(tier)] = location
        spec.last_batches[stream] = batch_id
        spec.notes |= notes or {}
        save_spec(spark, spec)
        point_slice(spark, spec, tier, location)
    spark.catalog.refreshTable(spec.name)
    return True


def _rewrite_slices(spark: SparkSession, spec: TableSpec, batch: DataFrame, batch_id: int, rule: Rule,
                    stream: str) -> bool:
    stored = spark.table(spec.quoted)
    visible = [c for c in stored.columns if c != SLICE_COLUMN]
    batch = batch.select(*visible).withColumn(SLICE_COLUMN, slice_id(spec))
    # At most SLICES values: the slice numbers this batch touches.
    touched = sorted(r[0] for r in batch.select(SLICE_COLUMN).distinct().collect())
    if not touched:
        return False
    current = stored.filter(F.col(SLICE_COLUMN).isin(touched))
    # Keys meet by hash, over as many tasks as any shuffle; a large slice is then written by several.
    merged = rule(current, batch, [*visible, SLICE_COLUMN]).hint("rebalance", SLICE_COLUMN)
    # The touched slices are written afresh beside the table and the table's
    # partitions are pointed at them; earlier files stay for running readers.
    out = f"{spec.root}/slices/b{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy(SLICE_COLUMN).parquet(out)
    existing = table_slices(spark, spec)
    for k in touched:
        location = f"{out}/{SLICE_COLUMN}={k}"
        point_slice(spark, spec, k, location, existing)
        spec.slice_locations[str(k)] = location
    spark.catalog.refreshTable(spec.name)
    spec.last_batches[stream] = batch_id
    save_spec(spark, spec)
    return True


def merge_nonempty(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, keys: Sequence[str],
                   order: Sequence[str] = ()) -> bool:
    """:func:`merge_into` for a micro-batch, skipping batches with no rows.

    Streams with a watermark run batches without data to move the
    watermark on; those change nothing, so the table is not rewritten.  The
    batch is persisted while it is used, so the stream's plan runs once.
    """
    batch = batch.persist()
    try:
        if not table_spec(spark, table).slices and batch.isEmpty():
            return False
        return merge_into(spark, table, batch, batch_id, keys, order)
    finally:
        batch.unpersist()
