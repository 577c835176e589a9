"""Sorted results: the order chain, numbered sorts and top-k previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.select import BROADCAST_BYTES_MAX, literal_star, on_or_after, semi_join
from tablewright.session import shared_root


def order_chain(events: DataFrame, cutoff: str, source: str, tag: str, tag_column: str = "srcfl",
                root: str = "glb_root_order_id", date: str = "trd_date", source_column: str = "src_sys",
                tiebreak: str | None = None, broadcast_bytes_max: int = BROADCAST_BYTES_MAX) -> DataFrame:
    """Every event, on or after ``cutoff``, of each root order that has an event from ``source`` then.

    This is ``SELECT tag, * FROM e WHERE date >= cutoff AND root IN (SELECT
    root FROM e WHERE date >= cutoff AND source = source) ORDER BY root,
    date``.  Comparisons are exact text.  Output rows keep the input's
    multiplicity; a root that qualifies many times does not multiply them.

    ``tiebreak`` (say, an event id) is sorted on last: the order stays by
    root and date, and the range partitioning of the sort can then split a
    hot root's events of one date over several tasks.
    """
    period = on_or_after(events, date, cutoff)
    roots = period.filter(F.col(source_column) == F.lit(source)).select(root)
    chain = semi_join(period, roots, root, broadcast_bytes_max=broadcast_bytes_max)
    order = [F.col(root).asc_nulls_first(), F.col(date).asc_nulls_first()]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_first())
    return literal_star(chain, tag_column, tag).orderBy(*order)


def numbered_sort(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                  position: str = "row_pos", partitions: int | None = None) -> DataFrame:
    """Sort ascending on ``keys`` (NULLs first) and number rows from 1 in that order.

    The numbering is distributed: rows are range-partitioned on the keys and
    sorted inside each partition; each row's number is its partition's
    offset (a running total over one count per partition) plus its place in
    the partition.  Only the per-partition counts -- as many rows as
    partitions -- meet in one place, so no task ever holds all rows.

    The partitioned rows are checkpointed (to the session's checkpoint
    folder) before they are counted and numbered, so both uses see the very
    same partitions, and a lost executor costs a re-read, not a re-sort.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    order = [F.col(k).asc_nulls_first() for k in keys]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)  # makes sure a checkpoint folder is set
    ranged = (df.select(*cols).repartitionByRange(n, *order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("__pid"),
                      F.monotonically_increasing_id().alias("__mid"))
              .checkpoint(eager=True))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "__pid")
            .select((F.col("__offset") + local + 1).alias(position), *cols))


def take_first(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in key order: a top-k, computed per partition then merged."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
