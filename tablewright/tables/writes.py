"""The one write path into tables.

Every load goes through :func:`append`: align the input to the table by
position, cast each column to the table's type, guard required columns, lay
rows out by bucket, then ``insertInto``.  Spark's commit protocol makes each
load all-or-nothing: a failing task aborts the job and no file of it becomes
visible, so a rejected load leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import parse_int32
from tablewright.tables.catalog import (
    create_table, point_slice, resolve_name, save_spec, scan_table, table_exists, table_spec,
)
from tablewright.tables.loads import loading, switching
from tablewright.tables.spec import SLICE_COLUMN, TableSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def align(df: DataFrame, target: T.StructType, spec: TableSpec) -> DataFrame:
    """Match input columns to table columns by position and cast to the table's types.

    A value that does not convert, a text longer than its ``VARCHAR(n)``
    (trailing spaces count) or a NULL in a required column fails the load
    whatever the session's ANSI setting.  The projection is sent to
    Spark as one list of SQL expressions.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{spec.name} has {len(target.fields)} columns but the input has "
                         f"{len(df.columns)}")
    required = set(spec.required)
    lengths = {c.name: re.fullmatch(r"varchar\((\d+)\)", c.type.strip().lower()) for c in spec.columns}
    exprs = []
    for src, dst in zip(df.schema.fields, target.fields):
        e = _q(src.name)
        if src.dataType != dst.dataType:
            t = dst.dataType.simpleString()
            message = _sql_text(f"value does not convert to {t} in column {dst.name} of {spec.name}: ")
            e = (f"CASE WHEN {e} IS NOT NULL AND try_cast({e} AS {t}) IS NULL "
                 f"THEN raise_error(concat({message}, CAST({e} AS STRING))) ELSE try_cast({e} AS {t}) END")
        if lengths.get(dst.name):
            message = _sql_text(f"value longer than {lengths[dst.name][0]} in column {dst.name} of {spec.name}: ")
            e = (f"CASE WHEN char_length({e}) > {lengths[dst.name][1]} "
                 f"THEN raise_error(concat({message}, {e})) ELSE {e} END")
        if dst.name in required:
            message = _sql_text(f"NULL in required column {dst.name} of {spec.name}")
            e = f"CASE WHEN ({e}) IS NULL THEN raise_error({message}) ELSE ({e}) END"
        exprs.append(f"{e} AS {_q(dst.name)}")
    return df.selectExpr(*exprs)


def bucket_id(spec: TableSpec) -> SparkColumn:
    """The bucket a row is stored in: Spark's Murmur3 hash of the keys, modulo the count."""
    return F.pmod(F.hash(*[F.col(_q(k)) for k in spec.bucket_columns]), F.lit(spec.buckets))


def distribute(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Lay rows out so that each writer task writes few, large files.

    The layout is declared with the table.  By default a keyed load is
    rebalanced on the bucket: adaptive execution puts small buckets together
    and splits a hot one (even a single key holding a third of the rows) into
    writer tasks of its advisory partition size.  ``ONE_FILE_PER_BUCKET``
    instead gives each bucket to one task, and ``WRITE_PARTITIONS`` ranges
    the rows on (bucket, salt) over that many tasks.  A keyless table with
    ``BUCKETS n`` is spread evenly over n tasks.
    """
    if spec.bucket_columns:
        if spec.one_file_per_bucket:
            return df.repartition(spec.buckets, *[F.col(_q(k)) for k in spec.bucket_columns])
        placed = df.withColumn("__bucket", bucket_id(spec))
        if spec.write_partitions:
            return (placed.withColumn("__salt", F.xxhash64(*[F.col(_q(c)) for c in df.columns]))
                    .repartitionByRange(spec.write_partitions, "__bucket", "__salt")
                    .drop("__bucket", "__salt"))
        return placed.hint("rebalance", "__bucket").drop("__bucket")
    if spec.buckets:
        df = df.repartition(spec.buckets)
    if spec.sort_columns:
        df = df.sortWithinPartitions(*[F.col(_q(c)) for c in spec.sort_columns])
    return df


@contextmanager
def one_bucket_a_task(spark: SparkSession) -> Iterator[None]:
    """Write rows as they come, where each task holds a single bucket.

    Spark otherwise sorts every task by bucket before writing, in memory that
    grows with the largest bucket.  A task that does meet a second bucket still
    sorts what is left, so loads at the same time stay right under this setting.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def insert(spark: SparkSession, df: DataFrame, name: str, spec: TableSpec, one_file_per_bucket: bool) -> None:
    """Insert rows that are laid out for the table."""
    with one_bucket_a_task(spark) if one_file_per_bucket and spec.bucket_columns else nullcontext():
        df.write.insertInto(name)


def slice_id(spec: TableSpec) -> SparkColumn:
    """The hash slice of a row of a sliced table."""
    return F.pmod(F.hash(*[F.col(_q(k)) for k in spec.slice_columns]), F.lit(spec.slices))


def with_slice(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the hidden slice column to rows shaped like the table's visible columns."""
    if SLICE_COLUMN in df.columns:
        return df
    return df.withColumn(SLICE_COLUMN, slice_id(spec)).repartition(F.col(SLICE_COLUMN))


def prepare(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    aligned = align(df, scan_table(spark, spec.name).schema, spec)
    if spec.slices:
        return with_slice(aligned, spec)
    laid_out = distribute(aligned, spec)
    return laid_out.withColumn(SLICE_COLUMN, F.lit(spec.tier)) if spec.max_pending_rows else laid_out


def append(spark: SparkSession, df: DataFrame, name: str, create: bool = False,
           kind: str = "column", options: dict[str, str] | None = None,
           spec: TableSpec | None = None) -> TableSpec:
    """Append a DataFrame to a table, matching columns by position.

    Earlier rows are never changed.  With ``create`` a missing table is first
    created from the DataFrame's schema (nested columns included).  ``spec``
    may pass the table's specification when the caller has just created it.
    A table with ``COLUMN_MAX_DELTA_ROWS`` is compacted when the append brings
    its pending rows above that.
    """
    if create and not table_exists(spark, name):
        spec = create_table(spark, name, df.schema, kind=kind, options=options)
    spec = spec or table_spec(spark, name)
    with loading(spark, spec):
        spec = table_spec(spark, spec.name)            # as it is now that nothing can change it
        insert(spark, prepare(spark, df, spec), spec.quoted, spec, spec.one_file_per_bucket)
    if spec.max_pending_rows and pending_rows(spark, name) > spec.max_pending_rows:
        spec = compact_pending(spark, name)
    return spec


def pending_rows(spark: SparkSession, name: str) -> int:
    """Rows appended to a self-compacting table since its last compaction, counted from their own files."""
    spec = table_spec(spark, name)
    return spark.table(spec.quoted).where(F.col(SLICE_COLUMN) == spec.tier).count()


def compact_pending(spark: SparkSession, name: str) -> TableSpec:
    """Rewrite the rows appended since the last compaction into few large files.

    The tier that holds them is closed first, so appends go on in the next one;
    earlier tiers stay as they lie.  Readers see the tier's old or its new files.
    """
    spec = table_spec(spark, name)
    tier = spec.tier
    with switching(spark, spec):                       # no load writes to the tier any more
        spec = table_spec(spark, name)
        if spec.tier != tier:                          # another append has closed it meanwhile
            return spec
        spec.tier = spec.new_tier()
        save_spec(spark, spec)
    closed = spark.table(spec.quoted).where(F.col(SLICE_COLUMN) == tier).inputFiles()
    rows = spark.read.schema(scan_table(spark, name).schema).parquet(*closed)      # by path, as ``compact`` reads
    location = write_version(spark, spec, rows, f"{spec.root}/slices/t{tier:06d}-{uuid.uuid4().hex[:8]}",
                             one_file_per_bucket=True)
    with switching(spark, spec):
        spec = table_spec(spark, name)
        spec.slice_locations[str(tier)] = location
        save_spec(spark, spec)
        point_slice(spark, spec, tier, location)
    spark.catalog.refreshTable(spec.name)
    return spec


def insert_rows(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> int:
    """Insert rows handed over by the program in one load; returns the row count."""
    spec = table_spec(spark, name)
    target = spark.table(spec.quoted).schema
    plain = T.StructType([T.StructField(f.name, f.dataType, True) for f in target.fields])
    rows = list(rows)
    if not rows:
        return 0
    append(spark, spark.createDataFrame(rows, plain), name)
    return len(rows)


def insert_values(spark: SparkSession, name: str, values_sql: str,
                  columns: Sequence[str] | None = None) -> None:
    """``INSERT INTO name [(columns)] VALUES ...`` through the write path.

    ``values_sql`` is the text after ``VALUES``.  Columns left out of
    ``columns`` (or trailing ones when fewer values than columns are given)
    are filled with NULL; more values than columns is an error.
    """
    spec = table_spec(spark, name)
    target = spark.table(spec.quoted).schema
    alias = f"v_{uuid.uuid4().hex[:8]}"
    given = spark.sql(f"SELECT * FROM VALUES {values_sql} AS {alias}")
    n = len(given.columns)
    if columns is None:
        if n > len(target.fields):
            raise ValueError(f"{n} values for {len(target.fields)} columns of {spec.name}")
        columns = [f.name for f in target.fields[:n]]
    if len(columns) != n:
        raise ValueError(f"{n} values for {len(columns)} named columns")
    by_name = {c.lower(): given.columns[i] for i, c in enumerate(columns)}
    cols = []
    for f in target.fields:
        src = by_name.get(f.name.lower())
        cols.append((F.col(_q(src)).cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    append(spark, given.select(*cols), name)


def write_version(spark: SparkSession, spec: TableSpec, df: DataFrame, location: str,
                  one_file_per_bucket: bool = False) -> str:
    """Write rows as a new version or part of a table, laid out like the table.

    The rows go through a staging table that has the same columns and buckets
    and the given location; the table itself is not touched.  With
    ``one_file_per_bucket`` each bucket is written by exactly one task, and
    rows without buckets go to few large files.
    """
    db, _ = resolve_name(spark, spec.name)
    staging = f"`{db}`.`{spec.table}__{uuid.uuid4().hex[:12]}`"
    spark.sql(spec.create_ddl(name=staging, location=location))
    try:
        aligned = align(df, spark.table(staging).schema, spec)
        if one_file_per_bucket and spec.bucket_columns:
            laid_out = aligned.repartition(spec.buckets, *[F.col(_q(k)) for k in spec.bucket_columns])
        elif one_file_per_bucket and not spec.buckets:
            laid_out = aligned.hint("rebalance")
        else:
            laid_out = distribute(aligned, spec)
        insert(spark, laid_out, staging, spec, one_file_per_bucket or spec.one_file_per_bucket)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return location


def split_castable(df: DataFrame, target: T.StructType,
                   parsers: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether every value converts to the table's type (matched by position).

    Text going into an integer column is parsed strictly (see
    :func:`tablewright.functions.columns.parse_int32`): spaces are trimmed,
    NULL or blank text is NULL, and only an optionally signed decimal
    integer within range is a value.  Other conversions use ``try_cast``.
    Returns ``(good, bad)``: ``good`` has the table's column names and types;
    ``bad`` has the input rows and a ``reason``.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"the table has {len(target.fields)} columns but the input has {len(df.columns)}")
    converted, checks = [], []
    for src, dst in zip(df.schema.fields, target.fields):
        c = F.col(_q(src.name))
        if src.dataType == dst.dataType:
            v = c
        elif parsers and dst.name in parsers:
            v = parsers[dst.name](c)
        elif isinstance(src.dataType, T.StringType) and isinstance(dst.dataType, T.IntegerType):
            # Blank text is NULL; anything else must be a 32-bit integer.
            v = F.when(F.trim(c) != "", parse_int32(c, ()))
            checks.append(F.when((F.trim(c) != "") & v.isNull(),
                                 F.concat(F.lit(f"{dst.name}: not an integer: "), c)))
        else:
            v = c.try_cast(dst.dataType)
            checks.append(F.when(c.isNotNull() & v.isNull(),
                                 F.concat(F.lit(f"{dst.name}: does not convert: "), c.cast("string"))))
        converted.append(v.alias(dst.name))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    judged = df.select(*[F.col(_q(c)) for c in df.columns], reason.alias("__reason"), *[
        v.alias(f"__v{i}") for i, v in enumerate(converted)])
    good = judged.filter(F.col("__reason").isNull()).select(
        *[F.col(f"__v{i}").alias(f.name) for i, f in enumerate(target.fields)])
    bad = judged.filter(F.col("__reason").isNotNull()).select(
        *[F.col(_q(c)) for c in df.columns], F.col("__reason").alias("reason"))
    return good, bad


def append_with_quarantine(spark: SparkSession, df: DataFrame, name: str, quarantine: str) -> None:
    """Append rows that convert to the table's types; send the others to a quarantine table.

    The quarantine table (created on first use) holds the input columns and
    the reason.  Both writes are all-or-nothing loads of the write path.
    The input is persisted while both loads read it, so it is read and
    judged once (and recomputed only for the parts of a lost executor).
    """
    spec = table_spec(spark, name)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_castable(df, spark.table(spec.quoted).schema)
        append(spark, good, name)
        append(spark, bad, quarantine, create=True, kind="row")
    finally:
        df.unpersist()
