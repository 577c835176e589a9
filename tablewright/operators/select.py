"""Projections, filters, key lookups and semi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables.catalog import resolve_name, table_spec
from tablewright.tables.maintenance import BUCKET_IN_FILE_NAME
from tablewright.tables.spec import SLICE_COLUMN

# Largest set of distinct keys, in bytes, sent to every task in a semi-join;
# above it the join shuffles both sides on the key instead.
BROADCAST_BYTES_MAX = 64 << 20
ROW_OVERHEAD_BYTES = 32


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep some columns, every row (repeats included)."""
    return df.select(*columns)


def literal_star(df: DataFrame, name: str, value) -> DataFrame:
    """An aliased constant column followed by all columns."""
    return df.select(F.lit(value).alias(name), "*")


def on_or_after(df: DataFrame, column: str, bound: str) -> DataFrame:
    """Rows whose text column is >= bound in plain text order; NULL never qualifies."""
    return df.filter(F.col(column) >= F.lit(bound))


def on_or_after_from(df: DataFrame, date_column: str, bound: str, source_column: str, source: str) -> DataFrame:
    """Rows on or after a bound whose source equals ``source`` exactly (case and spaces count)."""
    return df.filter((F.col(date_column) >= F.lit(bound)) & (F.col(source_column) == F.lit(source)))


def lookup_by_key(spark: SparkSession, table: str, key: str, value) -> DataFrame:
    """All rows of a table whose key equals ``value``, bound as a parameter.

    The equality is pushed to the Parquet reader.  On a table of this package
    bucketed on ``key`` alone, the files of other buckets are skipped too:
    the bucket of the value (Spark's hash of it, modulo the bucket count) is
    compared with the bucket number in each file's name, a filter Spark
    applies while listing files, whatever the session's bucketed-scan
    settings.
    """
    db, name = resolve_name(spark, table)
    sql = f"SELECT * FROM `{db}`.`{name}` WHERE `{key}` = :key_value"
    spec = _bucket_spec(spark, f"{db}.{name}")
    if spec is not None and [c.lower() for c in spec.bucket_columns] == [key.lower()]:
        key_type = next(c.type for c in spec.columns if c.name.lower() == key.lower())
        sql += (f" AND CAST(regexp_extract(_metadata.file_name, '{BUCKET_IN_FILE_NAME}', 1) AS INT)"
                f" = pmod(hash(CAST(:key_value AS {key_type})), {int(spec.buckets)})")
    return spark.sql(sql, args={"key_value": value}).drop(SLICE_COLUMN)


def _bucket_spec(spark: SparkSession, table: str):
    try:
        return table_spec(spark, table)
    except ValueError:
        return None


def semi_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None,
              broadcast_bytes_max: int = BROADCAST_BYTES_MAX) -> DataFrame:
    """Rows of ``left`` whose key is among the keys of ``right`` (an ``IN`` subquery).

    Repeated right keys never multiply left rows and NULL keys never match.
    The distinct right keys are measured first: when they take at most
    ``broadcast_bytes_max`` they are broadcast, so the left side is
    read in place without a shuffle and a hot key costs nothing extra.
    Otherwise both sides are shuffled on the key and adaptive execution
    splits skewed partitions.
    """
    rk = right_key or key
    keys = right.select(F.col(rk).alias(key)).filter(F.col(key).isNotNull()).distinct()
    size = keys.agg(F.sum(F.octet_length(F.col(key).cast("string")) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    if size <= broadcast_bytes_max:
        keys = F.broadcast(keys)
    return left.join(keys, on=key, how="left_semi").select(*[F.col(f"`{c}`") for c in left.columns])
