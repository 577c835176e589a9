"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import fs
from tablewright.session import fresh_dir, unique_name
from tablewright.tables import append, create_table


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table of the folder, read with the schema stored in its Parquet files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    Large inputs already arrive as many partitions and are left alone; a
    small one (say a single file) would otherwise run a CPU-heavy parse as
    one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def buckets_for(df: DataFrame, bytes_per_bucket: int = 4 << 30, minimum: int = 8,
                maximum: int | None = None) -> int:
    """A bucket count for storing ``df``: about ``bytes_per_bucket`` of input per bucket.

    The size comes from the plan's statistics; the count is rounded up to a
    power of two and is at least ``minimum`` (and at most ``maximum``, if
    given).
    """
    n = max(minimum, -(-fs.input_bytes(df) // bytes_per_bucket))
    n = min(n, maximum or n)
    return 1 << (int(n) - 1).bit_length()


def job_store(spark: SparkSession) -> str:
    """A fresh table store for one job run."""
    return fresh_dir(spark, "store")


def store_table(spark: SparkSession, df: DataFrame, name: str, kind: str = "column",
                options: dict[str, str] | None = None,
                store: str | None = None, varchar: dict[str, int] | None = None,
                required: list[str] | None = None) -> str:
    """Create a table with the DataFrame's schema and load it; returns the table name."""
    spec = create_table(spark, name, df.schema, kind=kind, options=options, varchar=varchar,
                        required=required, store=store or job_store(spark))
    append(spark, df, name, spec=spec)
    return name


def fresh_table(prefix: str, database: str = "default") -> str:
    return f"{database}.{unique_name(prefix)}"


