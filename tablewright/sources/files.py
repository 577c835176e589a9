"""File sources: Parquet with the file's own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with the schema stored in their footers."""
    return spark.read.parquet(path)
