"""Batch jobs over status messages (``status_messages``): nested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.common import fresh_table, read_input, store_table
from tablewright.tables import append, scan_table

KEYLESS_BUCKETS = 5


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "status_messages")


def append_creates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to a table that does not exist yet; it is created from the input's nested schema."""
    name = fresh_table("messages_on_write")
    append(spark, messages(spark, tables_dir), name, create=True)
    return scan_table(spark, name)


def messages_keyless_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages spread over 5 buckets with no key: at most 5 files per load."""
    name = store_table(spark, messages(spark, tables_dir), fresh_table("messages_keyless"),
                       options={"BUCKETS": str(KEYLESS_BUCKETS)})
    return scan_table(spark, name)


# Expected-result SQL (DuckDB dialect, over a view per input table): every message, unchanged.
MESSAGES_SQL = "SELECT * FROM status_messages"
