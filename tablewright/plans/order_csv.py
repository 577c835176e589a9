"""Jobs over landed customer order CSV lines (``order_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.common import fresh_table, job_store, read_input
from tablewright.sources.order_csv import order_line_rejects, parse_order_lines
from tablewright.tables import append, create_table_ddl, scan_table


def typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed order row per data line of the landed CSV files."""
    return parse_order_lines(read_input(spark, tables_dir, "order_csv_lines"))


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines that do not parse cleanly (too many fields, bad numbers or dates), with a reason."""
    return order_line_rejects(read_input(spark, tables_dir, "order_csv_lines"))


def lines_default_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store landed lines in a table created from a column list with no kind named (a row table)."""
    name = fresh_table("order_lines")
    create_table_ddl(spark, name, "source_file STRING, line_no BIGINT, line STRING", store=job_store(spark))
    append(spark, read_input(spark, tables_dir, "order_csv_lines"), name)
    return scan_table(spark, name)


# Expected-result SQL (DuckDB dialect, over a view per input table): every landed line, unchanged.
ORDER_LINES_SQL = "SELECT * FROM order_csv_lines"
