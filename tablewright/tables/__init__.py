"""Managed tables: specifications, catalog operations, writes and upkeep."""

from tablewright.tables.catalog import (
    create_table, create_table_ddl, describe_table, drop_table, reattach_table,
    scan_table, table_exists, table_spec, detach_table,
)
from tablewright.tables.spec import TableSpec, parse_options
from tablewright.tables.writes import append, insert_rows, insert_values

__all__ = [
    "TableSpec", "parse_options", "create_table", "create_table_ddl", "describe_table",
    "drop_table", "reattach_table", "scan_table", "table_exists", "table_spec",
    "detach_table", "append", "insert_rows", "insert_values",
]
