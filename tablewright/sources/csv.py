"""CSV export and CSV-backed tables.

The options below make a CSV round trip exact: leading and trailing spaces
are kept, NULL is written as an empty unquoted field while an empty string is
written as ``""``, quotes are doubled inside quoted fields, and values that
hold line breaks are read back with ``multiLine``.  The one value that does
not survive is a text made of a single NUL character, which reads back as
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.tables.catalog import resolve_name

# Writer and reader options for an exact round trip.
EXACT_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}
# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string: the parser stands a NUL character in for unquoted empty fields, and
# that marker is what the reader turns into NULL.
EXACT_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write a DataFrame as CSV files, one per task, with exact-round-trip options."""
    (df.write.mode(mode).options(**EXACT_WRITE_OPTIONS)
     .option("header", "true" if header else "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Read CSV files written by :func:`export_csv` with an explicit schema."""
    return (spark.read.options(**EXACT_READ_OPTIONS).option("header", "true" if header else "false")
            .schema(schema).csv(path))


def declare_csv_table(spark: SparkSession, name: str, path: str, header: bool = True,
                      infer_schema: bool = False, max_chars_per_column: int | None = None,
                      options: dict[str, str] | None = None) -> str:
    """Register a folder of CSV files as an external table; returns the qualified name.

    Without inference every column is text and the names come from the
    header.  Dropping the table leaves the files in place.
    """
    db, table = resolve_name(spark, name)
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    opts = dict(EXACT_READ_OPTIONS)
    opts.pop("mode")
    opts.update({"header": str(header).lower(), "inferSchema": str(infer_schema).lower()})
    if max_chars_per_column is not None:
        opts["maxCharsPerColumn"] = str(int(max_chars_per_column))
    opts.update(options or {})
    spark.catalog.createTable(f"{db}.{table}", path=path, source="csv", **opts)
    return f"{db}.{table}"
