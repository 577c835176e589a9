"""Jobs over keyed text rows (``keyed_values``): table lifecycle, appends, lookups, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.aggregate import count_rows
from tablewright.operators.select import lookup_by_key
from tablewright.plans.common import fresh_table, job_store, read_input, store_table
from tablewright.session import fresh_dir
from tablewright.sources.csv import declare_csv_table, export_csv
from tablewright.tables import append, create_table, create_table_ddl, drop_table, scan_table

KEY_BUCKETS = 8


def keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "keyed_values")


def create_from_schema_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a column table from a schema object and string options, then load and scan it.

    Option names match in any case and values are trimmed.
    """
    src = keyed(spark, tables_dir)
    name = fresh_table("keyed_column")
    create_table(spark, name, src.schema, kind="column",
                 options={"partition_by": " key1 ", "Buckets": " 8 "}, store=job_store(spark))
    if not scan_table(spark, name).isEmpty():
        raise AssertionError("a new table must be empty")
    append(spark, src, name)
    return scan_table(spark, name)


def row_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count a new row table while empty and again after loading."""
    src = keyed(spark, tables_dir)
    name = fresh_table("keyed_row")
    create_table(spark, name, src.schema, kind="row", store=job_store(spark))
    # The empty count is taken now: evaluated later it would see the load too.
    before = count_rows(scan_table(spark, name), "rows_before").first()["rows_before"]
    append(spark, src, name)
    after = count_rows(scan_table(spark, name), "rows_after")
    return after.select(F.lit(before).cast("bigint").alias("rows_before"), "rows_after")


def drop_and_reload_subset(spark: SparkSession, tables_dir: str, key: int = 1) -> DataFrame:
    """Drop a loaded table (twice, the second with if-exists), recreate it and load one key's rows."""
    src = keyed(spark, tables_dir)
    name = fresh_table("keyed_drop")
    store = job_store(spark)
    create_table(spark, name, src.schema, kind="column", store=store)
    append(spark, src, name)
    drop_table(spark, name)
    drop_table(spark, name, if_exists=True)
    create_table(spark, name, src.schema, kind="column", store=store)
    append(spark, src.filter(F.col("key1") == key), name)
    return scan_table(spark, name)


def append_twice(spark: SparkSession, tables_dir: str, key: int = 1) -> DataFrame:
    """Append all rows, then the rows of one key again; earlier rows are kept."""
    src = keyed(spark, tables_dir)
    name = fresh_table("keyed_appends")
    create_table(spark, name, src.schema, kind="column", store=job_store(spark))
    append(spark, src, name)
    append(spark, src.filter(F.col("key1") == key), name)
    return scan_table(spark, name)


def append_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append into a table whose column names differ; columns match by position."""
    name = fresh_table("keyed_positional")
    create_table_ddl(spark, name, "Key_1 INT, val STRING, note1 STRING, note2 STRING", kind="column",
                     options={"PARTITION_BY": "Key_1", "BUCKETS": str(KEY_BUCKETS)}, store=job_store(spark))
    append(spark, keyed(spark, tables_dir), name)
    return scan_table(spark, name)


def key_lookup(spark: SparkSession, tables_dir: str, key: int = 1) -> DataFrame:
    """Rows of one key from a table bucketed (and sorted) on the key, the key bound as a parameter.

    Only the key's bucket is read, and inside it the sort lets Parquet
    statistics skip row groups without the key.
    """
    name = store_table(spark, keyed(spark, tables_dir), fresh_table("keyed_lookup"),
                       options={"PARTITION_BY": "key1", "BUCKETS": str(KEY_BUCKETS), "SORT_BY": "key1"})
    return lookup_by_key(spark, name, "key1", key)


def required_columns_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into a table with required key1 and other2; a NULL in either rejects the whole load."""
    src = keyed(spark, tables_dir)
    name = fresh_table("keyed_required")
    create_table(spark, name, src.schema, kind="column", required=["key1", "other2"], store=job_store(spark))
    rejected = False
    try:
        append(spark, src, name)
    except Exception as err:  # the write job failed on a guarded NULL
        if "NULL in required column" not in str(err):
            raise
        rejected = True
    rows_after = scan_table(spark, name).count()
    schema = T.StructType([T.StructField("rejected", T.BooleanType(), False),
                           T.StructField("rows_after", T.LongType(), False)])
    return spark.createDataFrame([(rejected, rows_after)], schema)


def csv_header_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export with a header, register the folder as an untyped CSV table and scan it."""
    path = fresh_dir(spark, "keyed_csv")
    export_csv(keyed(spark, tables_dir), path, header=True)
    name = declare_csv_table(spark, fresh_table("keyed_csv"), path, header=True)
    return scan_table(spark, name)


# Expected-result SQL (DuckDB dialect, over a view per input table) stating what each job returns.

# Every keyed row.
KEYED_ROWS_SQL = "SELECT * FROM keyed_values"

# Counts of a new row table before and after loading.
ROW_TABLE_COUNTS_SQL = "SELECT CAST(0 AS BIGINT) AS rows_before, count(*) AS rows_after FROM keyed_values"

# The rows of key 1.
KEY_ONE_SQL = "SELECT * FROM keyed_values WHERE key1 = 1"

# All rows, then the rows of key 1 again.
APPEND_TWICE_SQL = "SELECT * FROM keyed_values UNION ALL SELECT * FROM keyed_values WHERE key1 = 1"

# Rows under the table's own column names.
POSITIONAL_SQL = "SELECT key1 AS Key_1, value AS val, other1 AS note1, other2 AS note2 FROM keyed_values"

# Whether a NULL key1 or other2 rejects the load, and the rows left.
REQUIRED_COLUMNS_SQL = """
SELECT count(*) FILTER (WHERE key1 IS NULL OR other2 IS NULL) > 0 AS rejected,
       CASE WHEN count(*) FILTER (WHERE key1 IS NULL OR other2 IS NULL) > 0 THEN 0 ELSE count(*) END AS rows_after
FROM keyed_values
"""

# Every row as text, as read back from CSV.
CSV_HEADER_ROUND_TRIP_SQL = "SELECT CAST(key1 AS VARCHAR) AS key1, value, other1, other2 FROM keyed_values"
