"""Jobs over part-supplier offers (``partsupp``): DDL tables, composite buckets, CSV export, reattach."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.select import literal_star, lookup_by_key
from tablewright.plans.common import fresh_table, job_store, read_input, store_table
from tablewright.session import fresh_dir
from tablewright.sources.csv import export_csv, read_csv
from tablewright.tables import (
    append, create_table, create_table_ddl, describe_table, detach_table, reattach_table, scan_table,
)

PARTSUPP_DDL = ("ps_partkey BIGINT, ps_suppkey BIGINT, ps_availqty INT, "
                "ps_supplycost DECIMAL(15,2), ps_comment STRING")
PART_BUCKETS = 8


def partsupp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "partsupp")


def tagged_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer preceded by the constant column ``srcfl``."""
    return literal_star(partsupp(spark, tables_dir), "srcfl", "partsupp_offer")


def create_if_not_exists_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CREATE TABLE IF NOT EXISTS, load, the same CREATE again; the rows stay."""
    name = fresh_table("partsupp_ddl")
    store = job_store(spark)
    options = {"PARTITION_BY": "ps_partkey", "BUCKETS": str(PART_BUCKETS)}
    create_table_ddl(spark, name, PARTSUPP_DDL, kind="column", options=options, if_not_exists=True, store=store)
    append(spark, partsupp(spark, tables_dir), name)
    create_table_ddl(spark, name, PARTSUPP_DDL, kind="column", options=options, if_not_exists=True, store=store)
    return scan_table(spark, name)


def offers_by_part_and_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers bucketed on (part, supplier), the key given as option text with stray spaces."""
    name = store_table(spark, partsupp(spark, tables_dir), fresh_table("partsupp_composite"),
                       options={"PARTITION_BY": "ps_partkey , ps_suppkey", "BUCKETS": str(PART_BUCKETS)})
    return scan_table(spark, name)


def offers_row_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers appended to an empty row table."""
    src = partsupp(spark, tables_dir)
    name = fresh_table("partsupp_row")
    create_table(spark, name, src.schema, kind="row", store=job_store(spark))
    append(spark, src, name)
    return scan_table(spark, name)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export offers as header-less CSV and read them back with the explicit schema."""
    path = fresh_dir(spark, "partsupp_csv")
    export_csv(partsupp(spark, tables_dir), path, header=False)
    return read_csv(spark, path, PARTSUPP_DDL, header=False)


def reopened_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store offers as a persistent bucketed table, detach it, then attach it by name and scan.

    Detaching drops the catalog entry as the end of the writing application
    would; attaching reads the definition and options kept with the data.
    """
    store = job_store(spark)
    name = fresh_table("partsupp_persistent")
    store_table(spark, partsupp(spark, tables_dir), name, store=store,
                options={"PARTITION_BY": "ps_partkey", "BUCKETS": str(PART_BUCKETS), "PERSISTENT": "async"})
    detach_table(spark, name)
    reattach_table(spark, name, store=store)
    reattach_table(spark, name, store=store)
    return scan_table(spark, name)


@dataclass
class RemoteRead:
    preview: DataFrame
    rows: DataFrame
    schema: DataFrame


def read_attached(spark: SparkSession, name: str, store: str, key_column: str, key, preview_rows: int = 100) -> RemoteRead:
    """Attach a stored table in this application, preview it, look up a key and describe it."""
    reattach_table(spark, name, store=store)
    return RemoteRead(preview=scan_table(spark, name).limit(preview_rows),
                      rows=lookup_by_key(spark, name, key_column, key),
                      schema=describe_table(spark, name))


def remote_part_lookup(spark: SparkSession, tables_dir: str, part: int = 2) -> DataFrame:
    """Offers of one part, read through a separately attached copy of the stored table."""
    store = job_store(spark)
    name = fresh_table("partsupp", "app")
    store_table(spark, partsupp(spark, tables_dir), name, store=store,
                options={"PARTITION_BY": "ps_partkey", "BUCKETS": str(PART_BUCKETS)})
    detach_table(spark, name)
    reader = spark.newSession()
    return read_attached(reader, name.upper(), store, "ps_partkey", part).rows


# Expected-result SQL (DuckDB dialect, over a view per input table) stating what each job returns.

# Every offer, unchanged.
OFFERS_SQL = "SELECT * FROM partsupp"

# Every offer preceded by the constant tag.
TAGGED_OFFERS_SQL = "SELECT 'partsupp_offer' AS srcfl, * FROM partsupp"

# Offers of part 2.
PART_TWO_SQL = "SELECT * FROM partsupp WHERE ps_partkey = 2"
