"""Create, drop, describe and reattach tables in Spark's catalog.

Every table is a Parquet table at an explicit location inside its own table
folder, ``<store>/<database>.db/<table>``.  The folder holds the data versions
(``data/``, one folder per attempt to write one), the slices and tiers written
anew (``slices/``), and ``_table.json``, the specification.  Because the
specification travels with the data, a new application can attach the table
by name without reloading it, whatever catalog it runs with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright import fs
from tablewright.session import shared_root
from tablewright.tables.spec import (
    DEFAULT_KIND, KINDS, SLICE_COLUMN, Column, TableSpec, columns_from_schema, parse_options,
)


def default_store(spark: SparkSession) -> str:
    """Folder that holds table folders: ``tablewright.store`` or ``<shared root>/store``."""
    store = spark.conf.get("tablewright.store", None)
    return (store or f"{shared_root(spark)}/store").rstrip("/")


def resolve_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """Split a table name at its first dot; no dot means the current schema.

    Names match in any case and are stored in lower case.
    """
    name = name.strip().replace("`", "")
    if "." in name:
        db, table = name.split(".", 1)
    else:
        db, table = spark.catalog.currentDatabase(), name
    return db.strip().lower(), table.strip().lower()


def table_exists(spark: SparkSession, name: str) -> bool:
    db, table = resolve_name(spark, name)
    return bool(spark.catalog.tableExists(f"{db}.{table}"))


def _ensure_database(spark: SparkSession, db: str) -> None:
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def save_spec(spark: SparkSession, spec: TableSpec) -> None:
    fs.write_text_atomic(spark, spec.spec_path, spec.to_json())


def table_spec(spark: SparkSession, name: str) -> TableSpec:
    """The specification of a table created by this package.

    If another application has turned the table to a new version, this one's catalog follows.
    """
    db, table = resolve_name(spark, name)
    properties = {row[0]: row[1] for row in spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{table}`").collect()}
    root = properties.get("tablewright.root")
    if not root:
        raise ValueError(f"{db}.{table} was not created by tablewright")
    spec = TableSpec.from_json(fs.read_text(spark, f"{root}/_table.json"))
    if properties.get("tablewright.folder", "") != spec.folder and not spec.dropped:
        point_table(spark, spec)
    return spec


def create_table(spark: SparkSession, name: str, schema: T.StructType | str,
                 kind: str | None = "column", options: dict[str, str] | None = None,
                 if_not_exists: bool = False, varchar: dict[str, int] | None = None,
                 required: list[str] | None = None, store: str | None = None) -> TableSpec:
    """Create an empty table from a schema (a StructType or a DDL column list).

    ``kind`` is ``column`` or ``row`` (``None`` means the default, a row
    table).  ``options`` are string options, see
    :func:`tablewright.tables.spec.parse_options`.  Creating a table that
    exists fails unless ``if_not_exists`` is set, in which case the existing
    table and its rows are kept.
    """
    kind = (kind or DEFAULT_KIND).lower()
    if kind not in KINDS:
        raise ValueError(f"unknown table kind {kind!r}; expected one of {KINDS}")
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    db, table = resolve_name(spark, name)
    if spark.catalog.tableExists(f"{db}.{table}"):
        if if_not_exists:
            return table_spec(spark, f"{db}.{table}")
        raise ValueError(f"table {db}.{table} already exists")
    columns = columns_from_schema(schema, varchar, required)
    parsed = parse_options(options, columns)
    root = f"{(store or default_store(spark)).rstrip('/')}/{db}.db/{table}"
    version = 0
    if fs.exists(spark, f"{root}/_table.json"):
        # A dropped table of the same name: start a new data version beside it.
        version = TableSpec.from_json(fs.read_text(spark, f"{root}/_table.json")).version + 1
    spec = TableSpec(database=db, table=table, columns=columns, kind=kind, root=root,
                     version=version, folder=f"v{version:05d}-{uuid.uuid4().hex[:12]}", **parsed)
    _ensure_database(spark, db)
    fs.mkdirs(spark, spec.location)
    save_spec(spark, spec)
    spark.sql(spec.create_ddl())
    return spec


def create_table_ddl(spark: SparkSession, name: str, columns_ddl: str, kind: str | None = None,
                     options: dict[str, str] | None = None, if_not_exists: bool = False,
                     store: str | None = None) -> TableSpec:
    """``CREATE TABLE [IF NOT EXISTS] name (columns) USING kind OPTIONS (...)``.

    The column list is SQL DDL and may carry ``NOT NULL``, ``VARCHAR(n)`` and
    ``CHAR(n)``; required columns are checked on every write.
    """
    schema = T.StructType.fromDDL(columns_ddl)
    required = [f.name for f in schema.fields if not f.nullable]
    return create_table(spark, name, schema, kind=kind, options=options,
                        if_not_exists=if_not_exists, required=required, store=store)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table from the catalog.

    Stored files are left in place, for tables of this package and external
    tables alike, so running readers are never cut off; the specification is
    marked as dropped so the table cannot be attached again by mistake.
    """
    db, table = resolve_name(spark, name)
    if not spark.catalog.tableExists(f"{db}.{table}"):
        if if_exists:
            return
        raise ValueError(f"table {db}.{table} does not exist")
    spec = None
    try:
        spec = table_spec(spark, f"{db}.{table}")
    except ValueError:
        pass
    spark.sql(f"DROP TABLE `{db}`.`{table}`")
    if spec is not None:
        spec.dropped = True
        save_spec(spark, spec)


def detach_table(spark: SparkSession, name: str) -> None:
    """Remove a table from this application's catalog, keeping it attachable."""
    db, table = resolve_name(spark, name)
    if spark.catalog.tableExists(f"{db}.{table}"):
        spark.sql(f"DROP TABLE `{db}`.`{table}`")


def reattach_table(spark: SparkSession, name: str, store: str | None = None) -> TableSpec:
    """Attach a stored table by name in this application, without reloading.

    The definition and options come from the specification stored with the
    data.  Attaching a table that is already attached is harmless.
    """
    db, table = resolve_name(spark, name)
    root = f"{(store or default_store(spark)).rstrip('/')}/{db}.db/{table}"
    spec = TableSpec.from_json(fs.read_text(spark, f"{root}/_table.json"))
    if spec.dropped:
        raise ValueError(f"table {db}.{table} was dropped")
    if not spark.catalog.tableExists(f"{db}.{table}"):
        _ensure_database(spark, db)
        spark.sql(spec.create_ddl(if_not_exists=True))
        if spec.partitioned:
            spark.sql(f"ALTER TABLE {spec.quoted} RECOVER PARTITIONS")
            for k, location in spec.slice_locations.items():
                point_slice(spark, spec, int(k), location)
    return spec


def table_slices(spark: SparkSession, spec: TableSpec) -> set[int]:
    """Slice numbers the catalog holds a partition for."""
    rows = spark.sql(f"SHOW PARTITIONS {spec.quoted}").collect()
    return {int(r[0].split("=", 1)[1]) for r in rows}


def point_slice(spark: SparkSession, spec: TableSpec, slice_no: int, location: str,
                existing: set[int] | None = None) -> None:
    """Make one slice of a sliced table read from ``location`` (adding it if new)."""
    existing = table_slices(spark, spec) if existing is None else existing
    part = f"PARTITION (`{SLICE_COLUMN}` = {int(slice_no)})"
    if slice_no in existing:
        spark.sql(f"ALTER TABLE {spec.quoted} {part} SET LOCATION '{location}'")
    else:
        spark.sql(f"ALTER TABLE {spec.quoted} ADD {part} LOCATION '{location}'")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table, by plain or schema-qualified name in any case.

    The hidden slice column of a sliced table is left out.
    """
    db, table = resolve_name(spark, name)
    df = spark.table(f"`{db}`.`{table}`")
    return df.drop(SLICE_COLUMN) if SLICE_COLUMN in df.columns else df


def scan_splits(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table without hidden partitions, read by file splits.

    A scan of a bucketed table may read each bucket as one task; here a large
    bucket is read by many, so use this where the query does not group or
    join on the whole bucket key.
    """
    spec = table_spec(spark, name)
    return spark.read.schema(spark.table(spec.quoted).schema).parquet(spec.location)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: position, column_name, data_type, nullable."""
    db, table = resolve_name(spark, name)
    schema = scan_table(spark, f"{db}.{table}").schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    out = T.StructType([T.StructField("position", T.IntegerType(), False),
                        T.StructField("column_name", T.StringType(), False),
                        T.StructField("data_type", T.StringType(), False),
                        T.StructField("nullable", T.BooleanType(), False)])
    return spark.createDataFrame(rows, out)


def point_table(spark: SparkSession, spec: TableSpec) -> None:
    """Make this application's catalog read the version that the specification names."""
    spark.sql(f"ALTER TABLE {spec.quoted} SET LOCATION '{spec.location}'")
    spark.sql(f"ALTER TABLE {spec.quoted} SET TBLPROPERTIES ('tablewright.folder' = '{spec.folder}')")
    spark.catalog.refreshTable(spec.name)


def switch_version(spark: SparkSession, spec: TableSpec, folder: str) -> TableSpec:
    """Turn the table to a folder written by ``write_version``; readers see old or new, never a mix."""
    spec.version, spec.folder = spec.version + 1, folder
    save_spec(spark, spec)                  # from here on the new version holds, also after a crash
    point_table(spark, spec)
    return spec


__all__ = ["Column", "create_table", "create_table_ddl", "drop_table", "detach_table",
           "reattach_table", "scan_table", "scan_splits", "describe_table", "table_exists", "table_spec",
           "resolve_name", "default_store", "switch_version"]
