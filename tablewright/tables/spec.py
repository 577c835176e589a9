"""Table specifications: schema, storage kind, bucketing and options.

A specification is fixed when the table is created.  It is kept twice: as
table properties in Spark's catalog, and as a small JSON file beside the data
so that another application can attach the table again by name.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

# Storage kinds a table may be created with.  Both are stored as Parquet; the
# kind is recorded so that callers can tell the tables apart.
KINDS = ("column", "row")
DEFAULT_KIND = "row"
DEFAULT_BUCKETS = 8

# Hidden partition column: the hash slice of a row's key in a sliced table, the
# number of the tier that holds the row in a table that compacts itself.
SLICE_COLUMN = "__slice"

# Options that only describe the original store's in-memory layout.  They are
# kept with the table for reference and change nothing about the stored rows.
RECORDED_ONLY = ("COLUMN_BATCH_SIZE", "REDUNDANCY", "PERSISTENT")


@dataclass
class Column:
    name: str
    type: str          # Spark SQL type text, e.g. "int", "varchar(20)", "decimal(15,2)"
    nullable: bool = True


@dataclass
class TableSpec:
    database: str
    table: str
    columns: list[Column]
    kind: str = DEFAULT_KIND
    bucket_columns: list[str] = field(default_factory=list)
    buckets: int | None = None
    sort_columns: list[str] = field(default_factory=list)
    max_rows_per_file: int | None = None
    write_partitions: int | None = None
    one_file_per_bucket: bool = False
    slice_columns: list[str] = field(default_factory=list)
    slices: int | None = None
    slice_locations: dict[str, str] = field(default_factory=dict)     # of slices and tiers written anew
    max_pending_rows: int | None = None
    tier: int = 0                # that appends go to
    options: dict[str, str] = field(default_factory=dict)
    root: str = ""
    version: int = 0
    folder: str = ""             # of the current version; every attempt to write one has its own
    last_batches: dict[str, int] = field(default_factory=dict)     # by stream
    notes: dict[str, int | None] = field(default_factory=dict)     # what a stream keeps from batch to batch
    dropped: bool = False

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    @property
    def quoted(self) -> str:
        return f"`{self.database}`.`{self.table}`"

    @property
    def location(self) -> str:
        return f"{self.root}/data/{self.folder or f'v{self.version:05d}'}"

    def new_folder(self) -> str:
        """A folder name for the next version that no other attempt uses."""
        return f"v{self.version + 1:05d}-{uuid.uuid4().hex[:12]}"

    def new_tier(self) -> int:
        """The next number that no tier has."""
        return max([self.tier, *map(int, self.slice_locations)]) + 1

    @property
    def partitioned(self) -> bool:
        """Whether rows carry the hidden partition column."""
        return bool(self.slices or self.max_pending_rows)

    @property
    def spec_path(self) -> str:
        return f"{self.root}/_table.json"

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column_ddl(self) -> str:
        parts = []
        for c in self.columns:
            parts.append(f"`{c.name}` {c.type}{'' if c.nullable else ' NOT NULL'}")
        return ", ".join(parts)

    def create_ddl(self, name: str | None = None, location: str | None = None,
                   if_not_exists: bool = False) -> str:
        """The table's statement; with a ``name``, that of a table for one version's or one tier's files."""
        target, partitioned = name or self.quoted, self.partitioned and not name
        columns = self.column_ddl() + (f", `{SLICE_COLUMN}` INT" if partitioned else "")
        ddl = [f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{target} ({columns})",
               "USING parquet"]
        if self.max_rows_per_file:
            ddl.append(f"OPTIONS ('maxRecordsPerFile' '{int(self.max_rows_per_file)}')")
        if partitioned:
            ddl.append(f"PARTITIONED BY (`{SLICE_COLUMN}`)")
        if self.bucket_columns:
            keys = ", ".join(f"`{k}`" for k in self.bucket_columns)
            sort = ""
            if self.sort_columns:
                sort = " SORTED BY (" + ", ".join(f"`{k}`" for k in self.sort_columns) + ")"
            ddl.append(f"CLUSTERED BY ({keys}){sort} INTO {int(self.buckets)} BUCKETS")
        ddl.append(f"LOCATION '{_sql_text(location or self.location)}'")
        props = {"tablewright.kind": self.kind, "tablewright.root": self.root, "tablewright.folder": self.folder}
        props.update({f"tablewright.option.{k.lower()}": v for k, v in self.options.items()})
        ddl.append("TBLPROPERTIES (" + ", ".join(
            f"'{_sql_text(k)}' = '{_sql_text(v)}'" for k, v in props.items()) + ")")
        return "\n".join(ddl)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TableSpec":
        raw = json.loads(text)
        raw["columns"] = [Column(**c) for c in raw["columns"]]
        return TableSpec(**raw)


def _sql_text(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")


def columns_from_schema(schema: StructType, varchar: dict[str, int] | None = None,
                        required: list[str] | None = None) -> list[Column]:
    """Columns of a StructType, with optional VARCHAR lengths and required columns."""
    varchar = {k.lower(): v for k, v in (varchar or {}).items()}
    required_set = {r.lower() for r in (required or [])}
    cols = []
    for f in schema.fields:
        name = f.name
        meta = (f.metadata or {}).get("__CHAR_VARCHAR_TYPE_STRING")
        if name.lower() in varchar:
            type_text = f"varchar({int(varchar[name.lower()])})"
        elif meta:
            type_text = meta
        else:
            type_text = f.dataType.simpleString()
        nullable = f.nullable and name.lower() not in required_set
        cols.append(Column(name, type_text, nullable))
    unknown = set(varchar) | required_set
    unknown -= {f.name.lower() for f in schema.fields}
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    return cols


def parse_options(options: dict[str, str] | None, columns: list[Column]) -> dict:
    """Turn string table options into bucketing and file settings.

    Option names match in any case and values are trimmed.  ``PARTITION_BY``
    names one or more comma-separated bucket columns (resolved in any case);
    ``BUCKETS`` is the bucket count, or without a key the number of files
    written per load; ``MAX_ROWS_PER_FILE`` caps the rows of a stored file;
    ``WRITE_PARTITIONS`` spreads a bucketed load over more writer tasks so a
    hot bucket is written by several tasks; ``ONE_FILE_PER_BUCKET`` (``true``)
    makes every load write each bucket as one file.  ``SORT_BY`` sorts the rows of
    every stored file (``SORTED BY`` on a bucketed table), so Parquet
    statistics let range filters on those columns skip row groups.
    ``SLICE_BY`` and ``SLICES``
    store the table in hash slices of a key, one folder per slice, so a merge
    can rewrite only the slices it touches.  ``COLUMN_MAX_DELTA_ROWS`` makes the
    table compact itself: when appends bring more rows than that since the last
    time, their files are rewritten as a tier of few large ones.
    """
    opts = {str(k).strip().upper(): str(v).strip() for k, v in (options or {}).items()}
    by_lower = {c.name.lower(): c.name for c in columns}
    out: dict = {"bucket_columns": [], "buckets": None, "sort_columns": [], "max_rows_per_file": None,
                 "write_partitions": None, "one_file_per_bucket": False, "slice_columns": [], "slices": None,
                 "max_pending_rows": None, "options": opts}
    if opts.get("PARTITION_BY"):
        keys = []
        for part in opts["PARTITION_BY"].split(","):
            key = part.strip().lower()
            if not key:
                continue
            if key not in by_lower:
                raise ValueError(f"PARTITION_BY names unknown column {part.strip()!r}")
            keys.append(by_lower[key])
        out["bucket_columns"] = keys
    if opts.get("SORT_BY"):
        keys = []
        for part in opts["SORT_BY"].split(","):
            key = part.strip().lower()
            if key and key not in by_lower:
                raise ValueError(f"SORT_BY names unknown column {part.strip()!r}")
            if key:
                keys.append(by_lower[key])
        out["sort_columns"] = keys
    if opts.get("SLICE_BY"):
        keys = []
        for part in opts["SLICE_BY"].split(","):
            key = part.strip().lower()
            if key and key not in by_lower:
                raise ValueError(f"SLICE_BY names unknown column {part.strip()!r}")
            if key:
                keys.append(by_lower[key])
        out["slice_columns"] = keys
        out["slices"] = int(opts.get("SLICES", DEFAULT_BUCKETS))
    if opts.get("BUCKETS"):
        n = int(opts["BUCKETS"])
        if n < 1:
            raise ValueError("BUCKETS must be at least 1")
        out["buckets"] = n
    elif out["bucket_columns"]:
        out["buckets"] = DEFAULT_BUCKETS
    if opts.get("MAX_ROWS_PER_FILE"):
        out["max_rows_per_file"] = int(opts["MAX_ROWS_PER_FILE"])
    if opts.get("COLUMN_MAX_DELTA_ROWS"):
        out["max_pending_rows"] = int(opts["COLUMN_MAX_DELTA_ROWS"])
        if out["max_pending_rows"] < 1:
            raise ValueError("COLUMN_MAX_DELTA_ROWS must be at least 1")
        if out["slices"]:
            raise ValueError("a sliced table is rewritten by merges and does not compact itself")
    if opts.get("WRITE_PARTITIONS"):
        out["write_partitions"] = int(opts["WRITE_PARTITIONS"])
    out["one_file_per_bucket"] = opts.get("ONE_FILE_PER_BUCKET", "").lower() == "true"
    return out
