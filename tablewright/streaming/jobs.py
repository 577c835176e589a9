"""Stream jobs: drains of converted status messages, keyed merges and hashtag sightings.

Every job reads files as they land in a folder, so it can run continuously
(with a processing-time trigger) or drain what is there and stop; the
checkpoint lets a later run continue where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.fs import input_bytes
from tablewright.session import fresh_dir, unique_name
from tablewright.streaming.converters import (
    STATUS_MESSAGE_DDL, STATUS_ROW_DDL, Converter, latest_status_rows, status_rows,
)
from tablewright.streaming.merge import merge_nonempty
from tablewright.streaming.tables import StreamTables
from tablewright.tables import create_table, scan_table

LATEST_STATUS_DDL = ("id BIGINT, received_at TIMESTAMP, text STRING, fullName STRING, country STRING, "
                     "retweets INT, hashtag STRING")
MIN_SLICES = 16
BYTES_PER_SLICE = 256 << 20


def path_table(spark: SparkSession, ddl: str, path: str, name: str | None = None) -> DataFrame:
    """A catalog table over a drained folder; the file sink's commit log decides what it holds."""
    name = name or f"default.{unique_name('drained')}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def _source_options(max_files: int | None, max_bytes: int | None = None) -> dict[str, str]:
    """File source options that bound a batch by files or by bytes."""
    if max_bytes:
        return {"maxBytesPerTrigger": str(int(max_bytes))}
    return {"maxFilesPerTrigger": str(int(max_files))} if max_files else {}


def declare_status_stream(streams: StreamTables, name: str, landing_dir: str,
                          converter: Converter = status_rows, schema: str | None = STATUS_ROW_DDL,
                          where=None, max_files_per_batch: int | None = None,
                          max_bytes_per_batch: int | None = None) -> DataFrame:
    """Declare a stream table of status messages landing as Parquet files in ``landing_dir``."""
    return streams.create(name, landing_dir, STATUS_MESSAGE_DDL, converter, schema=schema, where=where,
                          options=_source_options(max_files_per_batch, max_bytes_per_batch))


def run_to_end(streams: StreamTables, drop: list[str] = ()) -> None:
    """Start the drains, wait until all landed data is processed, stop, and drop the tables."""
    try:
        streams.start(until_drained=True)
        streams.await_drained()
    finally:
        streams.stop()
        for name in drop:
            streams.drop(name)


def ingest_statuses(spark: SparkSession, landing_dir: str, interval_seconds: float | None = None,
                    where=None, converter: Converter = status_rows, schema: str = STATUS_ROW_DDL,
                    sql: str | None = None, sql_schema: str | None = None,
                    state_partitions: int | None = None) -> DataFrame:
    """Convert landed status messages through a stream table and drain them into a stored table.

    With ``sql`` (which may name the stream table as ``{table}``) the drained
    stream is that query over the stream table instead of the table itself.
    """
    streams = StreamTables(spark, state_partitions)
    if interval_seconds:
        streams.init(interval_seconds)
    name = unique_name("status_stream")
    declare_status_stream(streams, name, landing_dir, converter, schema, where)
    out = fresh_dir(spark, "status_rows")
    query = (lambda: streams.spark.sql(sql.format(table=name))) if sql else None
    streams.drain_to_path(name, out, fresh_dir(spark, "checkpoint"), query=query)
    run_to_end(streams, [name])
    return path_table(spark, sql_schema or schema, out)


def latest_statuses(spark: SparkSession, landing_dir: str, table: str | None = None,
                    checkpoint: str | None = None, max_files_per_batch: int | None = None,
                    state_partitions: int | None = None, slices: int | None = None,
                    max_bytes_per_batch: int | None = None) -> DataFrame:
    """Keep one current row per message id while re-deliveries stream in.

    Each micro-batch is merged into a table sliced on ``id``, rewriting only
    the slices the batch touches.  Without ``slices`` their number follows
    the size of what has landed; name it where much more is to come.  The rule: a delivery replaces the stored row when it was
    received later, or at the same time with a larger retweet count.
    """
    table = table or f"default.{unique_name('status_latest')}"
    if slices is None:
        landed = spark.read.schema(STATUS_MESSAGE_DDL).parquet(landing_dir)
        slices = max(MIN_SLICES, -(-input_bytes(landed) // BYTES_PER_SLICE))
    create_table(spark, table, LATEST_STATUS_DDL, kind="column",
                 options={"SLICE_BY": "id", "SLICES": str(int(slices))}, if_not_exists=True)
    streams = StreamTables(spark, state_partitions)
    name = unique_name("status_versions")
    declare_status_stream(streams, name, landing_dir, latest_status_rows, LATEST_STATUS_DDL,
                          max_files_per_batch=max_files_per_batch, max_bytes_per_batch=max_bytes_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_nonempty(spark, table, batch, batch_id, ["id"], ["received_at", "retweets"])

    streams.drain_with(f"{name}_merge", name, merge, checkpoint or fresh_dir(spark, "checkpoint"))
    run_to_end(streams, [name])
    return scan_table(spark, table)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hashtag_sightings(messages: DataFrame) -> DataFrame:
    """One row per message delivery and hashtag, with the UTC hour the message was created in."""
    return (messages.select("id", "created_at", hour_start(F.col("created_at")).alias("window_start"),
                            F.explode("entities.hashtags").alias("h"))
            .select("id", "created_at", "window_start", F.col("h.text").alias("tag"))
            .filter(F.col("tag").isNotNull()))


HASHTAG_SIGHTING_DDL = "id BIGINT, created_at TIMESTAMP, window_start TIMESTAMP, tag STRING"
