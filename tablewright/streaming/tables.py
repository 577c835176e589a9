"""Named stream tables with a repeatable start/stop lifecycle.

:class:`StreamTables` keeps the stream tables of one session.  A stream
table is a streaming DataFrame -- a file source passed through a converter --
registered as a temporary view, so SQL over it stays a stream.  Drains write
a stream table (or a query over it) to storage with a checkpoint: either a
Parquet file sink, whose commit log makes every micro-batch land exactly
once, or a per-batch function that receives the batch id.

Lifecycle rules: the micro-batch interval may be set any number of times,
and the last value set before a start applies; a start while running, a
repeated stop and a stop before anything started all succeed; stopping and
starting again resumes from the checkpoint, so no row is lost or repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright import fs
from tablewright.streaming.converters import Converter


@dataclass
class Drain:
    name: str
    table: str
    query: Callable[[], DataFrame]
    checkpoint: str
    path: str | None = None
    batch_function: Callable[[DataFrame, int], None] | None = None
    output_mode: str = "append"
    partition_by: tuple[str, ...] = ()


class StreamTables:
    """Stream tables of one session, with a shared micro-batch interval.

    ``state_partitions`` fixes the number of partitions of stateful stream
    operators (de-duplication, aggregation).  A checkpoint keeps that number
    for good, so it is worth choosing for the cluster: the streams then run
    in a child session with that setting, leaving the caller's session as it
    is (temporary views of stream tables live in :attr:`spark`).
    """

    def __init__(self, spark: SparkSession, state_partitions: int | None = None):
        if state_partitions:
            spark = spark.newSession()
            spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
        self.spark = spark
        self.interval_seconds: float | None = None
        self._defs: dict[str, DataFrame] = {}
        self._drains: dict[str, Drain] = {}
        self._running: dict[str, StreamingQuery] = {}
        self._bounded: set[str] = set()

    # -- declaration -----------------------------------------------------
    def init(self, interval_seconds: float) -> None:
        """Set the micro-batch interval; the last value set before a start applies."""
        if interval_seconds <= 0:
            raise ValueError("the interval must be positive")
        self.interval_seconds = interval_seconds

    def create(self, name: str, source_dir: str, source_schema: T.StructType | str,
               converter: Converter, schema: T.StructType | str | None = None,
               source_format: str = "parquet", where=None,
               options: dict[str, str] | None = None) -> DataFrame:
        """Declare a stream table over files landing in ``source_dir``.

        Each message passes through ``converter``; the result is cast to the
        declared ``schema`` (by name) and filtered by ``where`` if given.
        """
        if name in self._defs:
            raise ValueError(f"stream table {name} already exists")
        # Nothing may have landed yet; the stream starts from an empty folder.
        fs.mkdirs(self.spark, source_dir)
        reader = self.spark.readStream.format(source_format).schema(source_schema)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return self.create_from(name, reader.load(source_dir), converter, schema, where)

    def create_from(self, name: str, messages: DataFrame, converter: Converter,
                    schema: T.StructType | str | None = None, where=None) -> DataFrame:
        """Declare a stream table over any streaming DataFrame of messages (Kafka, files, ...)."""
        if name in self._defs:
            raise ValueError(f"stream table {name} already exists")
        rows = converter(messages)
        if schema is not None:
            declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
        if where is not None:
            rows = rows.filter(where)
        rows.createOrReplaceTempView(name)
        self._defs[name] = rows
        return rows

    def table(self, name: str) -> DataFrame:
        return self._defs[name]

    def drain_to_path(self, table: str, path: str, checkpoint: str,
                      query: Callable[[], DataFrame] | None = None,
                      partition_by: tuple[str, ...] = ()) -> None:
        """Drain a stream table (or a query over it) into Parquet files at ``path``.

        The file sink records each committed batch, so readers of ``path`` see
        every row once even if a batch is replayed after a failure.
        """
        key = f"{table}->{path}"
        self._drains[key] = Drain(name=key, table=table, query=query or (lambda: self._defs[table]),
                                  checkpoint=checkpoint, path=path, partition_by=tuple(partition_by))

    def drain_with(self, name: str, table: str, function: Callable[[DataFrame, int], None],
                   checkpoint: str, query: Callable[[], DataFrame] | None = None,
                   output_mode: str = "append") -> None:
        """Drain a stream table through ``function(batch, batch_id)`` for each micro-batch."""
        self._drains[name] = Drain(name=name, table=table, query=query or (lambda: self._defs[table]),
                                   checkpoint=checkpoint, batch_function=function, output_mode=output_mode)

    # -- lifecycle -------------------------------------------------------
    def _active(self, key: str) -> bool:
        q = self._running.get(key)
        return q is not None and q.isActive

    def start(self, until_drained: bool = False) -> None:
        """Start every drain that is not running; running ones are left alone.

        With ``until_drained`` a drain takes what has landed by now, in
        batches, and ends by itself, even if more keeps arriving.
        """
        for key, drain in self._drains.items():
            if self._active(key):
                continue
            writer = (drain.query().writeStream.outputMode(drain.output_mode)
                      .option("checkpointLocation", drain.checkpoint)
                      .queryName(f"drain_{uuid.uuid4().hex[:10]}"))
            self._bounded.discard(key)
            if until_drained:
                self._bounded.add(key)
                writer = writer.trigger(availableNow=True)
            elif self.interval_seconds:
                writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
            if drain.batch_function is not None:
                writer = writer.foreachBatch(drain.batch_function)
                self._running[key] = writer.start()
            else:
                if drain.partition_by:
                    writer = writer.partitionBy(*drain.partition_by)
                self._running[key] = writer.format("parquet").start(drain.path)

    def await_drained(self) -> None:
        """Block until every running drain has processed all data available now."""
        for key, q in list(self._running.items()):
            if key in self._bounded:
                q.awaitTermination()
            elif q.isActive:
                q.processAllAvailable()
            if q.exception() is not None:
                raise q.exception()

    def stop(self) -> None:
        """Stop every running drain; stopping twice or before a start is harmless."""
        for q in self._running.values():
            if q.isActive:
                q.stop()

    def drop(self, name: str) -> None:
        """Stop the drains of a stream table and remove the table; the name may be declared again."""
        for key in [k for k, d in self._drains.items() if d.table == name]:
            q = self._running.pop(key, None)
            if q is not None and q.isActive:
                q.stop()
            self._drains.pop(key)
        self._defs.pop(name, None)
        self.spark.catalog.dropTempView(name)

    def running(self, name: str) -> bool:
        return any(self._active(k) for k, d in self._drains.items() if d.table == name)

    def __enter__(self) -> "StreamTables":
        return self

    def __exit__(self, *exc) -> None:
        """Stop every drain and drop every stream table declared here."""
        self.stop()
        for name in list(self._defs):
            self.drop(name)
