"""Airline text files as they land: numbered lines, the typed load and record-delay alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import delay_slot
from tablewright.session import fresh_dir, shared_root, unique_name
from tablewright.sources.airline import LINE_KEYS, ONTIME_FIELDS, parse_ontime_lines
from tablewright.streaming.jobs import run_to_end
from tablewright.streaming.merge import append_once
from tablewright.streaming.tables import StreamTables
from tablewright.tables import create_table, scan_table

FIELD_NAMES = [name for name, _ in ONTIME_FIELDS]
OUTCOME_DDL = ("source_file STRING, line_no BIGINT, "
               + ", ".join(f"{name} {'INT' if kind == 'int' else 'STRING'}" for name, kind in ONTIME_FIELDS)
               + ", arr_delay_slot INT, line STRING, reason STRING, status STRING")
ALERT_DDL = ("source_file STRING, line_no BIGINT, unique_carrier STRING, flight_num INT, origin STRING, dest STRING, "
             "arr_delay INT, record_delay INT")
OPTIONS = {"COLUMN_MAX_DELTA_ROWS": "1000000"}


def split_lines(files: DataFrame) -> DataFrame:
    """Lines of landed text with the file split that each was read from."""
    return files.select("source_file", F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("start"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of every file from 1 (``source_file``, ``line_no``, ``line``).

    A large file is read by many tasks, one per split.  A line's number is its
    place in its split plus the lines of the splits before, of which only the
    counts meet.  The lines are checkpointed first, so counts and numbers come
    from the same splits even if an executor is lost.
    """
    shared_root(lines.sparkSession)             # makes sure a checkpoint folder is set
    placed = lines.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    splits = placed.groupBy("path", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    shifts = splits.select("path", "start", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (placed.join(shifts, ["path", "start"])
            .select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line"))


class LandedText:
    """A stream of text files that land as ``<landing>/source_file=<name>/<file>``.

    Files are read by lines and in splits, whatever their size.  Only line feeds
    end a line, so a carriage return before one stays part of it.  The
    checkpoint makes a file that was processed before a stop not be read again.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, table: str | None, ddl: str, checkpoint: str | None,
                 interval_seconds: float | None = None):
        self.spark = spark
        self.table = table or f"default.{unique_name('landed_text')}"
        create_table(spark, self.table, ddl, options=OPTIONS, if_not_exists=True)
        self.streams = StreamTables(spark)
        if interval_seconds:
            self.streams.init(interval_seconds)
        name = unique_name("landed_lines")
        self.streams.create(name, landing_dir, "value STRING, source_file STRING", split_lines,
                            source_format="text", options={"lineSep": "\n"})
        self.streams.drain_with(name, name, self._store, checkpoint or fresh_dir(spark, "checkpoint"))

    def rows_of(self, parsed: DataFrame) -> DataFrame:
        """What to store of a batch of parsed lines."""
        raise NotImplementedError

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        append_once(self.spark, self.table, self.rows_of(parse_ontime_lines(numbered_lines(batch))), batch_id)

    def run(self) -> None:
        """Process every file landed so far, then stop."""
        run_to_end(self.streams)


class OntimeTextStream(LandedText):
    """Loads landed airline lines with their outcome: typed rows, or the reason for rejecting a line."""

    def __init__(self, spark: SparkSession, landing_dir: str, table: str | None = None, checkpoint: str | None = None,
                 interval_seconds: float | None = None):
        super().__init__(spark, landing_dir, table, OUTCOME_DDL, checkpoint, interval_seconds)

    def rows_of(self, parsed: DataFrame) -> DataFrame:
        return parsed.select(*LINE_KEYS, *FIELD_NAMES, delay_slot("arr_delay").alias("arr_delay_slot"),
                             "line", "reason", "status")

    def accepted(self) -> DataFrame:
        return (scan_table(self.spark, self.table).where("status = 'accepted'")
                .select(*LINE_KEYS, *FIELD_NAMES, "arr_delay_slot"))

    def rejected(self) -> DataFrame:
        return scan_table(self.spark, self.table).where("status = 'rejected'").select(*LINE_KEYS, "line", "reason")


class RecordDelayAlerts(LandedText):
    """Reports every landed flight that arrives later than any stored flight on its route.

    The records are taken from the stored flights once, when the watch is set
    up, and kept as a small table of one row per route; landed lines never
    raise them.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, stored_flights: DataFrame, table: str | None = None,
                 checkpoint: str | None = None, interval_seconds: float | None = None):
        super().__init__(spark, landing_dir, table, ALERT_DDL, checkpoint, interval_seconds)
        records = fresh_dir(spark, "route_records")
        (stored_flights.where("origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL")
         .groupBy("origin", "dest").agg(F.max("arr_delay").alias("record_delay")).write.parquet(records))
        self.records = spark.read.parquet(records)

    def rows_of(self, parsed: DataFrame) -> DataFrame:
        late = parsed.where("status = 'accepted'").join(self.records, ["origin", "dest"]).where("arr_delay > record_delay")
        return late.select(*(column.split(" ")[0] for column in ALERT_DDL.split(", ")))

    def alerts(self) -> DataFrame:
        return scan_table(self.spark, self.table)
