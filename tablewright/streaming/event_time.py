"""Status messages judged by event time: late deliveries apart, and hours counted as they close.

Both jobs keep what they need from batch to batch with their tables (see
:func:`tablewright.streaming.merge.append_once`), so the size of the batches,
stops and restarts change nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import fresh_dir, unique_name
from tablewright.streaming.converters import STATUS_MESSAGE_DDL
from tablewright.streaming.jobs import HASHTAG_SIGHTING_DDL, declare_status_stream, hashtag_sightings, run_to_end
from tablewright.streaming.merge import append_once, merge_into
from tablewright.streaming.tables import StreamTables
from tablewright.tables import create_table, scan_table, table_spec

TIERED = {"COLUMN_MAX_DELTA_ROWS": "1000000"}
HOUR_COUNT_DDL = "window_start TIMESTAMP, tag STRING, messages BIGINT"
EARLIER_ROWS = (Window.unboundedPreceding, -1)


def _instant(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def with_newest_before(batch: DataFrame, seen: dict[str, int | None]) -> DataFrame:
    """Add ``newest_before``: the latest ``created_at`` of all deliveries received strictly earlier.

    ``seen`` describes the batches before: the last ``received``, and the newest
    creation ``until`` then and ``before`` that instant, in microseconds.
    Instants are compared within their minute and minutes with each other, so
    only one row per minute meets in one task.
    """
    instants = (batch.groupBy("received_at").agg(F.max("created_at").alias("newest"))
                .withColumn("minute", F.date_trunc("minute", "received_at")))
    minutes = (instants.groupBy("minute").agg(F.max("newest").alias("newest"))
               .select("minute", F.max("newest").over(Window.orderBy("minute").rowsBetween(*EARLIER_ROWS)).alias("carried")))
    within = F.max("newest").over(Window.partitionBy("minute").orderBy("received_at").rowsBetween(*EARLIER_ROWS))
    known = instants.join(minutes, "minute").select("received_at", F.greatest(within, "carried").alias("in_batch"))
    earlier = (F.when(F.col("received_at") > _instant(seen.get("received")), _instant(seen.get("until")))
               .otherwise(_instant(seen.get("before"))))
    return (batch.join(known, "received_at", "left")
            .select(*batch.columns, F.greatest("in_batch", earlier).alias("newest_before")))


class LateStatuses:
    """Splits a stream of status messages into a table of on-time deliveries and one of late ones.

    A delivery is late if it was created more than ``lateness`` before the newest
    message received strictly earlier.  Messages must land in the order in which
    they were received.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, lateness: str = "1 hour", checkpoint: str | None = None,
                 late_table: str | None = None, on_time_table: str | None = None, max_files_per_batch: int | None = None):
        self.spark, self.lateness = spark, lateness
        self.late_table = late_table or f"default.{unique_name('status_late')}"
        self.on_time_table = on_time_table or f"default.{unique_name('status_on_time')}"
        for table in (self.late_table, self.on_time_table):
            create_table(spark, table, f"{STATUS_MESSAGE_DDL}, newest_before TIMESTAMP", options=TIERED, if_not_exists=True)
        self.landing_dir, self.max_files = landing_dir, max_files_per_batch
        self.checkpoint = checkpoint or fresh_dir(spark, "checkpoint")

    def run(self) -> None:
        """Judge and store every message landed so far, then stop."""
        streams, name = StreamTables(self.spark), unique_name("status_lateness")
        declare_status_stream(streams, name, self.landing_dir, lambda messages: messages, None,
                              max_files_per_batch=self.max_files)
        streams.drain_with(name, name, self._store, self.checkpoint)
        run_to_end(streams, [name])

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        seen = table_spec(self.spark, self.on_time_table).notes
        judged = with_newest_before(batch, seen).persist()
        try:
            late = F.coalesce(F.col("created_at") < F.col("newest_before") - F.expr(f"INTERVAL {self.lateness}"), F.lit(False))
            last = judged.agg(F.max(F.unix_micros("received_at")), F.max(F.unix_micros("created_at")),
                              F.max_by(F.unix_micros("newest_before"), "received_at")).first()
            if last[0] is None:
                return
            until = max(value for value in (last[1], seen.get("until")) if value is not None)
            # The on-time table is written last and keeps the notes, so a replay judges as the first attempt did.
            append_once(self.spark, self.late_table, judged.where(late), batch_id)
            append_once(self.spark, self.on_time_table, judged.where(~late), batch_id,
                        {"received": last[0], "until": until, "before": last[2]})
        finally:
            judged.unpersist()

    def late(self) -> DataFrame:
        return scan_table(self.spark, self.late_table)

    def on_time(self) -> DataFrame:
        return scan_table(self.spark, self.on_time_table)


class HashtagHours:
    """Distinct messages per hashtag and UTC hour of creation, emitted as the hours close.

    An hour closes when a message created ``lateness_hours`` after its end has
    come.  Its counts are then merged into the result table; a delivery that
    comes later still counts, and its hour is emitted again.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, lateness_hours: int = 12, checkpoint: str | None = None,
                 table: str | None = None, max_files_per_batch: int | None = None):
        self.spark, self.lateness = spark, lateness_hours * 3_600_000_000
        self.table = table or f"default.{unique_name('hashtag_hours')}"
        self.sightings = f"{self.table}_sightings"
        create_table(spark, self.table, HOUR_COUNT_DDL, options={"SLICE_BY": "window_start, tag"}, if_not_exists=True)
        create_table(spark, self.sightings, HASHTAG_SIGHTING_DDL, options={**TIERED, "SORT_BY": "window_start"},
                     if_not_exists=True)
        self.landing_dir, self.max_files = landing_dir, max_files_per_batch
        self.checkpoint = checkpoint or fresh_dir(spark, "checkpoint")

    def run(self) -> None:
        """Take in every message landed so far and emit the hours that it closes or changes, then stop."""
        streams, name = StreamTables(self.spark), unique_name("status_hashtags")
        declare_status_stream(streams, name, self.landing_dir, lambda messages: messages, None,
                              max_files_per_batch=self.max_files)
        streams.drain_with(name, name, self._count, self.checkpoint)
        run_to_end(streams, [name])

    def finish(self) -> None:
        """Emit the hours that are still open, at the end of the input."""
        closed = self._closed("newest")
        self._emit(F.lit(True) if closed is None else ~closed, 0, unique_name("end"))

    def counts(self) -> DataFrame:
        """What has been emitted so far."""
        return scan_table(self.spark, self.table)

    def _closed(self, newest: str) -> Column | None:
        """Whether an hour had closed at a noted event time; None before the first message."""
        at = table_spec(self.spark, self.sightings).notes.get(newest)
        return None if at is None else F.unix_micros("window_start") + 3_600_000_000 <= at - self.lateness

    def _emit(self, chosen: Column, batch_id: int, stream: str | None = None, touched: DataFrame | None = None) -> None:
        rows = scan_table(self.spark, self.sightings)
        if touched is not None:
            rows = rows.join(touched.withColumn("touched", F.lit(True)), "window_start", "left")
        counts = rows.where(chosen).groupBy("window_start", "tag").agg(F.countDistinct("id").alias("messages"))
        merge_into(self.spark, self.table, counts, batch_id, ["window_start", "tag"], stream=stream)

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            newest = batch.agg(F.max(F.unix_micros("created_at"))).first()[0]
            if newest is None:
                return
            seen = table_spec(self.spark, self.sightings).notes.get("newest")
            found = hashtag_sightings(batch)
            append_once(self.spark, self.sightings, found, batch_id,
                        {"previous": seen, "newest": newest if seen is None else max(seen, newest)})
            before = self._closed("previous")
            fresh = F.lit(True) if before is None else ~before | F.col("touched").isNotNull()
            self._emit(self._closed("newest") & fresh, batch_id, touched=found.select("window_start").distinct())
        finally:
            batch.unpersist()
