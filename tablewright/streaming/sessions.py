"""Posting sessions of accounts, kept up to date while status messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import fresh_dir, unique_name
from tablewright.streaming.event_time import EARLIER_ROWS, TIERED
from tablewright.streaming.jobs import declare_status_stream, hour_start, run_to_end
from tablewright.streaming.merge import append_once, replace_groups
from tablewright.streaming.tables import StreamTables
from tablewright.tables import create_table, scan_table

POST_DDL = "account_id BIGINT, id BIGINT, created_at TIMESTAMP"
SESSION_DDL = "account_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT"


def sessions(posts: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of each account: posts of which none follows the one before by more than the gap.

    ``posts`` has (account_id, id, created_at), repeats allowed.  Posts are compared
    within their hour, and hours with each other, so a very busy account is spread
    over as many tasks as it has hours.
    """
    moments = posts.select("account_id", "created_at").distinct().withColumn("hour", hour_start(F.col("created_at")))
    hour = Window.partitionBy("account_id", "hour").orderBy("created_at")
    hours = Window.partitionBy("account_id").orderBy("hour").rowsBetween(*EARLIER_ROWS)
    last = moments.groupBy("account_id", "hour").agg(F.max("created_at").alias("last"))
    before = last.select("account_id", "hour", F.max("last").over(hours).alias("before"))
    previous = F.coalesce(F.lag("created_at").over(hour), F.col("before"))
    apart = F.unix_micros("created_at") - F.unix_micros(previous) > gap_seconds * 1_000_000
    opened = (moments.join(before, ["account_id", "hour"])
              .withColumn("opens", F.when(previous.isNull() | apart, F.col("created_at"))))
    newest = opened.groupBy("account_id", "hour").agg(F.max("opens").alias("newest"))
    carried = newest.select("account_id", "hour", F.max("newest").over(hours).alias("carried"))
    placed = opened.join(carried, ["account_id", "hour"]).select(
        "account_id", "created_at", F.coalesce(F.max("opens").over(hour), "carried").alias("session_start"))
    return (posts.join(placed, ["account_id", "created_at"]).groupBy("account_id", "session_start")
            .agg(F.max("created_at").alias("session_end"), F.countDistinct("id").alias("messages")))


class AccountSessions:
    """A table with the posting sessions of every account, current after each batch of a status stream.

    A post that comes late counts like any other: it may extend a session or join
    two.  Only the accounts of a batch are touched, and of those only what lies
    after the first session that the batch can reach.  Messages without an account
    are left out.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, gap_seconds: int = 600, checkpoint: str | None = None,
                 table: str | None = None, max_files_per_batch: int | None = None):
        self.spark, self.gap = spark, gap_seconds
        self.table = table or f"default.{unique_name('account_sessions')}"
        self.posts = f"{self.table}_posts"
        create_table(spark, self.table, SESSION_DDL, options={"SLICE_BY": "account_id"}, if_not_exists=True)
        create_table(spark, self.posts, POST_DDL, options={**TIERED, "SORT_BY": "created_at"}, if_not_exists=True)
        self.landing_dir, self.max_files = landing_dir, max_files_per_batch
        self.checkpoint = checkpoint or fresh_dir(spark, "checkpoint")

    def run(self) -> None:
        """Take in every message landed so far, then stop."""
        streams, name = StreamTables(self.spark), unique_name("status_sessions")
        declare_status_stream(streams, name, self.landing_dir, lambda messages: messages, None,
                              max_files_per_batch=self.max_files)
        streams.drain_with(name, name, self._take, self.checkpoint)
        run_to_end(streams, [name])

    def current(self) -> DataFrame:
        """The sessions as of the last batch."""
        return scan_table(self.spark, self.table)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        posts = (batch.select(F.col("user.id").alias("account_id"), "id", "created_at")
                 .where("account_id IS NOT NULL").distinct().persist())
        changed = None
        try:
            earliest = posts.agg(F.min("created_at")).first()[0]
            if earliest is None:
                return
            append_once(self.spark, self.posts, posts, batch_id)
            changed = self._changed(posts).persist()
            replace_groups(self.spark, self.table, changed, batch_id, [F.col("account_id")])
        finally:
            posts.unpersist()
            if changed is not None:
                changed.unpersist()

    def _changed(self, posts: DataFrame) -> DataFrame:
        """All sessions of the accounts that posted: earlier ones as stored, the others counted anew."""
        first = posts.groupBy("account_id").agg(F.min("created_at").alias("first"))
        stored = self.current().join(first, "account_id")
        in_reach = F.unix_micros("session_end") >= F.unix_micros("first") - self.gap * 1_000_000
        reached = stored.where(in_reach).groupBy("account_id").agg(F.min("session_start").alias("reached"))
        since = (first.join(reached, "account_id", "left")
                 .select("account_id", F.least("first", "reached").alias("since")).checkpoint())
        start = since.agg(F.min("since").alias("start")).first()["start"]
        recent = (scan_table(self.spark, self.posts).where(F.col("created_at") >= F.lit(start))
                  .join(since, "account_id").where("created_at >= since").select("account_id", "id", "created_at"))
        return stored.where(~in_reach).drop("first").unionByName(sessions(recent, self.gap))
