"""Counts and summaries.

Every aggregate here is decomposable, so Spark combines rows map-side
before the shuffle and a hot group costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import delay_slot


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_matching(df: DataFrame, condition: Column) -> DataFrame:
    """One row: rows meeting a condition (NULL does not), all rows, and the share."""
    return (df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("matching"),
                   F.count(F.lit(1)).alias("total"))
            .withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double"))))


def delay_histogram(flights: DataFrame, delay: str = "arr_delay", carrier: str = "unique_carrier") -> DataFrame:
    """Flights per carrier (trailing spaces removed) and delay band."""
    return (flights.groupBy(F.rtrim(F.col(carrier)).alias("carrier"),
                            delay_slot(delay).alias("arr_delay_slot"))
            .agg(F.count(F.lit(1)).alias("flights")))


def root_order_summary(events: DataFrame, source: str = "CRIO") -> DataFrame:
    """Per global root order: events, distinct source systems, events from ``source``, time span."""
    return (events.filter(F.col("glb_root_order_id").isNotNull())
            .groupBy("glb_root_order_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("src_sys").alias("source_systems"),
                 F.count_if(F.col("src_sys") == F.lit(source)).alias("crio_events"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts")))


def sampled_share(df: DataFrame, condition: Column, fraction: float = 0.1, min_rows_to_sample: int = 20_000,
                  seed: int = 17) -> DataFrame:
    """Estimate the share of rows meeting a condition from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``; a table
    with fewer than ``min_rows_to_sample`` rows is used whole, which makes
    the estimate exact.  NULL does not meet the condition.
    """
    total = df.count()
    kept = df if total < min_rows_to_sample else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return kept.agg(F.count(F.lit(1)).alias("sampled_rows"),
                    F.avg(F.when(F.coalesce(condition, F.lit(False)), 1.0).otherwise(0.0)).alias("estimate"))
