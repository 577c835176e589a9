"""Comparing two tables row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row of counts: rows of both sides, distinct rows of ``after``, missing and extra copies.

    Whole rows are compared, nested columns included, and NULL equals NULL.
    Copies are counted before the shuffle, so a row repeated many times is
    cheap.  Columns match by position.
    """
    old, new = F.col("old"), F.col("new")
    both = (before.withColumns({"old": F.lit(1), "new": F.lit(0)})
            .union(after.withColumns({"old": F.lit(0), "new": F.lit(1)})))
    copies = both.groupBy(*[F.col(f"`{c}`") for c in before.columns]).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0).cast("bigint"))

    return copies.agg(total(old).alias("rows_before"), total(new).alias("rows_after"),
                      F.count_if(new > 0).alias("distinct_rows"),
                      total(F.greatest(old - new, F.lit(0))).alias("missing_rows"),
                      total(F.greatest(new - old, F.lit(0))).alias("extra_rows"))
