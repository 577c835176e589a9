"""Message-to-rows converters.

A converter is any function from a DataFrame of messages to a DataFrame of
rows; it may emit zero, one or many rows per message.  Converters written
with Spark's functions (as these are) work unchanged on batch and streaming
DataFrames and keep the work in the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tablewright.functions.columns import hashtags_joined

Converter = Callable[[DataFrame], DataFrame]

# The six columns of a converted status message.
STATUS_ROW_DDL = "id BIGINT, text STRING, fullName STRING, country STRING, retweets INT, hashtag STRING"

# Nested schema of a delivered status message.
STATUS_MESSAGE_DDL = (
    "id BIGINT, created_at TIMESTAMP, received_at TIMESTAMP, text STRING, "
    "user STRUCT<id: BIGINT, name: STRING, screen_name: STRING, lang: STRING>, retweet_count INT, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>"
)


def status_columns() -> list:
    """The converted fields of a status message, as column expressions."""
    return [
        F.col("id").cast("bigint").alias("id"),
        F.col("text"),
        F.col("user.name").alias("fullName"),
        F.col("user.lang").alias("country"),
        F.col("retweet_count").cast("int").alias("retweets"),
        hashtags_joined("entities").alias("hashtag"),
    ]


def status_rows(messages: DataFrame) -> DataFrame:
    """One row per message: id, text, fullName, country, retweets, hashtag.

    ``country`` carries the user's language, as the message source fills
    it; hashtags are joined with commas in list order, ``''`` when none.
    """
    return messages.select(*status_columns())


def latest_status_rows(messages: DataFrame) -> DataFrame:
    """Converted rows with the delivery time, for keeping the latest version of each message."""
    id_col, *rest = status_columns()
    return messages.select(id_col, F.col("received_at"), *rest)


def hashtag_rows(messages: DataFrame) -> DataFrame:
    """One row per hashtag of each message: id, position (from 1), tag, lang.

    Messages without hashtags (NULL entities or an empty list) give no rows.
    """
    exploded = messages.select(
        "id", F.col("user.lang").alias("lang"),
        F.posexplode(F.col("entities.hashtags")).alias("pos", "h"))
    return exploded.select("id", (F.col("pos") + 1).cast("int").alias("position"),
                           F.col("h.text").alias("tag"), "lang")


def python_converter(spark, handler: type, arguments: Sequence[str], return_type: str,
                     use_arrow: bool = True) -> Converter:
    """A converter from user Python code: a class whose ``eval(self, *values)`` yields rows.

    Each message's ``arguments`` (column expressions) are passed to
    ``eval``, which may yield zero, one or many tuples shaped like
    ``return_type``.  The class runs as a Python table function joined
    laterally to the messages, so it works on batch and streaming DataFrames
    alike; rows move to Python in Arrow batches.  Converters written with
    Spark's functions (like :func:`status_rows`) stay in the JVM and are the
    faster choice wherever they can express the conversion.
    """
    function = udtf(handler, returnType=return_type, useArrow=use_arrow)
    name = f"convert_{uuid.uuid4().hex[:10]}"
    spark.udtf.register(name, function)

    def convert(messages: DataFrame) -> DataFrame:
        view = f"messages_{uuid.uuid4().hex[:10]}"
        messages.createOrReplaceTempView(view)
        return messages.sparkSession.sql(
            f"SELECT c.* FROM {view}, LATERAL {name}({', '.join(arguments)}) AS c")

    return convert
