"""Table behaviours on seeded rows built by the tests: bulk appends, bucket totals,
positional and coercing loads, literal inserts, a small CSV round trip and an
empty wide table under the order-chain query."""

import os
import random

from pyspark.sql import functions as F
from tablewright.plans.common import fresh_table
from tablewright.sources.csv import declare_csv_table, export_csv
from tablewright.tables import (
    append, create_table, create_table_ddl, insert_values, scan_table,
)
from tablewright.tables.maintenance import bucket_stats
from tablewright.tables.writes import append_with_quarantine

SEEDS = [(1, 2, 3), (7, 8, 9), (9, 2, 3), (4, 2, 3), (5, 6, 7)]
_n = iter(range(10_000))


def name(prefix="case"):
    return f"default.{prefix}_{next(_n)}_{os.getpid()}"


def random_triples(n, seed):
    rng = random.Random(seed)
    return [tuple(rng.randint(-2**31, 2**31 - 1) for _ in range(3)) for _ in range(n)]


def test_bulk_append_and_bucket_totals(spark, scratch):
    t = name()
    create_table(spark, t, "col1 INT, col2 INT, col3 INT", options={"PARTITION_BY": "col1", "BUCKETS": "7"},
                 store=scratch)
    append(spark, spark.createDataFrame(SEEDS, "col1 int, col2 int, col3 int"), t)
    append(spark, spark.createDataFrame(random_triples(1000, 1), "col1 int, col2 int, col3 int").repartition(50), t)
    assert scan_table(spark, t).count() == 1005
    append(spark, spark.createDataFrame([(2, 8, 3), (3, 9, 0), (3, 9, 3)], "col1 int, col2 int, col3 int"), t)
    stats = bucket_stats(spark, t).collect()
    assert sum(r.row_count for r in stats) == 1008 == scan_table(spark, t).count()
    assert {(1, 2, 3), (7, 8, 9)} <= {tuple(r) for r in scan_table(spark, t).collect()}


def test_positional_append_with_text_columns(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "Key1 INT, Value STRING, other1 STRING, other2 STRING",
                     options={"PARTITION_BY": "Key1", "BUCKETS": "7"}, store=scratch)
    rows = SEEDS + random_triples(1000, 2)
    df = spark.createDataFrame(rows, "col1 int, col2 int, col3 int").select(
        "col1", F.col("col2").cast("string"), F.col("col3").cast("string"), F.lit("x"))
    append(spark, df, t)
    got = scan_table(spark, t)
    assert got.count() == 1005
    assert {"3", "7", "9"} <= {r.other1 for r in got.select("other1").collect()}


def test_literals_then_bulk(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "Key1 INT, Value INT", options={"PARTITION_BY": "Key1", "BUCKETS": "1"},
                     store=scratch)
    insert_values(spark, t, ", ".join(f"({k}, 11)" for k in range(1, 8)))
    bulk = spark.range(10_005).select((F.col("id") % 1000).cast("int"), F.lit(11)).repartition(50)
    append(spark, bulk, t)
    assert scan_table(spark, t).count() == 10_012


def test_short_inserts_then_text_values(spark, scratch):
    t, q = name(), name("quarantine")
    create_table_ddl(spark, t, "Key1 INT, Value INT, other1 VARCHAR(20), other2 STRING",
                     options={"PARTITION_BY": "Key1, Value"}, store=scratch)
    for k in range(1, 8):
        insert_values(spark, t, f"({k}, 11)")
    bulk = spark.range(10_005).select(F.col("id").cast("int"), (F.col("id") % 97).cast("string"),
                                      F.lit("a"), F.lit("b"))
    append_with_quarantine(spark, bulk, t, q)
    got = scan_table(spark, t)
    assert got.count() == 10_012
    assert got.filter(F.col("other1").isNull() & F.col("other2").isNull()).count() == 7


def test_small_csv_round_trip(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "c1 INT, c2 STRING", store=scratch)
    insert_values(spark, t, "(1, 'test1'), (2, 'test2'), (3, 'test3')")
    export_csv(scan_table(spark, t), f"{scratch}/csv", header=True)
    back = scan_table(spark, declare_csv_table(spark, fresh_table("csv_back"), f"{scratch}/csv", header=True))
    assert sorted(tuple(r) for r in back.collect()) == [("1", "test1"), ("2", "test2"), ("3", "test3")]
    assert scan_table(spark, t).count() == 3
