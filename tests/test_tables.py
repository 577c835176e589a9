"""Tables: options, create/drop/describe/reattach, the write path and upkeep."""

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from tablewright import fs
from tablewright.tables import (
    append, create_table, create_table_ddl, describe_table, detach_table, drop_table, insert_rows,
    insert_values, reattach_table, scan_table, table_spec,
)
from tablewright.tables.maintenance import bucket_stats, compact, stored_files
from tablewright.tables.spec import Column, parse_options
from tablewright.tables.writes import append_with_quarantine, one_bucket_a_task, prepare, split_castable
from tests.helpers import as_multiset

SEEDS = [(1, 2, 3), (7, 8, 9), (9, 2, 3), (4, 2, 3), (5, 6, 7)]
TRIPLE = "col1 INT, col2 INT, col3 INT"
_n = iter(range(10_000))


def name(prefix="t"):
    return f"default.{prefix}_{next(_n)}_{os.getpid()}"


def test_options_any_case_and_trimmed():
    cols = [Column("key1", "int"), Column("Value", "string")]
    got = parse_options({"partition_by": " KEY1 , value ", "Buckets": " 7 ", "redundancy": "2"}, cols)
    assert got["bucket_columns"] == ["key1", "Value"] and got["buckets"] == 7
    assert got["options"]["REDUNDANCY"] == "2"
    with pytest.raises(ValueError, match="unknown column"):
        parse_options({"PARTITION_BY": "nope"}, cols)


def test_row_and_column_tables_hold_seed_rows(spark, scratch):
    row, col = name("row"), name("col")
    create_table(spark, row, TRIPLE, kind="row", store=scratch)
    assert scan_table(spark, row).count() == 0
    create_table(spark, col, TRIPLE, kind="column", options={"BUCKETS": "1"}, store=scratch)
    df = spark.createDataFrame(SEEDS, TRIPLE)
    append(spark, df, row)
    append(spark, df, col)
    assert as_multiset(scan_table(spark, row).collect()) == as_multiset(SEEDS)
    assert as_multiset(scan_table(spark, col).collect()) == as_multiset(SEEDS)
    assert table_spec(spark, row).kind == "row" and table_spec(spark, col).kind == "column"


def test_create_twice_fails_unless_skipped(spark, scratch):
    t = name()
    create_table(spark, t, TRIPLE, store=scratch)
    append(spark, spark.createDataFrame(SEEDS, TRIPLE), t)
    with pytest.raises(ValueError, match="already exists"):
        create_table(spark, t, TRIPLE, store=scratch)
    create_table(spark, t, TRIPLE, store=scratch, if_not_exists=True)
    assert scan_table(spark, t).count() == 5


def test_bucketed_load_writes_one_file_per_bucket_and_keeps_keys_together(spark, scratch):
    t = name()
    create_table(spark, t, "k INT, v STRING", kind="column", options={"PARTITION_BY": "k", "BUCKETS": "7"},
                 store=scratch)
    rows = [(i % 23, f"v{i}") for i in range(500)] + [(None, "null key")]
    append(spark, spark.createDataFrame(rows, "k int, v string").repartition(5), t)
    files = stored_files(spark, t).collect()
    assert len(files) <= 7 and len({f.bucket for f in files}) == len(files)
    placed = scan_table(spark, t).select("k", F.col("_metadata.file_name").alias("f")).distinct()
    assert placed.groupBy("k").count().filter("count > 1").count() == 0
    stats = bucket_stats(spark, t).collect()
    assert sorted(r.bucket for r in stats) == list(range(7))
    assert sum(r.row_count for r in stats) == 501
    assert sum(r.key_count for r in stats) == 23


def test_key_lookup_reads_one_bucket(spark, scratch):
    from tablewright.operators.select import lookup_by_key
    t = name()
    create_table(spark, t, "k INT, v STRING", options={"PARTITION_BY": "k", "BUCKETS": "8"}, store=scratch)
    append(spark, spark.createDataFrame([(i % 50, str(i)) for i in range(400)], "k int, v string"), t)
    df = lookup_by_key(spark, t, "k", 3)
    assert sorted(r.v for r in df.collect()) == sorted(str(i) for i in range(400) if i % 50 == 3)
    files_read = []
    it = df._jdf.queryExecution().executedPlan().collectLeaves().iterator()
    while it.hasNext():
        leaf = it.next()
        if leaf.metrics().contains("numFiles"):
            files_read.append(leaf.metrics().apply("numFiles").value())
    assert files_read == [1]


def test_keyless_buckets_cap_files_per_load(spark, scratch):
    t = name()
    create_table(spark, t, "k INT", options={"BUCKETS": "5"}, store=scratch)
    append(spark, spark.range(1000).selectExpr("CAST(id AS INT) AS k").repartition(13), t)
    assert len(stored_files(spark, t).collect()) <= 5
    assert scan_table(spark, t).count() == 1000


def test_file_row_cap(spark, scratch):
    t = name()
    create_table(spark, t, "k INT", options={"MAX_ROWS_PER_FILE": "100"}, store=scratch)
    append(spark, spark.range(1000).selectExpr("CAST(id AS INT) AS k").coalesce(1), t)
    files = stored_files(spark, t).collect()
    assert max(f.rows for f in files) <= 100 and sum(f.rows for f in files) == 1000


def test_append_by_position_casts_and_checks_arity(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "Key_1 INT, val STRING", options={"PARTITION_BY": "key_1"}, store=scratch)
    append(spark, spark.createDataFrame([("1", 10), ("2", None)], "a string, b int"), t)
    assert as_multiset(scan_table(spark, t).collect()) == as_multiset([(1, "10"), (2, None)])
    with pytest.raises(ValueError, match="columns"):
        append(spark, spark.createDataFrame([(1,)], "a int"), t)
    with pytest.raises(Exception, match="does not convert"):
        append(spark, spark.createDataFrame([("x", "y")], "a string, b string"), t)
    assert scan_table(spark, t).count() == 2


def test_short_values_pad_nulls(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "key1 INT, value INT, other1 VARCHAR(20), other2 STRING", store=scratch)
    insert_values(spark, t, "(1, 11), (2, 11)")
    insert_values(spark, t, "('x', 5)", columns=["other1", "key1"])
    assert as_multiset(scan_table(spark, t).collect()) == as_multiset(
        [(1, 11, None, None), (2, 11, None, None), (5, None, "x", None)])
    with pytest.raises(ValueError):
        insert_values(spark, t, "(1, 2, 'a', 'b', 'c')")


def test_required_column_rejects_whole_load(spark, scratch):
    t = name()
    create_table_ddl(spark, t, "k INT NOT NULL, v STRING", store=scratch)
    append(spark, spark.createDataFrame([(1, "a")], "k int, v string"), t)
    with pytest.raises(Exception, match="NULL in required column k"):
        append(spark, spark.createDataFrame([(2, "b"), (None, "c")], "k int, v string").repartition(2), t)
    assert scan_table(spark, t).collect() == [(1, "a")]


def test_varchar_overflow_rejects_whole_load(spark, scratch):
    t = name()
    create_table(spark, t, "s STRING", varchar={"s": 3}, store=scratch)
    append(spark, spark.createDataFrame([("abc",), ("é€ü",)], "s string"), t)
    with pytest.raises(Exception):
        append(spark, spark.createDataFrame([("ok",), ("toolong",)], "s string"), t)
    assert sorted(r.s for r in scan_table(spark, t).collect()) == ["abc", "é€ü"]


def test_trailing_spaces_count_towards_the_declared_length(spark, scratch):
    t = name()
    create_table(spark, t, "s STRING", varchar={"s": 3}, store=scratch)
    with pytest.raises(Exception, match="longer than varchar"):
        append(spark, spark.createDataFrame([("abc  ",)], "s string"), t)
    assert scan_table(spark, t).count() == 0


def test_insert_rows_in_small_calls(spark, scratch):
    t = name()
    create_table(spark, t, TRIPLE, store=scratch)
    for i in range(0, 5, 2):
        insert_rows(spark, t, SEEDS[i:i + 2])
    assert as_multiset(scan_table(spark, t).collect()) == as_multiset(SEEDS)


def test_drop_then_recreate_holds_only_new_rows(spark, scratch):
    t, other = name(), name()
    for x in (t, other):
        create_table(spark, x, TRIPLE, store=scratch)
        append(spark, spark.createDataFrame(SEEDS, TRIPLE), x)
    old_files = fs.list_files(spark, table_spec(spark, t).location)
    drop_table(spark, t)
    with pytest.raises(ValueError):
        drop_table(spark, t)
    drop_table(spark, t, if_exists=True)
    assert old_files and all(fs.exists(spark, f) for f in old_files)
    create_table(spark, t, TRIPLE, store=scratch)
    append(spark, spark.createDataFrame(SEEDS[:1], TRIPLE), t)
    assert scan_table(spark, t).collect() == [SEEDS[0]]
    assert scan_table(spark, other).count() == 5


def test_describe_resolves_schema_prefix_any_case(spark, scratch):
    create_table(spark, "app.described", "a BIGINT, b DECIMAL(38,18), c TIMESTAMP, d SMALLINT, e VARCHAR(9)",
                 store=scratch, if_not_exists=True)
    rows = describe_table(spark, "APP.Described").collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [
        (1, "a", "bigint"), (2, "b", "decimal(38,18)"), (3, "c", "timestamp"), (4, "d", "smallint"),
        (5, "e", "string")]
    spark.catalog.setCurrentDatabase("app")
    try:
        assert describe_table(spark, "described").count() == 5
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_reattach_after_detach_and_twice(spark, scratch):
    t = name()
    create_table(spark, t, TRIPLE, options={"PARTITION_BY": "col1", "BUCKETS": "3", "PERSISTENT": "async"},
                 store=scratch)
    append(spark, spark.createDataFrame(SEEDS, TRIPLE), t)
    detach_table(spark, t)
    spec = reattach_table(spark, t, store=scratch)
    reattach_table(spark, t, store=scratch)
    assert spec.buckets == 3 and spec.options["PERSISTENT"] == "async"
    assert as_multiset(scan_table(spark, t).collect()) == as_multiset(SEEDS)


def test_reattach_from_another_application(spark, scratch):
    t = name("shared")
    create_table(spark, t, TRIPLE, options={"PARTITION_BY": "col1", "BUCKETS": "2"}, store=scratch)
    append(spark, spark.createDataFrame(SEEDS, TRIPLE), t)
    code = textwrap.dedent(f"""
        import tempfile
        from tablewright.session import local_session
        from tablewright.tables import reattach_table, scan_table
        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark = local_session(cores=2, checkpoint_dir=d + "/c", warehouse_dir=d + "/w")
        reattach_table(spark, "{t}", store="{scratch}")
        print("ROWS", sorted(tuple(r) for r in scan_table(spark, "{t}").collect()))
    """)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": root})
    line = [x for x in out.stdout.splitlines() if x.startswith("ROWS")]
    assert line and line[0] == f"ROWS {sorted(SEEDS)}", out.stderr[-2000:]


def test_tasks_with_one_bucket_write_without_sorting_it(spark, scratch):
    t, rows = name("unsorted"), spark.range(500).selectExpr("id % 40 AS k", "id AS v")
    spec = create_table(spark, t, rows.schema, store=scratch, options={
        "PARTITION_BY": "k", "BUCKETS": "4", "ONE_FILE_PER_BUCKET": "true"})
    prepare(spark, rows, spec).createOrReplaceTempView("laid_out")
    with one_bucket_a_task(spark):
        plan = spark.sql(f"EXPLAIN INSERT INTO {spec.quoted} SELECT * FROM laid_out").first()[0]
    assert "Exchange" in plan and "Sort" not in plan
    append(spark, rows, t)
    assert as_multiset(scan_table(spark, t).collect()) == as_multiset(rows.collect())
    assert stored_files(spark, t).count() == 4


def test_compaction_keeps_rows_and_leaves_one_file_per_bucket(spark, scratch):
    t = name()
    create_table(spark, t, "k INT, v STRING", options={"PARTITION_BY": "k", "BUCKETS": "4"}, store=scratch)
    for i in range(6):
        append(spark, spark.createDataFrame([(j % 9, f"{i}-{j}") for j in range(30)], "k int, v string"), t)
    before = as_multiset(scan_table(spark, t).collect())
    old = scan_table(spark, t)
    compact(spark, t)
    assert as_multiset(scan_table(spark, t).collect()) == before
    assert stored_files(spark, t).groupBy("bucket").count().filter("count > 1").count() == 0
    assert as_multiset(old.collect()) == before  # a reader of the old version still sees it whole


def test_write_partitions_spread_a_hot_bucket(spark, scratch):
    t = name()
    create_table(spark, t, "k INT, v INT", options={"PARTITION_BY": "k", "BUCKETS": "2",
                                                     "WRITE_PARTITIONS": "8"}, store=scratch)
    rows = spark.range(4000).selectExpr("CAST(CASE WHEN id % 3 = 0 THEN id ELSE 1 END AS INT) AS k",
                                        "CAST(id AS INT) AS v")
    append(spark, rows, t)
    files = stored_files(spark, t).collect()
    hot = table_spec(spark, t)
    assert scan_table(spark, t).count() == 4000
    assert len(files) > hot.buckets
    placed = scan_table(spark, t).select("k", F.col("_metadata.file_name").alias("f"))
    buckets = placed.select("k", F.regexp_extract("f", r"_(\d{5})\.", 1).alias("b")).distinct()
    assert buckets.groupBy("k").count().filter("count > 1").count() == 0


def test_cast_split_quarantines_bad_text(spark, scratch):
    t, q = name(), name("quarantine")
    create_table_ddl(spark, t, "key1 INT, value INT", store=scratch)
    src = spark.createDataFrame([(1, "5"), (2, " +6 "), (3, ""), (4, None), (5, "12.0"), (6, "n/a"),
                                 (7, "9999999999"), (8, "  ")], "key1 int, value string")
    good, bad = split_castable(src, scan_table(spark, t).schema)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 5), (2, 6), (3, None), (4, None), (8, None)]
    assert sorted(r.key1 for r in bad.collect()) == [5, 6, 7]
    append_with_quarantine(spark, src, t, q)
    assert scan_table(spark, t).count() == 5 and scan_table(spark, q).count() == 3


def test_loads_spread_hot_buckets_unless_one_file_is_declared(spark, scratch):
    t, single = name(), name()
    create_table(spark, t, "k INT, v INT", options={"PARTITION_BY": "k", "BUCKETS": "2"}, store=scratch)
    src = f"{scratch}/src"
    spark.range(6000).selectExpr("CAST(CASE WHEN id % 3 = 0 THEN id ELSE 1 END AS INT) AS k",
                                 "CAST(id AS INT) AS v").write.parquet(src)
    create_table(spark, single, "k INT, v INT", store=scratch, options={
        "PARTITION_BY": "k", "BUCKETS": "2", "ONE_FILE_PER_BUCKET": "true"})
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        append_with_quarantine(spark, spark.read.parquet(src), t, name("quarantine"))
        append(spark, spark.read.parquet(src), single)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert stored_files(spark, single).count() == 2
    files = stored_files(spark, t).collect()
    assert len(files) > 2 and sum(f.rows for f in files) == 6000
    hot = spark.createDataFrame([(1,)], "k int").selectExpr("pmod(hash(k), 2)").first()[0]
    assert sum(1 for f in files if f.bucket == hot) > 1


def test_create_on_write_then_append_again(spark, scratch, sf_small):
    src = spark.read.parquet(f"{sf_small}/status_messages.parquet")
    t = name("on_write")
    append(spark, src, t, create=True)
    schema = scan_table(spark, t).schema
    append(spark, src, t, create=True)
    assert scan_table(spark, t).schema == schema == src.schema
    doubled = src.unionAll(src)
    assert scan_table(spark, t).exceptAll(doubled).count() == 0
    assert doubled.exceptAll(scan_table(spark, t)).count() == 0


def test_sort_by_orders_rows_inside_each_file(spark, scratch):
    for options in ({"PARTITION_BY": "k", "BUCKETS": "3", "SORT_BY": "d"}, {"SORT_BY": "d"}):
        t = name("sorted")
        create_table(spark, t, "k INT, d STRING", options=options, store=scratch)
        rows = spark.range(3000).selectExpr("CAST(id % 7 AS INT) AS k",
                                            "CAST(pmod(id * 7919, 1000) AS STRING) AS d").repartition(4)
        append(spark, rows, t)
        assert scan_table(spark, t).count() == 3000
        for f in fs.list_files(spark, table_spec(spark, t).location, ".parquet"):
            values = [r.d for r in spark.read.parquet(f).collect()]
            assert values == sorted(values)
