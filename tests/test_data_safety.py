"""Stored rows survive what else happens to their table."""

import threading
import time

import pytest

from tablewright.operators.select import lookup_by_key
from tablewright.session import unique_name
from tablewright.streaming import merge
from tablewright.streaming.merge import merge_into
from tablewright.tables import maintenance
from tablewright.tables.catalog import create_table, detach_table, reattach_table, scan_table, table_spec
from tablewright.tables.writes import append, pending_rows


def rows(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id", "CAST(id AS INT) AS v")


def test_second_stream_into_a_table_is_merged(spark, scratch):
    table = f"default.{unique_name('two_streams')}"
    create_table(spark, table, "id bigint, v int", options={"SLICE_BY": "id", "SLICES": "4"}, store=scratch)
    assert merge_into(spark, table, rows(spark, 0, 100), 0, ["id"], stream="first")
    assert merge_into(spark, table, rows(spark, 100, 200), 0, ["id"], stream="second")
    assert not merge_into(spark, table, rows(spark, 200, 300), 0, ["id"], stream="second")
    assert spark.table(table).count() == 200


def test_rows_appended_during_a_compaction_stay(spark, scratch, monkeypatch):
    table = f"default.{unique_name('busy')}"
    create_table(spark, table, "id bigint, v int", options={"PARTITION_BY": "id", "BUCKETS": "2"}, store=scratch)
    append(spark, rows(spark, 0, 10), table)
    write, late = maintenance.write_version, iter([rows(spark, 10, 11)])

    def write_while_another_appends(*args, **options):
        for more in late:
            append(spark, more, table)
        return write(*args, **options)

    monkeypatch.setattr(maintenance, "write_version", write_while_another_appends)
    maintenance.compact(spark, table)
    assert sorted(row["id"] for row in spark.table(table).collect()) == list(range(11))


def test_lookup_hides_the_slice_column(spark, scratch):
    table = f"default.{unique_name('sliced')}"
    create_table(spark, table, "id bigint, v int", options={"SLICE_BY": "id", "SLICES": "4"}, store=scratch)
    merge_into(spark, table, rows(spark, 0, 10), 0, ["id"])
    assert [tuple(row) for row in lookup_by_key(spark, table, "id", 3).collect()] == [(3, 3)]


def ids(spark, table: str) -> list[int]:
    return sorted(row["id"] for row in scan_table(spark, table).collect())


def died(*args, **options):
    raise KeyboardInterrupt("the application dies here")


def test_a_compaction_that_died_before_its_switch_changes_nothing(spark, scratch, monkeypatch):
    table = f"default.{unique_name('died')}"
    create_table(spark, table, "id bigint, v int", store=scratch)
    append(spark, rows(spark, 0, 10), table)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(maintenance, "switch_version", died)
        maintenance.compact(spark, table)
    assert ids(spark, table) == list(range(10))
    maintenance.compact(spark, table)
    assert ids(spark, table) == list(range(10))


def test_a_merge_replayed_after_its_end_was_lost_changes_nothing(spark, scratch, monkeypatch):
    table = f"default.{unique_name('replayed')}"
    create_table(spark, table, "id bigint, v int", store=scratch)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merge, "switch_version", died)
        merge_into(spark, table, rows(spark, 0, 10), 0, ["id"])
    assert ids(spark, table) == []
    assert merge_into(spark, table, rows(spark, 0, 10), 0, ["id"])
    assert ids(spark, table) == list(range(10))


def test_another_application_follows_a_compaction(spark, scratch):
    table = f"default.{unique_name('followed')}"
    create_table(spark, table, "id bigint, v int", store=scratch)
    append(spark, rows(spark, 0, 10), table)
    other = spark.newSession()                              # shares the catalog, so its stale state is made by hand
    old = table_spec(spark, table)
    maintenance.compact(spark, table)
    spark.sql(f"ALTER TABLE {old.quoted} SET LOCATION '{old.location}'")
    spark.sql(f"ALTER TABLE {old.quoted} SET TBLPROPERTIES ('tablewright.folder' = '{old.folder}')")
    append(other, rows(other, 10, 12), table)
    detach_table(spark, table)
    reattach_table(spark, table, store=scratch)
    assert ids(spark, table) == list(range(12))


@pytest.mark.parametrize("options", [{}, {"PARTITION_BY": "id", "BUCKETS": "2"}])
def test_a_table_compacts_itself_above_its_limit(spark, scratch, options):
    table = f"default.{unique_name('limited')}"
    create_table(spark, table, "id bigint, v int", store=scratch, options={"COLUMN_MAX_DELTA_ROWS": "10", **options})
    seen, start = [], 0
    for size in (4, 6, 1, 10, 30, 0):
        tier = table_spec(spark, table).tier
        append(spark, rows(spark, start, start + size).repartition(3), table)
        start += size
        seen.append((pending_rows(spark, table), table_spec(spark, table).tier > tier))
    assert seen == [(4, False), (10, False), (0, True), (10, False), (0, True), (0, False)]
    assert ids(spark, table) == list(range(start)) and scan_table(spark, table).columns == ["id", "v"]
    files = {row[0] for row in scan_table(spark, table).select("_metadata.file_path").distinct().collect()}
    assert len(files) <= 2 * (2 if options else 1)
    detach_table(spark, table)
    reattach_table(spark, table, store=scratch)
    assert ids(spark, table) == list(range(start))
