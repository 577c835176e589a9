"""Stream tables: lifecycle, exactly-once drains, keyed merges, windowed counts, landed text."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from tablewright import fs
from tablewright.session import fresh_dir, unique_name
from tablewright.sources.airline import ontime_rows, parse_ontime_lines
from tablewright.streaming import merge
from tablewright.streaming.converters import STATUS_MESSAGE_DDL, STATUS_ROW_DDL, hashtag_rows, status_rows
from tablewright.streaming.event_time import HashtagHours, LateStatuses
from tablewright.streaming.jobs import declare_status_stream, ingest_statuses, latest_statuses, path_table
from tablewright.streaming.merge import append_once, merge_into
from tablewright.streaming.tables import StreamTables
from tablewright.streaming.text import OntimeTextStream, RecordDelayAlerts, numbered_lines, split_lines
from tablewright.tables import append, create_table, detach_table, reattach_table, scan_table, table_spec
from tablewright.tables.maintenance import compact
from tests.helpers import as_multiset

T0 = dt.datetime(2017, 11, 3, 10, 15)


def messages(first_id=1, n=24):
    """Status messages made up for the test, with re-deliveries and missing parts."""
    rows = []
    for i in range(first_id, first_id + n):
        user = None if i % 7 == 0 else {"id": i % 3, "name": f"user {i % 3}", "screen_name": f"u{i % 3}",
                                         "lang": ["en", "fr", None, "EN"][i % 4]}
        tags = [[], [{"text": "travel"}], [{"text": "Travel"}, {"text": "Café"}], None][i % 4]
        entities = None if tags is None else {"hashtags": tags}
        created = T0 + dt.timedelta(minutes=23 * i)
        received = created + dt.timedelta(minutes=5 + (i % 3) * 60)
        rows.append((i, created, received, f" text {i} 😀\n", user, i % 13, entities))
        if i % 5 == 0:  # delivered again, later, with more retweets
            rows.append((i, created, received + dt.timedelta(minutes=30), f" text {i} 😀\n", user, i % 13 + 4,
                         entities))
    return rows


def land(spark, path, rows):
    spark.createDataFrame(rows, STATUS_MESSAGE_DDL).coalesce(1).write.mode("append").parquet(path)


def test_drain_lifecycle_is_exactly_once(spark):
    landing = fresh_dir(spark, "landing")
    first, second = messages(1, 20), messages(21, 20)
    land(spark, landing, first)
    streams = StreamTables(spark)
    streams.stop()
    streams.init(2)
    streams.init(1)
    assert streams.interval_seconds == 1
    name = unique_name("s")
    declare_status_stream(streams, name, landing)
    out = fresh_dir(spark, "out")
    streams.drain_to_path(name, out, fresh_dir(spark, "ck"))
    streams.start()
    streams.start()
    streams.await_drained()
    streams.stop()
    streams.stop()
    land(spark, landing, second)
    streams.start()
    streams.await_drained()
    streams.stop()
    streams.start()
    streams.await_drained()
    streams.stop()
    got = path_table(spark, STATUS_ROW_DDL, out).collect()
    want = status_rows(spark.createDataFrame(first + second, STATUS_MESSAGE_DDL)).collect()
    assert as_multiset(got) == as_multiset(want)
    assert all(r.retweets is not None for r in got)
    streams.drop(name)
    assert not streams.running(name)
    declare_status_stream(streams, name, landing, where=F.col("country") == "en")
    out2 = fresh_dir(spark, "out")
    streams.drain_to_path(name, out2, fresh_dir(spark, "ck"))
    streams.start()
    streams.await_drained()
    streams.stop()
    streams.drop(name)
    en = path_table(spark, STATUS_ROW_DDL, out2).collect()
    assert as_multiset(en) == as_multiset([r for r in want if r.country == "en"])


def test_sql_over_stream_view_stays_a_stream(spark):
    landing = fresh_dir(spark, "landing")
    rows = messages()
    land(spark, landing, rows)
    got = ingest_statuses(spark, landing, sql="SELECT id, fullName FROM {table} WHERE retweets >= 10",
                          sql_schema="id BIGINT, fullName STRING")
    want = [(r[0], r[4]["name"] if r[4] else None) for r in rows if r[5] >= 10]
    assert as_multiset(got.collect()) == as_multiset(want)


def test_hashtag_converter_rows(spark):
    landing = fresh_dir(spark, "landing")
    rows = messages()
    land(spark, landing, rows)
    got = ingest_statuses(spark, landing, converter=hashtag_rows,
                          schema="id BIGINT, position INT, tag STRING, lang STRING")
    want = [(r[0], i + 1, h["text"], r[4]["lang"] if r[4] else None)
            for r in rows if r[6] for i, h in enumerate(r[6]["hashtags"])]
    assert as_multiset(got.collect()) == as_multiset(want)


def test_latest_version_merge_and_replay(spark):
    landing = fresh_dir(spark, "landing")
    rows = messages()
    for k in range(0, len(rows), 9):
        land(spark, landing, rows[k:k + 9])
    got = latest_statuses(spark, landing, max_files_per_batch=1).collect()
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[5]) > (best[r[0]][2], best[r[0]][5]):
            best[r[0]] = r
    assert sorted((r.id, r.received_at, r.retweets) for r in got) == sorted(
        (r[0], r[2], r[5]) for r in best.values())

    table = f"default.{unique_name('latest')}"
    create_table(spark, table, "id BIGINT, v INT", options={"PARTITION_BY": "id", "BUCKETS": "2"})
    batch = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, v int")
    assert merge_into(spark, table, batch, 0, ["id"], ["v"])
    assert not merge_into(spark, table, spark.createDataFrame([(1, 9)], "id bigint, v int"), 0, ["id"], ["v"])
    assert merge_into(spark, table, spark.createDataFrame([(1, 0), (2, 5)], "id bigint, v int"), 1, ["id"], ["v"])
    assert sorted(tuple(r) for r in scan_table(spark, table).collect()) == [(1, 1), (2, 5)]


def test_sliced_merge_rewrites_only_touched_slices(spark):
    table = f"default.{unique_name('sliced')}"
    create_table(spark, table, "id BIGINT, v INT", options={"SLICE_BY": "id", "SLICES": "8"})
    first = spark.range(200).selectExpr("id", "CAST(id % 7 AS INT) AS v")
    assert merge_into(spark, table, first, 0, ["id"], ["v"])
    files_before = {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).collect()}
    update = spark.createDataFrame([(3, 100), (4, -1), (500, 1)], "id bigint, v int")
    assert merge_into(spark, table, update, 1, ["id"], ["v"])
    assert not merge_into(spark, table, update.selectExpr("id", "v + 1000 AS v"), 1, ["id"], ["v"])
    got = {r.id: r.v for r in scan_table(spark, table).collect()}
    want = {i: i % 7 for i in range(200)}
    want.update({3: 100, 500: 1})
    assert got == want
    assert scan_table(spark, table).columns == ["id", "v"]
    files_after = {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).collect()}
    touched = {r[0] for r in spark.createDataFrame([(3,), (4,), (500,)], "id bigint")
               .selectExpr("pmod(hash(id), 8)").collect()}
    kept = {f for f in files_before if not any(f"__slice={s}/" in f for s in touched)}
    assert kept and kept <= files_after
    spec = table_spec(spark, table)
    with pytest.raises(ValueError, match="sliced"):
        compact(spark, table)
    detach_table(spark, table)
    reattach_table(spark, table, store=spec.root.rsplit("/", 2)[0])
    assert {r.id: r.v for r in scan_table(spark, table).collect()} == want


def tag_hours(rows):
    """Distinct messages per hour of creation and tag."""
    seen = {}
    for r in rows:
        for h in (r[6] or {}).get("hashtags") or []:
            seen.setdefault((r[1].replace(minute=0, second=0, microsecond=0), h["text"]), set()).add(r[0])
    return {key: len(ids) for key, ids in seen.items()}


@pytest.mark.parametrize("newest_first", [False, True])
def test_hashtag_hours_are_emitted_as_they_close(spark, newest_first):
    rows = sorted(messages(1, 40), key=lambda r: r[1] if newest_first else r[2], reverse=newest_first)
    landing, ck, table = fresh_dir(spark, "landing"), fresh_dir(spark, "ck"), f"default.{unique_name('hours')}"
    for k in range(0, len(rows), 16):
        land(spark, landing, rows[k:k + 16])
        hours = HashtagHours(spark, landing, checkpoint=ck, table=table)          # a restart each time
        hours.run()
        arrived = rows[:k + 16]
        closed = max(r[1] for r in arrived) - dt.timedelta(hours=13)
        got = {(r.window_start, r.tag): r.messages for r in hours.counts().collect()}
        assert got == {key: n for key, n in tag_hours(arrived).items() if key[0] <= closed}
    hours.finish()
    assert {(r.window_start, r.tag): r.messages for r in hours.counts().collect()} == tag_hours(rows)


def late_deliveries(rows, hour=dt.timedelta(hours=1)):
    found = []
    for r in rows:
        earlier = [other[1] for other in rows if other[2] < r[2]]
        if earlier and r[1] < max(earlier) - hour:
            found.append((r[0], r[2], max(earlier)))
    return sorted(found)


@pytest.mark.parametrize("size", [7, 25, 1000])
def test_late_statuses_do_not_depend_on_batches(spark, size):
    rows = messages(1, 60)
    rows += [(900, T0, rows[30][2], "", None, 0, None), (901, T0, rows[30][2], "", None, 0, None)]     # one instant
    rows += [(902, rows[40][1] - dt.timedelta(hours=5), rows[40][2], "", None, 0, None)] * 2           # an exact repeat
    rows.sort(key=lambda r: r[2])
    landing, ck = fresh_dir(spark, "landing"), fresh_dir(spark, "ck")
    tables = {"late_table": f"default.{unique_name('late')}", "on_time_table": f"default.{unique_name('on_time')}"}
    for k in range(0, len(rows), size):
        land(spark, landing, rows[k:k + size])
        statuses = LateStatuses(spark, landing, checkpoint=ck, **tables)
        statuses.run()
    late = statuses.late().collect()
    assert sorted((r.id, r.received_at, r.newest_before) for r in late) == late_deliveries(rows) and late
    assert sorted(r.id for r in [*late, *statuses.on_time().collect()]) == sorted(r[0] for r in rows)


def test_a_replayed_batch_is_appended_once(spark, monkeypatch):
    table = f"default.{unique_name('once')}"
    create_table(spark, table, "id bigint", options={"COLUMN_MAX_DELTA_ROWS": "100"})
    assert append_once(spark, table, spark.range(5), 0, {"last": 4}, stream="s")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merge, "point_slice", lambda *args: 1 // 0)                 # dies after the batch counted
        append_once(spark, table, spark.range(5, 8), 1, {"last": 7}, stream="s")
    assert not append_once(spark, table, spark.range(5, 8), 1, {"last": 99}, stream="s")
    append(spark, spark.range(8, 10), table)
    assert sorted(r.id for r in scan_table(spark, table).collect()) == list(range(10))
    assert table_spec(spark, table).notes == {"last": 7}


def test_lines_are_numbered_across_splits(spark):
    rng, landing = random.Random(1), fresh_dir(spark, "landing")
    texts = {"a": "".join(rng.choice(["x\r\n", "\n", "ab,c\n", "long " * 9 + "\n"]) for _ in range(3000)) + "no end",
             "b": "", "c": "\n\n", "d": "one line"}
    for name, text in texts.items():
        fs.write_text(spark, f"{landing}/source_file={name}/part.txt", text)
    with_splits = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in with_splits}
    for key, value in with_splits.items():
        spark.conf.set(key, value)
    try:
        lines = split_lines(spark.read.schema("value string, source_file string").option("lineSep", "\n").text(landing))
        assert lines.select("path", "start").distinct().count() > 10
        got = {(r.source_file, r.line_no): r.line for r in numbered_lines(lines).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = {}
    for name, text in texts.items():
        pieces = text.split("\n")
        want |= {(name, i + 1): piece for i, piece in enumerate(pieces[:-1] if pieces[-1] == "" else pieces)}
    assert got == want


def test_record_delay_alerts_survive_a_restart(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/flight_lines.parquet").where("source_file IS NOT NULL")
    stored = spark.read.parquet(f"{sf_small}/flight_ontime.parquet")
    landing, ck, table = fresh_dir(spark, "landing"), fresh_dir(spark, "ck"), f"default.{unique_name('alerts')}"
    for wave in range(2):
        (lines.where(F.pmod(F.hash("source_file"), F.lit(2)) == wave).repartition("source_file")
         .sortWithinPartitions("source_file", "line_no").select("source_file", "line")
         .write.mode("append").partitionBy("source_file").text(landing))
        watch = RecordDelayAlerts(spark, landing, stored, table=table, checkpoint=ck)
        watch.run()
    watch.run()
    record = {}
    for r in stored.where("arr_delay IS NOT NULL").collect():
        record[r.origin, r.dest] = max(r.arr_delay, record.get((r.origin, r.dest), r.arr_delay))
    want = sorted((r.source_file, r.line_no, r.arr_delay, record[r.origin, r.dest])
                  for r in ontime_rows(parse_ontime_lines(lines)).collect()
                  if r.arr_delay is not None and r.arr_delay > record.get((r.origin, r.dest), r.arr_delay))
    assert want == sorted((r.source_file, r.line_no, r.arr_delay, r.record_delay) for r in watch.alerts().collect())


def test_landed_text_stream_equals_batch_load(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/flight_lines.parquet")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    landing = fresh_dir(spark, "landing")
    stream = OntimeTextStream(spark, landing, checkpoint=fresh_dir(spark, "ck"))

    def land_files(names):
        (lines.filter(F.col("source_file").isin(names)).repartition("source_file")
         .sortWithinPartitions("source_file", "line_no").select("source_file", "line")
         .write.mode("append").partitionBy("source_file").text(landing))

    land_files(files[: len(files) // 2])
    stream.run()
    land_files(files[len(files) // 2:])
    stream.run()
    stream.run()
    want = ontime_rows(parse_ontime_lines(lines))
    assert as_multiset(stream.accepted().collect()) == as_multiset(want.collect())
    assert stream.rejected().count() == parse_ontime_lines(lines).filter("status = 'rejected'").count()


class HashtagSplitter:
    """User code for the test: one row per hashtag, positions from 1."""

    def eval(self, id_, lang, tags):
        for i, tag in enumerate(tags or []):
            yield id_, i + 1, None if tag is None else tag["text"], lang


def test_python_converter_on_a_stream(spark):
    from tablewright.streaming.converters import python_converter
    landing = fresh_dir(spark, "landing")
    rows = messages()
    land(spark, landing, rows)
    converter = python_converter(spark, HashtagSplitter, ["id", "user.lang", "entities.hashtags"],
                                 "id BIGINT, position INT, tag STRING, lang STRING")
    got = ingest_statuses(spark, landing, converter=converter,
                          schema="id BIGINT, position INT, tag STRING, lang STRING")
    want = hashtag_rows(spark.createDataFrame(rows, STATUS_MESSAGE_DDL)).collect()
    assert as_multiset(got.collect()) == as_multiset(want)


def test_latest_versions_continue_after_a_restart(spark):
    landing, ck = fresh_dir(spark, "landing"), fresh_dir(spark, "ck")
    table = f"default.{unique_name('latest_restart')}"
    rows = sorted(messages(1, 30), key=lambda r: r[2])
    half = len(rows) // 2
    land(spark, landing, rows[:half])
    latest_statuses(spark, landing, table=table, checkpoint=ck).collect()
    land(spark, landing, rows[half:])
    got = latest_statuses(spark, landing, table=table, checkpoint=ck).collect()
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[5]) > (best[r[0]][2], best[r[0]][5]):
            best[r[0]] = r
    assert sorted((r.id, r.received_at, r.retweets) for r in got) == sorted(
        (r[0], r[2], r[5]) for r in best.values())
    assert max(table_spec(spark, table).last_batches.values()) >= 1


def test_stream_table_over_any_stream(spark):
    landing = fresh_dir(spark, "landing")
    rows = messages()
    land(spark, landing, rows)
    streams = StreamTables(spark)
    source = streams.spark.readStream.schema(STATUS_MESSAGE_DDL).parquet(landing)
    name = unique_name("any_stream")
    streams.create_from(name, source, status_rows, STATUS_ROW_DDL)
    out = fresh_dir(spark, "out")
    streams.drain_to_path(name, out, fresh_dir(spark, "ck"))
    streams.start()
    streams.await_drained()
    streams.stop()
    streams.drop(name)
    want = status_rows(spark.createDataFrame(rows, STATUS_MESSAGE_DDL)).collect()
    assert as_multiset(path_table(spark, STATUS_ROW_DDL, out).collect()) == as_multiset(want)


def test_stream_tables_as_a_context(spark):
    landing = fresh_dir(spark, "landing")
    land(spark, landing, messages(1, 6))
    name = unique_name("ctx")
    with StreamTables(spark) as streams:
        declare_status_stream(streams, name, landing)
        streams.drain_to_path(name, fresh_dir(spark, "out"), fresh_dir(spark, "ck"))
        streams.start()
        streams.await_drained()
        assert streams.running(name)
    assert not streams.running(name)
    assert not spark.catalog.tableExists(name)
