"""Linked orders, delay forecasts, refiled station days and posting sessions, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.plans import airline, punctuality
from tablewright.plans.common import fresh_table, store_table
from tablewright.session import fresh_dir, unique_name
from tablewright.sources.airline import ONTIME_DDL, ONTIME_FIELDS, parse_ontime_lines
from tablewright.streaming.converters import STATUS_MESSAGE_DDL
from tablewright.streaming.sessions import AccountSessions
from tablewright.tables import scan_table
from tests.helpers import as_multiset

COLUMNS = [name for name, _ in ONTIME_FIELDS]


def reachable(edges):
    """Smallest vertex that each vertex reaches, by walking the graph."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None:
            near.setdefault(a, {a}).add(b)
            near.setdefault(b, {b}).add(a)
    found = {}
    for start in sorted(near):
        walk = [] if start in found else [start]
        while walk:
            at = walk.pop()
            if at not in found:
                found[at] = start
                walk += near[at]
    return found


@pytest.mark.parametrize("shape", ["chain", "hub", "random", "none"])
def test_components_reach_as_far_as_the_links_do(spark, shape):
    rng = random.Random(5)
    names = [f"o{i:03d}" for i in range(300)]
    rng.shuffle(names)
    edges = {
        "chain": list(zip(names, names[1:])),
        "hub": [(names[0], n) for n in names[1:200]] + [(n, n) for n in names[200:]],
        "random": [tuple(rng.choices(names, k=2)) for _ in range(140)] * 2 + [(None, "o001"), ("O001", "o001 ")],
        "none": [],
    }[shape]
    got = connected_components(spark.createDataFrame(edges, "a STRING, b STRING"), "a", "b").collect()
    assert len(got) == len(reachable(edges))
    assert {r.vertex: r.component for r in got} == reachable(edges)


def test_forecast_is_twice_as_good_as_the_median_and_knows_nothing_of_the_arrival(spark, sf_mid, scratch):
    got = punctuality.arrival_delay_forecast(spark, sf_mid)
    median = (spark.read.parquet(f"{sf_mid}/flight_ontime.parquet").where("year_i * 100 + month_i < 201510")
              .where("arr_delay BETWEEN -1440 AND 1440").agg(F.median("arr_delay")).first()[0])
    errors = got.where("actual_delay BETWEEN -1440 AND 1440").agg(
        F.avg(F.abs(F.col("actual_delay") - F.col("forecast_delay"))), F.avg(F.abs(F.col("actual_delay") - median))).first()
    assert errors[0] <= errors[1] / 2
    assert got.where("forecast_delay IS NULL").isEmpty()

    later = "year_i * 100 + month_i >= 201510"
    changed = spark.read.parquet(f"{sf_mid}/flight_ontime.parquet")
    for column in ("arr_time", "arr_delay", "actual_elapsed_time", "air_time", "taxi_in", "taxi_out", "cancelled"):
        changed = changed.withColumn(column, F.when(~F.expr(later), F.col(column)))
    changed.write.parquet(f"{scratch}/flight_ontime.parquet")
    again = punctuality.arrival_delay_forecast(spark, scratch)
    assert as_multiset(again.drop("actual_delay").collect()) == as_multiset(got.drop("actual_delay").collect())


def flight(day, carrier, origin, number):
    known = {"year_i": 2015, "month_i": 3, "day_of_month": day, "day_of_week": 1, "unique_carrier": carrier,
             "flight_num": number, "origin": origin, "dest": "XXB"}
    return tuple(known.get(c) for c in COLUMNS)


def line(row):
    return ",".join("NA" if v is None else str(v) for v in row)


def test_refiled_days_replace_whole_station_days_however_often_they_load(spark):
    stored = [flight(1, "AA ", "XXA", 1), flight(1, "AA", "XXA", 2), flight(1, "AA", "XXC", 3),
              flight(2, "AA", "XXA", 4), flight(2, "AA", "XXA", 4), flight(2, "BB", "XXD", 5)]
    table = store_table(spark, spark.createDataFrame(stored, ONTIME_DDL), fresh_table("flights"))
    quarantine = fresh_table("rejects")
    refiled = [flight(1, "AA", "XXA", 8), flight(1, "AA", "XXA", 8)]
    broken = line(flight(2, "BB", "XXD", "five"))
    landed = [("a.csv", i, text) for i, text in enumerate([*map(line, refiled), broken])]
    parsed = parse_ontime_lines(spark.createDataFrame(landed, "source_file STRING, line_no BIGINT, line STRING"))
    kept = spark.createDataFrame(stored[2:] + refiled, ONTIME_DDL).fillna("NA", ["tail_num", "cancellation_code"])
    for _ in range(2):
        airline.refile_days(spark, table, parsed, quarantine)
        got = scan_table(spark, table).fillna("NA", ["tail_num", "cancellation_code"])
        assert as_multiset(got.collect()) == as_multiset(kept.collect())
    assert {(r.line, r.reason) for r in scan_table(spark, quarantine).collect()} == {
        (broken, "bad integer in flight_num: five")}


def test_refiled_days_leave_the_table_alone_when_every_line_is_rejected(spark):
    stored = spark.createDataFrame([flight(1, "AA", "XXA", 1)], ONTIME_DDL)
    table = store_table(spark, stored, fresh_table("flights"))
    parsed = parse_ontime_lines(spark.createDataFrame(
        [("a.csv", 1, "2015,x")], "source_file STRING, line_no BIGINT, line STRING"))
    airline.refile_days(spark, table, parsed, fresh_table("rejects"))
    assert as_multiset(scan_table(spark, table).collect()) == as_multiset(stored.collect())


def expected_sessions(rows, gap=dt.timedelta(minutes=10)):
    found = []
    for account, created, number in sorted({(r[4]["id"], r[1], r[0]) for r in rows if r[4] and r[4]["id"] is not None}):
        if found and found[-1][0] == account and created - found[-1][2] <= gap:
            found[-1][2] = created
            found[-1][3].add(number)
        else:
            found.append([account, created, created, {number}])
    return sorted((a, start, end, len(ids)) for a, start, end, ids in found)


@pytest.mark.parametrize("waves", [1, 3])
def test_sessions_do_not_depend_on_batches_and_late_posts_join_them(spark, waves):
    rng, noon = random.Random(waves), dt.datetime(2017, 11, 3, 11, 50)
    rows = []
    for i in range(120):                       # posts whole minutes apart, so some gaps are exactly ten minutes
        user = None if i % 11 == 0 else {"id": None if i % 13 == 0 else i % 4, "name": "made up"}
        created = noon + dt.timedelta(minutes=rng.randrange(600))
        rows.append((i % 100, created, created, "text", user, 0, None))
    rng.shuffle(rows)                          # received in any order, hours late
    names = {"table": f"default.{unique_name('sessions')}", "checkpoint": fresh_dir(spark, "checkpoint")}
    landing = fresh_dir(spark, "landing")
    for k in range(waves):
        spark.createDataFrame(rows[k::waves] + rows[:5], STATUS_MESSAGE_DDL).coalesce(1).write.mode("append").parquet(landing)
        accounts = AccountSessions(spark, landing, **names)      # a new start from the same checkpoint
        accounts.run()
    got = [tuple(r) for r in accounts.current().select("account_id", "session_start", "session_end", "messages").collect()]
    assert sorted(got) == expected_sessions(rows)
