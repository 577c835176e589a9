"""Every job with expected-result SQL, against DuckDB over the same tables (small and odd)."""

import pytest

from tablewright.plans import airline, messages, order_csv
from tests.helpers import assert_matches_sql


def test_bucket_stats_reconcile(spark, sf_small):
    stats = airline.day_bucket_stats(spark, sf_small).collect()
    flights = spark.read.parquet(f"{sf_small}/flight_ontime.parquet")
    assert sorted(r.bucket for r in stats) == list(range(7))
    assert sum(r.row_count for r in stats) == flights.count()
    assert sum(r.key_count for r in stats) == flights.select("day_of_month").distinct().count()


def test_late_share_estimate_is_exact_on_small_tables(spark, sf_small):
    r = airline.late_share_estimate(spark, sf_small).first()
    flights = spark.read.parquet(f"{sf_small}/flight_ontime.parquet")
    n = flights.count()
    assert r.sampled_rows == n
    assert abs(r.estimate - flights.filter("arr_delay > 0").count() / n) < 1e-12


def test_typed_orders_one_row_per_order(spark, odd_dir):
    df = order_csv.typed_orders(spark, odd_dir)
    assert df.count() == df.select("order_id").distinct().count()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_profile_reads_splits_and_shuffles_counts(spark, sf_small):
    plan = plan_text(airline.day_delay_profile(spark, sf_small))
    assert "Bucketed: true" not in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_carrier_month_report(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    report = airline.carrier_month_report(spark, tables_dir)
    assert_matches_sql(report.drop("median_arr_delay", "p95_arr_delay"), airline.CARRIER_MONTH_SQL, tables_dir)
    flights = spark.read.parquet(f"{tables_dir}/flight_ontime.parquet").selectExpr(
        "*", "rtrim(unique_carrier) AS carrier").drop("unique_carrier").distinct()
    delays = {}
    for r in flights.where("arr_delay IS NOT NULL").select("carrier", "year_i", "month_i", "arr_delay").collect():
        delays.setdefault(tuple(r)[:3], []).append(r.arr_delay)
    for r in report.collect():
        values = delays.get((r.carrier, r.year_i, r.month_i))
        for given, share in ((r.median_arr_delay, 0.5), (r.p95_arr_delay, 0.95)):
            if values is None:
                assert given is None
                continue
            assert sum(v < given for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= given for v in values) >= (share - 0.01) * len(values)


def test_origin_lookup_reads_one_file(spark, sf_small):
    df = airline.origin_flights(spark, sf_small)
    df.collect()
    files = []
    it = df._jdf.queryExecution().executedPlan().collectLeaves().iterator()
    while it.hasNext():
        leaf = it.next()
        if leaf.metrics().contains("numFiles"):
            files.append(leaf.metrics().apply("numFiles").value())
    assert files == [1]
