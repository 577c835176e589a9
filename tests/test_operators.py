"""Operators against brute-force answers on small tables built by the test."""

import random

from pyspark.sql import functions as F

from tablewright.operators.aggregate import count_matching, count_rows, root_order_summary, sampled_share
from tablewright.operators.order import numbered_sort, order_chain, take_first
from tablewright.operators.select import literal_star, semi_join
from tests.helpers import as_multiset

EVENTS = "single_order_did bigint, src_sys string, trd_date string, glb_root_order_id string, event_ts timestamp"


def events(spark):
    import datetime as dt
    rng = random.Random(5)
    rows = []
    for i in range(300):
        root = rng.choice(["R1", "R1", "R1", "R2", "R3", "R4", None])
        src = rng.choice(["CRIO", "crio", "CRIO ", "OMS", None])
        date = rng.choice(["20160301", "20160413", "20160414", "20160630", None])
        rows.append((i % 250, src, date, root, dt.datetime(2016, 4, 1) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows + rows[:10], EVENTS), rows + rows[:10]


def test_order_chain_matches_brute_force(spark):
    df, rows = events(spark)
    roots = {r[3] for r in rows if r[2] is not None and r[2] >= "20160413" and r[1] == "CRIO" and r[3]}
    want = [("TAG", *r) for r in rows if r[2] is not None and r[2] >= "20160413" and r[3] in roots]
    got = order_chain(df, "20160413", "CRIO", "TAG").collect()
    assert as_multiset(got) == as_multiset(want)
    keys = [(r.glb_root_order_id, r.trd_date) for r in got]
    assert keys == sorted(keys)


def test_semi_join_both_strategies(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "id int, k string")
    right = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string")
    for limit in (0, 1000):
        got = semi_join(left, right, "k", broadcast_bytes_max=limit)
        assert got.columns == ["id", "k"]
        assert sorted(r.id for r in got.collect()) == [1, 4]


def test_numbered_sort_is_a_dense_global_order(spark):
    df, rows = events(spark)
    got = numbered_sort(df, ["glb_root_order_id", "trd_date", "single_order_did"],
                        ["glb_root_order_id", "trd_date", "single_order_did"], partitions=5).collect()
    assert sorted(r.row_pos for r in got) == list(range(1, len(rows) + 1))
    ordered = [tuple(r)[1:] for r in sorted(got, key=lambda r: r.row_pos)]

    def nulls_first(t):
        return tuple((x is not None, x) for x in t)

    assert ordered == sorted(ordered, key=nulls_first)


def test_take_first_and_literal_star(spark):
    df, rows = events(spark)
    got = take_first(df, 7, ["single_order_did"]).collect()
    assert sorted(r.single_order_did for r in got) == sorted(r[0] for r in rows)[:7]
    assert literal_star(df, "tag", "x").columns[:2] == ["tag", "single_order_did"]


def test_counts_and_summary(spark):
    df, rows = events(spark)
    assert count_rows(df).first()[0] == len(rows)
    m = count_matching(df, F.col("src_sys") == "CRIO").first()
    assert (m.matching, m.total) == (sum(r[1] == "CRIO" for r in rows), len(rows))
    empty = count_matching(df.limit(0), F.col("src_sys") == "CRIO").first()
    assert empty.total == 0 and empty.share is None
    summary = {r.glb_root_order_id: r for r in root_order_summary(df).collect()}
    for root in {r[3] for r in rows if r[3]}:
        mine = [r for r in rows if r[3] == root]
        s = summary[root]
        assert s.events == len(mine)
        assert s.source_systems == len({r[1] for r in mine if r[1] is not None})
        assert s.crio_events == sum(r[1] == "CRIO" for r in mine)
    assert None not in summary


def test_sampled_share_exact_when_small_and_close_when_large(spark):
    small = spark.range(1000).select((F.col("id") % 4 == 0).alias("late"))
    r = sampled_share(small, F.col("late")).first()
    assert r.sampled_rows == 1000 and r.estimate == 0.25
    big = spark.range(200_000).select((F.col("id") % 4 == 0).alias("late"))
    r = sampled_share(big, F.col("late")).first()
    assert abs(r.sampled_rows - 20_000) < 0.2 * 20_000
    assert abs(r.estimate - 0.25) < 0.025


def test_compare_rows_counts_surplus_copies(spark):
    from tablewright.operators.compare import compare_rows
    ddl = "a INT, b ARRAY<STRING>"
    before = spark.createDataFrame([(1, ["x"]), (1, ["x"]), (None, None), (2, [])], ddl)
    after = spark.createDataFrame([(1, ["x"]), (None, None), (None, None), (3, ["y"])], ddl)
    assert tuple(compare_rows(before, after).first()) == (4, 4, 3, 2, 2)
    assert tuple(compare_rows(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0, 0)
