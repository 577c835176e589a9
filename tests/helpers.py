"""Comparison helpers: Spark results against DuckDB expected-result SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("flight_ontime", "flight_lines", "order_details", "status_messages", "partsupp",
          "keyed_values", "order_csv_lines")


def normalize(v):
    if isinstance(v, Row):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return v


def as_multiset(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    rel = duck(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = as_multiset(df.collect()), as_multiset(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
