"""The airline text loader against a plain-Python reading of the same acceptance rules."""

import re

from tablewright.sources.airline import ONTIME_FIELDS, ontime_quarantine, ontime_rows, parse_ontime_lines
from tests.helpers import as_multiset

# A header and a well-formed line, made up for the test.
HEADER = ",".join(["Year", "Month", "DayofMonth"] + ["x"] * 26)
GOOD = "2015,1,2,5,1017,1022,1614,1615,ZB,5791,N632SH,357,353,331,-1,-5,ZLA,FQP,2798,22,4,0,NA,0,NA,NA,NA,NA,NA"


def brute_force(lines):
    accepted, rejected = [], []
    for src, no, line in lines:
        t = line[:-1] if line.endswith("\r") else line
        f = t.split(",")
        if t.strip(" ") == "" or f[0] == "Year":
            continue
        reason, values = None, []
        if len(f) > 29:
            reason = "too many"
        for i, (name, kind) in enumerate(ONTIME_FIELDS):
            raw = f[i] if i < len(f) else None
            if kind == "int":
                s = None if raw is None else raw.strip(" ")
                if s is None or s in ("", "NA"):
                    v = None
                elif re.fullmatch(r"[+-]?[0-9]+", s) and -2**31 <= int(s) < 2**31:
                    v = int(s)
                else:
                    v, reason = None, reason or "bad"
            else:
                v = raw
            values.append(v)
        if reason is None and any(v is None for v in values[:4]):
            reason = "missing"
        if reason:
            rejected.append((src, no, line))
        else:
            slot = 0 if values[14] is None else abs(values[14]) // 10
            accepted.append((src, no, *values, slot))
    return accepted, rejected


def test_odd_lines_match_brute_force(spark):
    # Lines made up for the test, most of them deliberately broken.
    bad_lines = [
        GOOD, GOOD + "\r", GOOD + "\r\r", "", "   ", "\r", HEADER, HEADER + "\r",
        GOOD.replace(",-1,", ", -1 ,"), GOOD.replace(",-1,", ",+3,"), GOOD.replace(",-1,", ",3x,"),
        GOOD.replace(",-1,", ",,"), GOOD.replace(",-1,", ",12.0,"), GOOD.replace(",-1,", ",99999999999,"),
        GOOD + ",extra", "2015,1,2", "2015,1", "NA,1,2,5", GOOD.replace("2015,", " 2015 ,", 1),
        GOOD.replace(",-1,", ",-2147483648,"), GOOD.replace(",ZB,", ",NA,"), GOOD.replace(",ZB,", ", ZB ,"),
        "Year", "year,1,2,3",
    ]
    lines = [("landing/a.csv", i + 1, s) for i, s in enumerate(bad_lines)]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    parsed = parse_ontime_lines(df)
    want_ok, want_bad = brute_force(lines)
    assert as_multiset(ontime_rows(parsed).collect()) == as_multiset(want_ok)
    assert as_multiset(ontime_quarantine(parsed).select("source_file", "line_no", "line").collect()) == \
        as_multiset(want_bad)
    reasons = {r.line_no: r.reason for r in ontime_quarantine(parsed).collect()}
    assert all(reasons.values())


def test_table_lines_match_brute_force(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/flight_lines.parquet")
    lines = [tuple(r) for r in df.collect()]
    parsed = parse_ontime_lines(df)
    want_ok, want_bad = brute_force(lines)
    assert as_multiset(ontime_rows(parsed).collect()) == as_multiset(want_ok)
    assert len(want_ok) + len(want_bad) == sum(
        1 for _, _, l in lines if (l[:-1] if l.endswith("\r") else l).strip(" ") != ""
        and (l[:-1] if l.endswith("\r") else l).split(",")[0] != "Year")
    assert ontime_quarantine(parsed).count() == len(want_bad)


def test_parse_plan_compiles_without_python(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/flight_lines.parquet")
    plan = ontime_rows(parse_ontime_lines(df))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
