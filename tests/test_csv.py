"""CSV export and CSV tables: exact round trips of awkward values."""

import csv
import io
import re

from pyspark.sql import functions as F

from tablewright import fs
from tablewright.plans.common import fresh_table
from tablewright.sources.csv import declare_csv_table, export_csv, read_csv
from tablewright.sources.order_csv import parse_order_lines
from tablewright.tables import scan_table
from tests.helpers import as_multiset

# Values made up for the test: empty, NULL, quotes, separators, line breaks, padding.
AWKWARD = [
    (1, "", None, "  padded  "), (2, None, 'a,"b"', "line\nbreak"), (3, "NULL", "\\N", " "),
    (4, "'single'", "tab\there", "crlf\r\nend"), (-5, "ünïcödé 😀", "", None), (None, None, None, None),
]
SCHEMA = "k int, a string, b string, c string"


def test_header_round_trip_through_untyped_table(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    export_csv(df.repartition(3), scratch, header=True)
    name = declare_csv_table(spark, fresh_table("csv_rt"), scratch, header=True)
    back = scan_table(spark, name)
    assert back.columns == ["k", "a", "b", "c"]
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)
    want = [(None if k is None else str(k), a, b, c) for k, a, b, c in AWKWARD]
    assert as_multiset(back.collect()) == as_multiset(want)


def test_headerless_export_reads_back_typed(spark, scratch):
    ddl = "k BIGINT, cost DECIMAL(15,2), note STRING"
    from decimal import Decimal
    rows = [(1, Decimal("0.01"), ""), (2, None, "x"), (3, Decimal("-1234567890123.45"), " lead")]
    export_csv(spark.createDataFrame(rows, ddl), scratch, header=False)
    first = fs.list_files(spark, scratch, ".csv")[0]
    assert not fs.read_text(spark, first).startswith("k,")
    assert as_multiset(read_csv(spark, scratch, ddl).collect()) == as_multiset(rows)


def test_order_lines_match_python_csv(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/order_csv_lines.parquet")
    got = parse_order_lines(lines).collect()
    want = []
    for src, no, line in lines.orderBy("source_file", "line_no").collect():
        if no == 1:
            continue
        f = next(csv.reader(io.StringIO(line)))
        want.append((int(f[0]), f[1] or None, f[13] or None, f[12] or None))
    assert len(got) == len(want) == lines.filter(F.col("line_no") > 1).count()
    assert as_multiset((r.order_id, r.customer_id, r.ship_country, r.ship_postal_code) for r in got) == \
        as_multiset(want)
    assert len({r.order_id for r in got}) == len(got)


def test_order_line_fields(spark):
    # Made-up export lines for the test.
    header = "OrderID,CustomerID,EmployeeID,OrderDate,RequiredDate,ShippedDate,ShipVia,Freight,ShipName," \
             "ShipAddress,ShipCity,ShipRegion,ShipPostalCode,ShipCountry"
    rows = [("f", 1, header),
            ("f", 2, '10,ABC,5,1997-01-17 00:00:00.000,1997-02-14 13:45:10.250,,2,32.38,"Name, Inc.",'
                     '"12 ""Main"" St",City,NULL,01234,Land'),
            ("f", 3, "11,,,1997-01-18 00:00:00.000,,,,,,,,,,"),
            ("f", 4, "12,XYZ,NULL,1997-01-19 00:00:00.000,NULL,NULL,NULL,NULL,a,b,c,d,e,f")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = {r.order_id: r for r in parse_order_lines(df).collect()}
    a = got[10]
    assert a.ship_name == "Name, Inc." and a.ship_address == '12 "Main" St' and a.ship_region == "NULL"
    assert a.ship_postal_code == "01234" and a.shipped_date is None and str(a.freight) == "32.38"
    assert a.required_date.isoformat() == "1997-02-14T13:45:10.250000"
    b = got[11]
    assert b.customer_id is None and b.employee_id is None and b.freight is None and b.ship_country is None
    c = got[12]
    assert c.employee_id is None and c.required_date is None and c.ship_via is None and c.freight is None


def test_order_line_rejects(spark, odd_dir):
    from tablewright.sources.order_csv import order_line_rejects
    # Lines made up for the test, the last three deliberately broken.
    header = "OrderID,CustomerID,EmployeeID,OrderDate,RequiredDate,ShippedDate,ShipVia,Freight,ShipName," \
             "ShipAddress,ShipCity,ShipRegion,ShipPostalCode,ShipCountry"
    good = "10,ABC,5,1997-01-17 00:00:00.000,1997-02-14 00:00:00.000,,2,32.38,N,A,C,NULL,01234,L"
    rows = [("f", 1, header), ("f", 2, good), ("f", 3, good.replace(",5,", ",NULL,")),
            ("f", 4, good + ",extra"), ("f", 5, good.replace("32.38", "3x")),
            ("f", 6, good.replace("1997-01-17", "17/01/1997"))]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in order_line_rejects(df).collect()}
    assert sorted(got) == [4, 5, 6]
    assert "fields" in got[4] and "Freight" in got[5] and "OrderDate" in got[6]
    lines = spark.read.parquet(f"{odd_dir}/order_csv_lines.parquet")
    want = set()
    for src, no, line in lines.filter("line_no > 1").collect():
        f = next(csv.reader(io.StringIO(line)))
        ok = len(f) <= 14 and re.fullmatch(r"[+-]?[0-9]+", f[0].strip() if f else "") is not None
        for i in (2, 6):
            if i < len(f) and f[i] not in ("", "NULL") and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", f[i]):
                ok = False
        if len(f) > 7 and f[7] not in ("", "NULL") and not re.fullmatch(r"\s*[+-]?[0-9]*\.?[0-9]+\s*", f[7]):
            ok = False
        for i in (3, 4, 5):
            if i < len(f) and f[i] not in ("", "NULL") and not re.fullmatch(
                    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}", f[i]):
                ok = False
        if not ok:
            want.add((src, no))
    got_odd = {(r.source_file, r.line_no) for r in order_line_rejects(lines).collect()}
    assert got_odd == want
