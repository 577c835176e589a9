"""Customer order CSV exports: landed lines into typed order rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header fields of the export, in file order.
ORDER_CSV_HEADER = ("OrderID", "CustomerID", "EmployeeID", "OrderDate", "RequiredDate",
                    "ShippedDate", "ShipVia", "Freight", "ShipName", "ShipAddress", "ShipCity",
                    "ShipRegion", "ShipPostalCode", "ShipCountry")

# Timestamps in the export are UTC wall-clock text with milliseconds.
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSX"

_RAW_SCHEMA = ", ".join(f"{h} STRING" for h in ORDER_CSV_HEADER)
# One column past the header catches lines with too many fields.
_CHECK_SCHEMA = _RAW_SCHEMA + ", _extra STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text(c: Column) -> Column:
    return F.when(c != "", c)


def _utc_ts(c: Column) -> Column:
    return F.when(c != "", F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(_TS_FORMAT)))


def parse_order_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Typed order rows from landed CSV lines (the first line of each file is the header).

    Fields follow CSV quoting with ``""`` as an escaped quote; empty fields
    are NULL while the text ``NULL`` stays text; text keeps leading zeros.
    A number or date field that does not parse (``NULL`` included) is NULL,
    whatever the session's ANSI setting.
    """
    body = lines.filter(F.col(line_no_col) > 1)
    rec = F.from_csv(F.col(line_col), _RAW_SCHEMA, _CSV_OPTIONS)
    r = body.select(rec.alias("r")).select("r.*")
    return r.select(
        F.col("OrderID").try_cast("bigint").alias("order_id"),
        _text(F.col("CustomerID")).alias("customer_id"),
        _text(F.col("EmployeeID")).try_cast("int").alias("employee_id"),
        _utc_ts(F.col("OrderDate")).alias("order_date"),
        _utc_ts(F.col("RequiredDate")).alias("required_date"),
        _utc_ts(F.col("ShippedDate")).alias("shipped_date"),
        _text(F.col("ShipVia")).try_cast("int").alias("ship_via"),
        _text(F.col("Freight")).try_cast("decimal(10,2)").alias("freight"),
        _text(F.col("ShipName")).alias("ship_name"),
        _text(F.col("ShipAddress")).alias("ship_address"),
        _text(F.col("ShipCity")).alias("ship_city"),
        _text(F.col("ShipRegion")).alias("ship_region"),
        _text(F.col("ShipPostalCode")).alias("ship_postal_code"),
        _text(F.col("ShipCountry")).alias("ship_country"),
    )


def _bad_number(text: Column, parsed: Column) -> Column:
    return (text != "") & (text != "NULL") & parsed.isNull()


def judge_order_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Data lines with a ``reason`` (NULL when the line parses cleanly).

    A line is rejected when it has more fields than the header, an order id
    that is not an integer, or a number or date field whose text is neither
    empty, the literal ``NULL``, nor a valid value.
    """
    body = lines.filter(F.col(line_no_col) > 1)
    rec = F.from_csv(F.col(line_col), _CHECK_SCHEMA, _CSV_OPTIONS)
    r = body.select("*", rec.alias("__r"))

    def f(name: str) -> Column:
        return F.coalesce(F.col(f"__r.{name}"), F.lit(""))

    checks = [
        F.when(F.col("__r._extra").isNotNull(), F.lit("more fields than the header")),
        F.when(F.col("__r.OrderID").try_cast("bigint").isNull(), F.lit("order id is not an integer")),
    ]
    for name, kind in (("EmployeeID", "int"), ("ShipVia", "int"), ("Freight", "decimal(10,2)")):
        checks.append(F.when(_bad_number(f(name), f(name).try_cast(kind)), F.lit(f"bad number in {name}")))
    for name in ("OrderDate", "RequiredDate", "ShippedDate"):
        parsed = F.try_to_timestamp(F.concat(f(name), F.lit("Z")), F.lit(_TS_FORMAT))
        checks.append(F.when(_bad_number(f(name), parsed), F.lit(f"bad date in {name}")))
    return r.select(*[c for c in lines.columns], F.coalesce(*checks).alias("reason"))


def order_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines of the export that do not parse cleanly, with the reason."""
    return judge_order_lines(lines).filter(F.col("reason").isNotNull())
