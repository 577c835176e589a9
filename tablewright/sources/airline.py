"""Airline on-time records: the column layout and the text loader."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.functions.columns import delay_slot
from tablewright.sources.delimited import Field, LineLayout, accepted_rows, parse_lines, rejected_lines

# The 29 on-time columns in file order, with their kinds.
ONTIME_FIELDS = (
    ("year_i", "int"), ("month_i", "int"), ("day_of_month", "int"), ("day_of_week", "int"),
    ("dep_time", "int"), ("crs_dep_time", "int"), ("arr_time", "int"), ("crs_arr_time", "int"),
    ("unique_carrier", "string"), ("flight_num", "int"), ("tail_num", "string"),
    ("actual_elapsed_time", "int"), ("crs_elapsed_time", "int"), ("air_time", "int"),
    ("arr_delay", "int"), ("dep_delay", "int"), ("origin", "string"), ("dest", "string"),
    ("distance", "int"), ("taxi_in", "int"), ("taxi_out", "int"), ("cancelled", "int"),
    ("cancellation_code", "string"), ("diverted", "int"), ("carrier_delay", "int"),
    ("weather_delay", "int"), ("nas_delay", "int"), ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
)

ONTIME_DDL = ", ".join(f"{name} {'INT' if kind == 'int' else 'STRING'}" for name, kind in ONTIME_FIELDS)

# Landed text files: a header line whose first field is ``Year``; ``NA`` is a
# missing value; year, month, day of month and day of week are required.
ONTIME_TEXT_LAYOUT = LineLayout(
    fields=tuple(Field(n, k) for n, k in ONTIME_FIELDS),
    separator=",", header_token="Year", required=4, null_tokens=("NA",),
)

LINE_KEYS = ("source_file", "line_no")


def parse_ontime_lines(lines: DataFrame) -> DataFrame:
    """Classify landed lines; see :func:`tablewright.sources.delimited.parse_lines`."""
    return parse_lines(lines, ONTIME_TEXT_LAYOUT)


def ontime_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed rows keyed by file and line, with the delay band."""
    return (accepted_rows(parsed, LINE_KEYS, ONTIME_TEXT_LAYOUT)
            .withColumn("arr_delay_slot", delay_slot("arr_delay")))


def ontime_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines, keyed by file and line, with the reason."""
    return rejected_lines(parsed, LINE_KEYS)
