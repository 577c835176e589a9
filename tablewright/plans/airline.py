"""Jobs over airline on-time records (``flight_ontime``) and landed airline text (``flight_lines``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import char_pad, delay_slot, int_to_text, text_to_int
from tablewright.operators.aggregate import count_matching, count_rows, delay_histogram, sampled_share
from tablewright.operators.select import lookup_by_key, project_columns, semi_join
from tablewright.plans.common import fresh_table, job_store, read_input, spread, store_table
from tablewright.session import fresh_dir, unique_name
from tablewright.sources.airline import (
    ONTIME_DDL, ONTIME_FIELDS, ONTIME_TEXT_LAYOUT, ontime_quarantine, ontime_rows, parse_ontime_lines,
)
from tablewright.sources.delimited import accepted_rows
from tablewright.sources.files import read_parquet
from tablewright.streaming.merge import replace_groups
from tablewright.tables import append, create_table_ddl, scan_table
from tablewright.tables.catalog import create_table, scan_splits
from tablewright.tables.maintenance import bucket_stats
from tablewright.tables.writes import pending_rows

DAY_BUCKETS = 7
ORIGIN_BUCKETS = 7
ROWS_PER_FILE_CAP = 100_000
PENDING_ROWS = 1000


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "flight_ontime")


def load_ontime_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a column table bucketed on day of month (7 buckets), append every record, scan it.

    The create names ``IF NOT EXISTS`` and is run again after the load; the
    second create keeps the loaded rows.
    """
    name = fresh_table("flight_ontime")
    store = job_store(spark)
    options = {"PARTITION_BY": "day_of_month", "BUCKETS": str(DAY_BUCKETS)}
    create_table_ddl(spark, name, ONTIME_DDL, kind="column", options=options, if_not_exists=True, store=store)
    append(spark, read_parquet(spark, f"{tables_dir.rstrip('/')}/flight_ontime.parquet"), name)
    create_table_ddl(spark, name, ONTIME_DDL, kind="column", options=options, if_not_exists=True, store=store)
    return scan_table(spark, name)


def _parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ontime_lines(spread(read_input(spark, tables_dir, "flight_lines")))


def monthly_loads(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Append the flights month by month to a table that compacts itself above 1000 pending rows.

    Per append: its rows, the rows then pending, and whether that set off a compaction.
    """
    name, src = name or fresh_table("flights_by_month"), flights(spark, tables_dir)
    spec = create_table(spark, name, src.schema, options={"COLUMN_MAX_DELTA_ROWS": str(PENDING_ROWS)},
                        store=job_store(spark))
    months = src.groupBy("year_i", "month_i").count().orderBy("year_i", "month_i").collect()
    report = []
    for year, month, rows in months:
        pending, tier = pending_rows(spark, name) + rows, spec.tier
        spec = append(spark, src.where((F.col("year_i") == year) & (F.col("month_i") == month)), name)
        report.append((year, month, rows, pending, spec.tier > tier))
    return spark.createDataFrame(
        report, "year_i INT, month_i INT, appended_rows BIGINT, pending_rows BIGINT, compacted BOOLEAN")


def load_ontime_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed airline lines, append accepted rows to the airline table, quarantine the rest.

    Lines are parsed once: the parsed outcome is persisted (recomputed from
    the input if an executor holding part of it is lost) and both loads read
    it.  Returns a scan of the airline table: one typed row per accepted
    line, keyed by file and line, with the arrival-delay band.
    """
    parsed = _parsed_lines(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store = job_store(spark)
        rows, bad = ontime_rows(parsed), ontime_quarantine(parsed)
        table = fresh_table("flight_text")
        quarantine = fresh_table("flight_text_quarantine")
        create_table(spark, table, rows.schema, kind="column", store=store)
        create_table(spark, quarantine, bad.schema, kind="row", store=store)
        append(spark, rows, table)
        append(spark, bad, quarantine)
    finally:
        parsed.unpersist()
    return scan_table(spark, table)


def refile_days(spark: SparkSession, table: str, parsed: DataFrame, quarantine: str) -> None:
    """Load refiled lines over a table of flights: each station day delivered replaces what is stored for it.

    A station day is one carrier at one origin on one date; spaces after the
    carrier do not count.  Rejected lines go to the quarantine table with their
    reason and replace nothing.  The table turns to its new files in one step, so
    readers see it before or after the load, and a load that fails leaves it as it
    was.  The lines are judged once and kept as files while both tables take them.
    Every load rewrites the table, so collect refiled days into one delivery.
    """
    judged = fresh_dir(spark, "judged_lines")
    parsed.write.partitionBy("status").parquet(judged)
    outcome = spark.read.schema(parsed.schema).parquet(judged)
    station_day = [F.col("year_i"), F.col("month_i"), F.col("day_of_month"), F.rtrim("unique_carrier"), F.col("origin")]
    replace_groups(spark, table, accepted_rows(outcome, (), ONTIME_TEXT_LAYOUT), 0, station_day, stream=judged)
    append(spark, ontime_quarantine(outcome), quarantine, create=True, kind="row")


def load_refiled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the flights, load the landed lines over them as refiled station days, and scan the table."""
    table = store_table(spark, flights(spark, tables_dir), fresh_table("flights_refiled"))
    refile_days(spark, table, _parsed_lines(spark, tables_dir), fresh_table("flights_refiled_quarantine"))
    return scan_table(spark, table)


def ontime_text_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed airline lines the text load rejects, with the reason."""
    return ontime_quarantine(_parsed_lines(spark, tables_dir))


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination of every flight, repeats kept."""
    return project_columns(flights(spark, tables_dir), ["origin", "dest"])


def flights_of_diverted_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose tail number appears among diverted flights (an ``IN`` subquery)."""
    df = flights(spark, tables_dir)
    return semi_join(df, df.filter(F.col("diverted") == 1).select("tail_num"), "tail_num")


def flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows(flights(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights arriving late (arr_delay > 0), all flights, and the share."""
    return count_matching(flights(spark, tables_dir), F.col("arr_delay") > 0)


def padded_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes padded to six characters, as a CHAR(6) column stores them."""
    return flights(spark, tables_dir).select("unique_carrier", char_pad("unique_carrier", 6).alias("carrier6"))


def delay_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights(spark, tables_dir).select("arr_delay", delay_slot("arr_delay").alias("arr_delay_slot"))


def flight_number_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight numbers to text and back."""
    df = flights(spark, tables_dir).select("flight_num", int_to_text("flight_num").alias("flight_num_text"))
    return df.withColumn("flight_num_back", text_to_int("flight_num_text"))


def delay_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_histogram(flights(spark, tables_dir))


def late_share_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late arrivals estimated from a 10% sample (exact below 20,000 rows)."""
    return sampled_share(flights(spark, tables_dir), F.col("arr_delay") > 0)


def scan_by_any_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights as ``flight_ontime`` in a schema of their own and scan them by their plain name.

    The schema is the current one of a session of its own, so the plain name
    and the qualified one, in any case, mean the same table there.
    """
    schema = unique_name("app")
    store_table(spark, flights(spark, tables_dir), f"{schema}.flight_ontime")
    session = spark.newSession()
    session.catalog.setCurrentDatabase(schema)
    if scan_table(session, f"{schema}.FLIGHT_ONTIME".upper()).schema != scan_table(session, "flight_ontime").schema:
        raise AssertionError("the plain and the qualified name mean different tables")
    return scan_table(session, "flight_ontime")


def parquet_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/flight_ontime.parquet")


def flights_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights stored bucketed on origin (7 buckets), one file per bucket per load."""
    name = store_table(spark, flights(spark, tables_dir), fresh_table("flights_by_origin"),
                       options={"PARTITION_BY": "origin", "BUCKETS": str(ORIGIN_BUCKETS),
                                "ONE_FILE_PER_BUCKET": "true"})
    return scan_table(spark, name)


def flights_with_file_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights stored with at most 100,000 rows in any stored file."""
    name = store_table(spark, flights(spark, tables_dir), fresh_table("flights_capped"),
                       options={"MAX_ROWS_PER_FILE": str(ROWS_PER_FILE_CAP)})
    return scan_table(spark, name)


def busiest_origin(flights_df: DataFrame) -> str | None:
    """The origin with the most flights (ties: the first in text order)."""
    top = (flights_df.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc_nulls_last("origin")).limit(1).collect())
    return top[0]["origin"] if top else None


def origin_flights(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Flights from one origin, looked up in the origin-bucketed table (one bucket's file read).

    Without ``origin`` the busiest origin is used: the hub whose bucket holds
    the most rows, the case where reading one bucket instead of all matters.
    """
    name = store_table(spark, flights(spark, tables_dir), fresh_table("flights_by_origin"),
                       options={"PARTITION_BY": "origin", "BUCKETS": str(ORIGIN_BUCKETS), "SORT_BY": "origin"})
    if origin is None:
        origin = busiest_origin(scan_table(spark, name))
    return lookup_by_key(spark, name, "origin", origin)


def day_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per day of month and arrival-delay band, from the day-bucketed table.

    The table is read by file splits and counted before one small shuffle of
    the counts, so the number of buckets does not limit the tasks.
    """
    name = store_table(spark, flights(spark, tables_dir), fresh_table("flights_by_day"),
                       options={"PARTITION_BY": "day_of_month", "BUCKETS": str(DAY_BUCKETS)})
    return (scan_splits(spark, name)
            .groupBy("day_of_month", delay_slot("arr_delay").alias("arr_delay_slot"))
            .agg(F.count(F.lit(1)).alias("flights")))


def carrier_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time report per carrier: flights, cancellations, late arrivals, minutes lost by cause.

    Repeated records are one flight, and carrier codes that differ only in
    trailing spaces are one carrier.  The median and 95th percentile of the
    arrival delay are approximate, within a ten-thousandth of rank.
    """
    df = flights(spark, tables_dir).withColumn("unique_carrier", F.rtrim("unique_carrier")).distinct()
    causes = ("carrier", "weather", "nas", "security", "late_aircraft")
    return df.groupBy(F.col("unique_carrier").alias("carrier"), "year_i", "month_i").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
        F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
        F.count_if(F.col("arr_delay") >= 15).alias("late_flights"),
        *[F.coalesce(F.sum(f"{c}_delay"), F.lit(0).cast("bigint")).alias(f"{c}_minutes") for c in causes],
        F.percentile_approx("arr_delay", 0.5).alias("median_arr_delay"),
        F.percentile_approx("arr_delay", 0.95).alias("p95_arr_delay"))


def day_bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct days stored in each of the 7 day-of-month buckets."""
    name = store_table(spark, flights(spark, tables_dir), fresh_table("flights_by_day"),
                       options={"PARTITION_BY": "day_of_month", "BUCKETS": str(DAY_BUCKETS)})
    return bucket_stats(spark, name)


# Expected-result SQL (DuckDB dialect, over a view per input table) stating what each job returns.

# Every flight record, unchanged.
FLIGHTS_SQL = "SELECT * FROM flight_ontime"

# Origin and destination of every flight.
ROUTES_SQL = "SELECT origin, dest FROM flight_ontime"

# Flights of aircraft that had a diverted flight.
DIVERTED_AIRCRAFT_SQL = """
SELECT * FROM flight_ontime WHERE tail_num IN (SELECT tail_num FROM flight_ontime WHERE diverted = 1)
"""

# Number of flights.
FLIGHT_COUNT_SQL = "SELECT count(*) AS row_count FROM flight_ontime"

# Late arrivals, all flights, and the share.
LATE_ARRIVALS_SQL = """
SELECT count(*) FILTER (WHERE arr_delay > 0) AS matching, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE arr_delay > 0) AS DOUBLE) / count(*) END AS share
FROM flight_ontime
"""

# The on-time report without its approximate percentiles.
CARRIER_MONTH_SQL = """
SELECT carrier, year_i, month_i, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       count(*) FILTER (WHERE diverted = 1) AS diverted_flights,
       count(*) FILTER (WHERE arr_delay >= 15) AS late_flights,
       coalesce(sum(carrier_delay), 0) AS carrier_minutes, coalesce(sum(weather_delay), 0) AS weather_minutes,
       coalesce(sum(nas_delay), 0) AS nas_minutes, coalesce(sum(security_delay), 0) AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_minutes
FROM (SELECT DISTINCT rtrim(unique_carrier, ' ') AS carrier, * EXCLUDE (unique_carrier) FROM flight_ontime)
GROUP BY carrier, year_i, month_i
"""

# Flights from the busiest origin (ties: first origin in text order).
ORIGIN_FLIGHTS_SQL = """
SELECT * FROM flight_ontime
WHERE origin = (SELECT origin FROM flight_ontime GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
"""

# Flights per day of month and delay band.
DAY_DELAY_PROFILE_SQL = """
SELECT day_of_month, CAST(abs(CAST(coalesce(arr_delay, 0) AS BIGINT)) // 10 AS INTEGER) AS arr_delay_slot,
       count(*) AS flights
FROM flight_ontime GROUP BY ALL
"""

# Carrier codes padded to six characters.
PADDED_CARRIERS_SQL = "SELECT unique_carrier, rpad(unique_carrier, 6, ' ') AS carrier6 FROM flight_ontime"

# Arrival delay bands of width ten.
DELAY_BANDS_SQL = """
SELECT arr_delay, CAST(abs(CAST(coalesce(arr_delay, 0) AS BIGINT)) // 10 AS INTEGER) AS arr_delay_slot
FROM flight_ontime
"""

# Flight numbers as text and back.
FLIGHT_NUMBER_TEXT_SQL = """
SELECT flight_num, CAST(flight_num AS VARCHAR) AS flight_num_text, flight_num AS flight_num_back FROM flight_ontime
"""

# Flights per carrier and delay band.
DELAY_BAND_HISTOGRAM_SQL = """
SELECT rtrim(unique_carrier, ' ') AS carrier,
       CAST(abs(CAST(coalesce(arr_delay, 0) AS BIGINT)) // 10 AS INTEGER) AS arr_delay_slot,
       count(*) AS flights
FROM flight_ontime GROUP BY ALL
"""


def _ontime_text_sql(rejected: bool) -> str:
    """SQL for the text load: accepted typed rows, or rejected lines with the reason."""
    from tablewright.sources.airline import ONTIME_FIELDS

    def raw(i: int) -> str:
        return f"f[{i + 1}]"

    def value(i: int, kind: str) -> str:
        if kind != "int":
            return raw(i)
        t = f"trim({raw(i)}, ' ')"
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST(regexp_replace({t}, '^\\+', '') AS INTEGER) END")

    def bad(i: int, kind: str) -> str:
        t = f"trim({raw(i)}, ' ')"
        return f"({raw(i)} IS NOT NULL AND {t} <> '' AND {t} <> 'NA' AND ({value(i, kind)}) IS NULL)"

    checks = [f"WHEN len(f) > {len(ONTIME_FIELDS)} THEN 'more than {len(ONTIME_FIELDS)} fields'"]
    checks += [f"WHEN {bad(i, k)} THEN 'bad integer in {n}: ' || trim({raw(i)}, ' ')"
               for i, (n, k) in enumerate(ONTIME_FIELDS) if k == "int"]
    checks += [f"WHEN ({value(i, k)}) IS NULL THEN 'missing required {n}'"
               for i, (n, k) in enumerate(ONTIME_FIELDS[:4])]
    reason = "CASE " + " ".join(checks) + " END"
    body = f"""
WITH l AS (SELECT source_file, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM flight_lines),
p AS (SELECT source_file, line_no, line, string_split(t, ',') AS f FROM l
      WHERE trim(t, ' ') <> '' AND string_split(t, ',')[1] IS DISTINCT FROM 'Year'),
j AS (SELECT *, {reason} AS reason FROM p)
"""
    if rejected:
        return body + "SELECT source_file, line_no, line, reason FROM j WHERE reason IS NOT NULL"
    cols = ", ".join(f"{value(i, k)} AS {n}" for i, (n, k) in enumerate(ONTIME_FIELDS))
    slot = ("CAST(abs(CAST(coalesce(" + value(14, "int") + ", 0) AS BIGINT)) // 10 AS INTEGER) AS arr_delay_slot")
    return body + f"SELECT source_file, line_no, {cols}, {slot} FROM j WHERE reason IS NULL"


# Accepted landed lines as typed rows with the delay band.
ONTIME_TEXT_LOAD_SQL = _ontime_text_sql(rejected=False)

# Rejected landed lines with the reason.
ONTIME_TEXT_REJECTS_SQL = _ontime_text_sql(rejected=True)

# Monthly appends; rows stay pending until they exceed 1000, then none are left.
MONTHLY_LOADS_SQL = """
WITH RECURSIVE months AS (
  SELECT year_i, month_i, count(*) AS n, row_number() OVER (ORDER BY year_i, month_i) AS k
  FROM flight_ontime GROUP BY year_i, month_i),
loads AS (
  SELECT k, year_i, month_i, n, n AS pending FROM months WHERE k = 1
  UNION ALL
  SELECT m.k, m.year_i, m.month_i, m.n, m.n + CASE WHEN l.pending > 1000 THEN 0 ELSE l.pending END
  FROM loads l JOIN months m ON m.k = l.k + 1)
SELECT year_i, month_i, n AS appended_rows, pending AS pending_rows, pending > 1000 AS compacted FROM loads
"""

# The stored flights after the accepted lines have replaced their station days.
REFILED_DAYS_SQL = f"""
WITH delivered AS (SELECT {', '.join(name for name, _ in ONTIME_FIELDS)} FROM ({ONTIME_TEXT_LOAD_SQL}))
SELECT * FROM flight_ontime f WHERE NOT EXISTS (
  SELECT 1 FROM delivered d
  WHERE (d.year_i, d.month_i, d.day_of_month) = (f.year_i, f.month_i, f.day_of_month)
    AND rtrim(d.unique_carrier, ' ') IS NOT DISTINCT FROM rtrim(f.unique_carrier, ' ')
    AND d.origin IS NOT DISTINCT FROM f.origin)
UNION ALL SELECT * FROM delivered
"""
