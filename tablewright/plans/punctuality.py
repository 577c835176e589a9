"""What late flights lead to: broken connections, and forecasts of later arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.common import read_input

# A connection leaves this many minutes after the scheduled arrival; less than the first is too short to change.
SHORTEST_CHANGE, LONGEST_CHANGE = 30, 180
FORECAST_FROM = (2015, 10)      # year and month; earlier flights are learned from
MOST_DELAY = 1440               # minutes; beyond it a delay is a feed error
LENGTH_BAND = 30                # minutes of scheduled flight time that share one correction


def minute_of_day(hhmm: Column) -> Column:
    """Minutes after midnight of a clock time such as 1345; NULL if there is no such time."""
    real = hhmm.between(0, 2359) & (hhmm % 100 < 60)
    return F.when(real, F.floor(hhmm / 100) * 60 + hhmm % 100)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled connections per carrier and airport, and those broken by a late first flight.

    A flight connects to those of its carrier that leave its destination 30 to
    180 minutes after its scheduled arrival, except back to where it came from.
    The connection is missed if less than 30 minutes are left in fact.  Repeated
    records are one flight; one without a needed date, time or delay takes no part.
    Flights that agree in places and minutes are counted before they meet, and
    meet by the hour, so only flights close in time are compared.
    """
    flight = read_input(spark, tables_dir, "flight_ontime").withColumn("unique_carrier", F.rtrim("unique_carrier")).distinct()
    day = F.unix_date(F.try_make_timestamp_ntz(
        F.col("year_i"), F.col("month_i"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0)).cast("date")) * F.lit(1440)
    leaves, lands = minute_of_day(F.col("crs_dep_time")), minute_of_day(F.col("crs_arr_time"))
    flight = flight.select(F.col("unique_carrier").alias("carrier"), "origin", "dest", "arr_delay", "dep_delay",
                           (day + leaves).alias("leaves"),
                           (day + lands + F.when(lands < leaves, 1440).when(lands >= leaves, 0)).alias("lands"))
    first = (flight.select("carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "lands",
                           (F.col("lands") + F.col("arr_delay")).alias("landed")).dropna()
             .groupBy("carrier", "airport", "came_from", "lands", "landed").agg(F.count(F.lit(1)).alias("arrivals"))
             .withColumn("hour", F.explode(F.sequence(F.floor((F.col("lands") + SHORTEST_CHANGE) / 60),
                                                      F.floor((F.col("lands") + LONGEST_CHANGE) / 60)))))
    second = (flight.select("carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "leaves",
                            (F.col("leaves") + F.col("dep_delay")).alias("left")).dropna()
              .groupBy("carrier", "airport", "goes_to", "leaves", "left").agg(F.count(F.lit(1)).alias("departures"))
              .withColumn("hour", F.floor(F.col("leaves") / 60)))
    pairs = F.col("arrivals") * F.col("departures")
    return (first.join(second, ["carrier", "airport", "hour"])
            .where((F.col("leaves") - F.col("lands")).between(SHORTEST_CHANGE, LONGEST_CHANGE)
                   & (F.col("came_from") != F.col("goes_to")))
            .groupBy("carrier", "airport")
            .agg(F.sum(pairs).alias("connections"),
                 F.sum(F.when(F.col("left") - F.col("landed") < SHORTEST_CHANGE, pairs).otherwise(0))
                 .alias("missed_connections")))


def known_departure_delay() -> Column:
    """Minutes a flight left late, as known when it leaves; from the clock times if the delay is missing."""
    stated = F.when(F.col("dep_delay").between(-MOST_DELAY, MOST_DELAY), F.col("dep_delay"))
    late = minute_of_day(F.col("dep_time")) - minute_of_day(F.col("crs_dep_time"))
    return F.coalesce(stated, F.pmod(late + 720, F.lit(1440)) - 720).cast("double")


def arrival_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast, at departure, the arrival delay of each flight from October 2015 on.

    Learned from the flights before: the median of what flights of about the same
    scheduled length gain or lose on their way.  It is added to the delay at
    departure.  Lengths never seen take the median over all flights, and a flight
    whose departure is unknown gets the median arrival delay.  Medians count the
    flights per whole minute, so they are exact and small at any size.
    """
    year, month = FORECAST_FROM
    flights = read_input(spark, tables_dir, "flight_ontime").withColumn("left_late", known_departure_delay()).withColumn(
        "length_band", F.floor(F.col("crs_elapsed_time") / LENGTH_BAND))
    later = (F.col("year_i") > year) | ((F.col("year_i") == year) & (F.col("month_i") >= month))
    past = flights.where(~later & F.col("arr_delay").between(-MOST_DELAY, MOST_DELAY))
    change = F.median(F.col("arr_delay") - F.col("left_late"))
    by_length = past.where("length_band IS NOT NULL").groupBy("length_band").agg(change.alias("change"))
    overall = past.agg(change.alias("any_change"), F.median("arr_delay").alias("any_delay"))     # one row
    forecast = F.coalesce(F.col("left_late") + F.coalesce("change", "any_change"), "any_delay")
    return (flights.where(later).join(by_length, "length_band", "left").join(F.broadcast(overall), how="left")
            .select("year_i", "month_i", "day_of_month", "unique_carrier", "flight_num", "origin", "dest", "crs_dep_time",
                    "dep_delay", F.col("arr_delay").alias("actual_delay"), forecast.alias("forecast_delay")))


# Connections of 30 to 180 minutes between flights of one carrier, and those missed.
MISSED_CONNECTIONS_SQL = """
WITH flights AS (SELECT DISTINCT * REPLACE (rtrim(unique_carrier, ' ') AS unique_carrier) FROM flight_ontime),
clock AS (
  SELECT unique_carrier AS carrier, origin, dest, arr_delay, dep_delay,
         TRY_CAST(concat_ws('-', year_i, month_i, day_of_month) AS DATE) AS day,
         CASE WHEN crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
              THEN crs_dep_time // 100 * 60 + crs_dep_time % 100 END AS dep,
         CASE WHEN crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60
              THEN crs_arr_time // 100 * 60 + crs_arr_time % 100 END AS arr
  FROM flights WHERE year_i IS NOT NULL AND month_i IS NOT NULL AND day_of_month IS NOT NULL),
timed AS (
  SELECT *, date_diff('day', DATE '1970-01-01', day) * 1440 + dep AS leaves,
         date_diff('day', DATE '1970-01-01', day) * 1440 + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS lands
  FROM clock WHERE dep IS NOT NULL)
SELECT a.carrier, a.dest AS airport, count(*) AS connections,
       count(*) FILTER (WHERE b.leaves + b.dep_delay - a.lands - a.arr_delay < 30) AS missed_connections
FROM timed a JOIN timed b ON a.carrier = b.carrier AND a.dest = b.origin AND b.dest <> a.origin
     AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY ALL
"""
