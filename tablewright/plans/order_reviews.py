"""Reviews of trade orders: execution prices against the market's, and families of linked orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.plans.common import read_input

SECURITY_DAY = ["trd_date", "ticker_symbol", "curr_cd"]


def execution_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of each executed order beside the average price of its security on that trade date.

    An order counts as its current event states it: the one with the largest
    version, then the latest time, then the largest event id.  The average is
    weighted by executed quantity over all orders in the same security, currency
    and trade date.  Orders without an executed quantity or price, or lacking one
    of those three, take no part.
    """
    state = F.struct(*SECURITY_DAY, "side", F.col("total_executed_qty").alias("executed_qty"), "avg_price")
    recency = F.struct("sys_order_ver", "event_ts", "single_order_did")
    orders = (read_input(spark, tables_dir, "order_details").groupBy("sys_order_id")
              .agg(F.max_by(state, recency).alias("now")).select("sys_order_id", "now.*")
              .where("executed_qty > 0 AND avg_price > 0").dropna(subset=SECURITY_DAY))
    quantity, price = F.col("executed_qty").cast("double"), F.col("avg_price").cast("double")
    # One price for all stays that price, free of rounding.
    benchmark = orders.groupBy(*SECURITY_DAY).agg(
        F.when(F.min(price) == F.max(price), F.min(price))
        .otherwise(F.sum(quantity * price) / F.sum(quantity)).alias("benchmark_price"))
    return (orders.join(benchmark, SECURITY_DAY)
            .select("sys_order_id", *SECURITY_DAY, "side", "executed_qty", "avg_price", "benchmark_price",
                    (price / F.col("benchmark_price")).alias("price_ratio")))


def order_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of order events connected through shared order and parent order ids.

    Beside each event: the smallest event id of its family, the family's events,
    and how many global root orders they state.  More than one means that feeds
    disagree about the root.  The graph has one edge per pair of order and
    parent, however many events repeat it.
    """
    own, parent = F.col("sys_order_id"), F.col("sys_parent_order_id")
    events = read_input(spark, tables_dir, "order_details").select(
        "single_order_did", "sys_order_id", "sys_parent_order_id", "glb_root_order_id")
    families = connected_components(events.select(own, F.coalesce(parent, own).alias("linked")), "sys_order_id", "linked")
    members = (events.dropDuplicates(["single_order_did"]).drop("sys_parent_order_id")
               .join(families.withColumnRenamed("vertex", "sys_order_id"), "sys_order_id").checkpoint())
    sizes = members.groupBy("component").agg(
        F.min("single_order_did").alias("family_id"), F.count(F.lit(1)).alias("family_events"),
        F.countDistinct("glb_root_order_id").alias("stated_roots"))
    return members.join(sizes, "component").select(
        "single_order_did", "sys_order_id", "glb_root_order_id", "family_id", "family_events", "stated_roots")


# Executed orders beside the volume-weighted average price of their security, currency and trade date.
EXECUTION_QUALITY_SQL = """
WITH orders AS (
  SELECT sys_order_id, trd_date, ticker_symbol, curr_cd, side, total_executed_qty AS executed_qty, avg_price
  FROM (SELECT * FROM order_details QUALIFY row_number() OVER (
          PARTITION BY sys_order_id ORDER BY sys_order_ver DESC, event_ts DESC, single_order_did DESC) = 1)
  WHERE total_executed_qty > 0 AND avg_price > 0
    AND trd_date IS NOT NULL AND ticker_symbol IS NOT NULL AND curr_cd IS NOT NULL),
priced AS (
  SELECT *, sum(CAST(executed_qty AS DOUBLE) * CAST(avg_price AS DOUBLE)) OVER same
            / sum(CAST(executed_qty AS DOUBLE)) OVER same AS benchmark_price
  FROM orders WINDOW same AS (PARTITION BY trd_date, ticker_symbol, curr_cd))
SELECT *, CAST(avg_price AS DOUBLE) / benchmark_price AS price_ratio FROM priced
"""

# Order events with their family, found by following links from every order id.
ORDER_FAMILIES_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT sys_order_id AS a, coalesce(sys_parent_order_id, sys_order_id) AS b FROM order_details),
steps AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS id, a AS other FROM steps
  UNION SELECT r.id, s.b FROM reached r JOIN steps s ON r.other = s.a),
families AS (SELECT id, min(other) AS family FROM reached GROUP BY id),
events AS (
  SELECT DISTINCT single_order_did, sys_order_id, glb_root_order_id, family
  FROM order_details JOIN families ON sys_order_id = id),
sizes AS (
  SELECT family, min(single_order_did) AS family_id, count(*) AS family_events,
         count(DISTINCT glb_root_order_id) AS stated_roots
  FROM events GROUP BY family)
SELECT single_order_did, sys_order_id, glb_root_order_id, family_id, family_events, stated_roots
FROM events JOIN sizes USING (family)
"""
