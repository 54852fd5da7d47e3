"""Customers to check for fraud, with what each rule found and the money at stake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_sum_merge, exact_sum_parts, normalized_address, order_time
from orderlake.operators import fraud
from orderlake.plans import revenue, sql
from orderlake.session import run_dir
from orderlake.sources import dimensions as dims
from orderlake.sources import sinks
from orderlake.sources.tables import Tables

PARTS = {"dec": F.sum, "dbl": F.sum, "bad": F.max}  # of an exact sum, and how each is merged


def suspects(orders: DataFrame, customers: DataFrame, limit: int = fraud.MAX_ROWS_PER_HOUR,
             threshold: float = fraud.HIGH_VALUE_USD) -> DataFrame:
    """One row per customer with an order that some rule flags.

    ``orders`` has one row per order: customerId, orderDate (text), shippingAddress and usd.  The rules:

    - frequent: more than ``limit`` orders of the customer in the same clock hour
    - high value: more than ``threshold`` USD
    - elsewhere: shipped to another address than the customer's own; unknown customers have none

    An order that several rules flag counts once in ``n_flagged`` and ``flagged_usd``.

    Orders are summed per hour and address, then per address, before they meet the customers.  So a busy
    customer reaches the join as one row an address, and no rule needs a second look at the orders.
    """
    high = F.col("usd") > threshold
    per_hour = orders.filter("customerId is not null").groupBy(
        "customerId", F.date_trunc("hour", order_time("orderDate")).alias("hour"),
        normalized_address("shippingAddress").alias("shipped_to")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(high).alias("n_high"), *exact_sum_parts("usd", prefix="_all"),
        *exact_sum_parts(F.when(high, F.col("usd")), prefix="_high"))
    in_hour = F.sum("n").over(Window.partitionBy("customerId", "hour"))
    frequent = F.col("frequent")
    per_address = per_hour.withColumn("frequent", F.col("hour").isNotNull() & (in_hour > limit)).groupBy("customerId", "shipped_to").agg(
        F.sum("n").alias("n"), F.sum("n_high").alias("n_high"),
        F.sum(F.when(frequent, F.col("n")).otherwise(0)).alias("n_frequent"),
        F.sum(F.when(frequent, F.col("n")).otherwise(F.col("n_high"))).alias("n_some"),
        *(total(f"_all_{part}").alias(f"_all_{part}") for part, total in PARTS.items()),
        *(total(F.when(frequent, F.col(f"_all_{part}")).otherwise(F.col(f"_high_{part}"))).alias(f"_some_{part}")
          for part, total in PARTS.items()))
    known = dims.unique(customers.select("customer_id", normalized_address("address").alias("home")), "customer_id")
    placed = per_address.join(known, per_address["customerId"] == known["customer_id"], "left")
    away = F.coalesce(F.col("shipped_to") != F.col("home"), F.lit(False))
    flagged = {f"_s_{part}": F.when(away, F.col(f"_all_{part}")).otherwise(F.col(f"_some_{part}")) for part in PARTS}
    return placed.withColumns(flagged).groupBy("customerId").agg(
        F.sum("n_frequent").alias("n_frequent"), F.sum("n_high").alias("n_high_value"),
        F.sum(F.when(away, F.col("n")).otherwise(0)).alias("n_elsewhere"),
        F.sum(F.when(away, F.col("n")).otherwise(F.col("n_some"))).alias("n_flagged"),
        exact_sum_merge().alias("flagged_usd")).filter("n_flagged > 0")


def suspect_customers(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """:func:`suspects` of all orders, stored as a table that is overwritten on every run and read back."""
    t = Tables(spark, folder)
    path = path or f"{run_dir(spark, 'suspects')}/customers"
    found = suspects(revenue.orders_usd(t, "customerId", "orderDate", "shippingAddress"), t.customers)
    sinks.overwrite(found, path)
    return sinks.read(spark, path, found.schema)


_PLAIN = "trim(regexp_replace(lower({0}), '\\s+', ' ', 'g'))"

SUSPECT_CUSTOMERS_SQL = f"""
WITH {revenue.ORDERS_USD},
o AS (SELECT v.orderId AS orderId, v.customerId AS customerId, usd, date_trunc('hour', {sql.order_time('v.orderDate')}) AS hour,
    coalesce({_PLAIN.format('v.shippingAddress')} <> {_PLAIN.format('address')}, false) AS away
  FROM usd LEFT JOIN customers ON v.customerId = customer_id WHERE v.customerId IS NOT NULL),
r AS (SELECT *, usd > 4000 AS high, hour IS NOT NULL AND count(*) OVER (PARTITION BY customerId, hour) > 6 AS often FROM o)
SELECT customerId, count(*) FILTER (often) AS n_frequent, count(*) FILTER (high) AS n_high_value,
  count(*) FILTER (away) AS n_elsewhere, count(*) AS n_flagged, {sql.exact_sum('usd')} AS flagged_usd
FROM r WHERE often OR high OR away GROUP BY customerId
"""
