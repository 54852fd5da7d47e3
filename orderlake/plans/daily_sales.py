"""A stored daily sales table that takes in new orders.

Two tables lie in one folder: ``orders`` has each order once (id, USD total,
date), ``days`` has orders and revenue per day.  A refresh adds the orders that
``orders`` lacks, then rewrites the days whose number of orders no longer
agrees.  Both steps compare what is stored, so a refresh that stopped at any
point is completed by the next one, and rows seen before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_sum, order_time
from orderlake.operators import enrich, orders
from orderlake.session import shared_dir, use_utc
from orderlake.sources import sinks

ORDERS = "orderId string, usd double, order_date date"
DAYS = "n_orders bigint, revenue_usd double, order_date date"


def refresh(bronze: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Take the orders of ``bronze`` into the tables in ``base``; return the days that changed.

    ``bronze`` may hold only the rows that arrived lately or all of them.  An
    order's values come from its first copy there, unless it is stored already.
    A total that is null or NaN counts as 0; orders without a valid time belong
    to no day.  Columns: ``order_date``, orders and revenue before
    (``n_orders_before``, ``revenue_usd_before``; 0 for a new day) and now.
    """
    spark = bronze.sparkSession
    use_utc(spark)
    shared_dir(spark)
    o = enrich.with_usd(orders.known_orders(bronze, "orderDate", "paymentMethod", "totalAmount"), rates)
    o = o.select("orderId", F.coalesce(F.nanvl("totalAmountUSD", F.lit(0.0)), F.lit(0.0)).alias("usd"),
                 F.to_date(order_time("orderDate")).alias("order_date"))
    stored = sinks.read_if_exists(spark, f"{base}/orders", ORDERS)
    new = o.join(stored.select("orderId"), "orderId", "left_anti")
    sinks.append(sinks.cluster_by_date(new, "order_date"), f"{base}/orders", ("order_date",))

    stored = sinks.read(spark, f"{base}/orders", ORDERS).filter("order_date is not null")
    days = sinks.read_if_exists(spark, f"{base}/days", DAYS).select(
        "order_date", F.col("n_orders").alias("n_orders_before"), F.col("revenue_usd").alias("revenue_usd_before"))
    stale = stored.groupBy("order_date").count().join(days, "order_date", "left").filter(
        "n_orders_before is null or n_orders_before <> count")
    now = stored.join(F.broadcast(stale.select("order_date")), "order_date", "left_semi").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), exact_sum("usd").alias("revenue_usd"))
    # Kept apart from the table of days, which is about to be rewritten.
    changed = now.join(days, "order_date", "left").select(
        "order_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_orders_before", "revenue_usd_before")),
        "n_orders", "revenue_usd").checkpoint()
    sinks.overwrite_partitions(changed.select("n_orders", "revenue_usd", "order_date"), f"{base}/days", ("order_date",))
    return changed
