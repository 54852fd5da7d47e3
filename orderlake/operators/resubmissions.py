"""Orders that a customer sent again under a new order id, as after a double click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "10 minutes"
LATE = "3 days"


def basket(items: str = "items") -> Column:
    """An order's items in an order of their own, so that equal baskets are equal."""
    return F.sort_array(items)


def resubmissions(order_rows: DataFrame, gap: str = GAP) -> DataFrame:
    """Each order that repeats the basket of the customer's order at most ``gap`` before it.

    ``order_rows`` has orderId, customerId, order_time and items.  Orders form a group as long as each follows
    the last one within ``gap``; ``original_id`` is the group's first order.  Orders without items don't count.

    Sessions are merged from distinct moments, so a customer who orders one thing all the time gives
    a task no more rows than there are seconds.
    """
    o = order_rows.filter(F.size("items") > 0).select(
        "orderId", "customerId", "order_time", basket().alias("basket"), F.to_date("order_time").alias("day"))
    groups = o.groupBy("customerId", "basket", F.session_window("order_time", gap).alias("session")).agg(
        F.min(F.struct("order_time", "orderId")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Joined by day, since a basket can have very many groups.
    groups = groups.withColumn("day", F.explode(F.sequence(F.to_date("session.start"), F.to_date("session.end"))))
    again = o.join(groups, ["customerId", "basket", "day"]).filter(
        F.col("order_time").between(F.col("session.start"), F.col("session.end")) & (F.col("orderId") != F.col("first.orderId")))
    return again.select("orderId", "customerId", "order_time", F.col("first.orderId").alias("original_id"))


def resubmissions_stream(order_rows: DataFrame, gap: str = GAP, late: str = LATE) -> DataFrame:
    """:func:`resubmissions` of a stream; a group comes out once no order of it can arrive any more.

    Orders that arrive more than ``late`` after newer ones are left out.  Copies of a row change nothing.
    """
    o = order_rows.filter(F.size("items") > 0).withWatermark("order_time", late)
    groups = o.groupBy("customerId", basket().alias("basket"), F.session_window("order_time", gap)).agg(
        F.sort_array(F.collect_set(F.struct("order_time", "orderId"))).alias("orders"))
    again = groups.select("customerId", F.col("orders")[0]["orderId"].alias("original_id"),
                          F.explode(F.slice("orders", 2, 1_000_000_000)).alias("again"))
    return again.select("again.orderId", "customerId", "again.order_time", "original_id")
