"""Order-level operators on bronze rows: flatten, explode, first copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import order_time

ORDER_FIELDS = (
    "orderId", "orderDate", "customerId", "shippingAddress", "totalAmount", "items",
    "paymentMethod", "paymentStatus", "orderStatus", "message",
)
RANK = ("timestamp", "partition", "offset", "topic", "batch_id")  # which copy of an order is its first
TRANSPORT = ("topic", "partition", "offset", "timestamp", "timestampType")


def order_field(df: DataFrame, name: str) -> F.Column:
    """``parsedValue.<name>``, or null when no writer version had the field."""
    fields = df.schema["parsedValue"].dataType.fieldNames()
    if name in fields:
        return F.col(f"parsedValue.{name}")
    return F.lit(None).cast("string")


def order_columns(bronze: DataFrame, *names: str) -> list[F.Column]:
    """Order fields of ``parsedValue`` as top-level columns named like the fields."""
    return [order_field(bronze, n).alias(n) for n in names]


def flatten(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift the order fields to columns; parse the event time and its date.

    ``orderDateTime`` is the order time text read as UTC (null when it does
    not parse) and ``orderDate`` its date.  Of the transport columns, those in
    ``keep`` stay.
    """
    return bronze.select(
        *keep, "batch_id",
        order_field(bronze, "orderId").alias("orderId"),
        order_time(order_field(bronze, "orderDate")).alias("orderDateTime"),
        *order_columns(bronze, "customerId", "shippingAddress", "totalAmount", "items",
                       "paymentMethod", "paymentStatus", "orderStatus", "message"),
    ).withColumn("orderDate", F.to_date("orderDateTime"))


def explode_items(df: DataFrame, items: str = "items") -> DataFrame:
    """One row per item entry: ``item_pos`` (zero-based), ``productId``, ``quantity``.

    Orders with an empty or null item list produce no row.
    """
    rest = [c for c in df.columns if c != items]
    return (
        df.select(*rest, F.posexplode(items).alias("item_pos", "_item"))
        .withColumn("productId", F.col("_item.productId"))
        .withColumn("quantity", F.col("_item.quantity"))
        .drop("_item")
    )


def first_copies(df: DataFrame, key: str = "orderId") -> DataFrame:
    """One row per ``key``: the copy with the earliest record timestamp, then
    lowest partition, offset, topic and batch id.

    A hash-partitioned aggregate with map-side combining, so copies of one key
    never gather in one task beyond one partial row per map task.
    """
    others = [c for c in df.columns if c != key]
    rank = F.struct(*RANK)
    kept = F.min_by(F.struct(*others), rank)
    return df.groupBy(key).agg(kept.alias("_kept")).select(key, "_kept.*")


def order_grain(bronze: DataFrame, *fields: str, transport: bool = False) -> DataFrame:
    """Distinct orders from bronze with the requested order fields.

    Values come from each order's first copy (see :func:`first_copies`).
    """
    cols = [order_field(bronze, "orderId").alias("orderId"), *RANK]
    cols += [order_field(bronze, f).alias(f) for f in fields if f != "orderId"]
    kept = first_copies(bronze.select(*cols))
    if not transport:
        kept = kept.drop(*RANK)
    return kept


def known_orders(bronze: DataFrame, *fields: str) -> DataFrame:
    """:func:`order_grain` of the rows that have an order id."""
    return order_grain(bronze, *fields).filter(F.col("orderId").isNotNull())


def timed_orders(bronze: DataFrame, *fields: str) -> DataFrame:
    """Orders of known customers with a valid time: orderId, customerId, order_time and ``fields``."""
    o = known_orders(bronze, "customerId", "orderDate", *fields).withColumn("order_time", order_time("orderDate"))
    return o.filter("customerId is not null and order_time is not null").select(
        "orderId", "customerId", "order_time", *fields)


def batch_rows(df: DataFrame, batch_id: str) -> DataFrame:
    """The rows of one lineage batch (pushed down to the scan as a filter)."""
    return df.filter(F.col("batch_id") == F.lit(batch_id))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result, for a look at it."""
    return df.limit(n)
