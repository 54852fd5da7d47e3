"""Layer schemas and the value domains of order events."""

from __future__ import annotations

from pyspark.sql import types as T

# Payment methods of the domain, in their documented order; the last three are coins.
PAYMENT_METHODS = (
    "CASH", "CREDIT CARD", "DEBIT CARD", "PAYPAL", "VENMO", "ZELLE",
    "BITCOIN", "ETHEREUM", "DOGECOIN",
)
CRYPTO_METHODS = ("BITCOIN", "ETHEREUM", "DOGECOIN")
PAYMENT_STATUSES = ("PAID", "PENDING", "FAILED")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")

# Order time on the wire: zoneless text meant as UTC.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

TOPIC = "shop.orders.v1"

ITEM = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

ORDER = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("orderDate", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("shippingAddress", T.StringType()),
    T.StructField("totalAmount", T.DoubleType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("paymentMethod", T.StringType()),
    T.StructField("paymentStatus", T.StringType()),
    T.StructField("orderStatus", T.StringType()),
    T.StructField("message", T.StringType()),
])

TRANSPORT = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
]

RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    *TRANSPORT,
])

BRONZE = T.StructType([
    T.StructField("batch_id", T.StringType()),
    *TRANSPORT,
    T.StructField("key", T.StringType()),
    T.StructField("parsedValue", ORDER),
])

# Columns of silver, in order (one row per order item).
SILVER_COLUMNS = (
    "batch_id", "orderId", "orderDateTime", "customerId", "shippingAddress",
    "totalAmount", "paymentMethod", "paymentStatus", "orderStatus", "message",
    "orderDate", "item_pos", "productId", "quantity", "item_id", "item_name",
    "item_unit_price", "crypto_currency", "usd_rate", "totalAmountUSD",
)

# Gold moves the shipping address first and adds the resolved location.
GOLD_COLUMNS = (
    ("shippingAddress",)
    + tuple(c for c in SILVER_COLUMNS if c != "shippingAddress")
    + ("city", "postal_code", "country")
)
