"""Data-quality and lineage jobs over bronze orders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import n_items, order_time
from orderlake.operators import enrich, orders, quality, quantiles
from orderlake.plans import sql
from orderlake.schemas import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from orderlake.session import run_dir
from orderlake.sources import sinks
from orderlake.sources.tables import Tables

log = logging.getLogger(__name__)

LATE_AFTER_SECONDS = 3600
FENCE_WIDTH = 1.5


def batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per lineage batch: rows, distinct orders, time and offset range, partitions."""
    b = Tables(spark, folder).bronze_orders
    return b.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("parsedValue.orderId").alias("n_orders"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("partition").alias("n_partitions"))


def replayed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Source records appended to bronze more than once."""
    b = Tables(spark, folder).bronze_orders
    g = b.groupBy("topic", "partition", "offset").agg(
        F.first("parsedValue.orderId").alias("orderId"),
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("batch_id").alias("n_batches"))
    return g.filter(F.col("n_copies") > 1)


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on more than one bronze row, with how they were repeated."""
    b = Tables(spark, folder).bronze_orders
    g = b.groupBy(F.col("parsedValue.orderId").alias("orderId")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("topic", "partition", "offset")).alias("n_records"),
        F.count_distinct("batch_id").alias("n_batches"))
    return g.filter(F.col("n_rows") > 1)


DEDUP_COLUMNS = ("orderId", "partition", "offset", "timestamp", "customerId", "orderDate",
                 "totalAmount", "paymentMethod", "n_items")


def deduplicated(bronze: DataFrame) -> DataFrame:
    """Exactly one bronze row per order id: the first copy (see ``first_copies``)."""
    kept = orders.order_grain(bronze, "customerId", "orderDate", "totalAmount", "paymentMethod", "items",
                              transport=True)
    return kept.withColumn("n_items", n_items("items").cast("int")).select(*DEDUP_COLUMNS)


def dedup_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the deduplicated orders (overwrite: a rerun yields the same table)."""
    out = deduplicated(Tables(spark, folder).bronze_orders)
    path = target or f"{run_dir(spark, 'dedup')}/orders"
    sinks.overwrite(out, path)
    return sinks.read(spark, path, out.schema)


def quality_report(spark: SparkSession, folder: str, target: str | None = None,
                   raise_on_failure: bool = False) -> DataFrame:
    """Ten data-quality rules over bronze; writes the report and alerts on failures."""
    t = Tables(spark, folder)
    report = quality.quality_counts(t.bronze_orders, t.customers, t.products)
    path = target or f"{run_dir(spark, 'quality')}/quality_report"
    sinks.overwrite(report.coalesce(1), path)
    written = sinks.read(spark, path, report.schema)
    failed = [r.rule for r in written.filter("failed").select("rule").collect()]
    if failed:
        message = f"data-quality rules failed: {', '.join(sorted(failed))}"
        if raise_on_failure:
            raise quality.DataQualityAlert(message)
        log.warning(message)
    return written


VERDICT_COLUMNS = ("batch_id", "partition", "offset", "orderId", "valid", "reasons")


def validated(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze row: whether it passes every value-domain rule, and which fail."""
    t = Tables(spark, folder)
    rows = quality.validation(t.bronze_orders, t.products)
    return rows.select(*[F.col("parsedValue.orderId").alias(c) if c == "orderId" else c for c in VERDICT_COLUMNS])


def validate_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check every bronze row and write it once, split by verdict.

    ``<target>/valid=true`` holds the rows passed on; ``<target>/valid=false``
    the quarantined rows with their ``reasons``.  Returns the verdict of
    every row.
    """
    t = Tables(spark, folder)
    path = target or f"{run_dir(spark, 'validate')}/checked_orders"
    rows = quality.validation(t.bronze_orders, t.products)
    sinks.overwrite(rows, path, partition_by=("valid",))
    written = sinks.read(spark, path, rows.schema)
    return written.select(*[F.col("parsedValue.orderId").alias(c) if c == "orderId" else c
                            for c in VERDICT_COLUMNS])


def amount_outliers(spark: SparkSession, folder: str, width: float = FENCE_WIDTH) -> DataFrame:
    """Orders whose USD total lies outside the interquartile fences (exact quartiles)."""
    t = Tables(spark, folder)
    kept = orders.order_grain(t.bronze_orders, "paymentMethod", "totalAmount")
    values = enrich.with_usd(kept, t.coin_rates, keep_currency=False).select("orderId", "totalAmountUSD")
    values = values.filter(F.col("totalAmountUSD").isNotNull() & ~F.isnan("totalAmountUSD"))
    values = values.checkpoint(eager=True)
    n = values.count()
    schema = "orderId string, totalAmountUSD double, lower_fence double, upper_fence double"
    if n == 0:
        return spark.createDataFrame([], schema)
    q1 = quantiles.interpolated_quantile(values, "totalAmountUSD", 0.25, n)
    q3 = quantiles.interpolated_quantile(values, "totalAmountUSD", 0.75, n)
    lower, upper = q1 - width * (q3 - q1), q3 + width * (q3 - q1)
    out = values.filter((F.col("totalAmountUSD") < lower) | (F.col("totalAmountUSD") > upper))
    return out.select("orderId", "totalAmountUSD", F.lit(lower).alias("lower_fence"),
                      F.lit(upper).alias("upper_fence"))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids in orders that match no catalogue product, with line and order counts."""
    t = Tables(spark, folder)
    pairs = quality.unmatched_lines(t.bronze_orders, t.products)
    return pairs.groupBy("productId").agg(F.sum("n").cast("bigint").alias("n_lines"),
                                          F.count(F.lit(1)).alias("n_orders"))


def unconverted_crypto_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-paid orders whose total fell back to rate 1.0 (raw method variant or missing rate)."""
    t = Tables(spark, folder)
    b = t.bronze_orders
    o = b.select(*orders.order_columns(b, "orderId", "paymentMethod", "totalAmount")).dropDuplicates(["orderId"])
    r = t.coin_rates.select("crypto_currency", "usd_rate")
    coins = r.select(F.upper(F.trim("crypto_currency")).alias("_coin")).distinct()
    exact = r.select(F.col("crypto_currency").alias("_exact"), F.col("usd_rate").alias("_rate"))
    o = o.join(coins, F.upper(F.trim(o["paymentMethod"])) == coins["_coin"], "left_semi")
    o = o.join(exact, o["paymentMethod"] == exact["_exact"], "left")
    reason = (F.when(F.col("_exact").isNull(), F.lit("no_exact_match"))
              .when(F.col("_rate").isNull() | F.isnan("_rate"), F.lit("missing_rate")))
    return o.select("orderId", "paymentMethod", "totalAmount", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows without items, and whether their batch has rows with items."""
    b = Tables(spark, folder).bronze_orders
    w = n_items("parsedValue.items")
    per_batch = b.groupBy("batch_id").agg(F.max(w > 0).alias("batch_has_lines"))
    empty = b.filter(w == 0).select("batch_id", "partition", "offset",
                                    F.col("parsedValue.orderId").alias("orderId"))
    return empty.join(per_batch, "batch_id", "left").select(
        "batch_id", "partition", "offset", "orderId", "batch_has_lines")


def late_orders(spark: SparkSession, folder: str, limit_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Orders that first reached the topic more than ``limit_seconds`` after being placed."""
    b = Tables(spark, folder).bronze_orders
    rows = b.select(F.col("parsedValue.orderId").alias("orderId"),
                    order_time("parsedValue.orderDate").alias("orderDateTime"), "timestamp")
    rows = rows.filter(F.col("orderDateTime").isNotNull())
    first = rows.groupBy("orderId").agg(F.min("orderDateTime").alias("orderDateTime"),
                                        F.min("timestamp").alias("first_seen"))
    lag_us = F.unix_micros("first_seen") - F.unix_micros("orderDateTime")
    late = first.filter(lag_us > limit_seconds * 1_000_000)
    return late.select("orderId", "orderDateTime", "first_seen",
                       F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


# ---------------------------------------------------------------------------
# statements of the results

BATCH_INVENTORY_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT parsedValue.orderId) AS n_orders,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
  min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT partition) AS n_partitions
FROM bronze_orders GROUP BY batch_id
"""

REPLAYED_OFFSETS_SQL = """
SELECT topic, partition, "offset", any_value(parsedValue.orderId) AS orderId, count(*) AS n_copies,
  count(DISTINCT batch_id) AS n_batches
FROM bronze_orders GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DUPLICATE_ORDERS_SQL = """
SELECT parsedValue.orderId AS orderId, count(*) AS n_rows,
  count(DISTINCT (topic, partition, "offset")) AS n_records, count(DISTINCT batch_id) AS n_batches
FROM bronze_orders GROUP BY 1 HAVING count(*) > 1
"""

DEDUP_ORDERS_SQL = f"""
WITH {sql.FIRST_COPIES}
SELECT parsedValue.orderId AS orderId, partition, "offset", timestamp, parsedValue.customerId AS customerId,
  parsedValue.orderDate AS orderDate, parsedValue.totalAmount AS totalAmount,
  parsedValue.paymentMethod AS paymentMethod, CAST(coalesce(len(parsedValue.items), 0) AS INTEGER) AS n_items
FROM first_copies
"""

_IN = "({0} IS NOT NULL AND {0} IN ({1}))"
_METHODS = ", ".join(repr(m) for m in PAYMENT_METHODS)
_PSTATUS = ", ".join(repr(m) for m in PAYMENT_STATUSES)
_OSTATUS = ", ".join(repr(m) for m in ORDER_STATUSES)

QUALITY_REPORT_SQL = f"""
WITH b AS (SELECT parsedValue.* , batch_id FROM bronze_orders),
lines AS (SELECT orderId, unnest(items) AS it FROM b),
r AS (
  SELECT 'null_customer' AS rule, count(*) FILTER (WHERE customerId IS NULL) AS n FROM b
  UNION ALL SELECT 'blank_customer', count(*) FILTER (WHERE customerId IS NOT NULL AND trim(customerId) = '') FROM b
  UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE customerId IS NOT NULL AND trim(customerId) <> ''
      AND customerId NOT IN (SELECT customer_id FROM customers)) FROM b
  UNION ALL SELECT 'bad_order_time', count(*) FILTER (WHERE {sql.order_time('orderDate')} IS NULL) FROM b
  UNION ALL SELECT 'empty_items', count(*) FILTER (WHERE coalesce(len(items), 0) = 0) FROM b
  UNION ALL SELECT 'unknown_product_line', count(*) FILTER (
      WHERE it.productId NOT IN (SELECT item_id FROM products) OR it.productId IS NULL) FROM lines
  UNION ALL SELECT 'bad_quantity_line', count(*) FILTER (WHERE it.quantity <= 0) FROM lines
  UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE totalAmount <= 0 OR isnan(totalAmount)) FROM b
  UNION ALL SELECT 'unknown_payment_method', count(*) FILTER (WHERE NOT {_IN.format('paymentMethod', _METHODS)}) FROM b
  UNION ALL SELECT 'duplicate_order_id', (SELECT count(*) FROM (
      SELECT orderId FROM b GROUP BY orderId HAVING count(*) > 1))
)
SELECT rule, CAST(n AS BIGINT) AS n, n > 0 AS failed FROM r
"""

VALIDATE_ORDERS_SQL = f"""
WITH b AS (SELECT batch_id, topic, partition, "offset", parsedValue.* FROM bronze_orders),
bad AS (SELECT DISTINCT batch_id, topic, partition, "offset", true AS unknown_product
        FROM (SELECT batch_id, topic, partition, "offset", unnest(items) AS it FROM b)
        WHERE it.productId NOT IN (SELECT item_id FROM products) OR it.productId IS NULL),
c AS (
  SELECT b.batch_id, b.partition, b."offset", b.orderId, list_sort(list_filter([
    CASE WHEN totalAmount <= 0 OR isnan(totalAmount) THEN 'bad_amount' END,
    CASE WHEN {sql.order_time('orderDate')} IS NULL THEN 'bad_order_time' END,
    CASE WHEN len(list_filter(items, lambda x: x.quantity <= 0)) > 0 THEN 'bad_quantity' END,
    CASE WHEN customerId IS NULL OR trim(customerId) = '' THEN 'blank_customer' END,
    CASE WHEN coalesce(len(items), 0) = 0 THEN 'empty_items' END,
    CASE WHEN NOT {_IN.format('orderStatus', _OSTATUS)} THEN 'unknown_order_status' END,
    CASE WHEN NOT {_IN.format('paymentMethod', _METHODS)} THEN 'unknown_payment_method' END,
    CASE WHEN NOT {_IN.format('paymentStatus', _PSTATUS)} THEN 'unknown_payment_status' END,
    CASE WHEN bad.unknown_product THEN 'unknown_product' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM b LEFT JOIN bad USING (batch_id, topic, partition, "offset")
)
SELECT batch_id, partition, "offset", orderId, len(reasons) = 0 AS valid, reasons FROM c
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {sql.FIRST_COPIES},
o AS (SELECT f.parsedValue.orderId AS orderId,
        f.parsedValue.totalAmount * {sql.usd_rate('r.usd_rate')} AS totalAmountUSD
      FROM first_copies f LEFT JOIN coin_rates r ON f.parsedValue.paymentMethod = r.crypto_currency),
v AS (SELECT * FROM o WHERE totalAmountUSD IS NOT NULL AND NOT isnan(totalAmountUSD)),
q AS (SELECT quantile_cont(totalAmountUSD, 0.25) AS q1, quantile_cont(totalAmountUSD, 0.75) AS q3 FROM v)
SELECT v.orderId, v.totalAmountUSD, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM v, q WHERE v.totalAmountUSD < q1 - 1.5 * (q3 - q1) OR v.totalAmountUSD > q3 + 1.5 * (q3 - q1)
"""

UNMATCHED_PRODUCTS_SQL = """
WITH l AS (SELECT parsedValue.orderId AS orderId, unnest(parsedValue.items).productId AS productId
           FROM bronze_orders)
SELECT productId, count(*) AS n_lines, count(DISTINCT orderId) AS n_orders
FROM l WHERE productId NOT IN (SELECT item_id FROM products) OR productId IS NULL GROUP BY 1
"""

UNCONVERTED_CRYPTO_ORDERS_SQL = f"""
WITH o AS (SELECT parsedValue.orderId AS orderId, any_value(parsedValue.paymentMethod) AS paymentMethod,
                  any_value(parsedValue.totalAmount) AS totalAmount FROM bronze_orders GROUP BY 1),
c AS (SELECT o.*, r.crypto_currency AS exact_coin, r.usd_rate
      FROM o LEFT JOIN coin_rates r ON o.paymentMethod = r.crypto_currency
      WHERE upper(trim(o.paymentMethod)) IN (SELECT upper(trim(crypto_currency)) FROM coin_rates))
SELECT orderId, paymentMethod, totalAmount,
  CASE WHEN exact_coin IS NULL THEN 'no_exact_match' ELSE 'missing_rate' END AS reason
FROM c WHERE exact_coin IS NULL OR usd_rate IS NULL OR isnan(usd_rate)
"""

EMPTY_ORDERS_SQL = """
WITH pb AS (SELECT batch_id, bool_or(coalesce(len(parsedValue.items), 0) > 0) AS batch_has_lines
            FROM bronze_orders GROUP BY 1)
SELECT b.batch_id, b.partition, b."offset", b.parsedValue.orderId AS orderId, pb.batch_has_lines
FROM bronze_orders b JOIN pb USING (batch_id) WHERE coalesce(len(b.parsedValue.items), 0) = 0
"""

LATE_ORDERS_SQL = f"""
WITH r AS (SELECT parsedValue.orderId AS orderId, {sql.order_time('parsedValue.orderDate')} AS t, timestamp
           FROM bronze_orders),
f AS (SELECT orderId, min(t) AS orderDateTime, min(timestamp) AS first_seen FROM r WHERE t IS NOT NULL GROUP BY 1)
SELECT orderId, orderDateTime, first_seen,
  CAST(floor((epoch_us(first_seen) - epoch_us(orderDateTime)) / 1000000) AS BIGINT) AS lateness_seconds
FROM f WHERE epoch_us(first_seen) - epoch_us(orderDateTime) > CAST(3600 AS BIGINT) * 1000000
"""
