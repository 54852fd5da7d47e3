"""What customers buy: rates at order time, repeat purchases, totals against the catalogue, baskets.

All jobs count each order once, with the values of its first copy.  Rows
without an order id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_sum, order_time, usd_rate
from orderlake.operators import asof, enrich, orders, resubmissions
from orderlake.plans import sql
from orderlake.sources.tables import Tables


def coin_rate_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each order in USD at the coin rate quoted last before its order time.

    Failed quotes (null or NaN) give way to the last good one.  Orders that no
    quote applies to keep their total (rate 1.0).
    """
    t = Tables(spark, folder)
    o = orders.known_orders(t.bronze_orders, "orderDate", "paymentMethod", "totalAmount")
    o = o.select("orderId", order_time("orderDate").alias("orderDateTime"), "paymentMethod", "totalAmount")
    good = t.coin_rate_history.filter(F.col("usd_rate").isNotNull() & ~F.isnan("usd_rate"))
    out = asof.with_latest(o, "paymentMethod", "orderDateTime", good, "coin", "quoted_at", "usd_rate")
    return out.withColumn("usd_rate", usd_rate("usd_rate")).withColumn(
        "totalAmountUSD", F.col("totalAmount") * F.col("usd_rate"))


def repeat_purchase_rate(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Share of customers who order again within ``days`` days, per week of the first order.

    Only each customer's two earliest orders matter.  Spark applies the rank
    limit before the shuffle, so a customer with very many orders sends two rows a task.
    """
    o = orders.known_orders(Tables(spark, folder).bronze_orders, "orderDate", "customerId")
    o = o.select("customerId", order_time("orderDate").alias("t")).filter("customerId is not null and t is not null")
    rank = F.row_number().over(Window.partitionBy("customerId").orderBy("t"))
    earliest = o.withColumn("n", rank).filter("n <= 2")
    customers = earliest.groupBy("customerId").agg(
        F.min("t").alias("first"), F.max(F.when(F.col("n") == 2, F.col("t"))).alias("second"))
    again = F.col("second") <= F.col("first") + F.make_dt_interval(F.lit(days))
    weeks = customers.groupBy(F.to_date(F.date_trunc("week", "first")).alias("first_week")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(again).alias("n_repeat"))
    return weeks.withColumn("repeat_rate", F.col("n_repeat") / F.col("n_customers"))


def order_total_check(spark: SparkSession, folder: str, tolerance: float = 0.1) -> DataFrame:
    """Orders whose USD total is off their items' catalogue prices by more than ``tolerance`` (a share).

    ``reason`` is 'unpriced' where an item has no price or quantity, else 'mismatch'.
    """
    t = Tables(spark, folder)
    o = enrich.with_usd(orders.known_orders(t.bronze_orders, "paymentMethod", "totalAmount", "items"),
                        t.coin_rates, keep_currency=False)
    lines = o.select("orderId", "paymentMethod", "totalAmountUSD", F.posexplode_outer("items").alias("pos", "item"))
    lines = enrich.with_products(lines.select("*", "item.productId", "item.quantity"), t.products,
                                 columns=("item_unit_price",))
    amount = F.col("quantity") * F.nanvl("item_unit_price", F.lit(None).cast("double"))
    sums = lines.withColumn("amount", amount).groupBy("orderId").agg(
        F.any_value("paymentMethod").alias("paymentMethod"), F.any_value("totalAmountUSD").alias("totalAmountUSD"),
        F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("priced"),
        F.count_if(F.col("pos").isNotNull() & F.col("amount").isNull()).alias("unpriced"))
    total, priced = F.col("totalAmountUSD"), F.col("priced")
    off = total.isNull() | F.isnan(total) | (F.abs(total - priced) > tolerance * F.abs(priced))
    reason = F.when(F.col("unpriced") > 0, "unpriced").when(off, "mismatch")
    return sums.withColumn("reason", reason).filter("reason is not null").select(
        "orderId", "paymentMethod", "totalAmountUSD",
        F.when(F.col("reason") == "mismatch", priced).alias("items_usd"), "reason")


def first_product_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per product in customers' first orders, how many of these customers order again.

    Of each customer only the first order and the number of orders are kept, in one aggregation.
    """
    o = orders.timed_orders(Tables(spark, folder).bronze_orders, "items")
    customers = o.groupBy("customerId").agg(
        F.min_by("items", F.struct("order_time", "orderId")).alias("items"), F.count(F.lit(1)).alias("n"))
    first = customers.select("n", F.explode(F.array_distinct("items.productId")).alias("productId")).filter("productId is not null")
    found = first.groupBy("productId").agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("n") > 1).alias("n_returned"))
    return found.withColumn("retention", F.col("n_returned") / F.col("n_customers"))


def resubmitted_orders(spark: SparkSession, folder: str, gap: str = resubmissions.GAP) -> DataFrame:
    """Orders that repeat the same customer's basket within ``gap``, with the order that they repeat."""
    return resubmissions.resubmissions(orders.timed_orders(Tables(spark, folder).bronze_orders, "items"), gap)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per pair of products, and how far they exceed chance (``lift``; 1 is chance).

    Pairs are made within one order and counted before the shuffle.
    """
    o = orders.known_orders(Tables(spark, folder).bronze_orders, "items")
    ids = F.array_sort(F.array_distinct(F.filter("items.productId", lambda p: p.isNotNull())))
    baskets = o.select(ids.alias("ids")).filter(F.size("ids") > 0)
    first = baskets.select("ids", F.posexplode("ids").alias("pos", "product_a"))
    later = F.slice("ids", F.col("pos") + 2, F.size("ids"))
    pairs = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_orders"))
    products = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    a = products.select(F.col("product").alias("product_a"), F.col("n").alias("n_orders_a"))
    b = products.select(F.col("product").alias("product_b"), F.col("n").alias("n_orders_b"))
    n = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
        (F.col("n_orders") * n / (F.col("n_orders_a") * F.col("n_orders_b"))).alias("lift"))


# ---------------------------------------------------------------------------
# statements of the results

_ORDERS = f"""
{sql.FIRST_COPIES},
o AS (
  SELECT parsedValue.orderId AS orderId, {sql.order_time('parsedValue.orderDate')} AS t,
    parsedValue.customerId AS customerId, parsedValue.paymentMethod AS paymentMethod,
    parsedValue.totalAmount AS totalAmount, parsedValue.items AS items
  FROM first_copies WHERE parsedValue.orderId IS NOT NULL
)"""

COIN_RATE_ASOF_SQL = f"""
WITH {_ORDERS},
q AS (SELECT DISTINCT coin, quoted_at, usd_rate FROM coin_rate_history
      WHERE usd_rate IS NOT NULL AND NOT isnan(usd_rate)),
j AS (SELECT o.*, q.quoted_at, coalesce(q.usd_rate, 1.0) AS usd_rate
      FROM o ASOF LEFT JOIN q ON o.paymentMethod = q.coin AND o.t >= CAST(q.quoted_at AS TIMESTAMP))
SELECT orderId, t AS orderDateTime, paymentMethod, totalAmount, quoted_at, usd_rate,
  totalAmount * usd_rate AS totalAmountUSD
FROM j
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_ORDERS},
f AS (SELECT customerId, min(t) AS first FROM o WHERE customerId IS NOT NULL AND t IS NOT NULL GROUP BY 1),
c AS (SELECT f.customerId, f.first, count(*) > 1 AS again
      FROM f JOIN o ON o.customerId = f.customerId AND o.t <= f.first + INTERVAL 720 HOUR GROUP BY 1, 2)
SELECT CAST(date_trunc('week', first) AS DATE) AS first_week, count(*) AS n_customers,
  count(*) FILTER (again) AS n_repeat, count(*) FILTER (again) / count(*) AS repeat_rate
FROM c GROUP BY 1
"""

ORDER_TOTAL_CHECK_SQL = f"""
WITH {_ORDERS},
l AS (SELECT orderId, unnest(items) AS item FROM o),
s AS (SELECT l.orderId, sum(item.quantity * p.item_unit_price) AS usd,
        bool_or(p.item_unit_price IS NULL OR isnan(p.item_unit_price) OR item.quantity IS NULL) AS unpriced
      FROM l LEFT JOIN products p ON item.productId = p.item_id GROUP BY 1),
c AS (SELECT o.orderId, o.paymentMethod, o.totalAmount * {sql.usd_rate('r.usd_rate')} AS total,
        coalesce(s.usd, 0) AS usd, coalesce(s.unpriced, false) AS unpriced
      FROM o LEFT JOIN s USING (orderId) LEFT JOIN coin_rates r ON o.paymentMethod = r.crypto_currency)
SELECT orderId, paymentMethod, total AS totalAmountUSD, CASE WHEN NOT unpriced THEN usd END AS items_usd,
  CASE WHEN unpriced THEN 'unpriced' ELSE 'mismatch' END AS reason
FROM c WHERE unpriced OR total IS NULL OR isnan(total) OR abs(total - usd) > 0.1 * abs(usd)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_ORDERS},
l AS (SELECT DISTINCT orderId, unnest(items).productId AS product FROM o),
k AS (SELECT * FROM l WHERE product IS NOT NULL),
p AS (SELECT product, count(*) AS n FROM k GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_orders,
  any_value(pa.n) AS n_orders_a, any_value(pb.n) AS n_orders_b,
  count(*) * (SELECT count(DISTINCT orderId) FROM k) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM k a JOIN k b ON a.orderId = b.orderId AND a.product < b.product
JOIN p pa ON pa.product = a.product JOIN p pb ON pb.product = b.product
GROUP BY 1, 2
"""

RESUBMITTED_ORDERS_SQL = f"""
WITH {sql.FIRST_COPIES}, {sql.TIMED_ORDERS},
b AS (SELECT orderId, customerId, order_time, list_sort(items) AS basket FROM o WHERE len(items) > 0),
steps AS (SELECT *, order_time - lag(order_time) OVER w AS step FROM b WINDOW w AS (PARTITION BY customerId, basket ORDER BY order_time, orderId)),
groups AS (SELECT *, count(*) FILTER (step IS NULL OR step > INTERVAL 10 MINUTE) OVER w AS grp FROM steps
  WINDOW w AS (PARTITION BY customerId, basket ORDER BY order_time, orderId ROWS UNBOUNDED PRECEDING)),
named AS (SELECT *, first_value(orderId) OVER (PARTITION BY customerId, basket, grp ORDER BY order_time, orderId) AS original_id FROM groups)
SELECT orderId, customerId, order_time, original_id FROM named WHERE orderId <> original_id
"""

FIRST_PRODUCT_RETENTION_SQL = f"""
WITH {sql.FIRST_COPIES}, {sql.TIMED_ORDERS},
r AS (SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY order_time, orderId) AS nth,
  count(*) OVER (PARTITION BY customerId) AS n FROM o),
p AS (SELECT DISTINCT customerId, n, unnest(items).productId AS productId FROM r WHERE nth = 1)
SELECT productId, count(*) AS n_customers, count(*) FILTER (n > 1) AS n_returned, count(*) FILTER (n > 1) / count(*) AS retention
FROM p WHERE productId IS NOT NULL GROUP BY 1
"""
