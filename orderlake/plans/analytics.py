"""Analytics on gold: segments, revenue rankings, payment roll-ups, trends.

Gold has one row per order item and every item row carries its order's USD
total.  Line-grain results therefore weight each bronze row by its number of
items instead of materialising the exploded rows; sums are exact decimal
sums, so the weighted result equals the sum over item rows.  Order-grain
variants count each bronze row with items once, or each distinct order once
(its first copy), as each job states.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import n_items, order_time
from orderlake.operators import enrich, fraud, orders, rollups
from orderlake.plans import sql
from orderlake.schemas import PAYMENT_METHODS
from orderlake.session import run_dir
from orderlake.sources import sinks
from orderlake.sources.tables import Tables

TOP_K = 10


def line_rows(bronze: DataFrame, *fields: str, grain: str = "line") -> DataFrame:
    """Bronze rows with the requested order fields and a weight ``w``.

    ``grain="line"``: ``w`` is the number of item entries (one per gold row).
    ``grain="order"``: ``w`` is 1 for a row with at least one item.
    Rows without items have no gold row and are dropped.
    """
    if grain not in ("line", "order"):
        raise ValueError("grain is 'line' (one row per item) or 'order' (one per order)")
    w = n_items(orders.order_field(bronze, "items"))
    weight = w if grain == "line" else F.when(w > 0, F.lit(1)).otherwise(F.lit(0))
    return bronze.select(*orders.order_columns(bronze, *fields), weight.alias("w")).filter(F.col("w") > 0)


def usd_rows(t: Tables, *fields: str, grain: str = "line") -> DataFrame:
    """Bronze rows with a gold-row weight and their total converted to USD."""
    rows = line_rows(t.bronze_orders, *dict.fromkeys(fields + ("paymentMethod", "totalAmount")), grain=grain)
    return enrich.with_usd(rows, t.coin_rates, keep_currency=False)


# ---------------------------------------------------------------------------
# segments


def _segments(spark: SparkSession, folder: str, grain: str, vip: int, regular: int) -> DataFrame:
    rows = line_rows(Tables(spark, folder).bronze_orders, "customerId", grain=grain)
    return rollups.customer_segments(rows, "w", vip, regular)


def customer_segments(spark: SparkSession, folder: str, vip: int = 3500, regular: int = 900,
                      grain: str = "line") -> DataFrame:
    """Each customer labelled VIP / Regular / Normal by their number of gold rows
    (``grain="order"``: bronze rows with items)."""
    return _segments(spark, folder, grain, vip, regular)


def customer_segments_orders(spark: SparkSession, folder: str, vip: int = 3500,
                             regular: int = 900) -> DataFrame:
    """Customer segments counted in orders (bronze rows with items) instead of rows."""
    return _segments(spark, folder, "order", vip, regular)


def segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows and customer groups per segment."""
    return rollups.segment_totals(customer_segments(spark, folder))


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's share of gold rows in percent (one decimal)."""
    return rollups.segment_share(segment_totals(spark, folder))


_SEGMENT = "CASE WHEN count > 3500 THEN 'VIP' WHEN count > 900 THEN 'Regular' ELSE 'Normal' END"

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS (SELECT parsedValue.customerId AS customerId,
                  sum(coalesce(len(parsedValue.items), 0)) AS count
           FROM bronze_orders GROUP BY 1)
SELECT customerId, CAST(count AS BIGINT) AS count, {_SEGMENT} AS segment FROM c WHERE count > 0
"""

CUSTOMER_SEGMENTS_ORDERS_SQL = f"""
WITH c AS (SELECT parsedValue.customerId AS customerId,
                  count(*) FILTER (WHERE len(parsedValue.items) > 0) AS count
           FROM bronze_orders GROUP BY 1)
SELECT customerId, CAST(count AS BIGINT) AS count, {_SEGMENT} AS segment FROM c WHERE count > 0
"""

SEGMENT_TOTALS_SQL = f"""
SELECT segment, CAST(sum(count) AS BIGINT) AS count, count(*) AS customers
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY segment
"""

SEGMENT_SHARE_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL})
SELECT segment, count,
  CAST(round(CAST(count AS DECIMAL(38,12)) * 100 / (SELECT sum(count) FROM t), 1) AS DOUBLE) AS pct
FROM t
"""


# ---------------------------------------------------------------------------
# places


def revenue_by_city(spark: SparkSession, folder: str, grain: str = "line") -> DataFrame:
    """USD revenue per shipping city over gold rows ('Unknown' included)."""
    t = Tables(spark, folder)
    rows = usd_rows(t, "shippingAddress", grain=grain)
    return rollups.revenue_by_place(rows, t.place_lookup, "city", "w")


def _top_cities(spark: SparkSession, folder: str, grain: str, k: int) -> DataFrame:
    t = Tables(spark, folder)
    per_city = rollups.revenue_by_place(usd_rows(t, "shippingAddress", grain=grain),
                                        t.place_lookup, "city", "w")
    return rollups.top_k(per_city, k, [F.desc("revenue_usd"), F.asc("city")])


def top_cities(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k cities with the highest gold USD revenue; ties by city ascending."""
    return _top_cities(spark, folder, "line", k)


def top_cities_orders(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top cities with each bronze row's total counted once."""
    return _top_cities(spark, folder, "order", k)


def top_countries(spark: SparkSession, folder: str, k: int = TOP_K, grain: str = "line") -> DataFrame:
    """The k countries with the most gold rows; ties by country, null first."""
    t = Tables(spark, folder)
    rows = line_rows(t.bronze_orders, "shippingAddress", grain=grain)
    per_country = rollups.count_by_place(rows, t.place_lookup, "country", "w")
    return rollups.top_k(per_country, k, [F.desc("count"), F.asc_nulls_first("country")])


_GOLD_USD = f"""
{sql.PLACES},
g AS (
  SELECT b.parsedValue.shippingAddress AS shippingAddress, b.parsedValue.paymentMethod AS paymentMethod,
    {sql.order_time('b.parsedValue.orderDate')} AS orderDateTime,
    b.parsedValue.customerId AS customerId,
    coalesce(len(b.parsedValue.items), 0) AS n_items,
    b.parsedValue.totalAmount * {sql.usd_rate('r.usd_rate')} AS totalAmountUSD
  FROM bronze_orders b LEFT JOIN coin_rates r ON b.parsedValue.paymentMethod = r.crypto_currency
),
lines AS (SELECT g.*, unnest(range(n_items)) AS _i FROM g WHERE n_items > 0),
gold AS (
  SELECT l.*, {sql.place_part('p.display_name', 0)} AS city,
    {sql.place_part('p.display_name', 2)} AS country
  FROM lines l LEFT JOIN places p ON l.shippingAddress = p.address
)"""

REVENUE_BY_CITY_SQL = f"""
WITH {_GOLD_USD}
SELECT city, {sql.exact_sum('totalAmountUSD')} AS revenue_usd FROM gold GROUP BY city
"""

TOP_CITIES_SQL = f"""
WITH r AS ({REVENUE_BY_CITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, city) AS INTEGER) AS rank, city, revenue_usd
FROM r ORDER BY revenue_usd DESC, city LIMIT 10
"""

TOP_CITIES_ORDERS_SQL = f"""
WITH {_GOLD_USD},
r AS (SELECT {sql.place_part('p.display_name', 0)} AS city, {sql.exact_sum('totalAmountUSD')} AS revenue_usd
      FROM g LEFT JOIN places p ON g.shippingAddress = p.address WHERE g.n_items > 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, city) AS INTEGER) AS rank, city, revenue_usd
FROM r ORDER BY revenue_usd DESC, city LIMIT 10
"""

TOP_COUNTRIES_SQL = f"""
WITH {_GOLD_USD},
r AS (SELECT country, count(*) AS count FROM gold GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY count DESC, country NULLS FIRST) AS INTEGER) AS rank, country, count
FROM r ORDER BY count DESC, country NULLS FIRST LIMIT 10
"""


# ---------------------------------------------------------------------------
# payment method per day


def _payment_daily(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    rows = usd_rows(Tables(spark, folder), "orderDate", grain=grain)
    rows = rows.withColumn("my_date", F.to_date(order_time("orderDate")))
    aggs = [rollups.revenue("totalAmountUSD", "w")]
    if grain == "order":
        aggs.insert(0, F.count(F.lit(1)).alias("n_orders"))
    return rows.groupBy("paymentMethod", "my_date").agg(*aggs)


def payment_daily(spark: SparkSession, folder: str, grain: str = "line") -> DataFrame:
    """Gold USD revenue per payment method (exact text) per order day."""
    return _payment_daily(spark, folder, grain).select("paymentMethod", "my_date", "revenue_usd")


def payment_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """USD revenue and row count per method per day, each bronze row once."""
    return _payment_daily(spark, folder, "order")


def payment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gold USD revenue, one column per payment method of the domain."""
    daily = payment_daily(spark, folder).filter(F.col("paymentMethod").isin(*PAYMENT_METHODS))
    names = [m.lower().replace(" ", "_") for m in PAYMENT_METHODS]
    return rollups.pivot_wide(daily, "my_date", "paymentMethod", "revenue_usd", PAYMENT_METHODS, names)


PAYMENT_DAILY_SQL = f"""
WITH {_GOLD_USD}
SELECT paymentMethod, CAST(orderDateTime AS DATE) AS my_date, {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM gold GROUP BY 1, 2
"""

PAYMENT_DAILY_ORDERS_SQL = f"""
WITH {_GOLD_USD}
SELECT paymentMethod, CAST(orderDateTime AS DATE) AS my_date, count(*) AS n_orders,
  {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM g WHERE n_items > 0 GROUP BY 1, 2
"""

PAYMENT_MATRIX_SQL = f"""
WITH d AS ({PAYMENT_DAILY_SQL})
SELECT my_date, {', '.join(
    f"max(revenue_usd) FILTER (WHERE paymentMethod = '{m}') AS {m.lower().replace(' ', '_')}"
    for m in PAYMENT_METHODS)}
FROM d WHERE paymentMethod IN ({', '.join(repr(m) for m in PAYMENT_METHODS)}) GROUP BY my_date
"""


# ---------------------------------------------------------------------------
# order-grain trends (each distinct order once, from its first copy)


def _first_orders_usd(t: Tables, *fields: str) -> DataFrame:
    kept = orders.order_grain(t.bronze_orders, *dict.fromkeys(fields + ("paymentMethod", "totalAmount")))
    return enrich.with_usd(kept, t.coin_rates, keep_currency=False)


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: distinct orders, distinct customers, USD revenue."""
    o = _first_orders_usd(Tables(spark, folder), "orderDate", "customerId")
    o = o.withColumn("order_date", F.to_date(order_time("orderDate"))).filter(F.col("order_date").isNotNull())
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customerId").alias("n_customers"),
        rollups.revenue())


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, USD spent, first and last order time."""
    o = _first_orders_usd(Tables(spark, folder), "orderDate", "customerId")
    o = o.filter(F.col("customerId").isNotNull()).withColumn("t", order_time("orderDate"))
    return o.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("n_orders"), rollups.revenue(),
        F.min("t").alias("first_order"), F.max("t").alias("last_order"))


def customer_lifetime_segments(spark: SparkSession, folder: str, vip: float = 50_000,
                               regular: float = 10_000) -> DataFrame:
    """Customers by what they spent in USD over all their orders, each order once.

    Above ``vip`` a customer is 'VIP', above ``regular`` 'Regular', else 'Normal'.
    An order without a valid total counts as an order of 0.
    """
    o = _first_orders_usd(Tables(spark, folder), "customerId").filter("customerId is not null and orderId is not null")
    o = o.withColumn("usd", F.coalesce(F.nanvl("totalAmountUSD", F.lit(0.0)), F.lit(0.0)))
    spent = o.groupBy("customerId").agg(F.count(F.lit(1)).alias("n_orders"), rollups.revenue("usd", name="spend_usd"))
    return spent.withColumn("segment", F.when(F.col("spend_usd") > vip, "VIP").when(
        F.col("spend_usd") > regular, "Regular").otherwise("Normal"))


def settled_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily USD revenue per method over paid, not cancelled orders, each once."""
    o = _first_orders_usd(Tables(spark, folder), "orderDate", "paymentStatus", "orderStatus")
    o = o.filter((F.col("paymentStatus") == "PAID") & ~F.col("orderStatus").eqNullSafe("CANCELLED"))
    o = o.withColumn("order_date", F.to_date(order_time("orderDate"))).filter(F.col("order_date").isNotNull())
    return o.groupBy("order_date", "paymentMethod").agg(F.count(F.lit(1)).alias("n_orders"), rollups.revenue())


def payment_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, method and payment status: distinct orders and their USD total.

    Shows failed and pending payments next to paid ones, each order once.
    """
    o = _first_orders_usd(Tables(spark, folder), "orderDate", "paymentStatus")
    o = o.withColumn("order_date", F.to_date(order_time("orderDate"))).filter(F.col("order_date").isNotNull())
    return o.groupBy("order_date", "paymentMethod", "paymentStatus").agg(
        F.count(F.lit(1)).alias("n_orders"), rollups.revenue())


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and USD revenue by UTC day of week (1 = Monday) and hour of day."""
    o = _first_orders_usd(Tables(spark, folder), "orderDate")
    o = o.withColumn("t", order_time("orderDate")).filter(F.col("t").isNotNull())
    o = o.select(F.weekday("t").cast("int").alias("dow0"), F.hour("t").cast("int").alias("hour_of_day"),
                 "totalAmountUSD")
    return o.groupBy((F.col("dow0") + 1).alias("day_of_week"), "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_orders"), rollups.revenue())


def top_products(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k products with the greatest ordered quantity, each order once."""
    t = Tables(spark, folder)
    kept = orders.order_grain(t.bronze_orders, "items")
    lines = orders.explode_items(kept)
    per_product = lines.groupBy("productId").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("orderId").alias("n_orders"))
    top = rollups.top_k(per_product, k, [F.desc("total_quantity"), F.asc("productId")])
    named = enrich.with_products(top, t.products, columns=("item_name",))
    return named.select("rank", "productId", "item_name", "total_quantity", "n_orders")


def orders_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and distinct (order, item position) pairs per product category."""
    t = Tables(spark, folder)
    b = t.bronze_orders
    lines = orders.explode_items(b.select(F.col("parsedValue.orderId").alias("orderId"),
                                          F.col("parsedValue.items").alias("items")))
    lines = lines.select("orderId", "item_pos", "productId").distinct()
    cats = enrich.with_products(lines, t.products, columns=("category",))
    per_order = cats.groupBy("category", "orderId").agg(F.count(F.lit(1)).alias("_n"))
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("_n").cast("bigint").alias("n_items"))


_FIRST_USD = f"""
{sql.FIRST_COPIES},
o AS (
  SELECT f.parsedValue.orderId AS orderId, f.parsedValue.customerId AS customerId,
    f.parsedValue.paymentMethod AS paymentMethod, f.parsedValue.paymentStatus AS paymentStatus,
    f.parsedValue.orderStatus AS orderStatus, f.parsedValue.items AS items,
    {sql.order_time('f.parsedValue.orderDate')} AS t,
    f.parsedValue.totalAmount AS totalAmount,
    f.parsedValue.totalAmount * {sql.usd_rate('r.usd_rate')} AS totalAmountUSD
  FROM first_copies f LEFT JOIN coin_rates r ON f.parsedValue.paymentMethod = r.crypto_currency
)"""

SALES_TREND_SQL = f"""
WITH {_FIRST_USD}
SELECT CAST(t AS DATE) AS order_date, count(*) AS n_orders, count(DISTINCT customerId) AS n_customers,
  {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM o WHERE t IS NOT NULL GROUP BY 1
"""

CUSTOMER_ACTIVITY_SQL = f"""
WITH {_FIRST_USD}
SELECT customerId, count(*) AS n_orders, {sql.exact_sum('totalAmountUSD')} AS revenue_usd,
  min(t) AS first_order, max(t) AS last_order
FROM o WHERE customerId IS NOT NULL GROUP BY 1
"""

CUSTOMER_LIFETIME_SEGMENTS_SQL = f"""
WITH {_FIRST_USD},
spent AS (
  SELECT customerId, count(*) AS n_orders,
    {sql.exact_sum('CASE WHEN isnan(totalAmountUSD) THEN 0 ELSE coalesce(totalAmountUSD, 0) END')} AS spend_usd
  FROM o WHERE customerId IS NOT NULL AND orderId IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN spend_usd > 50000 THEN 'VIP' WHEN spend_usd > 10000 THEN 'Regular' ELSE 'Normal' END AS segment
FROM spent
"""

SETTLED_REVENUE_DAILY_SQL = f"""
WITH {_FIRST_USD}
SELECT CAST(t AS DATE) AS order_date, paymentMethod, count(*) AS n_orders,
  {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM o WHERE paymentStatus = 'PAID' AND orderStatus IS DISTINCT FROM 'CANCELLED' AND t IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_STATUS_DAILY_SQL = f"""
WITH {_FIRST_USD}
SELECT CAST(t AS DATE) AS order_date, paymentMethod, paymentStatus, count(*) AS n_orders,
  {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM o WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_ORDER_PROFILE_SQL = f"""
WITH {_FIRST_USD}
SELECT CAST(isodow(t) AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour_of_day,
  count(*) AS n_orders, {sql.exact_sum('totalAmountUSD')} AS revenue_usd
FROM o WHERE t IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = f"""
WITH {_FIRST_USD},
l AS (SELECT orderId, unnest(items) AS item FROM o),
p AS (SELECT item.productId AS productId, CAST(sum(item.quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT orderId) AS n_orders FROM l GROUP BY 1),
top AS (SELECT * FROM p ORDER BY total_quantity DESC, productId LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, productId) AS INTEGER) AS rank,
  top.productId, pr.item_name, total_quantity, n_orders
FROM top LEFT JOIN products pr ON top.productId = pr.item_id
"""

ORDERS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT parsedValue.orderId AS orderId,
                  generate_subscripts(parsedValue.items, 1) AS pos,
                  unnest(parsedValue.items).productId AS productId FROM bronze_orders),
c AS (SELECT p.category, l.orderId, l.pos FROM l LEFT JOIN products p ON l.productId = p.item_id)
SELECT category, count(DISTINCT orderId) AS n_orders, count(*) AS n_items FROM c GROUP BY 1
"""


# ---------------------------------------------------------------------------
# approximate results for dashboards


def approx_distinct_customers_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per order day (HyperLogLog++ sketches)."""
    b = Tables(spark, folder).bronze_orders
    d = b.select(F.to_date(order_time("parsedValue.orderDate")).alias("order_date"),
                 F.col("parsedValue.customerId").alias("customerId"))
    return d.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.approx_count_distinct("customerId", rsd).alias("approx_customers"))


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of USD totals per payment method.

    ``percentile_approx`` keeps a bounded sketch per group, so a method holding
    most of the rows costs no more memory than a small one.
    """
    t = Tables(spark, folder)
    b = t.bronze_orders
    rows = enrich.with_usd(b.select(*orders.order_columns(b, "paymentMethod", "totalAmount")),
                           t.coin_rates, keep_currency=False)
    q = F.percentile_approx("totalAmountUSD", [0.5, 0.95], accuracy)
    return rows.groupBy("paymentMethod").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "paymentMethod", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# ---------------------------------------------------------------------------
# the whole report


def report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The report's results as named DataFrames (nothing is collected)."""
    return {
        "fraud_by_hour": fraud.suspects_by_hour(fraud.velocity_alerts(Tables(spark, folder).bronze_orders)),
        "segment_totals": segment_totals(spark, folder),
        "segment_share": segment_share(spark, folder),
        "top_cities": top_cities(spark, folder),
        "top_countries": top_countries(spark, folder),
        "payment_daily": payment_daily(spark, folder),
        "payment_matrix": payment_matrix(spark, folder),
    }


def analytics_report(spark: SparkSession, folder: str, target: str | None = None,
                     parallel: int = 4) -> DataFrame:
    """Write every report table and the fraud alert table; return an inventory.

    The sections are independent jobs, submitted from a few driver threads
    so that they share the cluster.  One row per written table: ``section``,
    ``n_rows`` and ``path``.
    """
    target = target or run_dir(spark, "report")
    sections = {"fraud_alerts": fraud.velocity_alerts(Tables(spark, folder).bronze_orders)}
    sections.update(report_tables(spark, folder))

    def publish(item):
        name, df = item
        path = f"{target}/{name}"
        sinks.overwrite(df, path)
        return name, sinks.read(spark, path).count(), path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(publish, sections.items()))
    return spark.createDataFrame(rows, "section string, n_rows bigint, path string")
