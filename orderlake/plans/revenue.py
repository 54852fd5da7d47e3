"""Revenue by place with subtotals, possible refunds, and days with an unusual number of orders.

All jobs count each order once, with the values of its first copy.  A total that is null or NaN counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import exact_sum, exact_sum_merge, exact_sum_parts, location, order_time
from orderlake.operators import enrich, orders
from orderlake.plans import sql
from orderlake.sources import dimensions as dims
from orderlake.sources.tables import Tables

LEVELS = ("all", "country", "city", "postal_code")
TREND_WEEKS = 6


def orders_usd(t: Tables, *fields: str) -> DataFrame:
    """Each order once, with ``fields`` and its total in ``usd``."""
    o = orders.known_orders(t.bronze_orders, *fields, "paymentMethod", "totalAmount")
    usd = F.coalesce(F.nanvl("totalAmountUSD", F.lit(None).cast("double")), F.lit(0.0))
    return enrich.with_usd(o, t.coin_rates, keep_currency=False).withColumn("usd", usd)


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and USD revenue per postal code, city and country, and in all.

    ``level`` tells a subtotal from a place whose name is missing.  Orders are summed per address first, so all
    levels come from one pass over few rows.
    """
    t = Tables(spark, folder)
    per_address = orders_usd(t, "shippingAddress").groupBy("shippingAddress").agg(
        F.count(F.lit(1)).alias("n"), *exact_sum_parts("usd"))
    places = dims.places(t.place_lookup)
    joined = per_address.join(places, per_address["shippingAddress"] == places["address"], "left")
    placed = joined.withColumns(location("display_name"))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(4) - F.bit_count(F.grouping_id()))
    return placed.rollup("country", "city", "postal_code").agg(
        level.alias("level"), F.sum("n").alias("n_orders"), exact_sum_merge().alias("revenue_usd")).select(
        "level", "country", "city", "postal_code", "n_orders", "revenue_usd")


def refund_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """USD of cancelled orders that were already paid, per customer and month; month null where the time isn't valid."""
    o = orders_usd(Tables(spark, folder), "customerId", "orderDate", "paymentStatus", "orderStatus")
    o = o.filter("paymentStatus = 'PAID' and orderStatus = 'CANCELLED'")
    month = F.trunc(F.to_date(order_time("orderDate")), "month")
    return o.groupBy("customerId", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), exact_sum("usd").alias("refund_usd"))


def with_trend(days: DataFrame, value: str, weeks: int = TREND_WEEKS) -> DataFrame:
    """``days`` (order_date without gaps, ``value``) with ``expected`` and the ``spread`` around it.

    A straight line is fitted to the same weekday of the ``weeks`` weeks before and carried on to the day.  Both are null
    where the days don't reach back that far.  ``spread`` is the standard deviation of the weeks around their line.
    """
    same_day = Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    y = [F.lag(value, k).over(same_day).cast("double") for k in range(1, weeks + 1)]
    middle = (weeks + 1) / 2
    squares = sum((k - middle) ** 2 for k in range(1, weeks + 1))

    def line(k: int) -> Column:
        """The line ``k`` weeks before the day."""
        return sum((F.col("__y")[i] * (1 / weeks + (k - middle) * (i + 1 - middle) / squares) for i in range(weeks)), F.lit(0.0))

    far = sum(((F.col("__y")[k - 1] - line(k)) ** 2 for k in range(1, weeks + 1)), F.lit(0.0))
    return days.withColumn("__y", F.array(*y)).withColumns(
        {"expected": line(0), "spread": F.sqrt(far / (weeks - 2))}).drop("__y")


def unusual_order_days(spark: SparkSession, folder: str, spreads: float = 5.0) -> DataFrame:
    """Orders per calendar day, also of days without any, and whether the weekday's trend suggested far more or fewer."""
    o = orders.known_orders(Tables(spark, folder).bronze_orders, "orderDate")
    per_day = o.groupBy(F.to_date(order_time("orderDate")).alias("order_date")).count().filter("order_date is not null")
    calendar = per_day.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("order_date"))
    days = calendar.join(per_day, "order_date", "left").select("order_date", F.coalesce("count", F.lit(0)).alias("n_orders"))
    unusual = F.abs(F.col("n_orders") - F.col("expected")) > spreads * F.col("spread") + 0.5
    return with_trend(days, "n_orders").select("order_date", "n_orders", "expected", unusual.alias("unusual"))


ORDERS_USD = f"""
{sql.FIRST_COPIES},
usd AS (
  SELECT f.parsedValue AS v, CASE WHEN f.parsedValue.totalAmount IS NULL OR isnan(f.parsedValue.totalAmount) THEN 0
    ELSE f.parsedValue.totalAmount * {sql.usd_rate('r.usd_rate')} END AS usd
  FROM first_copies f LEFT JOIN coin_rates r ON f.parsedValue.paymentMethod = r.crypto_currency
  WHERE f.parsedValue.orderId IS NOT NULL
)"""

REVENUE_SUBTOTALS_SQL = f"""
WITH {ORDERS_USD}, {sql.PLACES},
p AS (SELECT usd, {', '.join(f"{sql.place_part('display_name', i)} AS {c}" for i, c in enumerate(('city', 'postal_code', 'country')))}
  FROM usd LEFT JOIN places ON v.shippingAddress = address)
SELECT 'all' AS level, NULL AS country, NULL AS city, NULL AS postal_code, count(*) AS n_orders, {sql.exact_sum('usd')} AS revenue_usd FROM p
UNION ALL SELECT 'country', country, NULL, NULL, count(*), {sql.exact_sum('usd')} FROM p GROUP BY country
UNION ALL SELECT 'city', country, city, NULL, count(*), {sql.exact_sum('usd')} FROM p GROUP BY country, city
UNION ALL SELECT 'postal_code', country, city, postal_code, count(*), {sql.exact_sum('usd')} FROM p GROUP BY country, city, postal_code
"""

REFUND_EXPOSURE_SQL = f"""
WITH {ORDERS_USD}
SELECT v.customerId AS customerId, CAST(date_trunc('month', {sql.order_time('v.orderDate')}) AS DATE) AS month,
  count(*) AS n_orders, {sql.exact_sum('usd')} AS refund_usd
FROM usd WHERE v.paymentStatus = 'PAID' AND v.orderStatus = 'CANCELLED' GROUP BY 1, 2
"""

UNUSUAL_ORDER_DAYS_SQL = f"""
WITH {sql.FIRST_COPIES},
c AS (SELECT CAST({sql.order_time('parsedValue.orderDate')} AS DATE) AS d, count(*) AS n
  FROM first_copies WHERE parsedValue.orderId IS NOT NULL GROUP BY 1 HAVING d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
f AS (SELECT d, coalesce(n, 0) AS n FROM days LEFT JOIN c USING (d)),
past AS (SELECT a.d, a.n, date_diff('day', a.d, b.d) AS x, b.n AS y FROM f a JOIN f b
  ON date_diff('day', b.d, a.d) BETWEEN 7 AND 42 AND date_diff('day', b.d, a.d) % 7 = 0),
line AS (SELECT d, regr_slope(y, x) AS slope, regr_intercept(y, x) AS expected FROM past GROUP BY d HAVING count(*) = 6),
spread AS (SELECT d, any_value(expected) AS expected, sqrt(sum((y - expected - slope * x) ** 2) / 4) AS spread FROM past JOIN line USING (d) GROUP BY d)
SELECT f.d AS order_date, f.n AS n_orders, expected, abs(f.n - expected) > 5 * spread + 0.5 AS unusual FROM f LEFT JOIN spread USING (d)
"""
