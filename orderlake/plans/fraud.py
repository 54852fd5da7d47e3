"""Fraud jobs: velocity alerts and their roll-ups, high value, address rules, rings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import normalized_address, order_time
from orderlake.operators import addresses, enrich, fraud, graph, orders
from orderlake.plans import sql
from orderlake.sources import sinks
from orderlake.session import run_dir, shared_dir
from orderlake.sources.tables import Tables

RING_MIN_DELIVERIES = 3
ALERT_DAYS = 30
STORED_ALERTS = "customerId string, window_start timestamp, count bigint, run string"


def fraud_velocity(spark: SparkSession, folder: str, alerts_path: str | None = None) -> DataFrame:
    """Customers with more than six gold rows in one UTC hour, published as the
    alert table (overwritten on every run) and read back from it."""
    path = alerts_path or f"{run_dir(spark, 'alerts')}/fraud_velocity"
    alerts = fraud.velocity_alerts(Tables(spark, folder).bronze_orders, "line")
    fraud.publish_alerts(alerts, path)
    return sinks.read(spark, path, alerts.schema)


def fraud_velocity_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly velocity rule counted in bronze rows with items, not item rows."""
    return fraud.velocity_alerts(Tables(spark, folder).bronze_orders, "order")


def fraud_bursts(spark: SparkSession, folder: str, limit: int = fraud.MAX_ROWS_PER_HOUR, minutes: int = 60) -> DataFrame:
    """Orders in a burst of more than ``limit`` by one customer within any ``minutes``."""
    return fraud.bursts(orders.timed_orders(Tables(spark, folder).bronze_orders), limit, minutes).select(
        "orderId", "customerId", "order_time", "n_orders")


def fraud_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged customers per day and hour of the velocity rule."""
    return fraud.suspects_by_hour(fraud.velocity_alerts(Tables(spark, folder).bronze_orders))


def fraud_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Day x hour matrix of flagged customers (h00..h23) for a heat map."""
    return fraud.suspects_matrix(fraud_by_hour(spark, folder))


def _orders_usd(t: Tables, *fields: str) -> DataFrame:
    kept = orders.order_grain(t.bronze_orders, *dict.fromkeys(fields + ("paymentMethod", "totalAmount")))
    return enrich.with_usd(kept, t.coin_rates, keep_currency=False)


def fraud_high_value(spark: SparkSession, folder: str, threshold: float = fraud.HIGH_VALUE_USD) -> DataFrame:
    """Distinct orders whose USD total exceeds ``threshold``."""
    o = _orders_usd(Tables(spark, folder), "customerId", "orderDate")
    flagged = fraud.high_value(o, threshold)
    return flagged.select("orderId", "customerId", order_time("orderDate").alias("orderDateTime"),
                          "paymentMethod", "totalAmount", "totalAmountUSD")


def address_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders of known customers shipped away from their home address."""
    t = Tables(spark, folder)
    o = orders.order_grain(t.bronze_orders, "customerId", "shippingAddress")
    return fraud.address_mismatch(o, t.customers)


def match_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipping address with the home address that it stands for, also if abbreviated or misspelt."""
    t = Tables(spark, folder)
    return addresses.match_homes(t.bronze_orders.select(F.col("parsedValue.shippingAddress").alias("shippingAddress")), t.customers)


def store_alerts(bronze: DataFrame, moment: datetime, path: str, days: int = ALERT_DAYS) -> None:
    """Store the velocity alerts that a run at ``moment`` raises, in a partition of their own.

    The run sees the rows up to then, and reports hours that began in the last ``days``.
    """
    seen = bronze.filter(F.col("timestamp") <= F.lit(moment))
    rows = fraud.velocity_rows(seen).filter(F.col("orderDateTime") > F.lit(moment - timedelta(days=days)))
    alerts = fraud.velocity(rows).filter(F.col("window_start") > F.lit(moment - timedelta(days=days)))
    sinks.overwrite_partitions(alerts.select("customerId", "window_start", "count", F.lit(_run_name(moment)).alias("run")),
                               path, ("run",))


def _run_name(moment: datetime) -> str:
    return f"at {moment.astimezone(timezone.utc):%Y-%m-%dT%H%M%S.%f}"


def changed_alerts(spark: SparkSession, path: str, before: datetime, now: datetime) -> DataFrame:
    """Stored alerts of two runs that differ: 'new', 'changed' (another count) or 'cleared'."""
    stored = sinks.read(spark, path, STORED_ALERTS)
    one, two = (stored.filter(F.col("run") == _run_name(m)).select(
        F.col("customerId").alias(f"c{i}"), F.col("window_start").alias(f"w{i}"), F.col("count").alias(name))
        for i, m, name in ((0, before, "count_before"), (1, now, "count_now")))
    both = one.join(two, F.col("c0").eqNullSafe(F.col("c1")) & (F.col("w0") == F.col("w1")), "full")
    change = F.when(F.col("count_before").isNull(), "new").when(F.col("count_now").isNull(), "cleared").when(
        F.col("count_before") != F.col("count_now"), "changed")
    return both.select(F.coalesce("c0", "c1").alias("customerId"), F.coalesce("w0", "w1").alias("window_start"),
                       change.alias("change"), "count_before", "count_now").filter("change is not null")


def alert_changes(spark: SparkSession, folder: str, path: str | None = None, days: int = 7) -> DataFrame:
    """What is new, changed or cleared among the fraud alerts since the run ``days`` before the latest record."""
    bronze = Tables(spark, folder).bronze_orders
    path = path or f"{run_dir(spark, 'alert_runs')}/alerts"
    latest = bronze.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    now = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=latest or 0)
    before = now - timedelta(days=days)
    for moment in (before, now):
        store_alerts(bronze, moment, path)
    return changed_alerts(spark, path, before, now)


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fraud rule: rows flagged and whether the alert fires."""
    parts = [
        ("velocity", fraud.velocity_alerts(Tables(spark, folder).bronze_orders)),
        ("high_value", fraud_high_value(spark, folder)),
        ("address_mismatch", address_mismatch(spark, folder)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("n_flagged")).select(F.lit(rule).alias("rule"), "n_flagged")
               for rule, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.withColumn("triggered", F.col("n_flagged") > 0)


def shared_address_rings(spark: SparkSession, folder: str,
                         min_deliveries: int = RING_MIN_DELIVERIES) -> DataFrame:
    """Customers linked by a shared home address, or by at least
    ``min_deliveries`` distinct orders of one shipped to the other's home,
    grouped into rings (connected components of two or more customers)."""
    t = Tables(spark, folder)
    cust = t.customers.select("customer_id", normalized_address("address").alias("home"))
    # Shared homes: link every customer to the smallest id at that address
    # (a star per address, never all pairs).
    # Written before it is joined: only then can Spark split the rows of a hot home.
    shared_dir(spark)
    anchor = cust.groupBy("home").agg(F.min("customer_id").alias("anchor")).checkpoint()
    home_edges = cust.join(anchor, "home").select(F.col("customer_id").alias("src"), F.col("anchor").alias("dst"))
    # Deliveries: distinct orders of a known customer to a customer's home.
    # Everyone living there is already joined to the home's anchor, so one
    # edge to the anchor links the sender to all of them; a sender who is
    # the only resident gives a self-loop, which links nothing.
    o = orders.order_grain(t.bronze_orders, "customerId", "shippingAddress")
    o = o.join(cust.select(F.col("customer_id").alias("customerId")), "customerId", "left_semi")
    o = o.select("customerId", normalized_address("shippingAddress").alias("home"))
    per_home = o.groupBy("customerId", "home").agg(F.count(F.lit(1)).alias("n"))
    per_home = per_home.filter(F.col("n") >= min_deliveries)
    delivery_edges = per_home.join(anchor, "home").select(
        F.col("customerId").alias("src"), F.col("anchor").alias("dst"))
    comps = graph.connected_components(home_edges.unionByName(delivery_edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    rings = comps.join(sizes.filter(F.col("ring_size") >= 2), "component")
    return rings.select(F.col("node").alias("customer_id"), F.col("component").alias("ring_id"), "ring_size")


# ---------------------------------------------------------------------------
# statements of the results

_VELOCITY = f"""
v AS (
  SELECT parsedValue.customerId AS customerId,
    time_bucket(INTERVAL 1 HOUR, {sql.order_time('parsedValue.orderDate')}) AS window_start,
    coalesce(len(parsedValue.items), 0) AS n
  FROM bronze_orders
),
alerts AS (
  SELECT customerId, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(sum(n) AS BIGINT) AS count
  FROM v WHERE window_start IS NOT NULL AND n > 0 GROUP BY 1, 2 HAVING sum(n) > 6
)"""

FRAUD_VELOCITY_SQL = f"WITH {_VELOCITY} SELECT * FROM alerts"

FRAUD_VELOCITY_ORDERS_SQL = FRAUD_VELOCITY_SQL.replace(
    "coalesce(len(parsedValue.items), 0) AS n", "CASE WHEN len(parsedValue.items) > 0 THEN 1 ELSE 0 END AS n")

ALERT_CHANGES_SQL = f"""
WITH v AS (
  SELECT parsedValue.customerId AS c, time_bucket(INTERVAL 1 HOUR, {sql.order_time('parsedValue.orderDate')}) AS w,
    timestamp AT TIME ZONE 'UTC' AS t, len(parsedValue.items) AS n
  FROM bronze_orders),
m AS (SELECT max(t) AS now, max(t) - INTERVAL 168 HOUR AS before FROM v),
a AS (SELECT c, w, sum(n) FILTER (t <= before) AS old, sum(n) AS new, any_value(now) AS now, any_value(before) AS before
  FROM v, m WHERE w IS NOT NULL AND n > 0 GROUP BY 1, 2),
b AS (SELECT c, w, CASE WHEN old > 6 AND w > before - INTERVAL 720 HOUR THEN CAST(old AS BIGINT) END AS count_before,
  CASE WHEN new > 6 AND w > now - INTERVAL 720 HOUR THEN CAST(new AS BIGINT) END AS count_now FROM a)
SELECT c AS customerId, w AS window_start,
  CASE WHEN count_before IS NULL THEN 'new' WHEN count_now IS NULL THEN 'cleared' ELSE 'changed' END AS change, count_before, count_now
FROM b WHERE count_before IS DISTINCT FROM count_now
"""

FRAUD_BURSTS_SQL = f"""
WITH {sql.FIRST_COPIES}, {sql.TIMED_ORDERS},
begun AS (
  SELECT a.customerId, a.order_time, count(*) AS n
  FROM (SELECT DISTINCT customerId, order_time FROM o) a
  JOIN o b ON a.customerId = b.customerId AND b.order_time >= a.order_time AND b.order_time < a.order_time + INTERVAL 1 HOUR
  GROUP BY ALL HAVING count(*) > 6
)
SELECT o.orderId, o.customerId, o.order_time, max(n) AS n_orders
FROM o JOIN begun b ON o.customerId = b.customerId AND o.order_time >= b.order_time AND o.order_time < b.order_time + INTERVAL 1 HOUR
GROUP BY ALL
"""

FRAUD_BY_HOUR_SQL = f"""
WITH {_VELOCITY}
SELECT strftime(window_start, '%Y-%m-%d') AS window_day, strftime(window_start, '%H:%M:%S') AS window_hour,
  count(*) AS number_of_customers
FROM alerts GROUP BY 1, 2
"""

FRAUD_MATRIX_SQL = f"""
WITH h AS ({FRAUD_BY_HOUR_SQL})
SELECT window_day, {', '.join(
    f"max(number_of_customers) FILTER (WHERE window_hour = '{i:02d}:00:00') AS h{i:02d}" for i in range(24))}
FROM h GROUP BY window_day
"""

_ORDERS_USD = f"""
{sql.FIRST_COPIES},
o AS (
  SELECT f.parsedValue.orderId AS orderId, f.parsedValue.customerId AS customerId,
    {sql.order_time('f.parsedValue.orderDate')} AS orderDateTime,
    f.parsedValue.paymentMethod AS paymentMethod, f.parsedValue.totalAmount AS totalAmount,
    f.parsedValue.totalAmount * {sql.usd_rate('r.usd_rate')} AS totalAmountUSD,
    f.parsedValue.shippingAddress AS shippingAddress
  FROM first_copies f LEFT JOIN coin_rates r ON f.parsedValue.paymentMethod = r.crypto_currency
)"""

FRAUD_HIGH_VALUE_SQL = f"""
WITH {_ORDERS_USD}
SELECT orderId, customerId, orderDateTime, paymentMethod, totalAmount, totalAmountUSD
FROM o WHERE totalAmountUSD > 4000
"""

_NORM = "trim(regexp_replace(lower({0}), '\\s+', ' ', 'g'))"

ADDRESS_MISMATCH_SQL = f"""
WITH {_ORDERS_USD}
SELECT o.orderId, o.customerId, o.shippingAddress, c.address AS home_address
FROM o JOIN customers c ON o.customerId = c.customer_id
WHERE {_NORM.format('o.shippingAddress')} IS DISTINCT FROM {_NORM.format('c.address')}
"""

ALERT_SUMMARY_SQL = f"""
SELECT 'velocity' AS rule, (SELECT count(*) FROM ({FRAUD_VELOCITY_SQL})) AS n_flagged,
       (SELECT count(*) FROM ({FRAUD_VELOCITY_SQL})) > 0 AS triggered
UNION ALL
SELECT 'high_value', (SELECT count(*) FROM ({FRAUD_HIGH_VALUE_SQL})),
       (SELECT count(*) FROM ({FRAUD_HIGH_VALUE_SQL})) > 0
UNION ALL
SELECT 'address_mismatch', (SELECT count(*) FROM ({ADDRESS_MISMATCH_SQL})),
       (SELECT count(*) FROM ({ADDRESS_MISMATCH_SQL})) > 0
"""
