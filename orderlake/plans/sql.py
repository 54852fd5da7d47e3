"""Shared fragments for the DuckDB statements that state what queries return.

The statements run over views named like the tables (``bronze_orders``,
``coin_rates``, ...).  They are the independent statement of each result
that the tests compare the Spark jobs with.
"""

from __future__ import annotations


def order_time(text: str) -> str:
    """DuckDB: ``yyyy-MM-dd HH:mm:ss`` text as a timestamp, null otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def usd_rate(rate: str) -> str:
    """DuckDB: the matched rate, or 1.0 when missing or NaN."""
    return f"(CASE WHEN {rate} IS NULL OR isnan({rate}) THEN 1.0 ELSE {rate} END)"


def exact_sum(expr: str) -> str:
    """DuckDB: order-independent sum of doubles through DECIMAL(38,6)."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE)"


def place_part(display_name: str, i: int) -> str:
    """Position ``i`` (0-based) of the last up to three ', '-parts; Unknown for null."""
    parts = f"string_split({display_name}, ', ')"
    kept = f"{parts}[greatest(len({parts}) - 2, 1):]"
    return f"(CASE WHEN {display_name} IS NULL THEN 'Unknown' ELSE {kept}[{i + 1}] END)"


# Each order once, from its copy with the earliest timestamp, then partition, offset, topic and batch.
FIRST_COPIES = """
first_copies AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY b.parsedValue.orderId ORDER BY b.timestamp, b.partition, b.offset, b.topic, b.batch_id) AS _rn
    FROM bronze_orders b) WHERE _rn = 1
)"""

# Orders of known customers with a valid time; needs ``first_copies``.
TIMED_ORDERS = f"""
o AS (
  SELECT parsedValue.orderId AS orderId, parsedValue.customerId AS customerId,
    {order_time('parsedValue.orderDate')} AS order_time, parsedValue.items AS items
  FROM first_copies WHERE parsedValue.orderId IS NOT NULL AND parsedValue.customerId IS NOT NULL
    AND {order_time('parsedValue.orderDate')} IS NOT NULL
)"""

PLACES = """
places AS (SELECT address, any_value(display_name) AS display_name FROM place_lookup GROUP BY address)
"""
