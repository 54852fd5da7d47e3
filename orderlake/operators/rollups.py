"""Aggregations over order rows: segments, rankings, pivots, time buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.columns import exact_sum, exact_sum_merge, exact_sum_parts, location
from orderlake.sources import dimensions as dims

SEGMENT_VIP = 3500
SEGMENT_REGULAR = 900


def segment_label(count: str | Column, vip: int = SEGMENT_VIP, regular: int = SEGMENT_REGULAR) -> Column:
    """'VIP' above ``vip``, 'Regular' above ``regular``, else 'Normal' (strict)."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c > vip, "VIP").when(c > regular, "Regular").otherwise("Normal")


def customer_segments(rows: DataFrame, weight: str, vip: int = SEGMENT_VIP,
                      regular: int = SEGMENT_REGULAR) -> DataFrame:
    """Per customerId (null one group): count = sum of ``weight``, with its segment."""
    counts = (rows.groupBy("customerId").agg(F.sum(weight).cast("bigint").alias("count"))
              .filter(F.col("count") > 0))
    return counts.withColumn("segment", segment_label("count", vip, regular))


def segment_totals(segments: DataFrame) -> DataFrame:
    """Per segment: summed row count and number of customer groups."""
    return segments.groupBy("segment").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("customers"))


def segment_share(totals: DataFrame) -> DataFrame:
    """Per segment: its count and share of all counts in percent, one decimal.

    The share is computed and rounded (half away from zero) in decimal, so the
    rounding is exact.  At most three rows reach the global window.
    """
    whole = F.sum("count").over(Window.partitionBy())
    ratio = F.col("count").cast(T.DecimalType(38, 12)) * 100 / whole.cast(T.DecimalType(38, 0))
    return totals.select("segment", "count", F.round(ratio, 1).cast("double").alias("pct"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a consecutive rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merge; only k rows
    reach the ranking window.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])


def by_address_then_place(rows: DataFrame, places: DataFrame, aggs: list[Column],
                          merge: list[Column], part: str) -> DataFrame:
    """Aggregate rows per shipping address, resolve each address once, then
    roll the partial results up per place ``part`` (city, postal_code, country).

    Pre-aggregating per address means a hot address never reaches one task
    as raw rows, and the place join runs over distinct addresses only.
    """
    per_address = rows.groupBy("shippingAddress").agg(*aggs)
    p = dims.places(places)
    joined = per_address.join(p, per_address["shippingAddress"] == p["address"], "left")
    joined = joined.withColumn(part, location("display_name")[part])
    return joined.groupBy(part).agg(*merge)


def revenue_by_place(rows: DataFrame, places: DataFrame, part: str, weight: str) -> DataFrame:
    """Sum of ``totalAmountUSD * weight`` per place part (exact decimal sum)."""
    return by_address_then_place(
        rows, places, exact_sum_parts("totalAmountUSD", weight), [exact_sum_merge().alias("revenue_usd")], part)


def count_by_place(rows: DataFrame, places: DataFrame, part: str, weight: str) -> DataFrame:
    """Sum of the integer ``weight`` per place part (rows per city or country)."""
    return by_address_then_place(
        rows, places, [F.sum(weight).alias("_n")], [F.sum("_n").cast("bigint").alias("count")], part)


def revenue(value: str = "totalAmountUSD", weight: str | None = None, name: str = "revenue_usd") -> Column:
    """Exact sum of ``value`` (times ``weight``) named ``name``."""
    return exact_sum(value, weight).alias(name)


def pivot_wide(df: DataFrame, row_key: str, column_key: str, value: str,
               values: Sequence, names: Sequence[str]) -> DataFrame:
    """Wide table: one row per ``row_key``, one column per listed value (null when absent)."""
    wide = df.groupBy(row_key).pivot(column_key, list(values)).agg(F.first(value))
    renamed = [F.col(f"`{v}`").alias(n) for v, n in zip(values, names)]
    return wide.select(row_key, *renamed)
