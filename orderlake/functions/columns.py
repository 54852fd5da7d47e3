"""Scalar column expressions, all native Spark so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_TIME_FORMAT

# Exact text shape of an order time; the parser then rejects impossible dates.
ORDER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Decimal type for order-independent sums of doubles.
SUM_TYPE = T.DecimalType(38, 6)


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def order_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; null for any other text."""
    t = col(text)
    return F.when(t.rlike(ORDER_TIME_SHAPE), F.try_to_timestamp(t, F.lit(ORDER_TIME_FORMAT)))


def n_items(items: str | Column) -> Column:
    """Number of entries of an item array; 0 for an empty or null array."""
    a = col(items)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def schema_id(value: str | Column) -> Column:
    """Bytes 1-4 of a framed value as an unsigned big-endian integer (bigint).

    Null when the value is null or shorter than five bytes.
    """
    v = col(value)
    return F.when(F.length(v) >= 5, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def schema_id_text(value: str | Column) -> Column:
    """Decimal text of the schema id (no leading zeros, "0" for zero)."""
    v = col(value)
    return F.when(F.length(v) >= 5, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10))


def frame_body(value: str | Column) -> Column:
    """The Avro body: the value from byte 5 (zero-based) to the end."""
    v = col(value)
    return F.when(F.length(v) >= 5, F.substring(v, 6, 2147483647))


def magic_byte(value: str | Column) -> Column:
    """Byte 0 of a framed value as an int; null when the value is empty or null."""
    v = col(value)
    return F.when(F.length(v) >= 1, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def usd_rate(rate: str | Column) -> Column:
    """The matched coin rate, or 1.0 when unmatched, null or NaN."""
    return F.coalesce(F.nanvl(col(rate), F.lit(None).cast("double")), F.lit(1.0))


def normalized_address(address: str | Column) -> Column:
    """Lower case, white-space runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(col(address)), r"\s+", " "))


def place_parts(display_name: str | Column) -> Column:
    """The last up to three ``', '``-separated parts of a place name."""
    parts = F.split(col(display_name), ", ")
    return F.slice(parts, -F.least(F.size(parts), F.lit(3)), 3)


def location(display_name: str | Column) -> dict[str, Column]:
    """city, postal_code, country of a geocoder answer; 'Unknown' when absent."""
    d = col(display_name)
    kept = place_parts(d)
    out = {}
    for i, name in enumerate(("city", "postal_code", "country")):
        out[name] = F.when(d.isNull(), F.lit("Unknown")).otherwise(F.get(kept, i))
    return out


def exact_sum(value: str | Column, weight: str | Column | None = None) -> Column:
    """Sum of doubles that does not depend on row order.

    Each value (times an integer weight) is summed as a decimal and the total
    cast back to double.  Groups holding NaN, an infinity or a value beyond
    the decimal range fall back to the plain double sum, which carries them.
    """
    v = col(value)
    exact = v.try_cast(SUM_TYPE)
    plain = v
    if weight is not None:
        w = col(weight)
        exact = exact * w.cast(T.DecimalType(10, 0))
        plain = v * w
    finite = F.max(_not_exact(v).cast("int"))
    return F.when(finite == 1, F.sum(plain)).otherwise(F.sum(exact).cast("double"))


def _not_exact(v: Column) -> Column:
    """NaN, an infinity, or a value beyond the decimal range: summed as double."""
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v.isNotNull() & v.try_cast(SUM_TYPE).isNull())


def exact_sum_parts(value: str | Column, weight: str | Column | None = None,
                    prefix: str = "_s") -> list[Column]:
    """Partial aggregates of :func:`exact_sum`, for pre-aggregating before a shuffle.

    Merge them later with :func:`exact_sum_merge` using the same prefix.
    """
    v = col(value)
    exact = v.try_cast(SUM_TYPE)
    plain = v
    if weight is not None:
        w = col(weight)
        exact = exact * w.cast(T.DecimalType(10, 0))
        plain = v * w
    bad = _not_exact(v).cast("int")
    return [F.sum(exact).alias(f"{prefix}_dec"), F.sum(plain).alias(f"{prefix}_dbl"),
            F.max(bad).alias(f"{prefix}_bad")]


def exact_sum_merge(prefix: str = "_s") -> Column:
    """Combine partial sums made by :func:`exact_sum_parts`."""
    return F.when(F.max(f"{prefix}_bad") == 1, F.sum(f"{prefix}_dbl")).otherwise(
        F.sum(f"{prefix}_dec").cast("double"))
