"""Exact quantiles without gathering a column into one task.

The value at a given rank is found by narrowing a band: an approximate
quantile sketch proposes bounds around the rank, one counting pass checks
that the band really holds it, and the search continues inside the band.
A bound that itself stands at the rank is the answer, however often it
repeats.  Each round keeps about ``4 / accuracy`` of the rows, so two rounds reduce
billions of values to a few thousand, which are then ordered with a bounded
top-k.  The result is exact; only the cost depends on the sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
LOCAL_ROWS = 200_000


def value_at_rank(df: DataFrame, col: str, rank: int, n: int | None = None,
                  accuracy: int = ACCURACY, local_rows: int = LOCAL_ROWS) -> float:
    """The value at zero-based ``rank`` of ``col`` in ascending order (no nulls/NaN)."""
    band = df.select(col)
    m = band.count() if n is None else n
    if not 0 <= rank < m:
        raise ValueError(f"rank {rank} outside 0..{m - 1}")
    offset = 0
    eps = 2.0 / accuracy
    while m > local_rows:
        q = (rank - offset + 0.5) / m
        lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
        lo, hi = band.agg(F.percentile_approx(col, [lo_q, hi_q], accuracy)).first()[0]
        value = F.col(col)
        below, at_lo, between, at_hi = band.agg(
            F.count_if(value < lo), F.count_if(value == lo), F.count_if((value > lo) & (value < hi)),
            F.count_if(value == hi)).first()
        place = rank - offset - below
        if 0 <= place < at_lo:
            return lo
        if at_lo + between <= place < at_lo + between + at_hi:
            return hi
        if at_lo <= place < at_lo + between:
            band = band.filter((value > lo) & (value < hi))
            offset += below + at_lo
            m = between
        elif eps >= 1.0:
            break
        else:
            eps = min(1.0, eps * 4)
    row = band.orderBy(col).offset(rank - offset).limit(1).first()
    return row[0]


def interpolated_quantile(df: DataFrame, col: str, q: float, n: int | None = None) -> float:
    """Quantile at position ``(n - 1) * q`` with linear interpolation between neighbours."""
    n = df.count() if n is None else n
    pos = (n - 1) * q
    k = math.floor(pos)
    low = value_at_rank(df, col, k, n)
    if pos == k or k + 1 >= n:
        return float(low)
    high = value_at_rank(df, col, k + 1, n)
    return float(low + (high - low) * (pos - k))
