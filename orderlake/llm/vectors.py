"""Vectors of whole numbers from embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(vector: str | Column, scale: int, limit: int) -> Column:
    """``floor(scale * entry)`` of each entry, as array<long>.

    Null for a null vector and for one with a null or non-finite entry.  Results
    beyond ``limit`` in size count as ``limit``.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    bounded = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(float(limit))), F.lit(float(-limit)))
    return F.when(finite, F.transform(v, lambda c: F.floor(bounded(c)).cast("long")))


def of_common_size(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (of two, the greater), and that length.

    Null and empty vectors don't count.
    """
    size = F.size(vector)
    first = rows.filter(size > 0).groupBy(size.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    n = first["n"] if first else 0
    return rows.filter((size == n) & (size > 0)), n


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix with a row for each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
