"""Whitened vectors: uncorrelated components of variance 1.

Identical vectors are grouped first.  The covariance is fitted on the groups,
weighted by their sizes (or by one), each is whitened once and the results are
joined back to the rows.  Means are exact fractions of whole sums, and vectors are centred
before they are multiplied, so a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.vectors import matrix, of_common_size
from orderlake.session import shared_dir

COMPONENTS = 8
LEAST_SHARE = 1e-12
_PIECES = 1000  # a vector with more than this part of the rows is joined in pieces
_WHOLE = pa.decimal128(38, 0)
_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _scaled_deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: as int64, or as Python numbers where these are too small."""
    bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    x = x if bound < 1 << 62 else x.astype(object)
    return n * x - np.array(sums, dtype=x.dtype)


def _squares(d: np.ndarray) -> list[int]:
    """Exact sum of squares of each row."""
    if d.dtype != object and float(np.abs(d).max(initial=0)) ** 2 * d.shape[1] >= 2.0**62:
        d = d.astype(object)
    return (d * d).sum(axis=1).tolist()


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight and weighted sum of the vectors of a partition."""
    total, sums = 0, None
    for batch in batches:
        x, w = matrix(batch.column("x")), batch.column("weight").to_numpy()
        if len(x):
            own = w.astype(object) @ x.astype(object) if int(w.sum()) * int(np.abs(x).max()) >= 1 << 62 else w @ x
            sums = [a + int(b) for a, b in zip(sums or [0] * len(own), own)]
            total += int(w.sum())
    if sums:
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[Decimal(v) for v in [total, *sums]]], pa.list_(_WHOLE))})


def _products(n: int, sums: list[int], weights: np.ndarray | None = None):
    """Rows of the weighted matrix of products of a partition's centred vectors, also after a projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = _scaled_deviations(matrix(batch.column("x")), n, sums).astype(np.float64) / n if batch.num_rows else None
            if centred is not None:
                projected = centred if weights is None else centred @ weights
                total = total + (projected * batch.column("weight").to_numpy()[:, None]).T @ projected
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()),
                                              "products": pa.array(list(total), pa.list_(pa.float64()))})
    return run


def _add(rows: pa.Table) -> pa.Table:
    """The sum of one matrix row over all partitions, whatever their order."""
    sums = np.sort(matrix(rows["products"].combine_chunks()), axis=0).sum(axis=0)
    return pa.table({"row": rows["row"][:1], "products": pa.array([sums], pa.list_(pa.float64()))})


def _covariance(groups: DataFrame, n: int, sums: list[int], weights: np.ndarray | None = None) -> np.ndarray:
    schema = "row int, products array<double>"
    rows = groups.mapInArrow(_products(n, sums, weights), schema).groupBy("row").applyInArrow(_add, schema).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.row)]) / n


def _whiten(n: int, sums: list[int], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                d = _scaled_deviations(matrix(batch.column("x")), n, sums)
                yield pa.RecordBatch.from_pydict({
                    "x": batch.column("x"), "pieces": batch.column("pieces"),
                    "deviation": pa.array([Decimal(v) for v in _squares(d)], _WHOLE),
                    "whitened": pa.array(list(d.astype(np.float64) / n @ weights), pa.list_(pa.float64()))})
    return run


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "x", components: int = COMPONENTS,
           by_count: bool = True) -> DataFrame:
    """A row for each row of ``rows`` and each of the first ``components`` principal components.

    ``vector`` holds vectors of whole numbers (array<long>).  Null and empty vectors, and those
    of another length than most, take no part.  With ``by_count`` each row weighs one in the fit,
    repeated rows too; otherwise each distinct vector does.  Columns: ``key``, then

    - ``component`` from 1, by falling variance; those without variance are left out, so equal vectors give no rows
    - ``n``: total weight; ``deviation``: squared length of ``n * vector - sum of all vectors``
    - ``whitened``: the component of the centred vector over its standard deviation
    - ``explained``: the component's share of all variance
    - ``identity_error``: largest entry of the whitened covariance less the identity, one value
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows, size = of_common_size(rows.select(F.col(key).alias("key"), F.col(vector).alias("x")), "x")
    groups = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    groups = groups.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long")).checkpoint()
    summed = groups.mapInArrow(_sums, "sums array<decimal(38,0)>").select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum("col")).orderBy("pos").collect()
    none = spark.createDataFrame([], f"{key} {rows.schema['key'].dataType.simpleString()}, {_RESULT}")
    if not summed:
        return none
    n, *sums = (int(r[1]) for r in summed)
    values, vectors = np.linalg.eigh(_covariance(groups, n, sums))
    trace = values.sum()
    kept = [i for i in reversed(range(size)) if values[i] > LEAST_SHARE * trace][:components]
    if not kept:
        return none
    weights = vectors[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(_covariance(groups, n, sums, weights) - np.eye(len(kept))).max())

    n_rows = F.lit(rows.count())
    pieces = F.ceil(F.col("copies") * _PIECES / n_rows).cast("int")
    done = groups.withColumn("pieces", pieces).select("x", "weight", "pieces").mapInArrow(
        _whiten(n, sums, weights), "x array<long>, pieces int, deviation decimal(38,0), whitened array<double>")
    often = groups.select("x", pieces.alias("pieces")).filter("pieces > 1")  # at most _PIECES vectors
    dealt = rows.join(F.broadcast(often), "x", "left").select(
        "key", "x", F.pmod(F.xxhash64("key"), F.coalesce("pieces", F.lit(1))).cast("int").alias("piece"))
    done = done.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    shares = F.array(*(F.lit(float(values[i] / trace)) for i in kept))
    return dealt.join(done, ["x", "piece"]).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
