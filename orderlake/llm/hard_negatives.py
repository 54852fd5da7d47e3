"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every anchor is compared with every row.  Anchors are searched in blocks of a fixed
number, which each task holds, and rows are read where they lie.  Scores of a tile of anchors and
rows come from Strassen's recursive multiplication of whole numbers and are exact.
Each task keeps only the best rows of every anchor, and these short lists are merged.

The first pass finds an anchor's positives.  They fix the windows of scores in which the second one
looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.vectors import matrix, of_common_size, whole
from orderlake.session import run_dir, shared_dir

POSITIVES, NEGATIVES = 5, 3
LOW_PERCENT, HIGH_PERCENT = 50, 95
LIMIT = 1 << 20  # of a vector's entries, so that scores stay exact
LEAF = 32
BLOCK = 16_384
_ANCHORS, _ROWS_BITS = 1024, 12
_ROWS = 1 << _ROWS_BITS
_NONE = -(1 << 62)
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of small matrices; by floating point where all sums stay whole in it."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products of halves.

    Sides of odd length are padded with zeros.  Sums wrap around like any int64, which
    leaves the result exact as long as it fits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _leaf(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22, leaf)
    p2 = multiply(a21 + a22, b11, leaf)
    p3 = multiply(a11, b12 - b22, leaf)
    p4 = multiply(a22, b21 - b11, leaf)
    p5 = multiply(a11 + a12, b22, leaf)
    p6 = multiply(a21 - a11, b11 + b12, leaf)
    p7 = multiply(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:m, :n]


@dataclass
class Anchors:
    """A block of anchors; ``scores`` and ``positives`` are there once the first pass is done."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray | None = None
    positives: np.ndarray | None = None


class Best:
    """The best scores with their ids for each of many lists; equal scores go to the smaller id."""

    def __init__(self, shape: tuple[int, ...]):
        self.scores = np.full(shape, _NONE, np.int64)
        self.ids = np.zeros(shape, np.int64)

    def merge(self, at: slice | np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take ``scores`` into the lists ``at``."""
        size = self.scores.shape[-1]
        scores = np.concatenate([self.scores[at], scores], axis=-1)
        ids = np.concatenate([self.ids[at], ids], axis=-1)
        order = np.lexsort((ids, -scores), axis=-1)[..., :size]
        self.scores[at] = np.take_along_axis(scores, order, -1)
        self.ids[at] = np.take_along_axis(ids, order, -1)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """ids, labels and vectors of up to ``_ROWS`` rows at a time, by rising id."""
    held: list[pa.RecordBatch] = []

    def tile():
        t = pa.Table.from_batches(held).combine_chunks()
        ids = t["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        return ids[order], t["label"].to_numpy()[order], matrix(t["x"].combine_chunks())[order]

    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            if held and sum(b.num_rows for b in held) + part.num_rows > _ROWS:
                yield tile()
                held = []
            held.append(part)
    if held:
        yield tile()


def _keys(scores: np.ndarray) -> np.ndarray:
    """Scores of a tile's rows with the row in the low bits, so that greater keys are better rows."""
    return (scores << _ROWS_BITS) + np.arange(_ROWS - 1, _ROWS - 1 - scores.shape[1], -1)


def _read(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    none = keys == _NONE
    place = np.where(none, 0, _ROWS - 1 - (keys & (_ROWS - 1)))
    return np.where(none, _NONE, keys >> _ROWS_BITS), np.where(none, 0, ids[place])


def _find_positives(anchors: Anchors, size: int, found: Best, ids, labels, vectors) -> None:
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        same = np.flatnonzero(anchors.labels == label)
        for start in range(0, len(same), _ANCHORS):
            at = same[start:start + _ANCHORS]
            keys = _keys(multiply(anchors.vectors[at], np.ascontiguousarray(vectors[own].T)))
            keys[anchors.ids[at][:, None] == ids[own]] = _NONE
            if keys.shape[1] > size:
                keys = np.partition(keys, -size, axis=1)[:, -size:]
            found.merge(at, *_read(keys, ids[own]))


def _find_negatives(window: tuple[int, int], anchors: Anchors, size: int, found: Best, ids, labels, vectors) -> None:
    for start in range(0, len(anchors.ids), _ANCHORS):
        at = slice(start, start + _ANCHORS)
        keys = _keys(multiply(anchors.vectors[at], np.ascontiguousarray(vectors.T)))
        keys[anchors.labels[at][:, None] == labels] = _NONE
        keys.sort(axis=1)
        keys = np.pad(keys, ((0, 0), (size, 0)), constant_values=_NONE)
        for p in range(anchors.scores.shape[1]):
            positive = anchors.scores[at, p]
            none = positive == _NONE
            positive = np.where(none, 0, positive)
            least, most = -(-window[0] * positive // 100), window[1] * positive // 100
            upto = (keys < ((most + 1) << _ROWS_BITS)[:, None]).sum(axis=1)
            best = np.take_along_axis(keys, upto[:, None] - 1 - np.arange(size), 1)
            best[none[:, None] | (best < (least << _ROWS_BITS)[:, None])] = _NONE
            found.merge((at, p), *_read(best, ids))


def _search(anchors, shape: tuple[int, ...], find):
    """Best rows of a partition for each anchor of a block, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best((len(anchors.value.ids), *shape))
        for tile in _tiles(batches):
            find(anchors.value, shape[-1], found, *tile)
        place = np.nonzero(found.scores != _NONE)
        yield pa.RecordBatch.from_pydict({
            "anchor": pa.array(place[0], pa.int32()), "positive": pa.array(place[1] if len(shape) > 1 else place[0] * 0, pa.int32()),
            "score": pa.array(found.scores[place]), "id": pa.array(found.ids[place])})
    return run


def _merged(rows: DataFrame, run, size: int) -> DataFrame:
    """The best ``size`` rows of each list over all partitions, ranked from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(run, "anchor int, positive int, score long, id long")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT)) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` picks the anchors.  Entries count as
    ``floor(scale * entry)``, up to ``LIMIT``.  A score is the inner product with the anchor; equal scores go
    to the smaller vec_id.  Positives are the ``positives`` best other rows of the anchor's label, negatives
    the ``negatives`` best rows of another label that score from ``window[0]`` to ``window[1]`` percent of the positive.

    Rows with a null id, label or vector, with a null or non-finite entry, or with another length than most
    take no part.  A row that stands there twice counts twice, except as an anchor.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "hard_negatives")
    shared_dir(spark)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("is_anchor"),
                       whole("embedding", scale, LIMIT).alias("x"))
    rows, _ = of_common_size(rows.filter("vec_id is not null and label is not null").checkpoint(), "x")
    anchors = rows.filter("is_anchor").drop("is_anchor").dropDuplicates()
    rows = rows.drop("is_anchor")
    blocks = -(-anchors.count() // BLOCK)
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id", "label", "x").toArrow()
        if own.num_rows:
            held = Anchors(own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["x"].combine_chunks()))
            _search_block(rows, held, positives, negatives, window).write.mode("append").parquet(folder)
    return spark.read.schema(_FOUND).parquet(folder) if blocks else spark.createDataFrame([], _FOUND)


def _search_block(rows: DataFrame, held: Anchors, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    context = rows.sparkSession.sparkContext
    near = _merged(rows, _search(context.broadcast(held), (positives,), _find_positives), positives).toArrow()
    place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
    shape = (len(held.ids), positives)
    held = Anchors(held.ids, held.labels, held.vectors, np.full(shape, _NONE, np.int64), np.zeros(shape, np.int64))
    held.scores[place], held.positives[place] = near["score"].to_numpy(), near["id"].to_numpy()
    shared = context.broadcast(held)
    found = _merged(rows, _search(shared, (positives, negatives), partial(_find_negatives, window)), negatives)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column("anchor").to_numpy(), b.column("positive").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.value.ids[at[0]]), pa.array(shared.value.positives[at]), b.column("rank"), b.column("id"),
                 pa.array(shared.value.scores[at]), b.column("score")],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return found.mapInArrow(name, _FOUND)
