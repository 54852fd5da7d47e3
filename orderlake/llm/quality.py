"""Quality score of each document, from statistics of its text.

Every whole text is read once and reduced to a few statistics.  Random Fourier
features of these approximate a Gaussian kernel; ridge regression on them is
solved from normal equations that each partition sums for itself; isotonic
calibration turns its output into the chance that a reader marks the text as
good.  The fit uses about ``fit_docs`` labelled rows; all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import arrays, folds
from orderlake.session import shared_dir

FIT_DOCS = 40_000
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
FIT_PARTITIONS = 16

# Byte classes: letters, capitals, digits, blanks, line ends, sentence marks, other ASCII signs, other scripts.
_CLASSES = np.full(256, 6)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[128:] = 0, 1, 2, 7
_CLASSES[[32, 9]], _CLASSES[[10, 13]] = 3, 4
_CLASSES[[ord(c) for c in ".,;:'\"-()?"]] = 5
_N_CLASSES = 8
N_STATS = _N_CLASSES + 9


def text_stats(text: str) -> np.ndarray:
    """Statistics of one text, each about 0 to 2; an empty text has only zeros."""
    out = np.zeros(N_STATS)
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return out
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = np.bincount(_CLASSES, counts, _N_CLASSES) / len(raw)
    words, lines = text.split(), text.split("\n")
    n, seen = max(len(words), 1), counts[counts > 0] / len(raw)
    marked = sum(map(len, words)) / n
    out[:_N_CLASSES] = np.sqrt(share)
    out[_N_CLASSES:] = (
        np.log1p(len(words)) / 6, np.log1p(marked) / 2, len(set(words)) / n, len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)) / 4, -(seen * np.log(seen)).sum() / 3, np.sqrt(counts[33] / n),
        np.sqrt(counts[124] / n), np.sqrt(share[6] * len(raw) / n))
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = [text_stats(t.as_py() or "").astype(np.float32) for t in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(stats, pa.list_(pa.float32()))], ["doc_id", "held_out", "stats"])


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant."""
    rng = np.random.default_rng(11)
    waves = rng.normal(0, 1 / WIDTH, (N_STATS, FEATURES))
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((stats - mean) / scale, -8, 8)
    return np.hstack([np.cos(x @ waves + phase) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (score, chance of label 1) that fit the labels best, by pooling neighbours."""
    blocks: list[list[float]] = []  # sum of scores, sum of labels, rows
    for s, y in sorted(zip(scores.tolist(), labels.tolist())):
        blocks.append([s, y, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    totals = np.array(blocks)
    return totals[:, 0] / totals[:, 2], totals[:, 1] / totals[:, 2]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated chances.  A hundredth of the raw score is mixed in, so that texts within
        one step still rank."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.steps, self.chances) + 0.01 * np.clip((raw + 1) / 3, 0, 1)


def fit(rows: DataFrame, fit_docs: int = FIT_DOCS) -> QualityModel | None:
    """Learn from ``rows`` (doc_id, stats, quality) with quality 0 or 1; None if there are none."""
    known = rows.filter(F.col("quality").isin(0, 1))
    n = known.count()
    if not n:
        return None
    if n > fit_docs:
        known = known.filter(folds.spread() < fit_docs / n)
    # A fifth of the sample calibrates what the rest has learned.
    sample = known.select(
        "stats", F.col("quality").cast("double").alias("y"), (F.xxhash64("doc_id") % 5 == 0).alias("calibrates")
    ).repartition(FIT_PARTITIONS, F.xxhash64("stats")).sortWithinPartitions("stats", "y").checkpoint()
    moments = sample.select("stats", F.posexplode("stats").alias("i", "v")).groupBy("i").agg(
        F.avg("v"), F.stddev_pop("v")).orderBy("i").collect()
    mean, scale = np.array([r[1] for r in moments]), np.array([max(r[2], 1e-3) for r in moments])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normal = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = fourier(np.stack(batch.column(0).to_numpy(zero_copy_only=False)), mean, scale)
            normal += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([normal.tobytes()], pa.binary())], ["sums"])

    parts = sorted(bytes(r[0]) for r in sample.filter("not calibrates").select("stats", "y").mapInArrow(
        sums, "sums binary").collect())
    total = sum(np.frombuffer(p).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    weights = np.linalg.solve(
        total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(FEATURES + 1) / FEATURES, total[:, -1])
    model = QualityModel(mean, scale, weights, np.array([0.0]), np.array([0.5]))
    held = sample.filter("calibrates").select("stats", "y").collect() or sample.select("stats", "y").collect()
    steps, chances = isotonic(model.raw(np.array([r[0] for r in held])), np.array([r[1] for r in held]))
    return QualityModel(mean, scale, weights, steps, chances)


def score(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS, held_out: Column | None = None) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs`` (doc_id, text).

    Learns from ``labels`` (doc_id, quality) of documents that aren't held out.  Without any such
    label, all scores are 0.5.  A null text counts as empty.
    """
    shared_dir(docs.sparkSession)
    away = folds.held_out() if held_out is None else held_out
    stats = docs.select("doc_id", away.alias("held_out"), "text").mapInArrow(
        _measure, "doc_id long, held_out boolean, stats array<float>").checkpoint()
    model = fit(stats.filter("not held_out").join(labels.select("doc_id", "quality"), "doc_id"), fit_docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None or not batch.num_rows:
                scores = np.full(batch.num_rows, 0.5)
            else:
                scores = shared.value.scores(np.stack(batch.column(2).to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return stats.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labels that aren't held out."""
    return score(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
