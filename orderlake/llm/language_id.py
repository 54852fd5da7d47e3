"""Language of each document, by string kernels.

The blended-spectrum presence kernel of two texts counts the one-, two- and
three-letter sequences that both contain, over the geometric mean of how many
each has.  A fixed number of training texts serve as landmarks (Nystroem
method): a text is described by its kernel values against them, and
one-versus-rest ridge regression on these values scores every language.  A
batch of texts is scored with a few matrix products.

The fit uses a bounded sample: ``fit_docs`` texts, dealt evenly over the languages, each held as
a bit set of a kilobyte.  Every document is scored, on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import arrays, folds

SLOTS = 1 << 13
SPECTRUM = 3
UNDETERMINED = "und"
FIT_DOCS = 4000
LANDMARKS = 160
MAX_LANGUAGES = 500
_CHUNK = 1 << 19
_PLACE = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def presence(text: str) -> np.ndarray:
    """Which letter sequences a text contains, hashed to ``SLOTS`` places.  Case is ignored;
    ASCII characters other than letters all count as one separator."""
    found = np.zeros(SLOTS, np.float32)
    lowered = text.lower()
    for start in range(0, len(lowered), _CHUNK):
        points = arrays.code_points(lowered[start:start + _CHUNK + SPECTRUM - 1]).copy()
        points[(points < 97) | (points > 122) & (points < 128)] = 32
        runs = np.zeros(len(points), np.uint32)
        for width in range(1, min(SPECTRUM, len(points)) + 1):
            runs = runs[:len(points) - width + 1] + (points[width - 1:] + np.uint32(width)) * _PLACE[width - 1]
            found[((runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19)] = 1
    return found


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, text -> lang, the text's presence as a bit set."""
    for batch in batches:
        bits = [np.packbits(presence(t.as_py()).astype(bool)).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["lang", "bits"])


@dataclass(frozen=True)
class LanguageModel:
    """Weights over the kernel values of a text against the landmarks."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """One-versus-rest scores of presence rows: about 1 for the language, -1 for others."""
        return _unit(rows) @ self.landmarks.T @ self.weights


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(docs: DataFrame, usable: Column | None = None, fit_docs: int = FIT_DOCS,
        landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel | None:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have a language and are ``usable``.

    None if there are no such rows.  Of more than ``MAX_LANGUAGES`` languages, the most frequent ones are learned.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known if usable is None else known.filter(usable)
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(
        F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()}
    if not counts:
        return None
    shares = {lang: fit_docs / len(counts) / n for lang, n in counts.items()}
    share = F.coalesce(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")], F.lit(0.0))
    few = F.col("lang").isin([lang for lang, n in counts.items() if n <= 20])
    drawn = known.filter(few | (folds.spread() < share)).select("lang", "text").mapInArrow(
        _profiles, "lang string, bits binary").collect()
    if not drawn:
        return None
    drawn.sort()  # the order in which tasks end doesn't matter
    order = np.random.default_rng(0).permutation(len(drawn))
    langs = np.array([drawn[i]["lang"] for i in order])
    rows = _unit(np.stack([np.unpackbits(np.frombuffer(drawn[i]["bits"], np.uint8)) for i in order]).astype(np.float32))
    marks = rows[_spaced(langs, landmarks)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = (rows @ marks.T) @ whiten
    names = sorted(counts)
    target = np.where(langs[:, None] == np.array(names)[None, :], 1.0, -1.0)
    normal = features.T @ features + ridge * len(rows) * np.eye(features.shape[1]) / features.shape[1]
    weights = whiten @ np.linalg.solve(normal, features.T @ target)
    return LanguageModel(tuple(names), marks, weights.astype(np.float32))


def _spaced(langs: np.ndarray, n: int) -> np.ndarray:
    """Positions of ``n`` rows, taken from each language in turn."""
    turn = np.empty(len(langs), np.int64)
    for lang in np.unique(langs):
        own = np.flatnonzero(langs == lang)
        turn[own] = np.arange(len(own))
    return np.argsort(turn, kind="stable")[:n]


def identify(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",),
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with its language and score (0 to 1), named by ``names``.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = keep if "text" in keep else (*keep, "text")
    at, kept = read.index("text"), len(keep)
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(names[0], T.StringType()),
                           T.StructField(names[1], T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [t.as_py() or "" for t in part.column(at)]
                lettered = np.array([known is not None and has_letter(t) for t in texts])
                found, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                if lettered.any():
                    margins = known.margins(np.stack([presence(t) for t, ok in zip(texts, lettered) if ok]))
                    likely = np.exp(4.0 * (margins - margins.max(axis=1, keepdims=True)))
                    found[lettered] = np.array(known.languages, object)[margins.argmax(axis=1)]
                    scores[lettered] = 1 / likely.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:kept], pa.array(found, pa.string()), pa.array(scores)], schema.names)

    return docs.select(*read).mapInArrow(run, schema)


def keep_languages(docs: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` without the rows whose text has no language: null texts and texts without a letter.

    Where ``lang`` is null it becomes the predicted language.  With ``languages``, only texts that are predicted to be
    in one of them stay.  Where no row names its language there is nothing to learn from; then every text with a letter
    stays as it is.
    """
    names = ("__language", "__score")
    model = fit(docs, F.col("lang") != UNDETERMINED)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, tuple(docs.columns), names).filter(F.col(names[0]) != UNDETERMINED)
    if languages is not None:
        found = found.filter(F.col(names[0]).isin(*languages))
    return found.withColumn("lang", F.coalesce("lang", names[0])).drop(*names)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the two thirds that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", folds.held_out().alias("held_out"))
    model = fit(docs, ~F.col("held_out"))
    return identify(docs, model, ("doc_id", "held_out"))
