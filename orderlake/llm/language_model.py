"""Stupid-backoff language-model scores of documents, as joins of n-gram counts.

Documents are dealt into blocks.  A block explodes its texts into n-grams and sends
each distinct one with its count to the partition of its hash; there the counts
of all blocks are added up.  The totals go back to the blocks that asked, where
every n-gram of every document finds its count, and the logarithms are summed for each document.

N-grams travel as sorted arrays, one for each block and hash partition, so a
word that stands in every document is one entry a block.  Hashes travel as their
differences and answers as counts of the other blocks, both compressed.  A hash has as many bits as keep
chance matches to one n-gram in ``1 << SPARE_BITS``, whatever the size of the corpus.  Texts are
shuffled once; both uses of a block read the same exchange.

A document is scored as if it weren't in the corpus: its own n-grams are taken
off the counts.  Otherwise every n-gram would have been seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import arrays
from orderlake.session import shared_dir

ORDER = 3
BACKOFF = 0.4
BLOCK_CHARS = 6_000_000
SPARE_BITS = 22
_MARK = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(texts: pa.Array, order: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length up to ``order``, the ``bits`` high bits of the hash of the n-gram that ends at each word, and each word's row.

    It is 0 where a text has too few words before.
    """
    parts = [arrays.word_hashes(texts.slice(lo, hi - lo)) for lo, hi in arrays.slices(texts)]
    words = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in parts)])
    sizes = np.concatenate([np.empty(0, np.int64), *(np.diff(first) for _, first in parts)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, runs = [words], words
    for n in range(2, order + 1):
        runs = np.append(np.uint64(0), arrays.mix(runs[:-1] * _MARK + words[1:])) if len(words) else words
        runs[place < n - 1] = 0
        out.append(runs)
    return [runs >> np.uint64(64 - bits) << np.uint64(64 - bits) for runs in out], row


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of the same rank: the high bytes are mostly zero."""
    ranks = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(ranks.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    n = int.from_bytes(data[:8], "little")
    ranks = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(ranks.T).view(np.uint64).ravel()


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(np.concatenate(grams), return_counts=True)
    keep = found != 0
    return found[keep], counts[keep]


def _cuts(found: np.ndarray, bits: int) -> np.ndarray:
    """Where each hash partition begins in sorted hashes."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])


def _ask(order: int, width: int, bits: int):
    def run(block: pa.Table) -> pa.Table:
        found, counts = _distinct(_ngrams(arrays.texts(block["text"]), order, width)[0])
        cuts = _cuts(found, bits)
        spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(spans), pa.int64()),
            "part": pa.array([p for p, _, _ in spans], pa.int64()),
            "grams": pa.array([_pack(np.diff(found[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
            "counts": pa.array([_pack(counts[a:b]) for _, a, b in spans], pa.binary())})
    return run


def _add(part: pa.Table) -> pa.Table:
    """Counts of all other blocks, in the order in which each block asked."""
    grams = [np.cumsum(_unpack(g), dtype=np.uint64) for g in part["grams"]]
    counts = np.concatenate([_unpack(c) for c in part["counts"]])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(place, counts)[place].astype(np.uint64) - counts
    ends = np.cumsum([len(g) for g in grams])
    return pa.table({"block": part["block"], "part": part["part"], "others": pa.array(
        [_pack(others[b - len(g):b]) for g, b in zip(grams, ends)], pa.binary())})


def _score(order: int, width: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = block.num_rows
        if not rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "log_sum": pa.array([], pa.float64()), "n_single": pa.array([], pa.int64())})
        grams, row = _ngrams(arrays.texts(block["text"]), order, width)
        found, counts = _distinct(grams)
        answers = answers.sort_by("part")
        totals = counts.astype(np.uint64) + np.concatenate([np.empty(0, np.uint64), *map(_unpack, answers["others"])])
        elsewhere = []
        for runs in grams:
            _, place, own = np.unique(arrays.mix(runs + row.astype(np.uint64) * _MARK), return_inverse=True, return_counts=True)
            known = np.where(runs != 0, totals[np.searchsorted(found, runs) % max(len(found), 1)], 0) if len(runs) else runs
            elsewhere.append(np.where(runs != 0, known.astype(np.float64) - own[place], 0.0))
        # From single words up: a longer n-gram that other documents have replaces the shorter one's score.
        score = np.log(np.maximum(elsewhere[0], 0.5))
        single = np.ones(len(row), bool)
        for n in range(1, order):
            before = np.append(0.0, elsewhere[n - 1][:-1]) if len(row) else elsewhere[n - 1]
            seen = elsewhere[n] > 0
            longer = np.log(np.where(seen, elsewhere[n], 1.0) / np.where(seen, np.maximum(before, elsewhere[n]), 1.0))
            score = np.where(seen, longer, score + np.log(BACKOFF))
            single &= ~seen
        return pa.table({
            "doc_id": block["doc_id"], "n_words": pa.array(np.bincount(row, minlength=rows), pa.int64()),
            "log_sum": pa.array(np.bincount(row, score, minlength=rows).astype(np.float64)),
            "n_single": pa.array(np.bincount(row, single, minlength=rows).astype(np.int64))})
    return run


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score and word_score for each row of ``docs`` (doc_id, text).

    ``log_score`` is the natural logarithm of the text's score under the n-grams of all other
    rows, and ``word_score`` its mean over the words.  A text without words has 0 and null.
    """
    shared_dir(docs.sparkSession)
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    width = min(64, (order * chars).bit_length() + SPARE_BITS)
    bits = max(blocks - 1, 0).bit_length()  # as many hash partitions as blocks, so both stay of one size
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block")).repartition("block")
    asked = dealt.groupBy("block").applyInArrow(_ask(order, width, bits), "block long, part long, grams binary, counts binary")
    totals = asked.groupBy("part").applyInArrow(_add, "block long, part long, others binary")
    sums = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(order, width), "doc_id long, n_words long, log_sum double, n_single long").checkpoint()
    words = sums.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_sum") - F.col("n_single") * float(np.log(max(words, 1)))
    return sums.select("doc_id", "n_words", log_score.alias("log_score"),
                       F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("word_score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are, given the trigrams of all other documents."""
    return backoff_scores(spark.read.parquet(f"{folder}/documents.parquet"))
