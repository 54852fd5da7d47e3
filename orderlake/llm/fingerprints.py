"""Fingerprints of whole texts, from prefix polynomial hashes.

The prefix array of a text holds, for each position, the hash of all characters
before it.  The hash of any span follows from two entries, so spans of one or
two texts are compared at once, and the longest common extension of two
positions is found by binary search.

A fingerprint is the hash of the whole text and the smallest hashes of all its
spans of ``SPAN`` characters.  Two fingerprints tell how much of the texts'
content is the same, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.llm import arrays

PRIMES = (np.uint64(2_147_483_647), np.uint64(2_147_483_629))
BASES = (np.uint64(911_382_323), np.uint64(972_663_749))
SPAN = 8
KEPT = 48
_DIGITS = 10
_BLOCK = 1 << 20


class _Powers:
    """Powers of the bases and of their inverses, extended as longer texts come."""

    def __init__(self) -> None:
        inverses = [np.uint64(pow(int(b), -1, int(p))) for p, b in zip(PRIMES, BASES)]
        self.factors = [*zip(PRIMES, BASES), *zip(PRIMES, inverses)]
        self.rows = [np.ones(1, np.uint64) for _ in self.factors]

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.rows[0]) < n:
            self.rows = [np.concatenate([row, row * (row[-1] * b % p) % p])
                         for row, (p, b) in zip(self.rows, self.factors)]
        return self.rows


_POWERS = _Powers()


class PrefixHashes:
    """Prefix arrays of a text: equal spans have equal hashes, wherever they stand.

    Entry ``i`` is the sum of ``(c[j] + 1) * base ** j`` over ``j < i``, for two primes.
    """

    def __init__(self, points: np.ndarray):
        self.n = len(points)
        first, second, *self.lifts = _POWERS.upto(self.n + 1)
        self.sums = []
        for p, power in zip(PRIMES, (first, second)):
            sums = np.zeros(self.n + 1, np.uint64)
            for lo in range(0, self.n, _BLOCK):  # so that sums can't overflow
                hi = min(lo + _BLOCK, self.n)
                terms = (points[lo:hi].astype(np.uint64) + np.uint64(1)) * power[lo:hi] % p
                sums[lo + 1:hi + 1] = (np.cumsum(terms) + sums[lo]) % p
            self.sums.append(sums)

    def span(self, start: int, stop: int) -> int:
        """Hash of the characters from ``start`` to before ``stop``."""
        one, two = ((int(s[stop]) - int(s[start])) * int(lift[start]) % int(p)
                    for p, s, lift in zip(PRIMES, self.sums, self.lifts))
        return one << 32 | two

    def all_spans(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` characters, in order."""
        one, two = ((s[width:] + p - s[:-width]) * lift[:self.n - width + 1] % p
                    for p, s, lift in zip(PRIMES, self.sums, self.lifts))
        return one << np.uint64(32) | two


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters are the same from ``i`` in one text and from ``j`` in the other."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Length and hash of the whole text, then its smallest span hashes in rising order, all in hex."""
    head = f"{hashes.n:x}.{hashes.span(0, hashes.n):016x}."
    if not hashes.n:
        return head
    spans = arrays.mix(hashes.all_spans(min(SPAN, hashes.n)))
    least = np.unique(np.partition(spans, 4 * KEPT)[:4 * KEPT]) if len(spans) > 4 * KEPT else np.unique(spans)
    if len(least) < KEPT < len(spans):
        least = np.unique(spans)  # many spans repeat
    return head + "".join(f"{x:0{_DIGITS}x}" for x in (least[:KEPT] >> np.uint64(64 - 4 * _DIGITS)).tolist())


def likeness(a: str, b: str) -> float:
    """Share of the two texts' spans that both have, from 0 to 1, estimated from fingerprints.

    It is exact for texts of up to ``KEPT`` spans.  Equal texts give 1, also empty ones.
    """
    head_a, _, spans_a = a.rpartition(".")
    head_b, _, spans_b = b.rpartition(".")
    if head_a == head_b:
        return 1.0
    one, two = ({s[i:i + _DIGITS] for i in range(0, len(s), _DIGITS)} for s in (spans_a, spans_b))
    union = sorted(one | two)
    if len(one) == KEPT or len(two) == KEPT:
        union = union[:KEPT]
    both = sum(x in one and x in two for x in union)
    return 2 * both / (len(union) + both) if union else 0.0


def with_fingerprints(rows: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None,
                      extensions: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``rows`` with fingerprints in place of text columns.

    ``texts`` names the fingerprint column of each text column.  ``alike`` adds likeness
    columns and ``extensions`` the length of the common beginning, each of two text columns.
    Null texts count as empty.
    """
    alike, extensions = alike or {}, extensions or {}
    names = list(texts)
    others = [f for f in rows.schema if f.name not in texts]
    schema = T.StructType([*others, *(T.StructField(texts[c], T.StringType()) for c in names),
                           *(T.StructField(c, T.DoubleType()) for c in alike),
                           *(T.StructField(c, T.LongType()) for c in extensions)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, tuple[PrefixHashes, str]] = {}  # of the row before: neighbours may share texts
        for batch in batches:
            columns = {c: batch.column(len(others) + i) for i, c in enumerate(names)}
            prints: dict[str, list[str]] = {c: [] for c in names}
            shares: dict[str, list[float]] = {c: [] for c in alike}
            begins: dict[str, list[int]] = {c: [] for c in extensions}
            for i in range(batch.num_rows):
                own = {c: columns[c][i].as_py() or "" for c in names}
                known = {t: recent[t] for t in own.values() if t in recent}
                for t in own.values():
                    if t not in known:
                        hashes = PrefixHashes(arrays.code_points(t))
                        known[t] = hashes, fingerprint(hashes)
                recent = known
                for c in names:
                    prints[c].append(known[own[c]][1])
                for c, (x, y) in alike.items():
                    shares[c].append(likeness(known[own[x]][1], known[own[y]][1]))
                for c, (x, y) in extensions.items():
                    begins[c].append(common_extension(known[own[x]][0], 0, known[own[y]][0], 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], *(pa.array(prints[c], pa.string()) for c in names),
                 *(pa.array(shares[c], pa.float64()) for c in alike), *(pa.array(begins[c], pa.int64()) for c in extensions)],
                schema.names)

    return rows.select(*(f.name for f in others), *names).mapInArrow(run, schema)
