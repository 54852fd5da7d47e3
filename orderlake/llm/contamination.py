"""Passages of benchmark items inside documents, also when edited.

An item occurs in a text if some stretch of it can be turned into the item with
at most ``EDIT_RATE`` edits a character.  Such a stretch shares many character
q-grams with the item, at least ``m - q + 1 - k * q`` for an item of ``m``
characters and ``k`` edits, and these lie on neighbouring diagonals.  So shared
q-grams are counted in overlapping bands of diagonals.  Only bands that
reach the bound, and whose missing q-grams ``k`` edits can explain, are aligned with the item.

A text may also quote a part of an item only.  So each stretch of an item that has
``PART_WORDS`` words, or ``PART_CHARS`` characters if these are fewer, is searched
in the same way with an edit budget of its own.  Shorter parts don't count.

The items are a query set held by every task; a large set is searched in
blocks.  Documents are read in place: nothing is shuffled.  Case and the kind
of white space are ignored, and so are blank items and white space around an item.

Items shorter than a q-gram, such as ``yes`` or ``42``, must occur exactly and between word
boundaries.  They are reported, but occur in any text, so no document is dropped for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import arrays

Q = 8
EDIT_RATE = 0.1
PART_WORDS = 13
PART_CHARS = 80
BLOCK_CHARS = 2_000_000
_WINDOW = 1 << 17
_FILTER_BITS = 21
_PASSAGE = "array<struct<item_id: long, start: long, stop: long, edits: long>>"
_EDIT = 1 << 40


def _normal(text: str) -> np.ndarray:
    points = arrays.code_points(text.lower()).copy()
    points[points <= 32] = 32
    return points


def _one_space(text: str) -> str:
    """As ``_normal``, but a string."""
    return re.sub(r"[\x00-\x20]", " ", text.lower())


def _grams(points: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` (eight) characters, by doubling their width three times."""
    runs, width = points.astype(np.uint64) + np.uint64(1), 1
    while width < Q:
        if len(runs) <= width:
            return np.empty(0, np.uint64)
        runs = runs[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (runs[width:] + (runs[width:] >> np.uint64(29)))
        width *= 2
    return runs * np.uint64(0xD6E8FEB86659FD93)


def _occurs(item: list[int], text: list[int], budget: int) -> bool:
    """Whether some stretch of ``text`` is within ``budget`` edits of ``item``.

    Myers' method: a column of the table of edits is one number with a bit for each character of the item.
    """
    places: dict[int, int] = {}
    for i, point in enumerate(item):
        places[point] = places.get(point, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, fewer, edits = every, 0, len(item)
    for same in map(places.get, text, repeat(0)):
        down = same | fewer
        across = (same & more) + more ^ more | same
        rises, falls = fewer | every & ~(across | more), more & across
        if falls & last:
            edits -= 1
            if edits <= budget:
                return True
        elif rises & last:
            edits += 1
        rises <<= 1
        more = every & (falls << 1 | ~(down | rises))
        fewer = every & rises & down
    return False


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that make ``item`` of a stretch of ``text``, with its start and stop; None if over ``budget``.

    Only diagonals (text position less item position) from ``low`` to ``high`` count.
    Each cell holds edits and start as one number, so a minimum keeps both.  Most candidates are far off, and a
    test that only counts edits turns them away.
    """
    if not _occurs(item.tolist(), text[max(low, 0):max(high + len(item), 0)].tolist(), budget):
        return None
    diagonals = np.arange(low, high + 1)
    padded = np.full(len(item) + len(diagonals), 0xFFFFFFFF, np.uint32)
    a, b = max(low, 0), min(low + len(padded), len(text))
    if b > a:
        padded[a - low:b - low] = text[a:b]
    cells = np.clip(diagonals, 0, len(text)).astype(np.int64)
    ramp = np.arange(len(diagonals), dtype=np.int64) * _EDIT
    for i, point in enumerate(item):
        changed = cells + (padded[i:i + len(diagonals)] != point) * _EDIT
        changed[:-1] = np.minimum(changed[:-1], cells[1:] + _EDIT)
        cells = np.minimum.accumulate(changed - ramp) + ramp
        if i % 8 == 7 and cells.min() >= (budget + 1) * _EDIT:  # edits never become fewer
            return None
    best = int(cells.argmin())
    edits, start = divmod(int(cells[best]), _EDIT)
    return None if edits > budget else (edits, start, min(max(low + best + len(item), start), len(text)))


def _budget(sizes: np.ndarray, edit_rate: float) -> np.ndarray:
    """Edits allowed in passages of these sizes: as many as leave a shared q-gram to look for."""
    return np.minimum((sizes * edit_rate).astype(np.int64), np.maximum((sizes - Q) // Q, 0))


def _parts(item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of an item start and stop; none if the item is no longer than a part.

    One starts at each word, and inside a word where ``PART_CHARS`` characters hold fewer words than a part.
    """
    inside = np.append(item != 32, False)
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(~inside & np.append(False, inside[:-1]))
    start = np.arange(len(item))
    last = np.searchsorted(begins, start) + PART_WORDS - 1
    by_words = np.append(ends, 1 << 40)[np.minimum(last, len(ends))]
    stop = np.minimum(by_words, start + PART_CHARS)
    use = (stop <= len(item)) & (stop - start < len(item)) & (np.isin(start, begins) | (stop < by_words))
    return start[use], stop[use]


def _least_edits(places: np.ndarray, grams: int) -> int:
    """How many edits it takes at least to lose all q-grams but those at ``places``: one edit loses ``Q`` in a row at most."""
    lost = np.diff(np.unique(places), prepend=-1, append=grams) - 1
    return int((-(-lost // Q)).sum())


class PassageIndex:
    """The q-grams of a block of items, with where each occurs."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        self.ids = [i for i, _ in items]
        self.items = [_normal(t) for _, t in items]
        sizes = np.array([len(p) for p in self.items], np.int64)
        self.budgets = _budget(sizes, edit_rate)
        self.least = sizes - Q + 1 - self.budgets * Q
        self.parts = []
        for start, stop in map(_parts, self.items):
            budget = _budget(stop - start, edit_rate)
            self.parts.append((start, stop, budget, stop - start - Q + 1 - budget * Q))
        self.part_budget = max((int(p[2].max(initial=0)) for p in self.parts), default=0)
        self.part_least = np.array([p[3].min(initial=1 << 40) for p in self.parts], np.int64)
        self.short = [(i, re.compile(rf"(?<!\w){re.escape(_one_space(t))}(?!\w)"))
                      for i, t in items if 0 < len(_normal(t)) < Q]
        grams = [_grams(p) for p in self.items]
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])
        values = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first = np.unique(values[order], return_index=True)
        self.first = np.append(self.first, len(values))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        self.longest = int(sizes.max(initial=0))

    def _hits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every q-gram that ``points`` shares with an item: the item, the place in it and the diagonal."""
        grams = _grams(points)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        known = np.minimum(np.searchsorted(self.grams, grams[at]), max(len(self.grams) - 1, 0))
        same = self.grams[known] == grams[at]
        at, known = at[same], known[same]
        least = min(self.least[self.least > 0].min(initial=1 << 60), self.part_least.min(initial=1 << 60))
        if len(at) < least:
            at, known = at[:0], known[:0]
        many = self.first[known + 1] - self.first[known]
        posting = np.arange(many.sum()) + np.repeat(self.first[known] - np.append(0, np.cumsum(many)[:-1]), many)
        place = self.place[posting]
        return self.owner[posting], place, np.repeat(at, many) - place

    def _bands(self, item: np.ndarray, diagonal: np.ndarray, budgets: np.ndarray,
               least: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and ranges of diagonals with at least ``least`` hits; each range holds two bands."""
        width = 2 * budgets[item] + 1
        band = (diagonal + self.longest) // width
        key, counts = np.unique((item << 34) + band + 1, return_counts=True)
        after = np.searchsorted(key, key + 1)
        follows = (after < len(key)) & (key[np.minimum(after, len(key) - 1)] == key + 1)
        pair = counts + np.where(follows, counts[np.minimum(after, len(key) - 1)], 0)
        for k in np.flatnonzero(pair >= least[key >> 34]):
            i, b = int(key[k] >> 34), int(key[k] & ((1 << 34) - 1)) - 1
            w = 2 * int(budgets[i]) + 1
            yield i, b * w - self.longest, (b + 2) * w - 1 - self.longest

    def _part(self, i: int, places: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int] | None:
        """A part of item ``i`` that occurs on the diagonals from ``low`` to ``high``, where ``places`` of it are hit."""
        start, stop, budget, least = self.parts[i]
        hit = np.zeros(len(self.items[i]) + 1, np.int64)
        hit[places + 1] = 1
        hit = np.cumsum(hit)
        spare = hit[stop - Q + 1] - hit[start] - least
        for p in np.argsort(-spare, kind="stable")[:np.count_nonzero(spare >= 0)]:
            a, k, grams = int(start[p]), int(budget[p]), int(stop[p] - start[p]) - Q + 1
            if _least_edits(places[(places >= a) & (places < a + grams)] - a, grams) > k:
                continue
            aligned = align(self.items[i][a:stop[p]], text, low + a - k, high + a + k, k)
            if aligned:
                return aligned
        return None

    def search(self, text: str) -> list[dict]:
        """The closest occurrence of each item that occurs in ``text``, or else of a part of it."""
        best: dict[int, tuple[int, int, int]] = {}
        partly: dict[int, tuple[int, int, int]] = {}
        points = _normal(text)
        window = max(_WINDOW, 4 * self.longest)
        part_budgets = np.full(len(self.items), self.part_budget)
        for start in range(0, max(len(points), 1), window):
            part = points[start:start + window + 2 * self.longest]
            item, place, diagonal = self._hits(part)
            if not len(item):
                continue
            for i, low, high in self._bands(item, diagonal, self.budgets, self.least):
                budget = int(self.budgets[i])
                shared = place[(item == i) & (diagonal >= low) & (diagonal <= high)]
                if _least_edits(shared, len(self.items[i]) - Q + 1) > budget:
                    continue
                aligned = align(self.items[i], part, low - budget, high + budget, budget)
                if aligned:
                    edits, a, b = aligned
                    found = (edits, start + a, start + b)
                    best[i] = min(best.get(i, found), found)
            for i, low, high in self._bands(item, diagonal, part_budgets, self.part_least):
                if i in best or partly.get(i, (1,))[0] == 0:
                    continue
                aligned = self._part(i, place[(item == i) & (diagonal >= low) & (diagonal <= high)], part, low, high)
                if aligned:
                    edits, a, b = aligned
                    found = (edits, start + a, start + b)
                    partly[i] = min(partly.get(i, found), found)
        out = [{"item_id": self.ids[i], "start": a, "stop": b, "edits": e}
               for i, (e, a, b) in sorted((partly | best).items())]
        spaced = _one_space(text) if self.short else ""
        for i, short in self.short:
            found = short.search(spaced)
            if found:
                out.append({"item_id": i, "start": found.start(), "stop": found.end(), "edits": 0})
        return out


def _core() -> Column:
    """The text of an item without white space around it."""
    return F.regexp_replace("text", r"(?U)^[\s\x00-\x20]+|[\s\x00-\x20]+$", "")


def with_passages(docs: DataFrame, items: DataFrame, name: str = "passages", edit_rate: float = EDIT_RATE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` and a column ``name``: the items (item_id, text) that occur in each text, whole or in part.

    Each has the code points where its closest occurrence starts and stops, and the
    edits in it.  Null and blank texts and items give no passages.
    """
    usable = items.select(F.col("item_id").cast("long"), _core().alias("text")).filter(F.length("text") > 0).distinct()
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars)
    out = docs.drop(name).withColumn(name, F.array().cast(_PASSAGE))  # the last column, also if there was one
    for block in range(blocks):
        own = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        out = _search_block(out, docs.sparkSession.sparkContext.broadcast(
            PassageIndex(sorted((r[0] if r[0] is not None else -1, r[1]) for r in own), edit_rate)), name)
    return out


def _search_block(docs: DataFrame, index, name: str) -> DataFrame:
    at = docs.columns.index("text")
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(batch.num_columns - 1)
            found = [(old.as_py() or []) + (index.value.search(t.as_py()) if t.is_valid else [])
                     for old, t in zip(before, batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, before.type)], batch.schema.names)

    return docs.mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the rows whose text holds an item of ``items`` or a part of one.

    Items of fewer than ``Q`` characters don't count.
    """
    items = items.filter(F.length(_core()) >= Q)
    return with_passages(docs, items, "__passages", edit_rate).filter(F.size("__passages") == 0).drop("__passages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that occurs in it, with the place and edits of its closest occurrence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.inline("passages"))
