"""Passages that stand more than once in a corpus, removed to the byte.

A byte is removed if some run of ``WIDTH`` bytes around it also starts anywhere else, in
the same text or another one.  Such runs are called windows here.

Texts are dealt into blocks.  Each window belongs to the least of its 16-byte grams, and equal
windows belong to equal grams.  So only grams that occur twice can mark repeated windows; the
stretches around them go to the shard of their gram, each distinct one once a block.

A shard sorts its stretches into a suffix array.  Neighbours that share ``WIDTH`` bytes start with the same
window.  A gram with very many different stretches, as of a common line, is spread over several
shards.  These exchange sorted hashes of their windows and look them up in each other's by binary search.
Repeated windows then go back to their blocks, where the texts are cut.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import arrays
from orderlake.llm.suffix_arrays import common_prefixes, suffix_order

WIDTH = 200
BLOCK_CHARS = 4_000_000
GROUP = 16_384  # stretches of one gram in one shard
_GRAM = 16
_STEP, _PLACE_BITS = 1 << 17, 18
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)

_ANCHORS = "block long, anchor long, texts long"
_PIECES = "shard long, block long, at long, windows long, copies long, anchor long, split boolean, piece binary"
_FOUND = "route long, block long, at long, windows long, hashes array<long>, blocks array<long>, places array<long>"
_MARKS = "block long, at long, windows long"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"


class _Texts:
    """The distinct texts of a block in sorted order, as one array of bytes."""

    def __init__(self, column: pa.ChunkedArray):
        coded = arrays.texts(column).cast(pa.large_binary()).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        texts = coded.dictionary.take(pa.array(order))
        self.row = place[coded.indices.to_numpy()]
        self.copies = np.bincount(self.row, minlength=len(order))
        self.sizes = pc.binary_length(texts).to_numpy()
        self.ends = np.cumsum(self.sizes)
        buffer = texts.buffers()[2]
        self.data = np.frombuffer(buffer, np.uint8)[:int(self.sizes.sum())] if buffer else np.empty(0, np.uint8)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows side by side that belong to one gram: where they start, how many, the gram's hash and the text."""
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.data))
        at = np.flatnonzero(left >= width)
        if not len(at):
            return at, at, at, at
        least = np.empty(len(self.data), np.int64)
        for start in range(0, len(self.data) - width + 1, _STEP):
            found = _least_grams(self.data[start:start + _STEP + width - 1], width)
            least[start:start + len(found)] = found + start
        gram = least[at]
        begins = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        start, gram = at[begins], gram[begins]
        halves = self.data[gram[:, None] + np.arange(_GRAM)].view(np.uint64)
        hashes = arrays.mix(arrays.mix(halves[:, 0]) * _FACTORS[0] + halves[:, 1])
        return start, np.diff(np.append(begins, len(at))), hashes.view(np.int64), np.searchsorted(self.ends, start, side="right")


def _least_grams(data: np.ndarray, width: int) -> np.ndarray:
    """Where the least gram of each window starts, of equal ones the first."""
    grams, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < _GRAM:
        grams = grams[:-size] * _FACTORS[size] ^ (grams[size:] + (grams[size:] >> np.uint64(29)))
        size *= 2
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = arrays.mix(grams) & ~low | np.arange(len(grams), dtype=np.uint64)
    size, span = 1, width - _GRAM + 1
    while size * 2 <= span:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < span:
        least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    return (least & low).astype(np.int64)


def _anchors(width: int):
    def run(block: pa.Table) -> pa.Table:
        """Grams that windows of the block belong to, with the number of texts."""
        texts = _Texts(block["text"])
        _, _, anchor, text = texts.runs(width)
        found, place = np.unique(anchor, return_inverse=True)
        return pa.table({"block": pa.array(np.full(len(found), block["block"][0].as_py()), pa.int64()),
                         "anchor": pa.array(found, pa.int64()),
                         "texts": pa.array(np.bincount(place, texts.copies[text], len(found)).astype(np.int64))})
    return run


def _pieces(width: int, shards: int, group: int):
    def run(block: pa.Table, repeated: pa.Table) -> pa.Table:
        """The stretches of the block around repeated grams; known repeats inside the block come without text."""
        if not block.num_rows or not repeated.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (
                *((n, pa.int64()) for n in ("shard", "block", "at", "windows", "copies", "anchor")),
                ("split", pa.bool_()), ("piece", pa.binary()))})
        texts = _Texts(block["text"])
        start, windows, anchor, text = texts.runs(width)
        order = np.argsort(repeated["anchor"].to_numpy())
        known, total = repeated["anchor"].to_numpy()[order], repeated["total"].to_numpy()[order]
        place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
        use = known[place] == anchor
        start, windows, anchor, text, total = start[use], windows[use], anchor[use], text[use], total[place[use]]
        data = texts.data.tobytes()
        pieces = pa.array([data[a:b] for a, b in zip(start.tolist(), (start + windows + width - 1).tolist())],
                          pa.binary()).dictionary_encode()
        code = pieces.indices.to_numpy()
        copies = np.bincount(code, texts.copies[text])[code].astype(np.int64)
        first = np.zeros(len(code), bool)
        first[np.unique(code, return_index=True)[1]] = True
        parts = -(-total // group)
        salt = np.zeros(len(code), np.int64)
        for i in np.flatnonzero((parts > 1) & first):  # by content, so that equal stretches meet
            salt[i] = zlib.crc32(pieces.dictionary[int(code[i])].as_buffer()) % parts[i]
        # What is known to repeat goes anywhere.
        shard = arrays.mix(np.where(first, anchor + salt, start).view(np.uint64)) % np.uint64(shards)
        return pa.table({
            "shard": pa.array(shard.astype(np.int64)), "block": pa.array(np.full(len(code), block["block"][0].as_py()), pa.int64()),
            "at": pa.array(start), "windows": pa.array(windows), "copies": pa.array(copies), "anchor": pa.array(anchor),
            "split": pa.array(parts > 1), "piece": pieces.dictionary.take(pa.array(code, mask=~first))})
    return run


def _window_hashes(symbols: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    factors = _FACTORS[np.arange(width) % len(_FACTORS)]
    parts = [(symbols[at[i:i + 4096, None] + np.arange(width)] * factors).sum(axis=1, dtype=np.uint64)
             for i in range(0, len(at), 4096)]
    return arrays.mix(np.concatenate([np.empty(0, np.uint64), *parts]))


def _repeats(width: int, shards: int):
    def run(shard: pa.Table) -> pa.Table:
        """Repeated windows of a shard's stretches, and hashes of windows whose gram has other shards too."""
        known = shard.filter(pc.is_null(shard["piece"]))
        sent = shard.filter(pc.is_valid(shard["piece"]))
        pieces = sent["piece"].combine_chunks().dictionary_encode()
        code = pieces.indices.to_numpy()
        n, first = len(pieces.dictionary), np.unique(code, return_index=True)[1]
        copies = np.bincount(code, sent["copies"].to_numpy(), n).astype(np.int64)
        windows, anchor, split = (sent[c].to_numpy()[first] for c in ("windows", "anchor", "split"))

        # Windows of all stretches one after another; those of a repeated stretch are repeated.  The others are looked
        # for in the stretches of the same gram.
        begin = np.cumsum(windows) - windows
        owner = np.repeat(np.arange(n), windows)
        repeated = copies[owner] > 1
        _, place, alike = np.unique(anchor, return_inverse=True, return_counts=True)
        single = np.bincount(place, copies == 1) > 0
        sort = np.flatnonzero((alike[place] > 1) & single[place] | split)
        hashes = np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(sort):
            texts = pieces.dictionary.take(pa.array(sort))
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            symbols = np.zeros(int(sizes.sum()) + len(sizes), np.uint16)
            inside = np.ones(len(symbols), bool)
            inside[starts + sizes] = False
            data = np.frombuffer(texts.buffers()[2], np.uint8)[:int(sizes.sum())]
            symbols[inside] = data.astype(np.uint16) + np.uint16(1)
            order = suffix_order(symbols)
            alike = np.cumsum(common_prefixes(symbols, order, width) < width)
            kind = np.empty(len(order), np.int64)
            kind[order] = alike
            within = np.arange(windows[sort].sum()) - np.repeat(np.cumsum(windows[sort]) - windows[sort], windows[sort])
            kind = kind[np.repeat(starts, windows[sort]) + within]
            total = np.bincount(kind, np.repeat(copies[sort], windows[sort]))
            at = np.repeat(begin[sort], windows[sort]) + within
            repeated[at] = total[kind] > 1
            shared = np.flatnonzero(np.repeat(split[sort], windows[sort]))
            shared = shared[np.unique(kind[shared], return_index=True)[1]]  # one window of each kind
            hashes = _window_hashes(symbols, (np.repeat(starts, windows[sort]) + within)[shared], width), at[shared]

        # Runs of repeated windows, for every place of their stretch.
        edge = np.append(True, (repeated[1:] != repeated[:-1]) | (owner[1:] != owner[:-1])) if n else np.empty(0, bool)
        run_at = np.flatnonzero(edge)
        length = np.diff(np.append(run_at, len(owner)))
        run_at, length = run_at[repeated[run_at]], length[repeated[run_at]]
        of = owner[run_at]
        lo, hi = np.searchsorted(of, code, side="left"), np.searchsorted(of, code, side="right")
        row = np.repeat(np.arange(len(code)), hi - lo)
        run_ = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)
        block, at = sent["block"].to_numpy(), sent["at"].to_numpy()
        marks = pa.table({
            "block": pa.array(np.concatenate([known["block"].to_numpy(), block[row]])),
            "at": pa.array(np.concatenate([known["at"].to_numpy(), at[row] + run_at[run_] - begin[of[run_]]])),
            "windows": pa.array(np.concatenate([known["windows"].to_numpy(), length[run_]]))})

        # A window that isn't repeated here stands at one place only, which must hear if another shard has it.
        values, window = hashes
        sender = first[owner[window]]
        lone = ~repeated[window]
        blocks, places = np.where(lone, block[sender], -1), at[sender] + window - begin[owner[window]]
        order = np.argsort(values)
        route = (values[order] % np.uint64(shards)).astype(np.int64)
        order, route = order[np.argsort(route, kind="stable")], np.sort(route)
        cuts = np.flatnonzero(np.append(True, route[1:] != route[:-1])) if len(route) else route
        lists = [pa.ListArray.from_arrays(pa.array(np.append(cuts, len(route)), pa.int32()), pa.array(v[order], pa.int64()))
                 for v in (values.view(np.int64), blocks, places)]
        none = pa.ListArray.from_arrays(pa.array(np.zeros(len(marks) + 1), pa.int32()), pa.array([], pa.int64()))
        return pa.concat_tables([
            pa.table({"route": marks["block"], **{c: marks[c] for c in marks.column_names},
                      "hashes": none, "blocks": none, "places": none}),
            pa.table({"route": pa.array(-1 - route[cuts], pa.int64()),
                      **{c: pa.nulls(len(cuts), pa.int64()) for c in ("block", "at", "windows")},
                      "hashes": lists[0], "blocks": lists[1], "places": lists[2]})])
    return run


def _merge(found: pa.Table) -> pa.Table:
    """Marks as they come; and the windows whose hash stands in the sorted hashes of several shards."""
    marks = found.filter(pc.is_valid(found["block"])).select(["block", "at", "windows"])
    lists = found.filter(pc.is_null(found["block"]))
    if not lists.num_rows:
        return marks
    flat = {c: lists[c].combine_chunks().flatten().to_numpy() for c in ("hashes", "blocks", "places")}
    everywhere = np.sort(flat["hashes"])
    shards = np.searchsorted(everywhere, flat["hashes"], "right") - np.searchsorted(everywhere, flat["hashes"], "left")
    use = (shards > 1) & (flat["blocks"] >= 0)
    return pa.concat_tables([marks, pa.table({
        "block": pa.array(flat["blocks"][use]), "at": pa.array(flat["places"][use]),
        "windows": pa.array(np.ones(use.sum(), np.int64))})])


def _cut(width: int):
    def run(block: pa.Table, marks: pa.Table) -> pa.Table:
        """The texts of a block without the bytes that repeated windows cover."""
        texts = _Texts(block["text"])
        at, windows = marks["at"].to_numpy(), marks["windows"].to_numpy()
        n = len(texts.data)
        change = np.bincount(at, minlength=n + 1) - np.bincount(at + windows + width - 1, minlength=n + 1)
        gone = np.cumsum(change[:n]) > 0
        starts = texts.ends - texts.sizes
        edge = np.append(True, gone[1:] != gone[:-1])[:n]
        edge[starts[texts.sizes > 0]] = True
        begin = np.flatnonzero(edge)
        stop = np.append(begin[1:], n)[:len(begin)]
        begin, stop = begin[gone[begin]], stop[gone[begin]]
        text = np.searchsorted(texts.ends, begin, side="right")
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(starts) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(begin - starts[text]), pa.array(stop - starts[text])], ["start", "stop"]))
        kept = np.concatenate([[0], np.cumsum(~gone)])
        data = texts.data[~gone].tobytes()
        rest = pa.array([data[a:b] for a, b in zip(kept[starts].tolist(), kept[texts.ends].tolist())], pa.binary())
        row = pa.array(texts.row)
        return pa.table({"doc_id": block["doc_id"], "n_bytes": pa.array(texts.sizes.astype(np.int64)[texts.row]),
                         "removed": spans.take(row), "kept": rest.take(row)})
    return run


def without_repeats(docs: DataFrame, width: int = WIDTH, block_chars: int = BLOCK_CHARS, group: int = GROUP) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), its text as UTF-8 without repeated bytes.

    ``removed`` has the places taken out and ``kept`` the remaining bytes, in order.  Every copy of a passage goes,
    the first one too.  So a row that stands there twice loses all of a text of ``width`` bytes or more.  Null texts
    count as empty.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block")).repartition("block")
    by_block = dealt.groupBy("block")
    everywhere = Window.partitionBy("anchor")
    repeated = by_block.applyInArrow(_anchors(width), _ANCHORS).withColumn("total", F.sum("texts").over(everywhere)).filter(
        "total > 1").select("block", "anchor", "total")
    pieces = by_block.cogroup(repeated.groupBy("block")).applyInArrow(_pieces(width, blocks, group), _PIECES)
    found = pieces.groupBy("shard").applyInArrow(_repeats(width, blocks), _FOUND)
    marks = found.groupBy("route").applyInArrow(_merge, _MARKS)
    return by_block.cogroup(marks.groupBy("block")).applyInArrow(_cut(width), _RESULT)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands anywhere else too, and the digest of the rest."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
