"""Array views of text columns: whole Arrow batches as code points or word hashes.

Texts are never handled character by character in Python.  A batch is cut into
slices of a few megabytes, so memory stays bounded however long its texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20_240_601)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)

# ASCII letters and digits and every byte of a non-ASCII character belong to words.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE[~_IN_WORD] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def texts(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """The column as one array of large strings, nulls as empty texts."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(whole.cast(pa.large_string()), "")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    start, n = 0, len(column)
    while start < n:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``; a word also ends at every break."""
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = breaks[breaks < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = _BYTE[data[starts[0]:]] * _PLACE[place & 1023]
    return mix(np.add.reduceat(terms, starts - starts[0])), starts


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, in order, and where each row's begin.

    Row ``i`` owns ``hashes[first[i]:first[i + 1]]``.  Words are runs of letters
    and digits; case is ignored.
    """
    lowered = pc.utf8_lower(column)
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    buffer = lowered.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    breaks = offsets[:-1] - offsets[0]
    hashes, starts, pos = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while pos < len(data):
        end = min(pos + 2 * SLICE_BYTES, len(data))
        if end < len(data):  # cut between words, so that none is torn
            gaps = np.flatnonzero(~_IN_WORD[data[pos:end]])
            end = pos + int(gaps[-1]) + 1 if len(gaps) else len(data)
        found, at = _hash_block(data[pos:end], breaks[(breaks >= pos) & (breaks < end)] - pos)
        hashes.append(found)
        starts.append(at + pos)
        pos = end
    starts_all = np.concatenate(starts)
    first = np.searchsorted(starts_all, np.append(breaks, len(data)), side="left")
    return np.concatenate(hashes), first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        out += words[j:len(words) - width + 1 + j] * _PLACE[j]
    return mix(out)
