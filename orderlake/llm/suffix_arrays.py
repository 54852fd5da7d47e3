"""Suffix arrays of short texts, and what neighbouring suffixes have in common."""

from __future__ import annotations

import numpy as np

_BITS = 9  # of a symbol
_SORTED_AT_ONCE, _COMPARED_AT_ONCE = 4, 7
_LANE = 256
_DIFFERENCES = np.append(np.uint64(1), np.uint64(1) << np.arange(_BITS, 64, _BITS, dtype=np.uint64))


def _runs(symbols: np.ndarray, width: int, more: int = 0) -> np.ndarray:
    """For each place, the next ``width`` symbols as one number; zeros follow the text."""
    padded = np.append(symbols, np.zeros(width - 1 + more, symbols.dtype)).astype(np.uint64)
    out = np.zeros(len(symbols) + more, np.uint64)
    for i in range(width):
        out = out << np.uint64(_BITS) | padded[i:i + len(out)]
    return out


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in sorted order, and the sorted keys."""
    bits = np.uint64(len(keys).bit_length())
    if len(keys) and int(keys.max()) >> (64 - int(bits)) == 0:  # plain sorting is several times faster
        packed = np.sort(keys << bits | np.arange(len(keys), dtype=np.uint64))
        return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
    order = np.argsort(keys)
    return order, keys[order]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by Larsson and Sadakane's refinement.

    ``symbols`` are numbers below 512.  Suffixes are first sorted by four symbols.  Then each group of
    equal ones is sorted by the group of what follows, which doubles the length compared
    each time.  Groups of one suffix are done and not touched again.
    """
    n = len(symbols)
    starts, keys = _order(_runs(symbols, _SORTED_AT_ONCE))
    order, group = starts.copy(), np.empty(n + 1, np.int32)
    group[n] = 0
    place, known = np.arange(n), _SORTED_AT_ONCE
    while len(place):
        first = np.append(True, keys[1:] != keys[:-1])
        group[starts] = place[np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))] + 1
        left = ~(first & np.append(first[1:], True))
        place, starts = place[left], starts[left]
        keys = group[starts].astype(np.uint64) * np.uint64(n + 1) + group[np.minimum(starts + known, n)].astype(np.uint64)
        by_key, keys = _order(keys)
        starts = starts[by_key]
        order[place] = starts
        known *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in sorted order, how many symbols it shares with the one before, ``most`` at most.

    Kasai's method: a suffix shares at least one symbol less than the suffix that starts one
    place before it did, so comparing goes on from there.  Stretches of the text are worked on side by side.
    """
    n = len(order)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    runs = _runs(symbols, _COMPARED_AT_ONCE, most + _COMPARED_AT_ONCE)
    shared = np.zeros(n, np.int16 if most < 1 << 15 else np.int64)
    lanes = np.arange(0, n, _LANE)
    length = np.zeros(len(lanes), np.int64)
    for step in range(min(_LANE, n)):
        at = lanes[:-(-(n - step) // _LANE)] + step
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length[:len(at)] - 1, 0))
        going = np.flatnonzero(other >= 0)
        while len(going):
            along = length[going]
            differing = runs[at[going] + along] ^ runs[other[going] + along]
            along += _COMPARED_AT_ONCE - np.searchsorted(_DIFFERENCES, differing, side="right")
            length[going] = along
            going = going[(differing == 0) & (along < most)]
        length = np.minimum(length, most)
        shared[at] = length
    return shared[order]
