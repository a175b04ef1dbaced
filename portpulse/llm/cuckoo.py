"""Cuckoo filters: sets of 128-bit keys in two bytes a key, with deletion.

A key is kept as a 16-bit fingerprint in one of two buckets of four; the other
bucket follows from the first and the fingerprint. A filter never misses a key
that it holds; it takes about 1 in 10,000 others for one.
"""

from __future__ import annotations

import numpy as np

WIDTH = 4
_PASSES = 2000


def empty_filter(keys: int) -> np.ndarray:
    """Room for ``keys`` keys at half load."""
    return np.zeros((1 << max((2 * keys // WIDTH - 1).bit_length(), 4), WIDTH), np.uint16)


def _other(slots: np.ndarray, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 >> 7 & len(slots) - 1)


def _places(slots: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prints = (low & 0xFFFF).astype(np.uint16)
    prints[prints == 0] = 1  # 0 marks a free slot
    return prints, high >> 20 & len(slots) - 1


def _rank(groups: np.ndarray) -> np.ndarray:
    """The position of each element among equal ones; equal ones are neighbours."""
    at = np.arange(len(groups))
    return at - np.maximum.accumulate(np.where(np.r_[True, groups[1:] != groups[:-1]][: len(groups)], at, 0))


def insert(slots: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Put new keys in. A key that finds its bucket full takes a slot there, and
    the fingerprint it drives out moves to its own other bucket."""
    prints, buckets = _places(slots, high, low)
    chance = np.random.default_rng(len(prints))
    for _ in range(_PASSES):
        if not len(prints):
            return
        order = np.argsort(buckets, kind="stable")
        prints, buckets = prints[order], buckets[order]
        rank, taken = _rank(buckets), slots[buckets] != 0
        fits = rank < WIDTH - taken.sum(axis=1)
        free = np.argsort(taken[fits], axis=1, kind="stable")
        slots[buckets[fits], free[np.arange(len(free)), rank[fits]]] = prints[fits]
        prints, buckets = prints[~fits], buckets[~fits]
        first = np.flatnonzero(_rank(buckets) == 0)
        slot = chance.integers(0, WIDTH, len(first))
        driven = slots[buckets[first], slot]
        slots[buckets[first], slot] = prints[first]
        prints[first] = driven
        buckets = _other(slots, prints, buckets)
    raise RuntimeError(f"a cuckoo filter of {slots.size} slots is full")


def delete(slots: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Take out keys that are in the filter, one copy of the fingerprint for each."""
    prints, buckets = _places(slots, high, low)
    while len(prints):
        pair = np.minimum(buckets, _other(slots, prints, buckets)) << 16 | prints
        order = np.argsort(pair, kind="stable")
        prints, buckets, pair = prints[order], buckets[order], pair[order]
        now = _rank(pair) == 0
        fp, bucket = prints[now], buckets[now]
        away = ~(slots[bucket] == fp[:, None]).any(axis=1)
        bucket = np.where(away, _other(slots, fp, bucket), bucket)
        held = slots[bucket] == fp[:, None]
        # Different fingerprints can share a bucket, never a slot.
        slots[bucket[held.any(axis=1)], held.argmax(axis=1)[held.any(axis=1)]] = 0
        prints, buckets = prints[~now], buckets[~now]


def contains(slots: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never false for one that is."""
    prints, buckets = _places(slots, high, low)
    wanted = prints[:, None]
    return (slots[buckets] == wanted).any(axis=1) | (slots[_other(slots, prints, buckets)] == wanted).any(axis=1)
