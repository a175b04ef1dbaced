"""64-bit hashes of byte ranges, for many ranges of one array at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_bytes = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_folded = _bytes.copy()
_folded[65:91] = _bytes[97:123]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's differences over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2^64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of ``data[start:end]`` for each pair; equal bytes, equal hash.
    ``fold_case`` treats A-Z as a-z."""
    values = (_folded if fold_case else _bytes)[data]
    sums = np.r_[np.uint64(0), np.cumsum(values * powers(BASE, max(len(data) - 1, 0))[: len(data)])]
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
