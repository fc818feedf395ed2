"""Word shingles of a text as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


class Shingler:
    """Hashes the distinct runs of ``size`` words of a text.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A text with
    fewer words is one shingle; one without words, or null, has none.
    """

    def __init__(self, size: int = 5):
        self.size = size
        self._factors = np.random.default_rng(5).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingle hashes."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(self.size, len(words))
        runs = len(words) - size + 1
        mixed = np.full(runs, size, np.uint64)
        for k in range(size):
            mixed += hashes[k : k + runs] * self._factors[k]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed.sort()
        return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes that two sorted sets share."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int((a[at] == b).sum())
