"""Cuckoo filters over 64-bit hashes, for whole arrays at a time."""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Filled slots at the size a filter is made for; filters may fill up to about 0.95.
LOAD = 0.6
# Rounds of moving marks to their other bucket before a filter counts as full.
ROUNDS = 500


class CuckooFilter:
    """A set that never denies a member, seldom affirms another hash, and can remove members.

    A hash leaves a 16-bit mark in one of two buckets.  A filter that overflows affirms
    everything from then on, so that it still denies no member.
    """

    def __init__(self, cells: np.ndarray):
        self._cells = cells

    @classmethod
    def sized_for(cls, members: int) -> CuckooFilter:
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, members) / (SLOTS * LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self._cells.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self._cells) - 1))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        bucket = (hashes & np.uint64(max(0, len(self._cells) - 1))).astype(np.int64)
        return mark, bucket, self._other(bucket, mark)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._cells):
            return np.ones(len(hashes), bool)
        mark, first, second = self._places(hashes)
        return (self._cells[first] == mark[:, None]).any(axis=1) | (self._cells[second] == mark[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        if not len(self._cells):
            return
        random = np.random.default_rng(31)
        mark, bucket, _ = self._places(hashes)
        for _ in range(ROUNDS):
            if not len(mark):
                return
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            place = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self._cells[bucket] == 0
            n_free = free.sum(axis=1)
            fits = place < n_free
            slots = np.argsort(~free[fits], axis=1, kind="stable")
            self._cells[bucket[fits], slots[np.arange(fits.sum()), place[fits]]] = mark[fits]
            # The first that finds no place takes another's; further ones try their other bucket.
            swaps = (place == n_free)[~fits]
            mark, bucket = mark[~fits], bucket[~fits]
            slot = random.integers(0, SLOTS, swaps.sum())
            taken = self._cells[bucket[swaps], slot]
            self._cells[bucket[swaps], slot] = mark[swaps]
            mark[swaps] = taken
            bucket = self._other(bucket, mark)
        if len(mark):
            self._cells = self._cells[:0]

    def remove(self, hashes: np.ndarray) -> None:
        """Take out members; each of ``hashes`` must have been inserted."""
        if not len(self._cells):
            return
        for mark, *buckets in zip(*self._places(hashes)):
            for bucket in buckets:
                held = np.flatnonzero(self._cells[bucket] == mark)
                if len(held):
                    self._cells[bucket, held[0]] = 0
                    break
