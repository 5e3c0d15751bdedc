"""A cuckoo filter: a compact set of keys that can say "perhaps" for a key it
doesn't hold, but never "no" for one it does, and that keys can leave again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_MOVES = 500


class CuckooFilter:
    """Holds 16-byte keys as 16-bit fingerprints in one of two buckets each.

    A filter that has no room left answers "perhaps" to everything, so it stays
    safe to ask. ``buckets`` is a power of two; a filter takes about 3.6 keys for each.
    """

    def __init__(self, buckets: int, stored: bytes | None = None):
        self.full = stored == b""
        self._mask = np.uint64(buckets - 1)
        if stored:
            self._table = np.frombuffer(stored, np.uint16).reshape(buckets, SLOTS).copy()
        else:
            self._table = np.zeros((buckets, SLOTS), np.uint16)

    def to_bytes(self) -> bytes:
        return b"" if self.full else self._table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of each key (rows of two 64-bit numbers)."""
        prints = (keys[:, 1] >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = keys[:, 0] & self._mask
        return prints, first, first ^ self._leap(prints)

    def _leap(self, prints: np.ndarray) -> np.ndarray:
        """From one bucket of a fingerprint to its other one, and back."""
        return (prints.astype(np.uint64) * np.uint64(0x9E3779B1)) & self._mask

    def holds(self, keys: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        wanted = prints[:, None]
        return (self._table[first] == wanted).any(1) | (self._table[second] == wanted).any(1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, each once for every time it is given."""
        prints, first, second = self._places(keys)
        left = np.arange(len(keys))
        for buckets in (first, second):
            left = left[~self._fill(prints[left], buckets[left])]
        for i in left.tolist():
            if self.full:
                return
            self._move_in(prints[i], int(second[i]))

    def _fill(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Put fingerprints where their buckets have room; tells which found some."""
        order = np.argsort(buckets, kind="stable")
        own = buckets[order]
        nth = np.arange(len(own)) - np.searchsorted(own, own)
        empty = self._table[own] == 0
        # The slot that is the bucket's nth empty one, counted from 0.
        chosen = empty & (np.cumsum(empty, 1) == nth[:, None] + 1)
        placed = chosen.any(1)
        self._table[own[placed], chosen[placed].argmax(1)] = prints[order[placed]]
        found = np.zeros(len(prints), bool)
        found[order[placed]] = True
        return found

    def _move_in(self, fingerprint: np.uint16, bucket: int) -> None:
        """Make room by moving fingerprints to their other buckets."""
        for move in range(MOST_MOVES):
            row = self._table[bucket]
            empty = np.flatnonzero(row == 0)
            if len(empty):
                row[empty[0]] = fingerprint
                return
            slot = move % SLOTS
            fingerprint, row[slot] = row[slot], fingerprint
            bucket ^= int(self._leap(np.array([fingerprint]))[0])
        self.full = True

    def discard(self, keys: np.ndarray) -> None:
        """Take keys out again. Only keys that were added may be given."""
        if self.full:
            return
        for fingerprint, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self._table[bucket] == fingerprint)
                if len(held):
                    self._table[bucket, held[0]] = 0
                    break
