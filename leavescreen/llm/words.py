"""Words of whole texts as NumPy arrays, straight from Arrow's UTF-8 buffers.

A word is a longest run of characters other than space and ``\\t\\n\\v\\f\\r``.
Those separators are single bytes in UTF-8, so words can be cut and
fingerprinted on bytes, for thousands of texts at once and without a Python
object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]
# Texts are handled in slices of about this many bytes, which bounds memory
# (a longer single text makes a slice of its own).
SLICE_BYTES = 500_000

_powers: dict[int, np.ndarray] = {}


def _power_row(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call unless very long."""
    row = _powers.get(base)
    if row is None or len(row) < n:
        size = max(n, SLICE_BYTES * 2)
        row = np.full(size, base, np.uint64)
        row[0] = 1
        np.multiply.accumulate(row, out=row)
        if size <= SLICE_BYTES * 2:
            _powers[base] = row
    return row[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class SpanHasher:
    """Polynomial fingerprints of any spans ``[start, end)`` of a row of values."""

    def __init__(self, values: np.ndarray):
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_row(_BASE, len(values)), out=self._total[1:])
        self._undo = _power_row(_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._total[ends] - self._total[starts]) * self._undo[starts])


def byte_hasher(data: np.ndarray, lower: bool = False) -> SpanHasher:
    """Fingerprints of byte spans; with ``lower``, A-Z count as a-z."""
    return SpanHasher((_LOWERED if lower else _BYTE_VALUES)[data])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into slices ``(first row, bytes, offsets)``;
    a null text is an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of consecutive texts: ``starts``/``ends`` are byte positions,
    ``hashes`` fingerprints, and text ``i`` owns the words
    ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(
    data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher | None = None, word_bytes: np.ndarray | None = None
) -> Words:
    """Cut texts into words, fingerprinted by ``hasher`` (by default one that tells cases apart).

    ``word_bytes`` tells for each of the 256 bytes whether it belongs to a word,
    where that is not everything but the separators."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = (data != 32) & ((data < 9) | (data > 13)) if word_bytes is None else word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    hashes = (hasher or byte_hasher(data))(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all ``width``-word windows, and the word each starts at.

    Windows never cross from one text into the next."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    starts = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return SpanHasher(words.hashes)(starts, starts + width), starts


def covered(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n_words), -1)
    return np.cumsum(change[:-1]) > 0
