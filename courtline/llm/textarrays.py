"""Numpy views of text columns: bytes, words and rolling hashes of a whole Arrow batch at once.

Operators that need every word or byte of every text work on flat arrays of a
batch instead of looping over texts.  Positions count bytes from the start of
the batch; ``bounds`` separates its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a text column into row ranges of about ``max_bytes``; a longer text stays whole."""
    ends = offsets_of(column) if len(column) else np.zeros(1, np.int64)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of a binary or string column, one more than it has rows."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    raw = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column without nulls, and where each text begins and ends."""
    offsets = offsets_of(column)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, bounds: np.ndarray, separates: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than there are texts).

    ``separates`` tells for each byte value whether it ends words.
    """
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~separates[data]
    step = np.diff(solid)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A word that runs over the border of two texts is two words.
    inner = bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    cut = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(starts, bounds)


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        known = np.ones(max(n + 1, 1 << 16), np.uint64)
        known[1:] = np.uint64(base)
        np.multiply.accumulate(known, out=known)
        if n <= 2_500_000:
            _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class SpanHashes:
    """Hashes of any spans of a sequence: equal contents have equal hashes, wherever they stand."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes))[: len(codes)], out=self.sums[1:])
        self.shift = _power(_BASE_INVERSE, len(codes))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def rolling(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def byte_hashes(data: np.ndarray) -> SpanHashes:
    return SpanHashes(_BYTE_CODES[data])
