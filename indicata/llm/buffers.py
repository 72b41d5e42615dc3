"""Words and byte windows of whole Arrow text columns as flat numpy arrays.

Texts stay in the Arrow buffer: a table maps bytes to random numbers, and
prefix sums of a polynomial in them give the hash of any span in O(1). That
costs a few nanoseconds a byte, with no Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Operators hold about ten 8-byte numbers for each byte of a block, and each core works on one block.
BLOCK_BYTES = 1 << 20
VISIBLE = np.ones(256, bool)
VISIBLE[list(b" \t\n\x0b\x0c\r")] = False
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def text_blocks(batch: pa.RecordBatch, text: int = -1, size: int = BLOCK_BYTES) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about ``size`` bytes of text: (rows, bytes, row offsets).

    A single longer text forms a slice of its own. Null texts are empty.
    """
    column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield (batch.slice(start, stop - start), raw[ends[start]:ends[stop]],
               ends[start:stop + 1] - ends[start])
        start = stop


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit number for each byte; A-Z share those of a-z if folded."""
    codes = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of a byte array; equal spans have equal hashes."""

    def __init__(self, fold_case: bool = False):
        self.codes = byte_codes(fold_case)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> "SpanHasher":
        if len(self.powers) <= len(data):
            n = max(len(data) + 1, BLOCK_BYTES + 1)
            self.powers = _powers(BASE, n)
            self.inverse = _powers(INVERSE_BASE, n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=self.sums[1:])
        return self

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` bytes, by start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:n])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = VISIBLE) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that belong to words (others than white space): starts, ends, and the first word of each text.

    The last array has one more entry than there are texts, so text i has the
    words ``first[i]:first[i + 1]``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets)


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``, 0 for empty segments."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
