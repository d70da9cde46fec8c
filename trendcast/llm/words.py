"""Words and word shingles of Arrow text batches, hashed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Texts are cut into chunks of whole documents, so
memory follows ``CHUNK_BYTES`` or the longest single text, whichever is larger.
Hashes are 64-bit and equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = 1 << max(20, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        _powers[size] = (both[0], both[1])
    return _powers[size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``; equal spans hash equally wherever they lie."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * down[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are the words of text ``i``."""

    first: int
    text_bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``size`` words that lies within one text."""
    starts = np.arange(len(hashes))
    last = np.repeat(bounds[1:], np.diff(bounds)) - size
    starts = starts[starts <= last]
    return starts, span_hashes(hashes, starts, starts + size)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a text column; NULL reads as empty."""
    column = column.cast(pa.string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together, at least one text each."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, in chunks of whole texts; ``lower`` folds A-Z first."""
    if not len(column):
        return
    offsets, everything = text_buffers(column)
    for first, last in chunks(offsets):
        text_bounds = offsets[first:last + 1] - offsets[first]
        data = everything[offsets[first]:offsets[last]]
        if lower:
            data = _LOWER[data]
        inside = ~_BLANK[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        full = text_bounds[:-1] < text_bounds[1:]
        heads, tails = text_bounds[:-1][full], text_bounds[1:][full] - 1
        opens[heads], closes[tails] = inside[heads], inside[tails]
        starts = np.flatnonzero(opens)
        yield Words(first, text_bounds, data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, text_bounds))
