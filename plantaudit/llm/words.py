"""Vectorised word splitting and hashing of whole text columns, for use inside Arrow tasks.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. These are ASCII, so runs of UTF-8 bytes and runs of characters are the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F | 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """Words of a run of rows: their row, byte span in ``data`` and 64-bit hash."""

    data: np.ndarray
    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray | None
    first: np.ndarray  # first[r]:first[r + 1] are the words of row r


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(0xD6E8FEB86659FD93))
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, grown on demand."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16, 2 * len(have) if have is not None else 0)
        have = np.full(size, base, dtype=_U64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def spans_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for many spans at once, by prefix sums of a polynomial."""
    prefix = np.zeros(len(values) + 1, dtype=_U64)
    np.cumsum(values * powers(base, len(values)), out=prefix[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(_U64))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of up to ``rows`` rows and about ``limit`` bytes (one row at least).

    Yields first row, end row, the bytes, and the offsets of the rows in them. A null is empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        to = min(to, len(column), at + rows)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, hashed: bool = True,
                gaps: np.ndarray = SPACE) -> Words:
    """Find the words of rows laid end to end; ``lower`` hashes A-Z as a-z, ``gaps`` marks the bytes between words."""
    rows = len(offsets) - 1
    space = gaps[data]
    before, after = np.empty(len(data), dtype=bool), np.empty(len(data), dtype=bool)
    if len(data):
        before[0], before[1:] = True, space[:-1]
        after[-1], after[:-1] = True, space[1:]
        filled = offsets[1:] > offsets[:-1]
        before[offsets[:-1][filled]] = True
        after[offsets[1:][filled] - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(rows), np.diff(first))
    hashes = spans_hash(_byte_values(lower)[data], start, end, _BASE) if hashed else None
    return Words(data, rows, row, start, end, hashes, first)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row; returns first-word numbers and hashes."""
    n = len(words.start)
    at = np.arange(max(0, n - size + 1))
    at = at[words.row[at] == words.row[at + size - 1]] if len(at) else at
    return at, spans_hash(words.hash, at, at + size, _WINDOW_BASE) if len(at) else np.zeros(0, dtype=_U64)


def count_words(column: pa.Array) -> pa.Array:
    """Number of words of each row; 0 for a null."""
    counts = [np.diff(split_words(data, offsets, hashed=False).first) for _, _, data, offsets in text_slices(column)]
    return pa.array(np.concatenate(counts) if counts else [], type=pa.int64())
