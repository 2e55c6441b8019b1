"""Vectorised text helpers for Arrow batches: words, word hashes and window hashes.

All functions work on the UTF-8 bytes of many documents at once, so there is no
Python loop over words.  Slices are bounded by bytes, not by rows, which keeps a
task's memory flat whatever the lengths of its documents; one text longer than
the bound forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space and the control characters from tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


class Texts(NamedTuple):
    """Rows ``first .. first + len(bounds) - 1`` of a batch: their bytes and byte bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: their byte spans, 64-bit hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Texts(row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row])
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = np.asarray(x, np.uint64).copy()
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, grown on demand and kept."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1024), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Polynomial hashes of all prefixes; differences of two give any substring's hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` bytes, by its first byte."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    prefix = prefix_hashes(data, False)
    return mix((prefix[width:] - prefix[:n]) * powers(_INVERSE, n))


def words(texts: Texts, separators: bytes = WHITESPACE, fold_case: bool = True) -> Words:
    """Maximal runs of bytes that are no separators; they never cross texts."""
    data, bounds = texts.data, texts.bounds
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    kept = inside[data]
    opens, closes = kept.copy(), kept.copy()
    opens[1:] &= ~kept[:-1]
    closes[:-1] &= ~kept[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge] = kept[edge]
    closes[edge - 1] = kept[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, span_hashes(prefix_hashes(data, fold_case), start, end), np.searchsorted(start, bounds))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``width`` words, and each text's bounds in them.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(found.first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + found.first[:-1][text]
    size = np.minimum(counts, width)[text]
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        live = k < size
        value[live] = mix(value[live] * np.uint64(31) + found.hash[at[live] + k] + np.uint64(k + 1))
    bounds = np.r_[0, np.cumsum(runs)]
    for low, high in zip(bounds[:-1], bounds[1:]):
        value[low:high].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1))
