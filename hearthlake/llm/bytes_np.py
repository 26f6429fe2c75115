"""Vectorised byte and word helpers for the operators that run numpy in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes of text handled at once; numpy temporaries take a few dozen bytes for
# each of them in every Python worker.
SLICE_BYTES = 256 << 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = _tables[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of many byte ranges of one buffer.

    Equal ranges have equal digests wherever they lie: a polynomial prefix
    sum gives each range's value times a power of the base, which the
    inverse base takes out again.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def encoded_slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts (null: empty) in order, in lists of about SLICE_BYTES."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        blob = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(blob) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(blob)
        size += len(blob) + 1
    if part:
        yield part


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_hashes(blobs: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every blank-separated word and words per text; ``lower`` reads A-Z as a-z."""
    joined = b"\n".join(blobs) + b"\n"
    data = np.frombuffer(joined.translate(_LOWER) if lower else joined, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.cumsum([len(b) + 1 for b in blobs])
    upto = np.searchsorted(starts, bounds)
    return range_digests(data, starts, ends), np.diff(upto, prepend=0)
