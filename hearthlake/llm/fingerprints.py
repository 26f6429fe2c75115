"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so cuts move
with the content and an insertion changes only the chunks around it. Sizes
are normalised: a strict pattern cuts before the usual size and a loose one
after it. The fingerprint is the set of chunk digests, each with its length;
the length of shared chunks measures how much of one text another holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import encoded_slices, mix, range_digests

LEAST, USUAL, MOST = 16, 48, 255
_STRICT, _LOOSE = np.uint16(0xFC00), np.uint16(0xE000)
_GEAR = (mix(np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)
_GEAR[0] = 0
# Zeros between texts, so that no hash reaches back into the text before.
_GAP = b"\0" * 16


def _next_cut(cuts: np.ndarray, n: int) -> np.ndarray:
    """For every position, the first cut at or after it (``n``: none)."""
    at = np.where(cuts, np.arange(n, dtype=np.int32), np.int32(n))
    return np.append(np.minimum.accumulate(at[::-1])[::-1], np.full(MOST + 1, n, np.int32))


def chunk_digests(blobs: list[bytes]) -> list[np.ndarray]:
    """Per text, its distinct chunks as 32-bit digest << 8 | length, sorted."""
    data = np.frombuffer(_GAP.join(blobs) + _GAP, np.uint8)
    n = len(data)
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint16(shift))
    strict, loose = _next_cut((gear & _STRICT) == 0, n), _next_cut((gear & _LOOSE) == 0, n)
    sizes = np.array([len(b) for b in blobs])
    at = np.cumsum(sizes + len(_GAP)) - sizes - len(_GAP)
    end = at + sizes
    text = np.flatnonzero(sizes)
    at, end = at[text], end[text]
    starts, ends, owners = [], [], []
    while len(text):
        cut = strict[at + LEAST]
        late = loose[at + USUAL]
        stop = np.where(cut < at + USUAL, cut, np.minimum(late, at + MOST - 1)) + 1
        stop = np.minimum(stop, end)
        starts.append(at)
        ends.append(stop)
        owners.append(text)
        more = stop < end
        at, end, text = stop[more], end[more], text[more]
    if not starts:
        return [np.zeros(0, np.uint64) for _ in blobs]
    starts, ends, owners = (np.concatenate(x) for x in (starts, ends, owners))
    codes = (range_digests(data, starts, ends) >> np.uint64(32) << np.uint64(8)) | (ends - starts).astype(np.uint64)
    order = np.lexsort((codes, owners))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), bool)
    new[1:] = (np.diff(codes) != 0) | (np.diff(owners) != 0)
    codes, owners = codes[new], owners[new]
    return np.split(codes, np.searchsorted(owners, np.arange(1, len(blobs))))


def to_text(codes: np.ndarray) -> str:
    """Ten hexadecimal digits a chunk: eight of the digest, two of the length."""
    return codes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 3:] = raw
    return wide.view(">u8").ravel().astype(np.uint64)


def _fingerprints(texts: pd.Series) -> Iterator[str]:
    for blobs in encoded_slices(texts):
        yield from map(to_text, chunk_digests(blobs))


def shared_length(own: np.ndarray, other: np.ndarray) -> float:
    """Share of the chunk lengths of ``own`` whose chunks ``other`` has too."""
    if not len(own) or not len(other):
        return float(len(own) == len(other))
    length = own & np.uint64(255)
    place = np.minimum(np.searchsorted(other, own), len(other) - 1)
    return float(length[other[place] == own].sum() / length.sum())


def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(list(_fingerprints(texts)), dtype=object)


def _containment(own: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([shared_length(from_text(a or ""), from_text(b or "")) for a, b in zip(own, other)], dtype=float)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column; a null or empty text has the empty one."""
    return F.pandas_udf(_fingerprint, "string")(text)


def containment(own: Column | str, other: Column | str) -> Column:
    """How much of the first fingerprint's text the second one's holds, 0 to 1.
    Two empty fingerprints are alike (1), an empty and another one are not (0)."""
    return F.pandas_udf(_containment, "double")(own, other)
