"""Vectorised work on the UTF-8 bytes of a column of texts.

Texts arrive in Spark's Arrow batches.  :func:`slices` hands out runs of whole
texts of about a megabyte, so that the working arrays stay small however long
a batch is; :func:`words` finds and fingerprints the words of such a run, and
:class:`RollingHash` gives the fingerprint of any byte range in constant time.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; for fingerprints A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint8)
IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
IS_LETTER = (_BYTE >= 128) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)  # bytes of other characters than ASCII count
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 1)
_LOWER_VALUE = _BYTE_VALUE[LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for way, base in (("up", _BASE), ("down", _INVERSE)):
            p = np.full(size, base)
            p[0] = 1
            _powers[way] = np.multiply.accumulate(p)
    return _powers["up"][:n], _powers["down"][:n]


class RollingHash:
    """Fingerprints of byte ranges of ``data``: equal bytes, equal fingerprint, wherever they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * up[:-1], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw ^ (ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` bytes at each position that has so many."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


class Slice(NamedTuple):
    first: int  # index of the first text within the column
    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # where each text begins in data, and the end


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Runs of whole texts of at most ``limit`` bytes; a longer text comes alone."""
    data, offsets = buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] belong to text i
    hashes: np.ndarray


def words(part: Slice, gaps: np.ndarray = IS_SPACE) -> Words:
    """The words of each text of a slice, in order, with case-folded fingerprints.

    ``gaps`` says for each byte value whether it separates words.
    """
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~gaps[data]
    edge = inside[1:] != inside[:-1]
    begins, stops = edge & inside[1:], edge & inside[:-1]
    seams = offsets[1:-1]
    seams = seams[(seams > 0) & (seams < len(data))]
    joined = seams[inside[seams] & inside[seams + 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, offsets), RollingHash(data, lower=True).ranges(starts, ends))


def word_hash(word: str) -> int:
    """The fingerprint that :func:`words` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(RollingHash(data, lower=True).ranges(np.array([0]), np.array([len(data)]))[0])


def text_of(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
