"""Hashes of words and byte windows over whole Arrow columns, with numpy.

A text column is seen as one run of UTF-8 bytes.  Its prefix sums of
``code[byte] * base ** position`` (modulo 2**64) give the hash of any stretch
from two of them, so no loop touches a single character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one to one)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, end row, bytes, offsets`` of runs of rows of about ``size`` bytes.

    A longer row makes a run of its own.
    """
    data, offsets = byte_view(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class StretchHasher:
    """Hashes of stretches of a byte run; A to Z count as a to z if ``fold`` is set."""

    def __init__(self, fold: bool = False, seed: int = 1):
        self.code = mix(np.arange(256, dtype=_U) + _U(seed * 1000)) | _U(1)
        if fold:
            self.code[65:91] = self.code[97:123]
        self.up = self.down = np.ones(1, _U)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if self.up.size <= data.size:
            n = 2 * data.size + 4096
            inverse = pow(_BASE, -1, 1 << 64)
            self.up = np.cumprod(np.r_[_U(1), np.full(n, _BASE, _U)])
            self.down = np.cumprod(np.r_[_U(1), np.full(n, inverse, _U)])
        return np.r_[_U(0), np.cumsum(self.code[data] * self.up[: data.size])]

    def stretches(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.down[starts])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, start, end`` of the words: runs of bytes other than space and U+0009 to U+000D."""
    word = ~_SPACE[data]
    first = np.zeros(data.size + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(word & (first[:-1] | np.r_[True, ~word[:-1]][: data.size]))
    ends = np.flatnonzero(word & (first[1:] | np.r_[~word[1:], True][: data.size])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends
