"""Sets of word shingles as 64-bit hashes, and their fast similarity sketch.

Words are runs of bytes other than space and U+0009 to U+000D, with A to Z
lowered.  A text of at least ``WIDTH`` words has the set of its runs of
``WIDTH`` words; a shorter one has its whole word sequence as one shingle; a
text without words has none.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching"
(FOCS 2017): in each round every element is hashed into one of the bins, and a
bin keeps the smallest value of the first round that reached it.  After as many
rounds as bins, further rounds fill one bin each, so every bin is filled.  Two
sets agree in a bin with the probability of their Jaccard similarity, with
concentration as for independent bins.
"""

from __future__ import annotations

import numpy as np

from .textbytes import StretchHasher, mix

WIDTH = 5
BINS = 256
BAND_ROWS = 5
BANDS = BINS // BAND_ROWS
_U = np.uint64
_EMPTY = _U(2**64 - 1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """``row, hash`` of the distinct shingles of each row, ordered by both."""
    word = ~_SPACE[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first = np.zeros(data.size + 1, bool)
    first[filled] = True
    first[-1] = True
    starts = np.flatnonzero(word & (first[:-1] | np.r_[True, ~word[:-1]]))
    ends = np.flatnonzero(word & (first[1:] | np.r_[~word[1:], True])) + 1
    hashes = hasher.stretches(hasher.prefix(data), starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(row, minlength=offsets.size - 1)
    place = mix(np.arange(1, WIDTH + 1, dtype=_U)) | _U(1)
    rows, values = [], []
    if row.size >= WIDTH:
        at = np.flatnonzero(row[: row.size - WIDTH + 1] == row[WIDTH - 1 :])
        values.append(sum(hashes[at + j] * place[j] for j in range(WIDTH)))
        rows.append(row[at])
    begin = np.cumsum(counts) - counts
    for n in range(1, WIDTH):
        short = np.flatnonzero(counts == n)
        values.append(sum(hashes[begin[short] + j] * place[j] for j in range(n)) + _U(n))
        rows.append(short)
    row, value = np.concatenate(rows), mix(np.concatenate(values).astype(_U))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])][: row.size]
    return row[new], value[new]


def sketch(row: np.ndarray, value: np.ndarray, rows: int, bins: int = BINS) -> np.ndarray:
    """One line of ``bins`` values per row; rows without elements stay empty."""
    out = np.full(rows * bins, _EMPTY)
    for i in range(2 * bins):
        if not row.size:
            break
        hashed = mix(value ^ mix(np.full(1, i + 1, _U)))
        cell = row * bins + ((hashed >> _U(33)).astype(np.int64) % bins if i < bins else i - bins)
        open_ = out[cell] == _EMPTY
        np.minimum.at(out, cell[open_], hashed[open_])
        unfilled = (out.reshape(rows, bins) == _EMPTY).any(axis=1)
        stay = unfilled[row]
        row, value = row[stay], value[stay]
    return out.reshape(rows, bins)


def bands(lines: np.ndarray) -> np.ndarray:
    """One hash for each run of ``BAND_ROWS`` bins of each line."""
    place = mix(np.arange(1, BAND_ROWS + 1, dtype=_U)) | _U(1)
    parts = (lines[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS) * place).sum(axis=2, dtype=_U)
    return mix(parts + mix(np.arange(BANDS, dtype=_U)))


def low_bits(lines: np.ndarray) -> np.ndarray:
    """The lowest bit of each bin, packed into 64-bit columns."""
    return np.packbits((lines & _U(1)).astype(np.uint8), axis=1).view(np.int64)
