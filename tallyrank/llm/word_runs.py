"""Passages that repeat periodically: a stuck phrase, a padded menu, a looping model.

A run is a stretch of words with a period, at least ``TIMES`` periods long, that
no neighbouring word extends.  It is found by internal pattern matching:

1. Suffixes are sorted by their first 1, 2, 4, ... words.  Each step names every
   block of that many words, and blocks with one name are a range of the suffix
   array.
2. A run of period ``q`` holds a block at a multiple of its length ``w``, with
   ``q <= w <= 2 * q``, that stands again ``q`` words before or after.  A wavelet
   tree over the suffix array finds the next place of each such block in a
   window of ``w`` words on either side.  The places in a window are a
   progression, and its step is the only possible period.
3. Equal names of ever smaller blocks tell how far that period reaches.

All texts of a chunk go through each step together; words of different texts
never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .textbytes import StretchHasher, chunks, mix, word_bounds

TIMES = 4
LEAST_LENGTH = 6
_RUN = "struct<start: long, length: long, period: long>"


def _named_blocks(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, list[tuple[np.ndarray, ...]], np.ndarray]:
    """``names, suffixes, blocks, shared`` for the sequence ``keys``.

    ``names[k]`` names the ``2 ** k`` keys from each place on (equal names, equal
    keys).  ``blocks`` lists ``place, low, high, width`` for blocks that stand
    elsewhere too: their ranges in the suffix array.  ``shared`` marks the
    array's places that such ranges can hold.
    """
    size = keys.size
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][:size]
    slots = np.arange(size)
    name = np.empty(size, np.int32)
    name[order] = np.maximum.accumulate(np.where(new, slots, 0))
    names, blocks, shared, width = [name], [], np.zeros(size, bool), 1
    while True:
        alone = new & np.r_[new[1:], True][: new.size]
        slots = slots[~alone]
        if not slots.size:
            return names, order, blocks, shared
        place = order[slots]
        after = place + width
        key = name[place].astype(np.int64) * (size + 1)
        inside = after < size
        key[inside] += name[after[inside]] + 1
        by = np.argsort(key, kind="stable")
        place, key = place[by], key[by]
        order[slots] = place
        new = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        name = name.copy()
        name[place] = slots[first][group]
        names.append(name)
        width *= 2
        count = np.diff(np.r_[first, slots.size])[group]
        shared = shared if width > 2 else np.bincount(slots[count > 1], minlength=size) > 0
        wanted = (count > 1) & (place % width == 0)
        low = name[place[wanted]].astype(np.int64)
        blocks.append((place[wanted], low, low + count[wanted], np.full(low.size, width)))


class WaveletTree:
    """Finds the next larger value in ranges of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0)).bit_length()
        self.levels = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit) & 1 > 0
            zeros = np.r_[0, np.cumsum(~one)]
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in places ``low`` to ``high``, or -1."""
        a, b, below = low, high, np.zeros(low.size, np.int64)
        least = np.maximum(least, 0)
        for bit, zeros in self.levels:
            one = (least >> bit) & 1 > 0
            za, zb = zeros[a], zeros[b]
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = np.where((below < high - low) & (least >> self.bits == 0), 0, -1)
        a, b, rest = low, high, np.where(found == 0, below, 0)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = rest >= zb - za
            rest = np.where(one, rest - (zb - za), rest)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
            found = np.where(one & (found >= 0), found | (1 << bit), found)
        return found


def _reach(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many places from ``a`` and ``b`` on are equal, forwards or (``step`` -1) backwards."""
    a, start, size = a.copy(), a, names[0].size
    gap = b - a
    for k in reversed(range(len(names))):
        width = 1 << k
        while True:  # the widest blocks may follow each other
            left = a if step > 0 else a - width
            fits = np.flatnonzero((left >= 0) & (left + gap < size))
            fits = fits[names[k][left[fits]] == names[k][left[fits] + gap[fits]]]
            if not fits.size:
                break
            a[fits] += step * width
            if k < len(names) - 1:
                break
    return np.abs(a - start)


def find_runs(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs of ``keys``, by start, then period.

    ``first`` is the first place of each key's text; texts share no keys.
    """
    names, order, blocks, shared = _named_blocks(keys)
    if not blocks:
        return (np.zeros(0, np.int64),) * 3
    place, low, high, width = (np.concatenate(x) for x in zip(*blocks))
    tree = WaveletTree((order - first[order])[shared])
    slot = np.r_[0, np.cumsum(shared)]
    low, high = slot[low], slot[high]
    own = place - first[place]
    after = tree.successor(low, high, own + 1)
    before = tree.successor(low, high, own - width)
    next_ = tree.successor(low, high, before + 1)
    right, left = (after >= 0) & (after - own <= width), before < own
    at = np.r_[place[right], place[left] - own[left] + before[left]]
    period = np.r_[(after - own)[right], (next_ - before)[left]]
    at, period = np.unique(np.stack([at, period]), axis=1) if at.size else (at, period)
    start = at - _reach(names, at, at + period, -1)
    end = at + period + _reach(names, at, at + period, 1)
    long_ = end - start >= np.maximum(LEAST_LENGTH, TIMES * period)
    found = np.stack([start[long_], period[long_], end[long_]])
    start, period, end = np.unique(found, axis=1) if found.size else found
    return start, end, period


def _collapsed(data: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray, keep: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the kept words of each row, joined by one space."""
    row, start, end = row[keep], start[keep], end[keep]
    more = np.r_[row[1:] == row[:-1], False][: row.size]
    edges = np.zeros(data.size + 2, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end + more, 1)  # the byte after a word becomes its space
    mask = np.cumsum(edges[: data.size], dtype=np.int8) > 0
    data = data.copy()
    data[end[more]] = 32
    return data[mask], np.r_[0, np.cumsum(np.bincount(row, end - start + more, rows).astype(np.int64))]


def periodic_runs(text: Column) -> Column:
    """``struct(runs, collapsed)`` of a text column.

    ``runs`` lists ``start, length, period`` in words, numbered from 0, by start,
    then period.  ``collapsed`` holds the words joined by single spaces, without
    those that follow the first period of a run.  Null counts as empty: no runs
    and an empty text.
    """
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = StretchHasher()
        for batch in texts:
            pieces, runs = [np.zeros(0, np.uint8)], [np.zeros((4, 0), np.int64)]
            sizes = [np.zeros(0, np.int64)]
            for begin, stop, data, offsets in chunks(batch):
                row, start, end = word_bounds(data, offsets)
                own = mix(np.arange(1, stop - begin + 1, dtype=np.uint64))
                keys = mix(hasher.stretches(hasher.prefix(data), start, end) ^ own[row])
                first = np.searchsorted(row, row)
                a, b, period = find_runs(keys, first)
                edges = np.bincount(a + period, minlength=row.size + 1) - np.bincount(b, minlength=row.size + 1)
                bytes_, bounds = _collapsed(data, row, start, end, np.cumsum(edges[: row.size]) == 0, stop - begin)
                pieces.append(bytes_)
                sizes.append(np.diff(bounds))
                runs.append(np.stack([row[a] + begin, a - first[a], b - a, period]))
            row, *fields = np.concatenate(runs, axis=1)
            bounds = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(list(map(pa.array, fields)), ["start", "length", "period"]))
            bounds = pa.py_buffer(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32))
            texts_ = pa.Array.from_buffers(pa.string(), len(batch), [None, bounds, pa.py_buffer(np.concatenate(pieces))])
            yield pa.StructArray.from_arrays([listed, texts_], ["runs", "collapsed"])

    return F.arrow_udf(found, f"struct<runs: array<{_RUN}>, collapsed: string>")(text)
