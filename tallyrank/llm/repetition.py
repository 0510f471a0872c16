"""Quality rules on repetition: how much of a text it has said before.

Each word is hashed once.  Rolling hashes of runs of 3, 4, ... words grow from
the ones before by one word, and only where the shorter run is repeated, so the
longer runs cost little.  A rule weighs the characters inside repeated runs, not
their number: one long passage twice counts as much as many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .textbytes import StretchHasher, chunks, mix, word_bounds

#: Largest share of a text's characters inside runs of so many words that stood in it before.
RUN_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the characters of all lines inside lines that stood in the text before.
LINE_SHARE = 0.20
SYMBOLS = b"#*$%&|<>"
WINDOW = 3
_FIELDS = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_lines", "n_dup_lines", "line_chars", "dup_line_chars"]
_TYPE = "struct<" + ", ".join(f"{name}: long" for name in _FIELDS) + ", dup_run_chars: array<long>>"
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys stand more than once, and which of them earlier in the array already."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    later = np.zeros(keys.size, bool)
    later[order[same + 1]] = True
    several = later.copy()
    several[order[same]] = True
    return several, later


def _covered(at: np.ndarray, width: int, size: int) -> np.ndarray:
    """Places inside runs of ``width`` places that start at ``at``."""
    edges = np.bincount(at, minlength=size + 1) - np.bincount(at + width, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def measure_rows(data: np.ndarray, offsets: np.ndarray, hasher: StretchHasher) -> np.ndarray:
    """The fields of ``measure`` as columns, one line for each row of ``data``."""
    rows = offsets.size - 1
    per_row = lambda row, weights=None: np.bincount(row, weights, rows).astype(np.int64)
    row, start, end = word_bounds(data, offsets)
    prefix = hasher.prefix(data)
    own = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))]
    chars = points[end] - points[start]

    breaks = np.flatnonzero(data == 10)
    begin, stop = np.sort(np.r_[offsets[:-1], breaks + 1]), np.sort(np.r_[offsets[1:], breaks])
    filled = np.searchsorted(start, stop) > np.searchsorted(start, begin)
    begin, stop = begin[filled], stop[filled]
    line_row = np.searchsorted(offsets, begin, "right") - 1
    line_chars = points[stop] - points[begin]
    _, old = _repeated(mix(hasher.stretches(prefix, begin, stop) ^ own[line_row]))

    words = hasher.stretches(prefix, start, end)
    at = np.arange(max(0, row.size - 1))
    at = at[row[at] == row[at + 1]]
    run = words[at] * _BASE + words[at + 1]
    runs = {}
    for width in range(WINDOW, max(RUN_SHARES) + 1):
        inside = np.flatnonzero(at + width <= row.size)
        inside = inside[row[at[inside]] == row[at[inside] + width - 1]]
        at = at[inside]
        run = run[inside] * _BASE + words[at + width - 1]
        several, later = _repeated(mix(run ^ own[row[at]]))
        runs[width] = (at[several], at[later])
        at, run = at[several], run[several]
    twice = _covered(runs[WINDOW][0], WINDOW, row.size)
    columns = [
        per_row(row), per_row(row, chars), np.diff(symbols[offsets]), per_row(row[twice]),
        per_row(line_row), per_row(line_row[old]), per_row(line_row, line_chars), per_row(line_row[old], line_chars[old]),
    ]
    for width in RUN_SHARES:
        inside = _covered(runs[width][1], width, row.size)
        columns.append(per_row(row[inside], chars[inside]))
    return np.stack(columns, axis=1)


def measure(text: Column) -> Column:
    """What a text repeats, as a struct; null counts as empty, and all its fields are then 0.

    ``n_words, word_chars``: words and their characters (code points);
    ``n_symbols``: characters of ``SYMBOLS``; ``n_repeat_words``: words inside
    runs of ``WINDOW`` words that stand twice or more; ``n_lines, line_chars``:
    lines with a word; ``n_dup_lines, dup_line_chars``: those equal to an
    earlier one; ``dup_run_chars``: for each length of ``RUN_SHARES``, the word
    characters inside runs that stood in the text before.
    """
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = StretchHasher()
        for batch in texts:
            found = [measure_rows(data, offsets, hasher) for _, _, data, offsets in chunks(batch)]
            found = np.concatenate(found) if found else np.zeros((0, len(_FIELDS) + len(RUN_SHARES)), np.int64)
            single = [pa.array(np.ascontiguousarray(found[:, i])) for i in range(len(_FIELDS))]
            bounds = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(RUN_SHARES))
            runs = pa.ListArray.from_arrays(bounds, pa.array(found[:, len(_FIELDS) :].ravel()))
            yield pa.StructArray.from_arrays([*single, runs], [*_FIELDS, "dup_run_chars"])

    return F.arrow_udf(measured, _TYPE)(text)


def varied(measured: Column) -> Column:
    """True if no share of characters in repeated lines or runs is above its limit; so for texts without words."""
    verdict = measured["dup_line_chars"] <= measured["line_chars"] * F.lit(LINE_SHARE)
    for i, share in enumerate(RUN_SHARES.values()):
        verdict = verdict & (measured["dup_run_chars"][i] <= measured["word_chars"] * F.lit(share))
    return verdict
