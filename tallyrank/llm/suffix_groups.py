"""Suffix arrays by grouping suffixes, with numpy.

Suffixes with the same first characters form a group.  A suffix's group and
those of the suffixes that start where its first characters end, and so on, tell
groups of several times that length apart.  A few sorts of whole columns are
enough, as many groups as fit are read at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``text`` (whole numbers from 0) in ascending order.

    With ``depth``, suffixes whose first ``depth`` numbers are equal may come in any order.
    """
    group = text.astype(np.int64) + 1  # 0 stands after the end
    known = 1
    while True:
        bits = int(group.max(initial=1)).bit_length()
        times = max(2, 63 // bits)
        key = group << bits * (times - 1)
        for i in range(1, times):
            key[: -i * known] |= group[i * known :] << bits * (times - 1 - i)
        known *= times
        order = np.argsort(key)
        new = np.r_[True, key[order[1:]] != key[order[:-1]]][: text.size]
        if known >= min(depth or text.size, text.size) or new.all():
            return order
        group[order] = np.cumsum(new)
