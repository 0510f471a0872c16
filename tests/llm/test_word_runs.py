"""Periodic runs against a plain search, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallyrank.llm import word_runs


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            end = i + period
            if end - start >= max(6, 4 * period) and not any(q < period and period % q == 0 and s <= start and end <= s + n for s, n, q in runs):
                runs.append((start, end - start, period))
                dropped |= set(range(start + period, end))
            start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    rng = random.Random(8)
    words = ["a", "é", "漢字", "dd"]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    texts = [None, "", "  \n", "a", "a a a a a", "a a a a a a", "\ta\x0ba  a a\ra a b ", "a b a b a b a", "a b a b a b a b"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            cycle = prose(rng.randrange(1, 14))
            parts += (cycle * 9)[: rng.randrange(1, 9 * len(cycle))] + prose(rng.randrange(4))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [" ".join(["same"] * 5000), " ".join(f"w{i % 1300}" for i in range(6000)), " ".join(f"w{i}" for i in range(70000))]
    return texts + texts[4:12]


def test_runs_match_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, runs string").repartition(3)
    got = docs.select("id", "runs", word_runs.periodic_runs(F.col("text")).alias("found")).collect()
    short = {i: t for i, t in enumerate(texts) if not t or len(t) < 20000}
    assert {r.id: ([tuple(x) for x in r.found.runs], r.found.collapsed) for r in got if r.id in short} == {i: _expected(t) for i, t in short.items()}
    long_ = {len(texts[r.id]): ([tuple(x) for x in r.found.runs], r.found.collapsed) for r in got if r.id not in short}
    same, cycle, plain = texts[159:162]
    assert long_ == {
        len(same): ([(0, 5000, 1)], "same"),
        len(cycle): ([(0, 6000, 1300)], " ".join(f"w{i}" for i in range(1300))),
        len(plain): ([], plain),
    }
    assert docs.limit(0).select(word_runs.periodic_runs(F.col("text"))).collect() == []


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(1)
    values = rng.permutation(300)
    low = rng.integers(0, 300, 2000)
    high = np.minimum(300, low + rng.integers(0, 90, 2000))
    least = rng.integers(-5, 700, 2000)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert word_runs.WaveletTree(values).successor(low, high, least).tolist() == want
