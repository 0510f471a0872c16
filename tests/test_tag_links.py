"""Frequent tag sets and tag importance against plain versions, on made-up photos."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyrank.operators import tag_links

PHOTOS = "user_id string, user_tags string, machine_tags string"


def _photos(spark, rows):
    return spark.createDataFrame(rows, PHOTOS).repartition(3)


def _random_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        chosen = [f"t{int(rng.random() ** 2 * 15)}" for _ in range(rng.randrange(7))]
        rows.append((f"u{int(rng.random() ** 2 * 20)}", ",".join(chosen), rng.choice(["", "m:x=1", "%zz"] if rng.random() < 0.3 else [""])))
    return rows + [("busy", "t1,t2,t3,,t1", "")] * (n // 8)


def _lists(rows):
    return [(u, set((a + "," + b).split(",")) - {""}) for u, a, b in rows if "%zz" not in b]


@pytest.mark.parametrize("n", [5, 60, 2000])
def test_frequent_sets_match_a_plain_count(spark, n):
    rows = _random_rows(n, n)
    lists = [tags for _, tags in _lists(rows) if tags]
    counts = Counter(c for tags in lists for k in range(2, len(tags) + 1) for c in combinations(sorted(tags), k))
    want = {c: x for c, x in counts.items() if x >= 10 and 100 * x >= len(lists)}
    got = tag_links.frequent_tag_sets(_photos(spark, rows)).collect()
    assert {tuple(r.tags): r.n for r in got} == want and len(got) == len(want)


def test_frequency_limit_counts_whole_rows(spark):
    # 1,100 tagged rows: eleven are one percent, ten are not.
    rows = [("u", "a,b", "")] * 11 + [("u", "c,d", "")] * 10 + [("u", "other", "")] * 1079 + [("u", "", "")] * 500
    assert [tuple(r) for r in tag_links.frequent_tag_sets(_photos(spark, rows)).collect()] == [(["a", "b"], 11)]


def test_importance_solves_the_equations(spark):
    rows = _random_rows(7, 300) + [("x", "far,away", ""), ("x", "alone", "")] + [(f"v{i}", f"hub,leaf{i}", "") for i in range(40)]
    users = {}
    for user, tags in _lists(rows):
        for pair in combinations(sorted(tags), 2):
            users.setdefault(pair, set()).add(user)
    names = sorted({t for pair in users for t in pair})
    w = np.zeros((len(names), len(names)))
    for (a, b), who in users.items():
        i, j = names.index(a), names.index(b)
        w[i, j] = w[j, i] = len(who)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * w / w.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    got = {r.tag: r.importance for r in tag_links.tag_importance(_photos(spark, rows)).collect()}
    assert sorted(got) == names and sum(got.values()) == pytest.approx(1, abs=1e-4)
    assert max(abs(got[t] / x - 1) for t, x in zip(names, exact)) < 1e-3
    assert tag_links.tag_importance(_photos(spark, [("u", "single", "")])).collect() == []


def test_tasks_are_sized_by_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(tag_links, "TASK_PAIRS", 10)
    rows = [(f"u{i}", "a,b,c,d,e", "") for i in range(6)] * 2  # ten pairs for each owner
    pairs = tag_links.owner_pairs(_photos(spark, rows))
    assert pairs.rdd.getNumPartitions() == 6 and pairs.count() == 60
    assert tag_links.owner_pairs(_photos(spark, [("u", "a", "")])).count() == 0
