"""Graph components, hotspots and the tag classifier on small built inputs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import classify, graph
from tallyrank.plans import photos


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_a_long_chain_and_stars(spark):
    rng = random.Random(3)
    labels = [f"n{i:04d}" for i in range(300)]
    shuffled = labels[:]
    rng.shuffle(shuffled)
    edges = [(shuffled[i], shuffled[i + 1]) for i in range(0, 120)]  # a long path in random label order
    edges += [("n0290", x) for x in labels[200:240]]  # a star
    edges += [("n0005", "n0005")]  # a self-loop
    nodes = spark.createDataFrame([(x,) for x in labels], "node string")
    got = {r.node: r.component for r in graph.connected_components(nodes, spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == _union_find_components(edges, labels)


def test_classifier_beats_majority_on_held_out_rows(spark):
    # Invented photos: each region has its own favourite tags plus shared noise.
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        code = rng.choice(["AA", "AA", "AA", "BB", "CC"])
        own = [f"{code.lower()}{rng.randrange(5)}" for _ in range(2)]
        noise = [f"common{rng.randrange(30)}" for _ in range(2)]
        rows.append((str(i), code, ",".join(own + noise), ""))
    df = spark.createDataFrame(rows, "photo_id string, code string, user_tags string, machine_tags string")
    held = F.col("photo_id").cast("int") % 5 == 0
    model = classify.train(df.filter(~held))
    test = df.filter(held)
    pred = classify.predict(model, test).join(test.select("photo_id", F.col("code").alias("truth")), "photo_id")
    accuracy = pred.filter("code = truth").count() / test.count()
    majority = test.filter("code = 'AA'").count() / test.count()
    assert accuracy > majority + 0.2


@pytest.mark.parametrize("widespread", [3, 10_000])
def test_predictions_equal_the_formula(spark, monkeypatch, widespread):
    monkeypatch.setattr(classify, "WIDESPREAD", widespread)
    rng = random.Random(4)
    rows = [(str(i), rng.choice("ABC"), ",".join(rng.choices("abcdefgh", k=rng.randrange(4))), "") for i in range(60)]
    new = [(str(i), ",".join(rng.choices("abcdefghxy", k=rng.randrange(5))), None) for i in range(80)]
    model = classify.train(spark.createDataFrame(rows, "photo_id string, code string, user_tags string, machine_tags string"))
    got = {r.photo_id: (r.code, r.score) for r in classify.predict(model, spark.createDataFrame(new, "photo_id string, user_tags string, machine_tags string")).collect()}

    seen = {c: Counter(t for _, code, tags, _ in rows if code == c for t in tags.split(",") if t) for c in "ABC"}
    vocabulary = set().union(*seen.values())
    expected = {}
    for photo, tags, _ in new:
        known = [t for t in tags.split(",") if t in vocabulary]
        prior = {c: math.log(sum(r[1] == c for r in rows) / len(rows)) for c in "ABC"}
        score = {c: prior[c] + sum(math.log((seen[c][t] + 1) / (seen[c].total() + len(vocabulary))) for t in known) for c in "ABC"}
        if known:
            expected[photo] = max(score.values())
            assert score[got[photo][0]] == pytest.approx(expected[photo])
    assert {p: s for p, (_, s) in got.items()} == pytest.approx(expected)
