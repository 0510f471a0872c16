"""Removal of repeated passages against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyrank.llm import repeated_passages
from tallyrank.llm.suffix_groups import suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(40))]
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_to_a_depth():
    rng = random.Random(4)
    for depth in (1, 3, 50):
        text = [rng.randrange(3) for _ in range(2000)]
        order = suffix_array(np.array(text), depth).tolist()
        heads = [text[i : i + depth] for i in order]
        assert sorted(order) == list(range(2000)) and heads == sorted(heads)


def _expected(texts):
    seen, rows = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        cut = {k for j, s in enumerate(own) if s in seen for k in range(j, j + 50)}
        seen |= set(own)
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        rows[i] = (len(data), len(cut), sum(k - 1 not in cut for k in cut), hashlib.sha256(kept).hexdigest())
    return rows


@pytest.mark.parametrize("large", [2, 500])
def test_removal_matches_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "LARGE", large)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    base, line = text(400), text(60)
    texts = [None, "", text(49), "a" * 200, "a" * 70, base, base, text(80) + base[100:220] + text(30), base[:49], base[:50]]
    texts += [text(rng.randrange(90)) + line + text(rng.randrange(90)) for _ in range(12)]
    for _ in range(12):
        at = rng.randrange(300)
        texts.append(base[:at] + rng.choice("xyz") + base[at + rng.randrange(3) :] + line[rng.randrange(20) :])
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, start int")
    got = repeated_passages.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == _expected(texts)
    assert repeated_passages.remove_repeated(docs.limit(0)).count() == 0


def test_contexts_that_share_only_their_anchor_hold_nothing_twice():
    anchor = b"sixteen bytes---"
    rows = [(i, 7, 0, 34, side * 34 + anchor + side * 34) for i, side in enumerate([b"a", b"b"])]
    names = ["id", "gram", "start", "anchor", "bytes"]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)
    assert sum(found.num_rows for found in repeated_passages._group_suffixes(iter([batch]))) == 0


def test_a_shared_passage_is_one_span():
    anchor, side = b"sixteen bytes---", bytes(range(65, 99))
    contexts = [side + anchor + side, side + anchor + side[:26] + b"-" * 8]
    batch = pa.record_batch([pa.array(c) for c in ([1, 2], [7, 7], [0, 100], [34, 34], contexts)], names=["id", "gram", "start", "anchor", "bytes"])
    found = [row for part in repeated_passages._group_suffixes(iter([batch])) for row in part.to_pylist()]
    assert found == [{"id": 2, "start": 100, "stop": 176}]


def test_only_anchors_of_unlike_contexts_need_their_text(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    texts = [text(3000) for _ in range(5)] * 3 + [text(3000) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    dealt = docs.mapInArrow(repeated_passages._packed_anchors, "part int, anchors binary").repartition(1).sortWithinPartitions("part")
    places = dealt.mapInArrow(repeated_passages._sorted_out(500), "id long, start int, stop int, anchor int, gram long, edge boolean, large boolean")
    assert {r.id for r in places.select("id").distinct().collect()} == set(range(5, 15))
    assert places.filter("edge").count() == 0


def test_passages_with_a_common_middle(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    for _ in range(6):  # in some tries, the common bytes become the anchor
        middle = text(16)
        texts = [f"{text(40)}{middle}{text(40)}" for _ in range(2)] * 2
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = repeated_passages.remove_repeated(docs).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == _expected(texts)


@pytest.mark.parametrize("large", [2, 500])
def test_texts_under_one_id_or_none(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "LARGE", large)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, copied = text(70), text(200)
    rows = [(i // 3, text(rng.randrange(60)) + rng.choice([line, copied, text(90)]) + text(rng.randrange(60))) for i in range(60)]
    rows += [(2**60 + 1, copied), (2**60 + 1, copied), (2**60 + 1, None), (None, copied), (None, text(80)), (None, None)]
    seen, expected = {}, []
    for i, t in rows:
        for j in range(len(t or "") - 49):
            if i is not None:
                seen[t[j : j + 50]] = min(i, seen.get(t[j : j + 50], i))
    for i, t in rows:
        t = t or ""
        cut = {k for j in range(len(t) - 49) if i is not None and seen[t[j : j + 50]] < i for k in range(j, j + 50)}
        kept = "".join(c for k, c in enumerate(t) if k not in cut)
        expected.append((str(i), len(t), len(cut), sum(k - 1 not in cut for k in cut), kept))
    got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept.decode()) for r in got) == sorted(expected)
