"""Repetition measures against a plain version, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyrank.llm import repetition


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    old = [x for i, x in enumerate(lines) if x in lines[:i]]

    def inside(width, first):
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        counts, seen, found = Counter(runs), set(), set()
        for i, run in enumerate(runs):
            if counts[run] > 1 and (first or run in seen):
                found |= set(range(i, i + width))
            seen.add(run)
        return found

    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(inside(3, True)),
        len(lines), len(old), sum(map(len, lines)), sum(map(len, old)),
        [sum(len(words[i]) for i in inside(width, False)) for width in repetition.RUN_SHARES],
    )


def _texts():
    rng = random.Random(3)
    prose = lambda n, words: " ".join(rng.choice(words) for _ in range(n))
    few, many = ["ab", "é", "漢字", "#x"], [f"w{i}" for i in range(500)]
    texts = [None, "", " \n\t", "one", "one two", "a\n\na\na \n\rb\n", "x " * 40, "\n".join(["same line"] * 9), prose(3000, few)]
    texts += [prose(rng.randrange(60), few) for _ in range(30)]
    passage = prose(12, many)
    texts += [f"{prose(80, many)} {passage}\n{prose(30, many)}\x0b{passage}", prose(30000, many) + "\n" + passage]
    return texts + texts[:4]


def test_measures_match_a_plain_version(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, n_words string").repartition(3)
    rows = docs.select("id", "n_words", repetition.measure(F.col("text")).alias("found")).collect()
    assert {r.id: tuple(r.found) for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}
    assert docs.limit(0).select(repetition.measure(F.col("text"))).collect() == []


def test_varied_texts_pass_and_repetitive_ones_do_not(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    passage = prose(40)
    texts = {"plain": prose(300), "one line twice": f"{passage}\n{prose(400)}\n{passage}", "mostly one passage": f"{prose(50)} {passage} {passage}",
             "menu": "\n".join(["home news about", "contact us"] * 5), "empty": "", "null": None}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = {r.name for r in docs.select("name", repetition.varied(repetition.measure(F.col("text"))).alias("ok")).filter("ok").collect()}
    assert kept == {"plain", "one line twice", "empty", "null"}
