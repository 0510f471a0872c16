"""The word index: its rows, its layout and look-ups."""

from __future__ import annotations

import random
import re

from tallyrank.operators import text_index


def _lines(spark, rows):
    return spark.createDataFrame(rows, "book string, line_no long, line string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_lists_the_places_of_each_word(spark, scratch):
    rows = [("a", 1, "to be, or  to"), ("a", 2, ""), ("b", 1, "  "), ("b", 7, "be"), ("b", 7, "be")]
    text_index.write_index(_lines(spark, rows), f"{scratch}/index")
    found = {(r.word, r.book, r.line_no): r.positions for r in text_index.read_index(spark, f"{scratch}/index").collect()}
    assert found == {("to", "a", 1): [0, 4], ("be", "a", 1): [1], ("or", "a", 1): [2], ("", "a", 1): [3], ("", "a", 2): [0], ("be", "b", 7): [0]}


def test_building_shuffles_the_tokens_once(spark):
    assert _plan(text_index.word_positions(_lines(spark, [("a", 1, "x y")]))).count("Exchange") == 1


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(text_index, "TASK_TOKENS", 20)
    rows = [("a", i, " ".join(f"w{i}-{j}" for j in range(20))) for i in range(100)]
    assert text_index.word_positions(_lines(spark, rows)).rdd.getNumPartitions() == 100


def test_looking_up_a_word_reads_one_part(spark, scratch):
    rng = random.Random(1)
    rows = [("a", i, " ".join(f"w{rng.randrange(400)}" for _ in range(20))) for i in range(300)]
    text_index.write_index(_lines(spark, rows), f"{scratch}/index")
    found = text_index.find_word(spark, f"{scratch}/index", "w17")
    folders = {re.search(r"part=(\d+)", f)[1] for f in found.inputFiles()}
    assert len(folders) > 30  # the whole index
    plan = _plan(found)
    assert re.search(r"PartitionFilters: \[isnotnull\(part#\d+\), \(part#\d+ = \d+\)\]", plan) and "EqualTo(word,w17)" in plan
    want = {(book, n): [i for i, w in enumerate(line.split()) if w == "w17"] for book, n, line in rows}
    assert {(r.book, r.line_no): r.positions for r in found.collect()} == {k: v for k, v in want.items() if v}
    scanned = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numFiles").value()
    assert 0 < scanned < len(text_index.read_index(spark, f"{scratch}/index").inputFiles()) / 10


def test_phrases_need_their_words_in_order(spark, scratch):
    rows = [("a", 1, "so it goes so it went"), ("a", 2, "it so"), ("b", 1, "and so it goes")]
    text_index.write_index(_lines(spark, rows), f"{scratch}/index")
    find = lambda *words: sorted((r.book, r.line_no, r.positions) for r in text_index.find_phrase(spark, f"{scratch}/index", list(words)).collect())
    assert find("so", "it") == [("a", 1, [0, 3]), ("b", 1, [1])]
    assert find("so", "it", "goes") == [("a", 1, [0]), ("b", 1, [1])]
    assert find("goes", "it") == []
