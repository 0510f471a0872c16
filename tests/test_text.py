"""Tokenizer and word-count rules on small hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from tallyrank.operators import text


def _lines(spark, values):
    return spark.createDataFrame([("b.txt", i + 1, v) for i, v in enumerate(values)], "book string, line_no long, line string")


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("", [""]),
        ("  ", []),
        ("a b ", ["a", "b"]),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("a,", ["a"]),
        ("a,,", ["a,"]),
        (",", [""]),
        ("a,b", ["a,b"]),
        ("a.", ["a."]),
        ("\ta\t,\t", ["a"]),
        ("The the", ["The", "the"]),
        ("café x", ["café x"]),
    ],
)
def test_tokens_of_one_line(spark, line, tokens):
    rows = text.tokenize(_lines(spark, [line])).orderBy("pos").collect()
    assert [r.word for r in rows] == tokens
    assert [r.pos for r in rows] == list(range(len(tokens)))


# Two words that differ in case only, over several lines, and more empty lines than words.
SAMPLE = ["", "river River", "", "river", ""]


def test_word_count_sample(spark):
    counts = {r.word: r.n for r in text.word_count(_lines(spark, SAMPLE)).collect()}
    assert counts == {"": 3, "river": 2, "River": 1}


def test_word_count_nonempty_observes_skipped_lines(spark):
    observation = Observation("skipped")
    counts = text.word_count_nonempty(_lines(spark, SAMPLE + ["a  b"]), observation)
    rows = {r.word: r.n for r in counts.collect()}
    assert rows == {"river": 2, "River": 1, "a": 1, "b": 1, "": 1}
    assert observation.get["empty_lines"] == 3


def test_count_empty_lines(spark):
    assert text.count_empty_lines(_lines(spark, SAMPLE + ["  ", "\t"])).first().empty_lines == 3
    assert text.count_empty_lines(_lines(spark, [])).first().empty_lines == 0


def test_most_frequent_word_ties_and_empty_input(spark):
    top = text.most_frequent_word(_lines(spark, SAMPLE)).collect()
    assert [(r.word, r.n) for r in top] == [("", 3)]
    tie = text.most_frequent_word(_lines(spark, ["b a", "a b"])).collect()
    assert [(r.word, r.n) for r in tie] == [("a", 2)]
    assert text.most_frequent_word(_lines(spark, [])).collect() == []


def test_counts_do_not_depend_on_partitioning(spark):
    lines = _lines(spark, SAMPLE * 5)
    a = sorted(text.word_count(lines).collect())
    b = sorted(text.word_count(lines.repartition(7)).collect())
    assert a == b
    assert sum(r.n for r in a) == text.tokenize(lines).count()


def test_top_words_by_book_is_a_prefix(spark):
    lines = _lines(spark, ["a b c d e f g h i j k l", "a b c", "a"])
    top3 = text.top_words_by_book(lines, k=3).orderBy("rank").collect()
    top4 = text.top_words_by_book(lines, k=4).orderBy("rank").collect()
    assert [r.word for r in top3] == ["a", "b", "c"]
    assert top4[:3] == top3
