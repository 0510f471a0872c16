"""Column functions: splitting, coordinates and tag decoding."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyrank.functions.coords import parse_coordinate
from tallyrank.functions.strings import split_dropping_trailing
from tallyrank.functions.tags import machine_tag_list, photo_tags


def split_rule(text: str, delimiter: str) -> list[str]:
    """The splitting rule in plain Python: trailing empty pieces dropped."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,;\té", max_size=12), min_size=1, max_size=30))
def test_split_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_dropping_trailing(F.col("s"), ",").alias("c"), split_dropping_trailing(F.col("s"), " ").alias("p")).collect()
    for r in rows:
        assert r.c == split_rule(r.s, ",")
        assert r.p == split_rule(r.s, " ")


def test_coordinate_forms(spark):
    values = ["12.5", "  12.5", "-91", "0", "1e400", "NaN", "+Infinity", "-1.5E3", ".5", "5.",
              "abc", "", "inf", "1d", "0x1p3", "1e", "--1", "1 2"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_coordinate(F.col("v")).alias("d")).collect()
    got = {r.v: r.d for r in rows}
    assert got["12.5"] == 12.5 and got["  12.5"] == 12.5 and got["-91"] == -91.0 and got["0"] == 0.0
    assert got["1e400"] == math.inf and math.isnan(got["NaN"]) and got["+Infinity"] == math.inf
    assert got["-1.5E3"] == -1500.0 and got[".5"] == 0.5 and got["5."] == 5.0
    for bad in ["abc", "", "inf", "1d", "0x1p3", "1e", "--1", "1 2"]:
        assert got[bad] is None, bad


def test_tag_decoding_cases(spark):
    # Made-up tag fields for the test, including deliberately broken escapes.
    cases = [
        ("sea,sun", "", ["sea", "sun"]),
        ("", "m", ["", "m"]),
        ("", "", []),
        ("a%2Cb", "", ["a", "b"]),
        ("new+york", "", ["new york"]),
        ("caf%C3%A9", "", ["café"]),
        ("caf%E9", "", ["caf�"]),
        ("ok", "%zz", None),
        ("a,,", "", ["a"]),
        (",a", "x,", ["", "a", "x"]),
        (None, "m", ["", "m"]),
    ]
    df = spark.createDataFrame([(u, m) for u, m, _ in cases], "u string, m string")
    got = [r.t for r in df.select(photo_tags(F.col("u"), F.col("m")).alias("t")).collect()]
    assert got == [want for _, _, want in cases]


def test_machine_tag_list(spark):
    df = spark.createDataFrame([("geo%3Ak%3D1,upload%3Ab",), ("",), ("%zz",)], "m string")
    got = [r.t for r in df.select(machine_tag_list(F.col("m")).alias("t")).collect()]
    assert got == [["geo:k=1", "upload:b"], [], None]


def token_rule(line: str) -> list[str]:
    """The corpus tokenizing rule in plain Python."""
    import re

    tokens = []
    for piece in split_rule(line, " "):
        piece = re.sub(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*$", "", piece, count=1)
        tokens.append(piece.strip("".join(chr(c) for c in range(0x21))))
    return tokens


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,\t\x0b\r\x01é\xa0", max_size=14), min_size=1, max_size=30))
def test_tokenizer_matches_the_rule(spark, lines):
    from tallyrank.operators.text import tokenize

    df = spark.createDataFrame([("b", i, t) for i, t in enumerate(lines)], "book string, line_no long, line string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        assert [w for _, w in sorted(got.get(i, []))] == token_rule(line), repr(line)
