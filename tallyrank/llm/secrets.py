"""Secrets in texts: fixed patterns, and strings that look random to a character model.

Patterns find assignments to names such as ``token``, access key ids and long
hexadecimal runs.  Besides, runs of at least ``SHORTEST`` characters used in
keys are scored by two Markov models of character pairs, one of random strings
and one of ordinary identifiers: if the mean logarithm of their likelihood
ratio is above a margin, the run is reported as ``random``.  The models are counted
from labelled samples; scoring is an array expression over a table of ratios.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
SHORTEST = 20
RANDOM = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}+"
#: Ordinary strings put together from the words of each text of the sample.
NAMES = 40
#: Characters beside a pattern's match that can still hold a part of a secret worth hiding.
REST = 8
KINDS = ["assign", "access", "hex", "random"]
_SPAN = "struct<start: int, rank: int, end: int>"


def _spans(text: Column, pattern: str, rank: int, keep=None) -> Column:
    """Where ``pattern`` matches; ``keep`` says which matches count.

    The text between matches gives the positions: each match starts after all
    earlier matches and pieces.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(matches, F.split(text, pattern, -1), lambda m, p: F.struct(m.alias("m"), F.char_length(p).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.char_length(piece["m"])
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        kept = F.concat(done["spans"], span) if keep is None else F.when(keep(piece["m"]), F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(F.filter(pieces, lambda p: p["m"].isNotNull()), start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _names(words: Column) -> Column:
    """Identifiers, paths, dates, numbers and rules, put together from successive words."""
    def name(i: Column) -> Column:
        a, b, c = (F.get(words, i + j) for j in range(3))
        digits = F.abs(F.xxhash64(a, b)).cast("string")
        part = lambda start, size: F.substring(digits, start, F.lit(size))
        styles = [
            F.concat(F.lower(a), F.initcap(b), F.initcap(c)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c), part(1, 2)),
            F.concat_ws("_", F.lower(a), F.lower(b), part(1, 4), F.lower(c)), F.concat_ws("_", F.upper(a), F.upper(b), F.upper(c)),
            F.concat(F.lit("/"), F.concat_ws("/", F.lower(a), F.lower(b), F.lower(c))), F.concat_ws("-", F.lower(a), F.lower(b), part(1, 2), F.lower(c)),
            F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)), F.concat_ws("-", part(1, 3), part(4, 1), part(5, 2), part(7, 6), part(13, 1)), digits,
            F.repeat(F.lit("-"), 20), F.repeat(F.lit("="), 20), F.repeat(F.lit("_"), 20),
        ]
        return F.get(F.array(*styles), F.pmod(F.xxhash64(b, c), F.lit(len(styles))).cast("int"))

    step = F.greatest(F.lit(3), F.floor(F.size(words) / NAMES)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.size(words) - 3, step), name)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value, random``: random strings and ordinary ones to learn from.

    Random are the texts' pattern matches, and keys written as base 64, as texts
    hold few of them.  Ordinary are the texts' words, and what people put
    together from words and numbers: identifiers, paths, dates and rules.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    secrets = F.concat(
        F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda v: F.char_length(v) >= 12),
        F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)),
    )
    found = F.regexp_extract_all(text, F.lit(r"\b[A-Za-z]+\b"), F.lit(0))
    # As a generator's output the words are found once, not at every use.
    words = docs.select(F.inline(F.array(F.struct(text.alias("text"), found.alias("words")))))
    keys = F.transform(F.slice("words", 1, 5), lambda w: F.base64(F.unhex(F.sha2(F.concat(w, "text"), 256))))
    names = F.when(F.size("words") > 2, F.concat("words", _names(F.col("words")))).otherwise(F.col("words"))
    return docs.select(F.explode(secrets).alias("value"), F.lit(True).alias("random")).unionByName(
        words.select(F.explode(keys).alias("value"), F.lit(True).alias("random"))
    ).unionByName(words.select(F.explode(names).alias("value"), F.lit(False).alias("random")))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, at ``128 * first + second``.

    Counts start at one, and a random string's characters are taken to be
    equally likely where samples are few.  Only the counts of pairs, 2 * 128 * 128
    at most, reach the driver.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("value") - 1), lambda i: F.substring("value", i, F.lit(2))))
    values = samples.filter(F.char_length("value") > 1).groupBy("random", "value").agg(F.count(F.lit(1)).alias("n"))
    pairs = values.select("random", "n", pair.alias("pair"))
    code = 128 * F.ascii("pair") + F.ascii(F.substring("pair", 2, 1))
    counts = {(r.random, r.code): r.n for r in pairs.groupBy("random", code.alias("code")).agg(F.sum("n").alias("n")).collect()}
    allowed = [i for i in range(48, 123) if chr(i).isalnum()] + [ord(c) for c in "+/_=-"]
    ratios = [0.0] * (128 * 128)
    for a in allowed:
        logs = []
        for random in (True, False):
            row = [counts.get((random, 128 * a + b), 0) + 1 for b in allowed]
            logs.append([math.log(n / sum(row)) for n in row])
        for b, x, y in zip(allowed, *logs):
            ratios[128 * a + b] = round(x - y, 3)
    return ratios


def _looks_random(ratios: list[float], margin: float):
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def keep(value: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.char_length(value) - 1)
        code = lambda i: 128 * F.ascii(F.substring(value, i, F.lit(1))) + F.ascii(F.substring(value, i + 1, F.lit(1)))
        return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + F.get(table, code(i))) > margin * (F.char_length(value) - 1)

    return keep


def find_spans(docs: DataFrame, ratios: list[float], text_col: str = "text", margin: float = 0.0) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, in order; null texts have none.

    ``base_spans`` are those of the three patterns, ``spans`` also the random
    runs, unless patterns cover a run but for a rest that is shorter than
    ``REST`` or does not look random.  A larger ``margin`` asks for more evidence
    for each pair of characters; with models from many samples, random strings
    reach more than 1.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_value = lambda match: F.char_length(F.regexp_extract(match, ASSIGN, 1)) >= 12
    base = F.concat(_spans(text, ASSIGN, 0, long_value), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    found = docs.withColumn("base_spans", F.array_sort(base)).withColumn("spans", _spans(text, RANDOM, 3, _looks_random(ratios, margin)))
    looks_random = _looks_random(ratios, margin)

    def counts(s: Column) -> Column:
        touching = F.filter("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        inside = F.transform(touching, lambda b: F.struct(F.greatest(b["start"] - s["start"], F.lit(0)).alias("start"), (b["end"] - s["start"]).alias("end")))
        rest = redact(F.substring(text, s["start"] + 1, s["end"] - s["start"]), inside, "")
        return F.when(F.size(touching) == 0, True).when(F.char_length(rest) < REST, False).otherwise(looks_random(rest))

    return found.withColumn("spans", F.array_sort(F.concat("base_spans", F.filter("spans", counts))))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of touching or overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
