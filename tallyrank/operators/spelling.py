"""Likely misspellings: rare words one edit away from a much more frequent word.

Comparing all words with all others would never end.  Instead each word is
listed under itself and under what is left without any one of its characters.
Words one edit apart, a swap of neighbours included, share such an entry.  For
very long words that list would be too large; they are listed under their two
outer parts, one of which an edit leaves as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many times as frequent the right spelling is, at least.
TIMES = 10
#: Words of more characters are listed by their outer parts.
LONG = 40


def letter_words(lines: DataFrame) -> DataFrame:
    """``word, n``: counts of the lower-cased runs of letters and combining marks."""
    words = lines.select(F.explode(F.regexp_extract_all("line", F.lit(r"([\p{L}\p{M}]+)"), F.lit(1))).alias("word"))
    return words.select(F.lower("word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _entries(word: Column) -> Column:
    size = F.length(word)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    # A pair is listed under the length of its shorter word; two characters between the parts keep a swap out of one of them.
    outer = F.transform(F.array(size - 1, size), lambda m: F.struct(m.alias("m"), F.floor(m / 2).cast("int").alias("half")))
    parts = F.flatten(F.transform(outer, lambda x: F.array(
        F.concat(x["m"], F.lit("<"), F.substr(word, F.lit(1), x["half"] - 1)), F.concat(x["m"], F.lit(">"), F.substr(word, size - x["half"] + 2)),
    )))
    # Words of LONG + 1 characters are listed both ways, as they may pair with either kind.
    few = F.when(size <= LONG + 1, F.array_append(shorter, word)).otherwise(F.array())
    return F.concat(few, F.when(size > LONG, parts).otherwise(F.array()))


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if adding, dropping or changing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    distance = F.levenshtein(a, b, 2)
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
    swap = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swap)


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, variant, n, variant_n``: pairs one edit apart, ``word`` at least ``TIMES`` times as frequent.

    ``counts`` holds ``word, n``.  Only words that are frequent enough to have a
    variant are listed on the one side, which leaves few of them.
    """
    frequent = counts.filter(F.col("n") >= TIMES).select("word", "n", F.explode(_entries(F.col("word"))).alias("entry"))
    rare = counts.select(F.col("word").alias("variant"), F.col("n").alias("variant_n"), F.explode(_entries(F.col("word"))).alias("entry"))
    pairs = rare.join(frequent, (rare["entry"] == frequent["entry"]) & (F.col("n") >= TIMES * F.col("variant_n")))
    pairs = pairs.select("word", "variant", "n", "variant_n").distinct()
    return pairs.filter(one_edit_apart(F.col("word"), F.col("variant")))
