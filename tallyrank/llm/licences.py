"""Known licence texts, found by the digest of their canonical form.

Case, punctuation, spacing, copyright lines, equivalent spellings and the names
of the parties do not change a licence.  With these normalised, a text that is a
licence has the same SHA-256 digest as the known text, so one hash join finds
it.  The whole document is looked up, and so are runs of its lines, however they
are wrapped: notices and licences at the head of a file stand on lines of their
own.  ``licence_texts.jsonl`` holds the known texts and where they come from.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equivalent spellings in lower-case text: a sign that one may be there, its pattern and the common form.
SPELLINGS = [
    ("licence", r"\blicence", "license"),
    ("sub", r"\bsub-?licen[cs]e", "sublicense"),
    ("non-", r"\bnon-\W*commercial", "noncommercial"),
    ("://", r"https?://(?:www\.)?", ""),
    ("&", "&", " and "),
    # The parties that BSD-like texts name, the numbers of their clauses, and the address in older GNU texts.
    ("neither", r"neither\W+the\W+names?\W+of\b.{1,200}?\bnor\W+the\W+names\W+of\b.{1,100}?\bcontributors\b", "neither the name of the holder nor its contributors"),
    ("provided", r"\bprovided\W+by\b.{1,200}?\bas\W+is\b", "provided by the holder as is"),
    ("liable", r"\bin\W+no\W+event\W+shall\b.{1,200}?\bbe\W+liable\b", "in no event shall the holder be liable"),
    ("redistributions", r"\b\d[.)]\W+(?=redistributions\b|neither\b)", ""),
    ("foundation", r"\b(?:51\W+franklin|59\W+temple|675\W+mass)\b.{1,60}?\busa\b", ""),
]
#: Words that follow "copyright" within the sentences of licences, where a line may begin with it.
_IN_PROSE = "also|and|are|disclaimer|doctrines|holders?|if|in|interest|laws?|licen[cs]es?|line|notices?|of|on|or|owners?|ownership|patent|permission|resulting|statement|the\\W+(?:library|program|software)|those|treaty"
COPYRIGHT_LINE = rf"(?m)^\W*(?:copyright\b(?![-.,;)\"'”]|\s*$|\s+(?:{_IN_PROSE})\b)|\(c\)(?=[^\n]*\d{{4}})|©|all rights reserved)[^\n]*$"
PHRASES = ["Licensed under", "Released under", "Distributed under", "Available under"] + [
    f"This {what} is {how} under" for what in ("work", "project", "software", "program", "library", "package") for how in ("licensed", "released", "distributed")
]


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of known licences, and of the notices that name one.

    Licences are listed with and without their titles and appendices, names in
    the sentences and tags that usually state them.
    """
    out = []
    for row in map(json.loads, (files(__package__) / "licence_texts.jsonl").read_text("utf-8").splitlines()):
        licence = row["licence"]
        if "names" in row:
            out.append((licence, f"SPDX-License-Identifier: {licence}"))
            out += [(licence, f"{phrase} {the}{name}.") for name in row["names"] for phrase in PHRASES for the in ("", "the ")]
            continue
        texts = [row["text"]] + [row["text"].split(ending)[0] for ending in row.get("endings", [])]
        out += [(licence, start + text) for start in [f"{title}\n\n" for title in row.get("titles", [])] + [""] for text in texts]
    return out


KNOWN = known_texts()


def _where(signs: list[str], pattern: str, common: str):
    """Replace ``pattern`` in a text that holds one of ``signs``; searching for these is cheap."""

    def step(text: Column) -> Column:
        present = reduce(Column.__or__, [F.contains(text, F.lit(s)) for s in signs])
        return F.when(present, F.regexp_replace(text, pattern, common)).otherwise(text)

    return step


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form: words parted by single spaces."""
    out = F.array(F.lower(text))
    steps = [_where(["copyright", "©", "(c)", "all rights"], COPYRIGHT_LINE, "")]
    for step in steps + [_where([sign], f"(?s){pattern}", common) for sign, pattern, common in SPELLINGS]:
        out = F.transform(out, step)
    out = F.transform(out, lambda t: F.regexp_replace(F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n"))
    return F.split(F.trim(F.get(out, F.lit(0))), "\n")


def _digest(lines: Column) -> Column:
    return F.sha2(F.array_join(F.array_remove(lines, ""), " "), 256)


def _start(line: Column) -> Column:
    return F.substring_index(line, " ", 2)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, licence, start, length`` of known texts, by default ``KNOWN``; each digest once.

    ``start`` is the canonical text's first two words, ``length`` its characters.
    """
    rows = spark.createDataFrame(KNOWN if texts is None else texts, "licence string, text string")
    text = rows.select("licence", F.array_join(F.array_remove(canonical_lines(F.col("text")), ""), " ").alias("text"))
    return text.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("licence").alias("licence"), F.min(_start(F.col("text"))).alias("start"), F.min(F.char_length("text")).alias("length")
    )


def _runs(lines: Column, lengths: dict[str, list[int]]) -> Column:
    """Digests of the runs of lines that begin and are as long as a known text.

    A text of n characters has fewer than n / 2 + 1 lines, so no longer run is joined.
    """
    by_start = F.from_json(F.lit(json.dumps(lengths)), "map<string, array<int>>")
    most = max((n for known in lengths.values() for n in known), default=0) // 2 + 1

    def digests(i: Column) -> Column:
        run = F.array_join(F.slice(lines, i, F.lit(most)), "\n")
        ends = F.filter(F.element_at(by_start, _start(F.get(lines, i - 1))), lambda n: F.substring(run, n + 1, F.lit(1)).isin("", "\n"))
        return F.transform(ends, lambda n: F.sha2(F.translate(F.substring(run, F.lit(1), n), "\n", " "), 256))

    places = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: _start(F.get(lines, i - 1)).isin(list(lengths)))
    return F.when(F.size(lines) > 0, F.array_distinct(F.flatten(F.transform(places, digests))))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, digest, licence, notices`` of every document.

    ``digest`` is that of the whole canonical text, ``licence`` the known
    licence it equals, or null; ``notices`` lists the licences whose text is one
    of the document's lines or several in a row but not all, each once and
    sorted.  The first line of a notice has two words at least.  A null text
    counts as empty and matches nothing.  ``known`` is joined by digest; only
    its different starts and lengths reach the driver.
    """
    lengths = {r.start: sorted(r.lengths) for r in known.groupBy("start").agg(F.collect_set("length").alias("lengths")).collect()}
    lines = docs.select(F.col(id_col).alias("id"), F.array_remove(canonical_lines(F.coalesce(F.col(text_col), F.lit(""))), "").alias("lines"))
    per_doc = lines.select("id", F.size("lines").alias("n"), _digest(F.col("lines")).alias("digest"), _runs(F.col("lines"), lengths).alias("parts"))
    parts = per_doc.select("id", F.explode(F.when(F.col("n") > 1, F.array_remove("parts", F.col("digest"))).otherwise(F.col("parts"))).alias("digest"))
    notices = parts.join(known, "digest").groupBy("id").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = per_doc.select("id", "digest").join(known, "digest", "left")
    none = F.array().cast("array<string>")
    return whole.join(notices, "id", "left").select(F.col("id").alias(id_col), "digest", "licence", F.coalesce("notices", none).alias("notices"))
