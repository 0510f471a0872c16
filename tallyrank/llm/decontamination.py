"""Benchmark passages in documents, found by winnowed word fingerprints.

Words are runs of ASCII letters and digits and all other non-ASCII characters,
with A to Z lowered.  A benchmark item's windows are its runs of ``SPAN``
words; an item with fewer words is one window.  A document word is hit if it
lies in an occurrence of any window.

Every run of ``WINDOW`` consecutive hashes of ``GRAM`` words keeps its smallest
one (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003), so a shared
span of ``SPAN`` words always leaves a common fingerprint.  Documents and items
meet on fingerprints; in the documents found, the hits are extended to whole
windows by two 64-bit hashes of their words.  Items too short for the guarantee
are looked up by their own length in all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators.joins import keep_ids

SPAN = 13
GRAM = 5
WINDOW = SPAN - GRAM + 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _runs(items: Column, length: int, value) -> Column:
    """``value(start)`` for each run of ``length`` items; none if there are fewer."""
    return F.when(F.size(items) >= length, F.transform(F.sequence(F.lit(1), F.size(items) - length + 1), value)).otherwise(F.array())


def _fingerprints(rows: DataFrame, id_col: str) -> DataFrame:
    """``id, fingerprint``: the distinct winnowed hashes of each row's ``words``."""
    hashed = rows.select(id_col, _runs(F.col("words"), GRAM, lambda i: F.xxhash64(F.slice("words", i, GRAM))).alias("grams"))
    kept = hashed.select(id_col, _runs(F.col("grams"), WINDOW, lambda i: F.array_min(F.slice("grams", i, WINDOW))).alias("kept"))
    return kept.select(id_col, F.explode(F.array_distinct("kept")).alias("fingerprint"))


def _windows(rows: DataFrame, id_col: str, length: int) -> DataFrame:
    """``id, start, length, key1, key2`` of every run of ``length`` words."""
    keys = _runs(
        F.col("words"), length,
        lambda i: F.struct(F.xxhash64(F.slice("words", i, length)).alias("key1"), F.xxhash64(F.lit(length), F.slice("words", i, length)).alias("key2")),
    )
    return rows.select(id_col, F.posexplode(keys).alias("start", "key")).select(id_col, "start", F.lit(length).alias("length"), "key.*")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``id, n_words, n_hit, n_items, items_sha256, contaminated`` of every document.

    ``n_items`` counts the items with an occurring window, and the digest is
    over their ids, sorted as strings and joined by commas.  A document is
    contaminated if at least a twentieth of its words are hit.  Repeated items
    count once for each id; null texts have no words; an empty benchmark hits
    nothing; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN)).alias("n")).distinct().collect()]  # 13 at most

    hits = None
    for length in lengths:
        rows, wanted = texts, items.filter(F.size("words") == length if length < SPAN else F.size("words") >= SPAN)
        if length == SPAN:
            shared = _fingerprints(wanted, "item").select("fingerprint").distinct()
            rows = keep_ids(texts, _fingerprints(texts, "id").join(shared, "fingerprint").select("id"))
        keyed = _windows(wanted, "item", length).groupBy("key1", "key2").agg(F.collect_set("item").alias("items"))
        part = _windows(rows, "id", length).join(keyed, ["key1", "key2"]).select("id", "start", "length", "items")
        hits = part if hits is None else hits.unionByName(part)
    if hits is None:
        hits = texts.select("id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array(F.lit("")).alias("items")).limit(0)

    before = Window.partitionBy("id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    new = hits.withColumn("new", F.greatest(covered, F.lit(0)))
    # Items are collected as a set of sets: passages repeat in long documents.
    per_doc = new.groupBy("id").agg(
        F.sum("new").cast("long").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    out = texts.select("id", F.size("words").cast("long").alias("n_words")).join(per_doc, "id", "left")
    n_hit, found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array())
    return out.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
