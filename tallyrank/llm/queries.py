"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from . import byte_bpe, decontamination, language, licences, near_duplicates, near_vectors, repeated_passages, repetition, secrets, toxicity, whitening, word_runs

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Documents, on average, whose strings train the secret models.
SECRET_SAMPLE = 5000
#: Evidence that a string is random, for each pair of its characters.
SECRET_MARGIN = 1.0
TOXIC_FROM = 0.3
#: Texts with fewer words are too short to train on.
LEAST_WORDS = 50


def vocabulary(spark: SparkSession, folder: str | None = None) -> list[tuple[bytes, int]]:
    """The multilingual vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(spark, f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{VOCABULARY}")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def secret_ratios(docs: DataFrame, documents: int = SECRET_SAMPLE) -> list[float]:
    """Character model trained on the strings of about ``documents`` documents."""
    part = documents / max(1, docs.count())
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    return secrets.train(secrets.labelled_strings(sample))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of pattern matches, their digest, and all spans found."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_spans(docs, secret_ratios(docs), margin=SECRET_MARGIN)
    count = lambda rank: F.size(F.filter("base_spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.describe(F.col("base_spans")), 256).alias("base_sha256"), secrets.describe(F.col("spans")).alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shingle count and the smallest document of its near-copy group."""
    return near_duplicates.near_duplicates(load_table(spark, tables_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its number of links and the smallest vector of its group."""
    return near_vectors.near_vectors(load_table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score learnt from the labelled rows not held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    model = toxicity.train(docs.filter(~F.col("held_out")), load_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the bytes that earlier documents hold already, and a digest of the rest."""
    return repeated_passages.remove_repeated(load_table(spark, tables_dir, "documents")).drop("kept")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words shared with benchmark items, and whether they are too many."""
    return decontamination.contamination(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, learnt from the rows not held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language.train(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.label").alias("lang_pred"), F.col("found.score").alias("score"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence it is, and the licence notices among its lines."""
    return licences.find_licences(load_table(spark, tables_dir, "documents"), licences.known_licences(spark))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    docs = load_table(spark, tables_dir, "documents")
    return byte_bpe.token_digests(docs, vocabulary(spark))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, symbols and repetitions, and whether it is long and varied enough to keep.

    A document fails at once if it has fewer than ``LEAST_WORDS`` words or if
    more than half of them stand in repeated runs of three words.
    """
    docs = load_table(spark, tables_dir, "documents").select("doc_id", repetition.measure(F.col("text")).alias("found"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("found.n_words") < LEAST_WORDS) | (100 * F.col("found.n_repeat_words") > 50 * F.col("found.n_words"))
    return docs.select("doc_id", *[f"found.{c}" for c in counts], failed.alias("base_failed"), (~failed & repetition.varied(F.col("found"))).alias("kept"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest of them, and digests of all runs and of the text without them.

    The longest run is null without runs; ties go to the smallest start, then period.
    """
    found = docs.select("doc_id", word_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("below"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), (F.concat(r["period"].cast("string"), F.lit("\n"))))
    chosen = found.withColumn("best", best).withColumn("length", -F.col("best.below"))
    return chosen.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), "length", F.col("best.period").alias("period"),
        F.floor(1000 * F.col("length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and leading component: the whitened coordinate."""
    return whitening.whiten(load_table(spark, tables_dir, "embeddings"))
