"""Prepares a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on.  ``run`` saves every stage's result as Parquet in the shared checkpoint
folder and reads it back for the next, so a lost executor costs one stage's
tasks at most.  All stages but the last return the columns of ``documents``;
other columns that their input has are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm import byte_bpe, decontamination, language, near_duplicates, secrets
from tallyrank.llm.queries import SECRET_MARGIN, secret_ratios, vocabulary
from tallyrank.operators.joins import keep_ids
from tallyrank.sources.staging import small_batches, stage_table
from tallyrank.sources.tables import load_table, new_location


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language, and fill in missing values of ``lang``.

    Null and empty texts and those without a letter go.  The others keep their
    ``lang``; where it is null they get the predicted one, or stay null if no
    text has a label to learn languages from.
    """
    model = language.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # As a generator's output the languages are predicted once, not at every use.
    found = F.struct(F.struct("*").alias("row"), language.predict(F.col("text"), model)["label"].alias("label"))
    known = docs.select(F.inline(F.array(found))).filter(F.col("label") != language.UNDETERMINED)
    new = {"lang": F.coalesce("row.lang", "label")}
    return known.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_ids(docs, near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = decontamination.contamination(docs, load_table(spark, tables_dir, "benchmark"))
    return keep_ids(docs, found.filter("contaminated").select("doc_id"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret in the texts by a mark; ``n_chars`` follows the text."""
    found = secrets.find_spans(docs.select("doc_id", "text", F.struct("*").alias("row")), secret_ratios(docs), margin=SECRET_MARGIN)
    clean = found.select("row", F.size("spans").alias("n"), secrets.redact(F.col("text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        length = F.char_length("clean").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n") > 0, length).otherwise(F.col("row.n_chars"))
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, intact``: token ids as bytes, and whether they decode to the text."""
    coded = docs.select("doc_id", "text", byte_bpe.encode(F.col("text"), vocabulary(spark)).alias("coded"))
    intact = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.col("coded.ids").alias("ids"), intact.alias("intact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = load_table(spark, tables_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = stage_table(stage(spark, docs, tables_dir), new_location(spark, "corpus-stage"))
    return docs
