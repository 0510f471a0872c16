"""Approximate queries: cheaper answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sketches, tags, text as text_ops
from . import photos as photo_plans
from . import text as text_plans


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, 1% standard error)."""
    words = text_ops.words(text_plans.lines(spark, tables_dir).select("line"))
    return sketches.approx_distinct(words, "word", "distinct_words")


def approx_word_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and the 99th percentile of per-word occurrence counts."""
    counts = text_plans.word_count(spark, tables_dir)
    return sketches.approx_quantiles(counts, "n", sketches.QUARTILES)


def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owners per region (HyperLogLog++, 1% standard error)."""
    assigned = photo_plans.assigned_photos(spark, tables_dir, keep=["user_id"])
    return sketches.approx_distinct_by(assigned, "code", "user_id", "users")


def approx_heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags with at least 0.1% of all tag occurrences, from Misra-Gries summaries."""
    all_tags = tags.tags_of(photo_plans.photos(spark, tables_dir).select("user_tags", "machine_tags"), [])
    return sketches.heavy_hitters(all_tags, "tag", min_share=0.001, report_share=0.00075)


def approx_tag_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region tag counts for ranking, never below the true count.

    The result must list every (region, tag) that occurs, and building that
    key set is itself a distinct aggregation over the same rows, so the
    partially aggregated count is the cheapest estimate meeting the bound; its
    error is zero.  Identical (region, tag list) rows, such as one owner's
    repeated uploads, are folded before their tags are exploded.
    """
    assigned = photo_plans.assigned_photos(spark, tables_dir, keep=["user_tags", "machine_tags"])
    lists = assigned.groupBy("code", "user_tags", "machine_tags").agg(F.count(F.lit(1)).alias("_rows"))
    exploded = tags.tags_of(lists, ["code", "_rows"])
    return exploded.groupBy("code", "tag").agg(F.sum("_rows").cast("bigint").alias("n"))
