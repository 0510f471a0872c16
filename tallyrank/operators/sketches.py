"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both merge
per-task sketches, so no task sees more than its own rows.

Heavy hitters use its frequent-items sketch (``approx_top_k``).  An estimate is
never below the true count and exceeds it by at most ``3.5 / tracked`` of all
occurrences, and not at all while there are no more than ``tracked`` items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75, 0.99]
#: Spark's own default for the items that a frequent-items sketch tracks.
LEAST_TRACKED = 10_000


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row with an estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def approx_distinct_by(df: DataFrame, group: str, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Per ``group``, an estimate of the distinct values of ``column``."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``q, value`` for each requested quantile of ``column``.

    Rank error is at most ``1 / accuracy`` of the row count.
    """
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("_values"))
    return summary.select(
        F.posexplode("_values").alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def heavy_hitters(
    items: DataFrame, column: str, min_share: float = 0.001, report_share: float = 0.00075
) -> DataFrame:
    """Items making up at least ``min_share`` of all occurrences, with estimates.

    Every item with at least ``min_share * T`` of the ``T`` occurrences is
    reported and no item with fewer than ``report_share * T``; estimates are never
    below the true count and exceed it by at most ``(min_share - report_share) * T``.
    The number of tracked items follows from that error bound.
    """
    if not 0 < report_share < min_share:
        raise ValueError("need 0 < report_share < min_share")
    # The sketch lists an item only if its count exceeds the error twice.
    error = min(min_share - report_share, min_share / 3)
    most = math.ceil(1 / report_share)
    tracked = max(LEAST_TRACKED, most, math.ceil(3.5 / error))
    found = items.select(F.col(column).alias("item")).agg(
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.inline("top").alias("item", "n")).filter(F.col("n") >= min_share * F.col("total")).select(
        F.col("item").alias(column), F.col("n").cast("bigint").alias("n")
    )
