"""Per-group ranking with a total order.

``row_number`` over a window with a ``rank <= k`` filter lets Spark plan a
``WindowGroupLimit`` on both sides of the shuffle, so each task keeps at most
``k`` rows per group before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ensure_checkpoint_dir

# Largest offset table (one row per partition and group) that is broadcast.
BROADCAST_OFFSETS = 1_000_000
_POSITION_BITS = (1 << 33) - 1


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank`` per group in ``order_by`` order; keep ranks <= ``k``.

    ``order_by`` must be a total order within a group so ranks are unique and
    independent of partitioning.
    """
    if k is not None and k <= 0:
        raise ValueError("k must be positive")
    window = Window.partitionBy(*group_by).orderBy(*order_by) if group_by else Window.orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def rank_all_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Rank every row within its group without gathering a group in one task.

    Same result as ``rank_within`` with no cut.  The rows are sorted globally
    by group and order (range partitioning splits a hot group over many
    tasks) and saved to the checkpoint folder; a row's rank is its position in
    its partition plus the rows its group has in earlier partitions.  Only a
    table of one row per (partition, group) is combined across partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(g) for g in group_by], *order_by).checkpoint(eager=True)
    placed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))
    )
    earlier = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        placed.groupBy("_pid", *group_by)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
        .checkpoint(eager=True)
    )
    side = F.broadcast(spans) if spans.count() <= BROADCAST_OFFSETS else spans
    ranked = placed.join(side, ["_pid", *group_by]).withColumn(
        rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_pid", "_pos", "_first", "_before")


def top_k_overall(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order_by`` order, with their rank.

    Spark plans this as a distributed top-k (``TakeOrderedAndProject``); only
    ``k`` rows per task reach the final merge.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order_by).limit(k)
    return rank_within(top, [], order_by, rank_col=rank_col)


def top_one_per_group(df: DataFrame, group_by: Sequence[str], best: Column, fields: Sequence[str]) -> DataFrame:
    """One row per group: the ``fields`` of the row with the smallest ``best`` value.

    An aggregate (``min`` of a struct) instead of a window, so rows of a hot
    group are reduced on every task before the shuffle.
    """
    pick = F.min(F.struct(best.alias("_best"), *[F.col(f) for f in fields])).alias("_pick")
    grouped = df.groupBy(*group_by).agg(pick)
    return grouped.select(*group_by, *[F.col(f"_pick.{f}").alias(f) for f in fields])
