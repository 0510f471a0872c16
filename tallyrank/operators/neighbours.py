"""The row before each row of its group, however large the group is.

A plain ``lag`` over a window gathers a group in one task.  Here the rows are
sorted over all tasks first; the row before is then in the same partition,
except for each partition's first row, which takes the last row of the
partition before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ensure_checkpoint_dir


def with_previous(rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``previous_<column>`` from the row before in its group; null in a group's first row.

    ``order_by`` should be a total order within a group, up to equal rows.
    Rows are saved to the checkpoint folder once, in order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*group_by, *order_by).checkpoint(eager=True)
    carried = F.struct(*group_by, *columns)
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    # One row per partition of the sort; a few thousand even for very large inputs.
    ends = placed.groupBy("_part").agg(F.max_by(carried, "_at").alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_end"))
    before = F.lag(carried).over(Window.partitionBy("_part").orderBy("_at"))
    linked = placed.withColumn("_before", before).join(F.broadcast(ends), "_part")
    linked = linked.withColumn("_before", F.coalesce("_before", "_end"))
    same = F.lit(True)
    for name in group_by:
        same = same & F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    return linked.select(*rows.columns, *[F.when(same, F.col(f"_before.{c}")).alias(f"previous_{c}") for c in columns])
