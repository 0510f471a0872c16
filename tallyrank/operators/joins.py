"""Joins that suit hot keys and wide rows.

A table that was just aggregated by the join key is already partitioned by
it, so Spark joins it in place and adaptive execution cannot split the other
side: all rows of a hot key meet in one task.  Joining on a second key derived
from the first makes Spark shuffle both sides for the join, which is what its
skew handling (``spark.sql.adaptive.skewJoin``) needs to spread a hot key over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ensure_checkpoint_dir

_SECOND_KEY = "_second_key"


def join_per_key(rows: DataFrame, per_key: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``per_key`` (one row per key) on the columns ``on``."""
    second = F.xxhash64(*[F.col(c) for c in on])
    return (
        rows.withColumn(_SECOND_KEY, second)
        .join(per_key.withColumn(_SECOND_KEY, second), [*on, _SECOND_KEY], how)
        .drop(_SECOND_KEY)
    )


#: Ids of this many rows (8 bytes each) may be sent to every executor.
BROADCAST_IDS = 2_000_000


def keep_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose id is among ``ids`` (one column of numbers), or not with ``left_anti``.

    The ids are saved and counted first: a few are sent to all tasks, so that
    wide rows stay where they are; more are joined by a shuffle.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    ids = ids.distinct().checkpoint(eager=True)
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, ids.columns[0], how)
