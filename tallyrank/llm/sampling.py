"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """At most about ``size`` rows, in equal parts for each value of ``label``.

    Rows are picked by a hash of ``key``, so the same table gives the same
    sample.  The labels are counted over all rows; each label's share follows
    from its count, so no task has to gather or rank a label's rows.
    """
    counts = rows.groupBy(label).count()
    share = (size / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("_share")
    wanted = counts.crossJoin(F.broadcast(counts.agg(share))).select(label, (F.col("_share") / F.col("count")).alias("_part"))
    spot = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_003)) / F.lit(1_000_003)
    return rows.join(F.broadcast(wanted), label).filter(spot < F.col("_part")).drop("_part")
