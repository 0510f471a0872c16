"""A changelog sink for streaming aggregates, safe across restarts.

Each micro-batch appends its updated rows under
``<output>/<part>/batch_id=<b>/attempt=<uuid>``.  Structured Streaming replays
a batch with the same rows after a restart, so a replay only adds an identical
attempt; nothing is overwritten or deleted.  The current table is the row with
the highest ``batch_id`` per key.

``compact`` folds every complete batch into a snapshot under
``<output>/<part>-snapshots/upto=<b>/attempt=<uuid>``; readers start from the
newest complete snapshot and add only the batches after it, so reading cost
stops growing with the number of batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, output: str, part: str, batch_id: int) -> str:
    """Write one micro-batch's rows; return the attempt folder."""
    path = f"{output}/{part}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def read_changes(spark: SparkSession, output: str, part: str) -> DataFrame | None:
    """All written rows of ``part`` with their ``batch_id``; None before any batch."""
    path = f"{output}/{part}"
    if not _exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path).drop("attempt")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _complete_folders(spark: SparkSession, path: str, key: str) -> dict[int, str]:
    """``{number: attempt folder}`` for ``<key>=<number>`` folders with a finished attempt."""
    root, fs = _fs(spark, path)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    for entry in fs.listStatus(root):
        match = re.fullmatch(rf"{key}=(\d+)", entry.getPath().getName())
        if not match or not entry.isDirectory():
            continue
        for attempt in fs.listStatus(entry.getPath()):
            marker = spark._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            if attempt.isDirectory() and fs.exists(marker):
                found[int(match.group(1))] = attempt.getPath().toString()
                break
    return found


def current_changes(spark: SparkSession, output: str, part: str) -> DataFrame | None:
    """Rows with ``batch_id``: the newest snapshot (at its batch) plus later batches."""
    changes = read_changes(spark, output, part)
    snapshots = _complete_folders(spark, f"{output}/{part}-snapshots", "upto")
    if not snapshots:
        return changes
    upto = max(snapshots)
    snapshot = spark.read.parquet(snapshots[upto]).withColumn("batch_id", F.lit(upto).cast("long"))
    if changes is None:
        return snapshot
    later = changes.filter(F.col("batch_id") > upto).withColumn("batch_id", F.col("batch_id").cast("long"))
    return snapshot.unionByName(later.select(*snapshot.columns))


def compact(spark: SparkSession, output: str, part: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the newest snapshot and all complete batches into a new snapshot.

    ``fold`` turns rows with ``batch_id`` into the current table (one row per
    key).  Only batches with a finished attempt are covered; batches run one
    after another, so every earlier batch is finished too.  Returns the batch
    the snapshot reaches, or None when there is nothing to fold.
    """
    complete = _complete_folders(spark, f"{output}/{part}", "batch_id")
    if not complete:
        return None
    upto = max(complete)
    rows = current_changes(spark, output, part)
    rows = rows.filter(F.col("batch_id") <= upto)
    fold(rows).write.parquet(f"{output}/{part}-snapshots/upto={upto}/attempt={uuid.uuid4().hex}")
    return upto


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest ``batch_id`` (replayed copies are equal)."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_batch(spark: SparkSession, output: str, part: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch of ``part`` (below ``before`` when given).

    Batches run one after another, so the batch just before ``before`` is
    read directly when it was published; only otherwise are all published
    batches listed.
    """
    if before is not None:
        previous = f"{output}/{part}/batch_id={before - 1}"
        if _exists(spark, previous):
            return spark.read.parquet(previous).drop("attempt").distinct()
    changes = read_changes(spark, output, part)
    if changes is None:
        return None
    ids = changes.select("batch_id").distinct()
    if before is not None:
        ids = ids.filter(F.col("batch_id") < before)
    newest = ids.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return changes.filter(F.col("batch_id") == newest).drop("batch_id").distinct()


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
