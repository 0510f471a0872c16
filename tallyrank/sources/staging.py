"""Saved intermediate tables that later stages read instead of recomputing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def require_new(spark: SparkSession, *paths: str) -> None:
    """Fail if something is at one of the paths, before any work is done."""
    for path in paths:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
            raise AnalysisException(message=f"{path} exists")


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: a later stage, or a restarted run, needs
    only the written files.  An existing location is an error.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_and_free(df: DataFrame, path: str) -> DataFrame:
    """``stage_table``; the shuffle files of ``df`` go as soon as it is written.

    Otherwise they stay on the executors' disks until the driver happens to
    collect its garbage.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        return stage_table(df, path)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


#: Bytes of rows that Spark hands to a Python worker at once within ``small_batches``.
BATCH_BYTES = 1 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python about a megabyte at a time.

    Spark counts 10,000 rows to a batch otherwise.  With long texts that is tens
    of megabytes, held several times over by each task outside the JVM's heap.
    A limit that the session has set itself stays in force.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def staged_table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet write (``_SUCCESS`` marker) is at ``path``."""
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))
