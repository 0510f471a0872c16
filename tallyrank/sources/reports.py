"""Text reports: ``key<TAB>value`` lines, as one sorted file or as sorted shards.

Keys sort in ascending byte order of their UTF-8 (Spark's string order), so
upper case precedes lower case.  Writing into an existing location is an
error, as with Spark's default save mode.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .lines import number_lines
from .staging import require_new
from .tables import ensure_checkpoint_dir, new_location


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def report_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``; null parts are written as empty text."""
    return F.concat(F.coalesce(_text(key), F.lit("")), F.lit("\t"), F.coalesce(_text(value), F.lit("")))


def write_report(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    order_by: list[Column | str] | None = None,
) -> None:
    """Write ``df`` as one text file of ``key<TAB>value`` lines, sorted.

    Rows are ordered by ``order_by`` (default: the key).  The sort runs in
    parallel over range partitions and is saved to the checkpoint folder; a
    single task then streams the already ordered partitions into the one file,
    so no task sorts the whole table.
    """
    require_new(df.sparkSession, path)
    ordering = order_by if order_by is not None else [key]
    ensure_checkpoint_dir(df.sparkSession)
    lines = df.select(*[(_sort_key(c)).alias(f"_k{i}") for i, c in enumerate(ordering)],
                      report_line(key, value).alias("value"))
    ordered = lines.orderBy(*[f"_k{i}" for i in range(len(ordering))])
    staged = ordered.checkpoint(eager=True)
    staged.select("value").coalesce(1).write.text(path)


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def write_sharded(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    shards: int = 3,
) -> None:
    """Write ``df`` as exactly ``shards`` text files, each key in one shard.

    A key's hash picks its shard, and each shard is sorted by key.  The sort of
    a shard runs in parallel over range partitions and is saved to the
    checkpoint folder; its writer then only streams the ordered partitions into
    the file.  Shard ``i`` is the file whose name starts with ``part-0000i``; a
    shard that receives no key is still written, as an empty file.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = df.sparkSession
    require_new(spark, path)
    ensure_checkpoint_dir(spark)
    key_col = _sort_key(key)
    lines = df.select(
        F.pmod(F.xxhash64(key_col), F.lit(shards)).cast("int").alias("_shard"), key_col.alias("_k"), report_line(key, value).alias("value")
    )
    folder = new_location(spark, "shards")
    lines.write.partitionBy("_shard").parquet(folder)
    dealt = spark.read.schema(lines.schema).parquet(folder)
    # Spark would merge single partitions into one; the empty end keeps them apart.
    written = [dealt.filter(F.col("_shard") == i).orderBy("_k").checkpoint(eager=True).select("value").coalesce(1) for i in range(shards)]
    written.append(spark.range(0).select(F.col("id").cast("string").alias("value")))
    reduce(DataFrame.union, written).write.text(path)
    _fill_missing_shards(spark, path, shards)


def _fill_missing_shards(spark: SparkSession, path: str, shards: int) -> None:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    present = set()
    for status in fs.listStatus(hadoop_path):
        match = re.match(r"part-(\d+)", status.getPath().getName())
        if match:
            present.add(int(match.group(1)))
    for shard in range(shards):
        if shard not in present:
            empty = jvm.org.apache.hadoop.fs.Path(path, f"part-{shard:05d}-empty.txt")
            fs.create(empty, False).close()


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as ``line_no, line`` in file order."""
    return number_lines(spark, path).select("line_no", "line")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read written shards back as ``shard, line_no, line``."""
    numbered = number_lines(spark, path)
    return numbered.select(
        F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int").alias("shard"),
        "line_no",
        "line",
    )
