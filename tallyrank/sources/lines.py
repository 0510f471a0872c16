"""Line sources: the book table and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.strings import drop_one_trailing_cr
from .tables import ensure_checkpoint_dir


def read_lines(book_lines: DataFrame) -> DataFrame:
    """One row per stored line: ``book, line_no, line``, one trailing CR removed.

    Empty lines and lines of spaces are kept; nothing else changes.
    """
    return book_lines.select("book", "line_no", drop_one_trailing_cr(F.col("line")).alias("line"))


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into ``book, line`` rows when positions are not needed.

    ``book`` is the file's name.  One trailing carriage return is removed;
    empty lines are kept.  Cheaper than ``read_text_files`` (no numbering).
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("book"),
        drop_one_trailing_cr(F.col("value")).alias("line"),
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into ``book, line_no, line`` rows, keeping empty lines.

    ``book`` is the file name and ``line_no`` the 1-based position in the file,
    computed without funnelling a file through one task (see ``number_lines``).
    """
    numbered = number_lines(spark, path)
    return numbered.select(
        F.col("file_name").alias("book"),
        "line_no",
        drop_one_trailing_cr(F.col("line")).alias("line"),
    )


# Largest per-split offset table that is broadcast (one row per input split).
BROADCAST_SPLITS = 1_000_000


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_path, file_name, line_no, line`` in file order.

    Each input split is read in order and ``monotonically_increasing_id``
    numbers a task's rows consecutively, so a line's position is the number of
    lines in earlier splits of its file plus its distance from the first line
    of its own split.  Only a table of one row per split (its line count and
    first id) is computed and joined back; it is checkpointed, counted and
    broadcast when within ``BROADCAST_SPLITS``, so the lines themselves are
    never shuffled.  The lines are saved with their ids first: a second scan
    could be split differently.  Only a line feed ends a line.
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        raw.groupBy("file_path", "block_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .drop("lines")
        .checkpoint(eager=True)
    )
    side = F.broadcast(splits) if splits.count() <= BROADCAST_SPLITS else splits
    return raw.join(side, ["file_path", "block_start"]).select(
        "file_path",
        "file_name",
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).cast("bigint").alias("line_no"),
        "line",
    )
