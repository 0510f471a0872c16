"""Photo metadata records: the 23 tab-separated fields of a photo listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.strings import drop_one_trailing_cr, split_keeping_all

# The 23 fields of a photo record, in file order.
PHOTO_FIELDS = [
    "photo_id",
    "user_id",
    "user_nickname",
    "date_taken",
    "date_uploaded",
    "capture_device",
    "title",
    "description",
    "user_tags",
    "machine_tags",
    "longitude",
    "latitude",
    "accuracy",
    "page_url",
    "download_url",
    "license_name",
    "license_url",
    "server_id",
    "farm_id",
    "secret",
    "secret_original",
    "extension_original",
    "media_marker",
]


def record_fields(record: Column) -> Column:
    """All tab-separated fields of a raw record, one trailing CR removed."""
    return split_keeping_all(drop_one_trailing_cr(record), "\t")


def read_photos(dump_lines: DataFrame, record: str = "record") -> DataFrame:
    """Split raw photo lines into the 23 named string fields.

    Fields are neither trimmed nor decoded.  A short line leaves its missing
    fields null instead of failing; fields past the 23rd are ignored.  Every
    column other than ``record`` is carried along (for dumps: ``dump_file`` and
    ``line_no``).
    """
    keep = [c for c in dump_lines.columns if c != record]
    with_fields = dump_lines.withColumn("_fields", record_fields(F.col(record)))
    return with_fields.select(
        *keep,
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(PHOTO_FIELDS)],
    )


def scan_photo_files(spark, path: str) -> DataFrame:
    """The 23 fields of every line of tab-separated photo files, without positions.

    Cheaper than ``read_photo_files`` where no line numbers are needed.  Missing
    fields of short lines are null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("record"))
    return read_photos(lines)


def read_photo_files(spark, path: str) -> DataFrame:
    """Scan tab-separated photo files into ``file_name, line_no`` and the 23 fields.

    Files have no header or quoting; one record per line.
    """
    from .lines import number_lines

    lines = number_lines(spark, path).select("file_name", "line_no", F.col("line").alias("record"))
    return read_photos(lines)
