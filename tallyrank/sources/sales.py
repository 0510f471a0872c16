"""Purchase records: seven semicolon-separated fields, no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.strings import drop_one_trailing_cr, split_dropping_trailing

# The seven fields of a purchase record, in file order.
SALE_FIELDS = ["sold_at", "product", "price", "payment_type", "client", "city", "country"]


def sale_fields(record: Column) -> Column:
    """Fields of a purchase record, trailing empty fields dropped."""
    return split_dropping_trailing(record, ";")


def read_sales(purchase_log: DataFrame, record: str = "record") -> DataFrame:
    """Split raw purchase lines into the seven named string fields.

    Missing fields are null and extra fields are ignored; ``fields`` holds the
    number of fields found (an empty line has one).  Other input columns, such
    as ``source_file`` and ``line_no``, are carried along.
    """
    keep = [c for c in purchase_log.columns if c != record]
    with_fields = purchase_log.withColumn("_fields", sale_fields(F.col(record)))
    return with_fields.select(
        *keep,
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(SALE_FIELDS)],
        F.size("_fields").alias("fields"),
    )


def complete_sales(purchase_log: DataFrame) -> DataFrame:
    """Purchase rows with all seven fields; shorter records are skipped.

    Only ``product``, ``client`` and ``country`` are projected, so the parquet
    scan reads just the record column.
    """
    parsed = read_sales(purchase_log.select("record"))
    return parsed.filter(F.col("fields") >= 7).select("product", "client", "country")


def scan_sales_files(spark, path: str) -> DataFrame:
    """``product, client, country`` of the complete lines of purchase files, without positions.

    One trailing carriage return is removed from each line; short lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return complete_sales(lines.select(drop_one_trailing_cr(F.col("value")).alias("record")))


def read_sales_files(spark, path: str) -> DataFrame:
    """Scan semicolon-separated purchase files into ``source_file, line_no, record``.

    The result feeds ``read_sales``, ``complete_sales`` and the purchase
    queries exactly as the stored purchase log does.
    """
    from .lines import number_lines

    return number_lines(spark, path).select(
        F.col("file_name").alias("source_file"), "line_no", F.col("line").alias("record")
    )
