"""Validation of raw delivered lines into typed tables plus a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.photos import PHOTO_FIELDS, record_fields
from ..sources.sales import SALE_FIELDS, sale_fields

PROVENANCE = ["received_at", "dump_file", "line_no"]

# M/D/YY H:MM, month first, two-digit year meaning 20YY.
SOLD_AT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$"
# A decimal with exactly two places.
PRICE_PATTERN = r"^-?\d+\.\d{2}$"


def split_dump_lines(dumps: DataFrame) -> DataFrame:
    """Dump lines with ``_fields`` (all tab-separated fields) and ``field_count``."""
    with_fields = dumps.withColumn("_fields", record_fields(F.col("record")))
    return with_fields.withColumn("field_count", F.size("_fields").cast("int"))


def valid_photo_records(split: DataFrame) -> DataFrame:
    """Lines with exactly 23 fields, as the 23 string columns plus provenance."""
    ok = split.filter(F.col("field_count") == len(PHOTO_FIELDS))
    return ok.select(
        *[F.col("_fields")[i].alias(name) for i, name in enumerate(PHOTO_FIELDS)],
        *PROVENANCE,
    )


def photo_quarantine(split: DataFrame) -> DataFrame:
    """Lines without exactly 23 fields: ``dump_file, line_no, field_count, record``."""
    return split.filter(F.col("field_count") != len(PHOTO_FIELDS)).select(
        "dump_file", "line_no", "field_count", "record"
    )


def latest_per_photo(records: DataFrame) -> DataFrame:
    """One row per ``photo_id``: latest ``received_at``, then dump file, then line.

    An aggregate (max of a struct led by the provenance), so a photo delivered
    many times is reduced on each task before the shuffle.
    """
    rest = [f for f in PHOTO_FIELDS if f != "photo_id"]
    pick = F.max(F.struct(*PROVENANCE, *rest)).alias("_v")
    best = records.groupBy("photo_id").agg(pick)
    return best.select("photo_id", *[F.col(f"_v.{f}").alias(f) for f in rest + PROVENANCE])


def parse_purchases(purchase_log: DataFrame) -> DataFrame:
    """Purchase lines with typed columns and ``reason`` (null when valid).

    A line is valid with exactly seven fields (trailing empty fields dropped),
    ``sold_at`` as M/D/YY H:MM (UTC, years 20YY) and ``price`` a decimal with
    two places.  Reasons: ``field_count``, ``bad_sold_at``, ``bad_price``.
    """
    fields = sale_fields(F.col("record"))
    parsed = purchase_log.select(
        "source_file", "line_no", "record",
        F.size(fields).alias("_n"),
        *[F.get(fields, i).alias(f"_{name}") for i, name in enumerate(SALE_FIELDS)],
    )
    when = F.col("_sold_at")

    def part(i: int):
        return F.regexp_extract(when, SOLD_AT_PATTERN, i).try_cast("int")

    sold_at = F.when(
        when.rlike(SOLD_AT_PATTERN),
        F.try_make_timestamp(part(3) + 2000, part(1), part(2), part(4), part(5), F.lit(0), F.lit("UTC")),
    )
    price = F.when(F.col("_price").rlike(PRICE_PATTERN), F.col("_price").try_cast("decimal(12,2)"))
    typed = parsed.withColumn("sold_at", sold_at).withColumn("price", price)
    reason = (
        F.when(F.col("_n") != len(SALE_FIELDS), F.lit("field_count"))
        .when(F.col("sold_at").isNull(), F.lit("bad_sold_at"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
    )
    return typed.withColumn("reason", reason)


def clean_purchases(parsed: DataFrame) -> DataFrame:
    """Valid purchase rows with typed columns, repeated records kept."""
    return parsed.filter(F.col("reason").isNull()).select(
        "source_file", "line_no", "sold_at",
        F.col("_product").alias("product"), "price",
        F.col("_payment_type").alias("payment_type"), F.col("_client").alias("client"),
        F.col("_city").alias("city"), F.col("_country").alias("country"),
    )


def purchase_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid purchase lines: ``source_file, line_no, record, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "record", "reason")
