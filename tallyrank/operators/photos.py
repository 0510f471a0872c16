"""Photo listing audits: duplicates, deduplication and per-region profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.photos import PHOTO_FIELDS


def _row_digest() -> F.Column:
    # A 96-bit fingerprint of all 23 fields from two independent hashes.
    # Versions are only compared within one photo id, among a handful of
    # rows, so a collision is practically impossible, and only the id and the
    # fingerprint are shuffled instead of whole rows.
    return F.struct(F.xxhash64(*PHOTO_FIELDS).alias("h64"), F.hash(*PHOTO_FIELDS).alias("h32"))


def photo_duplicates(photos: DataFrame) -> DataFrame:
    """``photo_id, rows, versions`` for ids listed more than once."""
    per_version = photos.groupBy("photo_id", _row_digest().alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_version.groupBy("photo_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.filter(F.col("rows") > 1)


def latest_photo_version(photos: DataFrame) -> DataFrame:
    """One row per ``photo_id`` with all 23 fields.

    Exact copies collapse.  Among differing versions nothing says which is
    newer; the kept one is the version with the greatest ``date_uploaded``,
    then the greatest remaining fields, so the choice is deterministic.
    """
    rest = [f for f in PHOTO_FIELDS if f not in ("photo_id", "date_uploaded")]
    pick = F.max(F.struct("date_uploaded", *rest)).alias("_v")
    best = photos.groupBy("photo_id").agg(pick)
    return best.select(*[F.col("photo_id") if f == "photo_id" else F.col(f"_v.{f}").alias(f) for f in PHOTO_FIELDS])


def media_type_by_country(assigned: DataFrame) -> DataFrame:
    """``code, media_marker, n`` over region-assigned rows."""
    return assigned.groupBy("code", "media_marker").agg(F.count(F.lit(1)).alias("n"))


def photos_per_country(assigned: DataFrame) -> DataFrame:
    """``code, rows, photos``: matched rows and distinct photo ids per region."""
    return assigned.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("photo_id").alias("photos")
    )


def users_per_country(assigned: DataFrame) -> DataFrame:
    """``code, users``: distinct owners per region."""
    return assigned.groupBy("code").agg(F.countDistinct("user_id").alias("users"))


def sample_per_region(assigned: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of each region's rows, and at least one per region.

    A row is kept when a hash of its content and ``seed`` falls below
    ``fraction``; each region also keeps its row with the smallest hash, so a
    small region is never left out.  The hash makes the sample repeatable when
    tasks are retried.  The per-region minimum table holds one row per region,
    bounded by the region table, and is broadcast.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    content = [c for c in assigned.columns]
    h = F.xxhash64(F.lit(seed), *content)
    # Map the 64-bit hash to [0, 1).
    u = (F.col("_h").cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    hashed = assigned.withColumn("_h", h)
    floor_per_region = hashed.groupBy("code").agg(F.min("_h").alias("_min_h"))
    joined = hashed.join(F.broadcast(floor_per_region), "code")
    return joined.filter((u < fraction) | (F.col("_h") == F.col("_min_h"))).select(*assigned.columns)
