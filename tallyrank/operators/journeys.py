"""Where photographers went: moves between regions, and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import taken_seconds
from .neighbours import with_previous

#: A longer time without a photo ends a trip.
TRIP_GAP_SECONDS = 24 * 3600


def travel_flows(assigned: DataFrame) -> DataFrame:
    """``from_code, to_code, moves, users``: changes of region between an owner's successive photos.

    Photos are ordered by the time taken, then ``photo_id``, then ``code``; rows
    without a usable time are skipped.  Copies of a row stand next to each other
    in the same region, so they add no move.
    """
    timed = assigned.select("user_id", taken_seconds(F.col("date_taken")).alias("at"), "photo_id", "code").filter("at IS NOT NULL")
    steps = with_previous(timed, ["user_id"], ["at", "photo_id", "code"], ["code"]).filter("previous_code <> code")
    per_user = steps.groupBy("previous_code", "code", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    flows = per_user.groupBy("previous_code", "code").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))
    return flows.select(F.col("previous_code").alias("from_code"), F.col("code").alias("to_code"), "moves", "users")


def photo_trips(located: DataFrame) -> DataFrame:
    """``user_id, started_at, ended_at, photos, codes`` of every trip.

    A trip ends where more than ``TRIP_GAP_SECONDS`` pass before the owner's
    next photo.  Photos of one calendar day always belong together, so trips are
    put together from the counts of each owner's days, and a busy owner's photos
    spread over tasks.  A photo listed on several days remembers the day before,
    so that a trip with both counts it once.  Rows without a region (null
    ``code``) belong to their trip but add no code; rows without an owner are
    skipped.
    """
    day = lambda at: F.floor(at / 86400)
    timed = located.select("user_id", taken_seconds(F.col("date_taken")).alias("at"), "photo_id", "code")
    timed = timed.filter("at IS NOT NULL AND user_id IS NOT NULL")
    photos = timed.groupBy("user_id", "photo_id").agg(F.sort_array(F.collect_set(F.struct("at", "code"))).alias("listed"))
    listed = photos.select("user_id", "photo_id", "listed", F.posexplode("listed").alias("i", "row")).select(
        "user_id", "photo_id", "row.at", "row.code", day(F.col("row.at")).alias("day"), day(F.get("listed", F.col("i") - 1)["at"]).alias("before")
    )
    new = F.col("before").isNull() | (F.col("before") < F.col("day"))  # the photo's first row of the day
    days = listed.groupBy("user_id", "day", F.when(new, F.col("before")).alias("before")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.when(new, F.col("photo_id"))).alias("photos"), F.collect_set("code").alias("codes")
    )
    order = Window.partitionBy("user_id").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("first") - F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("start", F.when(gap.isNull() | (gap > TRIP_GAP_SECONDS), F.col("first")))
    days = days.withColumn("start", F.last("start", ignorenulls=True).over(order))
    unseen = F.col("before").isNull() | (F.col("before") < day(F.col("start")))
    trips = days.groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.sum(F.when(unseen, F.col("photos"))).alias("photos"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes")
    )
    return trips.select("user_id", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"), "photos", "codes")
