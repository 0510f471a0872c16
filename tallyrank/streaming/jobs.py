"""Streaming jobs over arriving book lines, photo rows, purchase lines and dumps.

Every builder takes a streaming DataFrame and a work folder and returns a
started ``StreamingQuery``; ``checkpoint`` holds the query's offsets and state,
``output`` its published results.  Restarting a builder with the same
checkpoint resumes where the stopped query left off, without losing or
double-counting rows.  A matching ``current_*`` function reads the published
result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators import geo, ingest, tags
from ..operators import text as text_ops
from ..operators.ranking import rank_within
from ..sources.lines import read_lines
from ..sources.sales import complete_sales
from .changelog import append_batch, compact, current_changes, latest_batch, latest_by_key

TOP_K = 5


def _start(stream: DataFrame, checkpoint: str, mode: str, handler, trigger: dict | None):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------------ words


def running_word_counts(book_lines: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Keep ``word, n`` over all arrived book lines (raw ``book_lines`` rows)."""
    counts = text_ops.word_count(read_lines(book_lines).select("line"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, "counts", batch_id)

    return _start(counts, checkpoint, "update", publish, trigger)


def current_word_counts(spark: SparkSession, output: str) -> DataFrame:
    changes = current_changes(spark, output, "counts")
    if changes is None:
        return spark.createDataFrame([], "word string, n long")
    return latest_by_key(changes, ["word"]).select("word", "n")


def running_empty_lines(book_lines: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Keep ``lines`` and ``empty_lines`` over all arrived book lines."""
    lines = read_lines(book_lines).select("line")
    totals = lines.groupBy().agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(text_ops.is_empty_line()).cast("bigint").alias("empty_lines")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, "totals", batch_id)

    return _start(totals, checkpoint, "update", publish, trigger)


def current_empty_lines(spark: SparkSession, output: str) -> DataFrame:
    newest = latest_batch(spark, output, "totals")
    if newest is None:
        return spark.createDataFrame([(0, 0)], "lines long, empty_lines long")
    return newest.select("lines", "empty_lines")


# ------------------------------------------------------------------ tags


def _merge_top(spark: SparkSession, output: str, part: str, batch_id: int, updates: DataFrame,
               keys: list[str], group_by: list[str], order_by: list, k: int) -> None:
    """Publish the top ``k`` per group after a batch of updated counts.

    Counts never decrease, so a key that was outside the previous top ``k``
    and did not change cannot have entered it: the new top ``k`` is the top
    ``k`` of the previous top ``k`` and the updated keys.  For a key in both,
    the updated row has the larger count and wins.
    """
    previous = latest_batch(spark, output, part, before=batch_id)
    candidates = updates if previous is None else updates.unionByName(previous.drop("rank"))
    values = [c for c in candidates.columns if c not in keys]
    newest = candidates.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_v"))
    newest = newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    append_batch(rank_within(newest, group_by, order_by, k), output, part, batch_id)


def running_top_tags(photos: DataFrame, regions: DataFrame, checkpoint: str, output: str,
                     k: int = TOP_K, trigger: dict | None = None):
    """Keep per-region tag counts as state and publish each region's top ``k``."""
    points = geo.filter_geotagged(photos, keep=["user_tags", "machine_tags"])
    counts = tags.tag_counts(geo.assign_region(points, regions))
    spark = photos.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(batch, output, "counts", batch_id)
        _merge_top(spark, output, "top", batch_id, batch, ["code", "tag"], ["code"], tags.tag_order(), k)
        batch.unpersist()

    return _start(counts, checkpoint, "update", publish, trigger)


def current_top_tags(spark: SparkSession, output: str) -> DataFrame:
    newest = latest_batch(spark, output, "top")
    if newest is None:
        return spark.createDataFrame([], "code string, tag string, n long, rank int")
    return newest.select("code", "tag", "n", "rank")


def current_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    changes = current_changes(spark, output, "counts")
    if changes is None:
        return spark.createDataFrame([], "code string, tag string, n long")
    return latest_by_key(changes, ["code", "tag"]).select("code", "tag", "n")


# ------------------------------------------------------------------ purchases


def running_top_client(purchase_log: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Keep per-client counts and countries; publish the current leading client."""
    per_client = complete_sales(purchase_log).groupBy("client").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("country").alias("countries")
    )
    spark = purchase_log.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        updates = batch.select("client", "n", F.array_sort("countries").alias("countries"))
        append_batch(updates, output, "clients", batch_id)
        _merge_top(spark, output, "leader", batch_id, updates, ["client"], [], [F.desc("n"), F.asc("client")], 1)
        batch.unpersist()

    return _start(per_client, checkpoint, "update", publish, trigger)


def current_top_client(spark: SparkSession, output: str) -> DataFrame:
    newest = latest_batch(spark, output, "leader")
    if newest is None:
        return spark.createDataFrame([], "client string, n long, countries array<string>")
    return newest.select("client", "n", "countries")


# ------------------------------------------------------------------ dumps


def running_photo_ingest(dumps: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Validate arriving dump lines, quarantine bad ones, upsert photos by id.

    Stateless per batch: each batch appends its latest record per photo and
    its malformed lines; the photo table merges them on read.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        split = ingest.split_dump_lines(batch).persist()
        append_batch(ingest.latest_per_photo(ingest.valid_photo_records(split)), output, "changes", batch_id)
        append_batch(ingest.photo_quarantine(split), output, "quarantine", batch_id)
        split.unpersist()

    return _start(dumps, checkpoint, "append", publish, trigger)


def current_ingested_photos(spark: SparkSession, output: str) -> DataFrame:
    from ..sources.photos import PHOTO_FIELDS

    changes = current_changes(spark, output, "changes")
    if changes is None:
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in PHOTO_FIELDS))
    return ingest.latest_per_photo(changes.drop("batch_id")).select(*PHOTO_FIELDS)


def current_photo_quarantine(spark: SparkSession, output: str) -> DataFrame:
    from .changelog import read_changes

    changes = read_changes(spark, output, "quarantine")
    if changes is None:
        return spark.createDataFrame([], "dump_file string, line_no long, field_count int, record string")
    return changes.drop("batch_id").distinct()


def weekly_tag_counts(dumps: DataFrame, regions: DataFrame, checkpoint: str, output: str,
                      lateness: str = "14 days", trigger: dict | None = None):
    """Tag counts per region and upload week, with a lateness limit on deliveries.

    A row is late if its dump arrived (``received_at``) on a day that ended more
    than ``lateness`` before the latest arrival seen in earlier batches; such
    rows are dropped.  Old photos in a punctual dump count.  State is kept per
    day of delivery and cleared with it; weeks are published from the start.
    """
    records = ingest.valid_photo_records(ingest.split_dump_lines(dumps))
    week = F.trunc(utc_date(F.col("date_uploaded").try_cast("bigint")), "week")
    timed = records.withColumn("week_start", week).filter(F.col("week_start").isNotNull()).withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )
    points = geo.filter_geotagged(timed, keep=["received_at", "week_start", "user_tags", "machine_tags"])
    assigned = geo.assign_region(points, regions)
    exploded = tags.tags_of(assigned.withWatermark("received_at", lateness), ["code", "received_at", "week_start"])
    daily = exploded.groupBy(F.window("received_at", "1 day").alias("delivery"), "code", "week_start", "tag").agg(
        F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, "weekly", batch_id)

    counts = daily.select(F.col("delivery.start").alias("delivery"), "code", "week_start", "tag", "n")
    return _start(counts, checkpoint, "update", publish, trigger)


def current_weekly_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    """``code, week_start, tag, n`` over all punctual deliveries so far."""
    changes = current_changes(spark, output, "weekly")
    if changes is None:
        return spark.createDataFrame([], "code string, week_start date, tag string, n long")
    latest = latest_by_key(changes, ["delivery", "code", "week_start", "tag"])
    return latest.groupBy("code", "week_start", "tag").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------------ compaction


def compact_word_counts(spark: SparkSession, output: str) -> int | None:
    """Snapshot the running word counts so readers skip old batches."""
    return compact(spark, output, "counts", lambda rows: latest_by_key(rows, ["word"]))


def compact_tag_counts(spark: SparkSession, output: str) -> int | None:
    """Snapshot the running per-region tag counts."""
    return compact(spark, output, "counts", lambda rows: latest_by_key(rows, ["code", "tag"]))


def compact_ingested_photos(spark: SparkSession, output: str) -> int | None:
    """Snapshot the streamed photo table (latest record per photo id)."""
    return compact(spark, output, "changes", lambda rows: ingest.latest_per_photo(rows.drop("batch_id")))
