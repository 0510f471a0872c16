"""Photo tags: explosion, per-region counts and rankings.

Counts are occurrences, not photos: a tag repeated on one photo counts twice,
and repeated photo rows count again.  Every count is a ``groupBy`` with
partial aggregation before the shuffle, so a hot region or a hot tag list
(one owner posting the same tags from the same place) is reduced on each task
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.tags import machine_tag_list, photo_tags, tag_namespace
from ..sources.tables import ensure_checkpoint_dir
from .ranking import rank_all_within, rank_within, top_k_overall

#: Pairs of tags that one task counts.
TASK_PAIRS = 300_000


def tag_order() -> list:
    """Count descending, then tag in byte order: a total order within a group."""
    return [F.desc("n"), F.asc("tag")]


def explode_tags(photos: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence: the ``keep`` columns, ``pos`` and ``tag``.

    ``keep`` defaults to ``photo_id``.  Photos whose fields cannot be decoded
    get no tags.
    """
    keep = keep if keep is not None else ["photo_id"]
    exploded = photos.select(
        *keep, F.posexplode(photo_tags(F.col("user_tags"), F.col("machine_tags"))).alias("pos", "tag")
    )
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def tags_of(photos: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``tag`` for every tag occurrence (no position)."""
    return photos.select(*keep, F.explode(photo_tags(F.col("user_tags"), F.col("machine_tags"))).alias("tag"))


def tag_counts(assigned: DataFrame) -> DataFrame:
    """``code, tag, n``: tag occurrences per region over region-assigned photos."""
    return tags_of(assigned, ["code"]).groupBy("code", "tag").agg(F.count(F.lit(1)).alias("n"))


def rank_tags(counts: DataFrame) -> DataFrame:
    """``code, tag, n, rank``: every tag of each region, by count then tag.

    Ranked without a per-region window, so a region holding most of the tags
    is spread over many tasks.
    """
    return rank_all_within(counts, ["code"], tag_order()).select("code", "tag", "n", "rank")


def top_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading tags of each region; ties at the cut are not extended."""
    if k <= 0:
        raise ValueError("k must be positive")
    return rank_within(counts, ["code"], tag_order(), k).select("code", "tag", "n", "rank")


def top_tags_by_country(assigned: DataFrame, k: int = 5) -> DataFrame:
    """Flagship ranking: at most ``k`` most frequent tags per region."""
    return top_tags(tag_counts(assigned), k)


def tag_counts_by_year(assigned: DataFrame) -> DataFrame:
    """``code, year, tag, n``; rows without a usable year taken are skipped.

    The year is the first four characters of ``date_taken``; empty dates and
    year 0000 are skipped.
    """
    with_year = assigned.withColumn("year", F.substring("date_taken", 1, 4).try_cast("int"))
    dated = with_year.filter(F.col("year").isNotNull() & (F.col("year") != 0))
    return tags_of(dated, ["code", "year"]).groupBy("code", "year", "tag").agg(F.count(F.lit(1)).alias("n"))


def top_tags_by_year(assigned: DataFrame, k: int = 5) -> DataFrame:
    """``code, year, tag, n, rank`` for the ``k`` leading tags per region and year."""
    counts = tag_counts_by_year(assigned)
    return rank_within(counts, ["code", "year"], tag_order(), k).select("code", "year", "tag", "n", "rank")


def global_tag_counts(photos: DataFrame) -> DataFrame:
    """``tag, n`` over all photo rows, geotagged or not."""
    return tags_of(photos, []).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_tags_global(photos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags overall, with rank."""
    return top_k_overall(global_tag_counts(photos), tag_order(), k).select("tag", "n", "rank")


def user_top_tags(photos: DataFrame, k: int = 3) -> DataFrame:
    """``user_id, tag, n, rank``: each owner's ``k`` most used tags."""
    counts = tags_of(photos, ["user_id"]).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    return rank_within(counts, ["user_id"], tag_order(), k).select("user_id", "tag", "n", "rank")


def tag_photo_counts(assigned: DataFrame) -> DataFrame:
    """``code, tag, photos, users``: distinct photos and owners using each tag."""
    pairs = tags_of(assigned, ["code", "photo_id", "user_id"])
    return pairs.groupBy("code", "tag").agg(
        F.countDistinct("photo_id").alias("photos"),
        F.countDistinct("user_id").alias("users"),
    )


def _count_pairs(sets: DataFrame) -> DataFrame:
    """``code, tag_a, tag_b, n`` over rows of ``code, part, tags``; equal rows are expanded into pairs once."""
    weighted = sets.groupBy("code", "part", "tags").agg(F.count(F.lit(1)).alias("rows"))
    firsts = weighted.select("code", "rows", "tags", F.posexplode("tags").alias("_i", "tag_a"))
    pairs = firsts.select(
        "code", "rows", "tag_a", F.explode(F.slice("tags", F.col("_i") + 2, F.size("tags"))).alias("tag_b")
    )
    return pairs.groupBy("code", "tag_a", "tag_b").agg(F.sum("rows").cast("bigint").alias("n"))


def tag_cooccurrence(assigned: DataFrame) -> DataFrame:
    """``code, tag_a, tag_b, n``: matched photo rows carrying both tags (a < b).

    Tag lists are brought together by region, as they are much smaller than
    their pairs.  A region of at most ``TASK_PAIRS`` pairs is then counted
    where it is.  A larger one is dealt out evenly over as many parts as it
    needs, and only the counts of those parts are shuffled and added up.
    """
    ensure_checkpoint_dir(assigned.sparkSession)
    sets = assigned.select(
        "code", F.array_sort(F.array_distinct(photo_tags(F.col("user_tags"), F.col("machine_tags")))).alias("tags")
    ).filter(F.size("tags") >= 2).checkpoint(eager=True)
    size = F.size("tags").cast("bigint")
    share = (F.sum(size * (size - 1) / 2) / TASK_PAIRS).alias("share")
    # One row per region, however many photos there are.
    regions = sets.groupBy(F.col("code").alias("region")).agg(share).withColumn("parts", F.ceil("share")).checkpoint(eager=True)
    # Regions differ in size, so twice as many tasks as would do if all were full.
    tasks = 1 + int(2 * (regions.agg(F.sum("share")).first()[0] or 0))
    placed = sets.join(F.broadcast(regions), F.col("code").eqNullSafe(F.col("region"))).drop("region", "share")
    whole = placed.filter("parts = 1").withColumn("part", F.lit(0)).repartition(tasks, "code")
    split = placed.filter("parts > 1").withColumn("part", F.monotonically_increasing_id() % F.col("parts"))
    return _count_pairs(whole).unionByName(_count_pairs(split.repartition(tasks, "code", "part")))


def machine_tag_namespaces(photos: DataFrame) -> DataFrame:
    """``namespace, n``: machine tags counted by the text before the first colon."""
    tags = photos.select(F.explode(machine_tag_list(F.col("machine_tags"))).alias("tag"))
    return tags.groupBy(tag_namespace(F.col("tag")).alias("namespace")).agg(F.count(F.lit(1)).alias("n"))


def tag_trends(assigned: DataFrame, k: int = 5) -> DataFrame:
    """``code, month, tag, n, previous_n, change`` for each region's leading tags by upload month.

    ``month`` is the upload month (UTC, ``yyyy-MM``) from ``date_uploaded``
    (Unix seconds); rows without a usable upload time are skipped.  For the
    ``k`` leading tags of every region and month, ``previous_n`` is the tag's
    count in that region in the calendar month before (0 when absent) and
    ``change`` is ``n - previous_n``.
    """
    uploaded = utc_date(F.col("date_uploaded").try_cast("bigint"))
    dated = assigned.withColumn("_at", uploaded).filter(F.col("_at").isNotNull()).withColumn(
        "_month", (F.year("_at") * 12 + F.month("_at") - 1).cast("int")
    )
    monthly = tags_of(dated, ["code", "_month"]).groupBy("code", "_month", "tag").agg(F.count(F.lit(1)).alias("n"))
    leading = rank_within(monthly, ["code", "_month"], tag_order(), k)
    before = monthly.select(
        "code", "tag", (F.col("_month") + 1).alias("_month"), F.col("n").alias("previous_n")
    )
    joined = leading.join(before, ["code", "tag", "_month"], "left").fillna(0, subset=["previous_n"])
    month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12).cast("int"), (F.col("_month") % 12 + 1).cast("int"))
    return joined.select(
        "code", month.alias("month"), "tag", "n", "previous_n", (F.col("n") - F.col("previous_n")).alias("change")
    )


def top_tags_by_week(assigned: DataFrame, k: int = 5) -> DataFrame:
    """``code, week, tag, n, rank``: the ``k`` leading tags per region and upload week.

    ``week`` is the Monday (UTC, ``yyyy-MM-dd``) starting the week of the
    upload time ``date_uploaded`` (Unix seconds); rows without a usable upload
    time are skipped.
    """
    uploaded = utc_date(F.col("date_uploaded").try_cast("bigint"))
    dated = assigned.withColumn("_at", uploaded).filter(F.col("_at").isNotNull()).withColumn(
        "week", F.date_format(F.trunc("_at", "week"), "yyyy-MM-dd")
    )
    counts = tags_of(dated, ["code", "week"]).groupBy("code", "week", "tag").agg(F.count(F.lit(1)).alias("n"))
    return rank_within(counts, ["code", "week"], tag_order(), k).select("code", "week", "tag", "n", "rank")


def distinctive_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """``code, tag, n, score, rank``: tags that are frequent in a region but used in few others.

    ``score`` is ``n * ln(R / r)`` for a tag used in ``r`` of the ``R`` regions
    with tags; tags of all regions are left out.  Regions are ranked by the
    score rounded to six decimals, then by tag.  ``counts`` is saved once; a
    tag's rows are at most one per region.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    regions = counts.select("code").distinct().count()
    used = counts.withColumn("r", F.count(F.lit(1)).over(Window.partitionBy("tag"))).filter(F.col("r") < regions)
    scored = used.select("code", "tag", "n", (F.col("n") * F.log(F.lit(regions) / F.col("r"))).alias("score"))
    return rank_within(scored, ["code"], [F.desc(F.round("score", 6)), F.asc("tag")], k)
