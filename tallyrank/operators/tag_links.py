"""Tags that belong together: sets that many photos carry, and the most central tags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tags import photo_tags
from ..sources.tables import ensure_checkpoint_dir
from .joins import join_per_key

#: A set is frequent from this many rows and from this share of the rows with tags.
LEAST_ROWS, LEAST_PERCENT = 10, 1
#: Share of a tag's importance that its links pass on; the rest is dealt evenly.
PASSED_ON = 0.85
#: Largest relative error of an importance.
PRECISION = 2e-4
#: Tags of this number (a name and a few numbers each) may be sent to every executor.
BROADCAST_TAGS = 1_000_000
#: Tag pairs that one task compares, about 200 bytes each, so that they stay in memory.
TASK_PAIRS = 500_000


def tag_lists(photos: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``tags``, the distinct non-empty tags in byte order, of rows with any."""
    tags = F.filter(photo_tags(F.col("user_tags"), F.col("machine_tags")), lambda t: t != "")
    return photos.select(*keep, F.array_sort(F.array_distinct(tags)).alias("tags")).filter(F.size("tags") > 0)


def frequent_tag_sets(photos: DataFrame) -> DataFrame:
    """``tags, n``: sets of two or more tags that at least ``LEAST_PERCENT`` percent of tagged rows carry.

    Sets on fewer than ``LEAST_ROWS`` rows are left out.  Found by parallel
    FP-growth: rows with the same leading tags meet in one task as a prefix
    tree, in which equal tag lists are one branch, however often they repeat.
    """
    ensure_checkpoint_dir(photos.sparkSession)
    lists = tag_lists(photos, []).checkpoint(eager=True)
    rows = lists.count()
    least = max(LEAST_ROWS, -(-rows * LEAST_PERCENT // 100))
    if rows < least:
        return lists.select("tags", F.lit(0).cast("long").alias("n")).limit(0)
    # Half a row below the limit, so that rounding cannot move it.
    found = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / rows).fit(lists).freqItemsets
    return found.filter(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("n"))


def owner_pairs(photos: DataFrame) -> DataFrame:
    """``user_id, a, b``: each pair of tags, in byte order, that an owner used on one photo.

    An owner's repeated tag lists are folded first, so pairs come from different lists only.
    A list has far more pairs than tags, so tasks are sized by the number of pairs
    and not by the bytes of the lists.
    """
    ensure_checkpoint_dir(photos.sparkSession)
    lists = tag_lists(photos, ["user_id"]).filter(F.size("tags") > 1).distinct().checkpoint(eager=True)
    size = F.size("tags").cast("long")
    tasks = -(-(lists.agg(F.sum(size * (size - 1))).first()[0] or 2) // (2 * TASK_PAIRS))
    firsts = lists.repartition(tasks, "user_id", "tags").select("user_id", "tags", F.posexplode("tags").alias("i", "a"))
    pairs = firsts.select("user_id", "a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("b"))
    return pairs.repartition(tasks, "user_id", "a", "b").distinct()


def tag_pairs(photos: DataFrame) -> DataFrame:
    """``a, b, w``: the owners ``w`` who used both tags on one photo, in both directions."""
    weights = owner_pairs(photos).groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    both = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return weights.select(F.explode(both).alias("pair"), "w").select("pair.a", "pair.b", "w")


def tag_importance(photos: DataFrame) -> DataFrame:
    """``tag, importance`` of every tag that shares a photo with another; all add up to 1.

    A tag passes ``PASSED_ON`` of its importance to the tags it is linked with, in
    proportion to the links' weights (``tag_pairs``).  The equations are solved by
    a Chebyshev iteration, which takes about a third of the steps of plain
    repetition.  What a step leaves open bounds the error of every importance;
    the steps end when none is above ``PRECISION``.
    """
    spark = photos.sparkSession
    ensure_checkpoint_dir(spark)
    links = tag_pairs(photos).checkpoint(eager=True)
    nodes = links.groupBy("a").agg(F.sum("w").alias("total")).checkpoint(eager=True)
    size, weight = nodes.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not size:
        return nodes.select(F.col("a").alias("tag"), F.lit(0.0).alias("importance"))
    # ``s`` is the importance and ``old`` that of the step before.
    nodes = nodes.withColumn("s", F.col("total") / F.lit(weight)).withColumn("old", F.lit(0.0))
    speed = 1.0
    while True:
        shares = nodes.select("a", (F.col("s") / F.col("total")).alias("share"))
        sent = links.join(F.broadcast(shares), "a") if size <= BROADCAST_TAGS else join_per_key(links, shares, ["a"])
        received = sent.groupBy(F.col("b").alias("a")).agg(F.sum(F.col("share") * F.col("w")).alias("received"))
        target = F.lit((1 - PASSED_ON) / size) + PASSED_ON * F.col("received")
        step = nodes.join(received, "a").select("a", "total", "s", "old", target.alias("target")).checkpoint(eager=True)
        # An error spreads like importance does, so relative to ``total`` it shrinks by PASSED_ON.
        open_, light = step.agg(F.max(F.abs(F.col("target") - F.col("s")) / F.col("total")), F.max(F.col("total") / F.col("target"))).first()
        if open_ * light * PASSED_ON / (1 - PASSED_ON) <= PRECISION:
            return step.select(F.col("a").alias("tag"), F.col("target").alias("importance"))
        moved = F.col("target") if speed == 1.0 else F.lit(speed) * (F.col("target") - F.col("old")) + F.col("old")
        nodes = step.select("a", "total", moved.alias("s"), F.col("s").alias("old"))
        speed = 1 / (1 - PASSED_ON**2 / 2) if speed == 1.0 else 1 / (1 - PASSED_ON**2 * speed / 4)
