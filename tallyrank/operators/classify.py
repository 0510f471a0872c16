"""Predicting a photo's region from its tags with multinomial naive Bayes.

Training counts tags per region over geocoded photos; the model is two tables,
``(tag, code, gain)`` and ``(code, log_prior, log_miss)``.  For a photo with
``L`` known tag occurrences the score of region ``c`` is

    log prior(c) + L * log(alpha / (N_c + alpha V)) + sum of gain(t, c)

with ``gain(t, c) = log(n_tc + alpha) - log(alpha)`` over its tags seen in
``c``.  The ``WIDESPREAD`` tags seen in most regions go to all tasks as a matrix of
gains, whose rows are added up in place.  Other tags, however many, are joined to
the photos with the few regions that each was seen in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.tags import photo_tags
from ..sources.tables import ensure_checkpoint_dir
from .joins import join_per_key

#: Tags whose gains are sent to all tasks, 8 bytes for each region.
WIDESPREAD = 10_000
#: Tag lists scored at a time.
SCORED_LISTS = 500


@dataclass
class TagModel:
    gains: DataFrame  # tag, code, gain
    regions: DataFrame  # code, log_prior, log_miss


def _tags() -> Column:
    tags = F.filter(photo_tags(F.col("user_tags"), F.col("machine_tags")), lambda t: t != "")
    return F.coalesce(tags, F.array().cast("array<string>"))


def train(assigned: DataFrame, alpha: float = 1.0) -> TagModel:
    """Fit on region-assigned photo rows (``code, user_tags, machine_tags``).

    One pass counts every (region, tag) and, through a null tag added to each
    row, the rows of every region; the counts are checkpointed and all model
    tables are derived from them.
    """
    ensure_checkpoint_dir(assigned.sparkSession)
    with_marker = F.concat(F.array(F.lit(None).cast("string")), _tags())
    counts = (
        assigned.select("code", F.explode(with_marker).alias("tag"))
        .groupBy("code", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    tag_counts = counts.filter(F.col("tag").isNotNull())
    vocabulary = tag_counts.select("tag").distinct().count()
    per_region = counts.groupBy("code").agg(
        F.sum(F.when(F.col("tag").isNull(), F.col("n"))).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("tag").isNotNull(), F.col("n"))), F.lit(0)).alias("total"),
    )
    all_rows = F.sum("rows").over(Window.partitionBy())
    regions = per_region.select(
        "code",
        F.log(F.col("rows") / all_rows).alias("log_prior"),
        F.log(F.lit(alpha) / (F.col("total") + F.lit(alpha * vocabulary))).alias("log_miss"),
    )
    gains = tag_counts.select("tag", "code", (F.log(F.col("n") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("gain"))
    return TagModel(gains=gains, regions=regions)


def _score(model):
    """Adds ``code, score`` to batches of ``user_tags, machine_tags, tags, others``; lists without a known tag are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, gains, codes, log_prior, log_miss = model.value
        for whole in batches:
            for first in range(0, whole.num_rows, SCORED_LISTS):
                batch = whole.slice(first, SCORED_LISTS)
                of_list = pc.list_parent_indices(batch["tags"]).to_numpy()
                tag = pc.fill_null(pc.index_in(batch["tags"].flatten(), value_set=names), -1).to_numpy()
                of_list, tag = of_list[tag >= 0], tag[tag >= 0]
                known = np.bincount(of_list, minlength=batch.num_rows)
                total = np.zeros((batch.num_rows, len(codes)))
                if tag.size:
                    starts = np.flatnonzero(np.r_[True, of_list[1:] != of_list[:-1]])
                    total[of_list[starts]] = np.add.reduceat(gains[tag], starts, axis=0)
                for i, other in enumerate(batch["others"].to_pylist()):
                    for seen in other or ():
                        known[i] += 1
                        for region in seen:
                            total[i, region["region"]] += region["gain"]
                total += log_prior + known[:, None] * log_miss
                best = total.argmax(axis=1)  # the first of equal ones
                columns = [batch["user_tags"], batch["machine_tags"], codes.take(pa.array(best)), pa.array(total[np.arange(best.size), best])]
                yield pa.record_batch(columns, names=["user_tags", "machine_tags", "code", "score"]).filter(pa.array(known > 0))
    return run


def predict(model: TagModel, photos: DataFrame, key: str = "photo_id") -> DataFrame:
    """``key, code, score``: the best region for each distinct (key, tags) row.

    Rows without a tag seen in training get no prediction.  Ties go to the
    smallest code.  Each distinct tag list is scored once, so lists repeated
    across many photos (one owner's habitual tags) cost one evaluation.
    """
    spark = photos.sparkSession
    ensure_checkpoint_dir(spark)
    regions = model.regions.orderBy("code").collect()  # bounded by the region table
    places = spark.createDataFrame([(r.code, i) for i, r in enumerate(regions)], "code string, region int")
    per_tag = (
        model.gains.join(F.broadcast(places), "code")
        .groupBy("tag").agg(F.collect_list(F.struct("region", "gain")).alias("seen"))  # a region each at most
        .checkpoint(eager=True)
    )
    widespread = per_tag.orderBy(F.desc(F.size("seen")), "tag").limit(WIDESPREAD).toArrow().combine_chunks()
    names, seen = (widespread[c].combine_chunks() for c in ("tag", "seen"))
    gains = np.zeros((len(names), len(regions)))
    region, gain = seen.flatten().flatten()
    gains[pc.list_parent_indices(seen).to_numpy(), region.to_numpy()] = gain.to_numpy()
    terms = [np.array([r[c] for r in regions]) for c in ("log_prior", "log_miss")]
    shared = spark.sparkContext.broadcast((names, gains, pa.array([r.code for r in regions], pa.string()), *terms))

    rows = photos.select(
        key, F.coalesce("user_tags", F.lit("")).alias("user_tags"), F.coalesce("machine_tags", F.lit("")).alias("machine_tags")
    ).distinct()
    lists = rows.select("user_tags", "machine_tags").distinct().withColumn("tags", _tags())
    if len(names) < WIDESPREAD:
        lists = lists.withColumn("others", F.lit(None).cast("array<array<struct<region:int,gain:double>>>"))
    else:
        # Every distinct tag list gets an id, fixed by the checkpoint so that
        # both uses see the same numbering.
        lists = lists.withColumn("_list", F.monotonically_increasing_id()).checkpoint(eager=True)
        sent = F.broadcast(spark.createDataFrame(pa.table({"tag": names})))
        occurrences = lists.select("_list", F.explode("tags").alias("tag")).join(sent, "tag", "left_anti")
        others = join_per_key(occurrences, per_tag.join(sent, "tag", "left_anti"), ["tag"]).groupBy("_list").agg(F.collect_list("seen").alias("others"))
        lists = lists.join(others, "_list", "left")
    scored = lists.select("user_tags", "machine_tags", "tags", "others").mapInArrow(
        _score(shared), "user_tags string, machine_tags string, code string, score double"
    )
    return rows.join(scored, ["user_tags", "machine_tags"]).select(key, "code", "score")
