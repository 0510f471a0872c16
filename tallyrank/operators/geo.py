"""Reverse geocoding of photo coordinates against a table of region boxes.

A box contains a point when ``min_lon <= lon <= max_lon`` and
``min_lat <= lat <= max_lat`` (edges included).  Boxes with
``min_lon > max_lon`` or ``min_lat > max_lat`` contain nothing, and NaN or
infinite coordinates fall in no box.  A point in several boxes takes the one
whose centre is nearest by planar distance in degrees, ties to the lowest
``region_id``.

Catalyst has no index for range joins, so the boxes are indexed on a fixed
grid: every box is listed under each grid cell it touches, the cell lists are
collected into arrays, and points join that index on their own cell with an
equi-join.  The exact containment test and the nearest-centre choice then run
as array expressions on the joined row, so the fact rows are never shuffled
and need no row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coords import coordinate_problem, is_finite, parse_coordinate
from .joins import join_per_key

# Grid cell size in degrees, and the cell range kept on each axis.  Cells of
# points and boxes beyond the range are clamped to its ends, which keeps the
# index bounded without losing any match (the exact test runs after the join).
CELL_DEGREES = 5.0
LON_CELLS = (-37, 36)
LAT_CELLS = (-19, 18)

# Largest index (total box entries over all cells) that is broadcast; a larger
# index is joined with a shuffle on the cell key instead.
BROADCAST_INDEX_ENTRIES = 2_000_000

BOX_FIELDS = ["region_id", "code", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]


def filter_geotagged(photos: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows whose longitude and latitude are both present and numeric.

    Adds ``lon`` and ``lat`` as doubles (``'NaN'`` is NaN, ``'1e400'`` is
    infinity); range is not checked.  Unparseable values skip the row rather
    than fail the job.  ``keep`` lists the other columns to carry (default:
    ``photo_id, user_id, user_tags, machine_tags``).
    """
    keep = keep if keep is not None else ["photo_id", "user_id", "user_tags", "machine_tags"]
    present = photos.filter((F.col("longitude") != "") & (F.col("latitude") != ""))
    parsed = present.select(
        *keep,
        parse_coordinate(F.col("longitude")).alias("lon"),
        parse_coordinate(F.col("latitude")).alias("lat"),
    )
    return parsed.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def without_coordinates(photos: DataFrame) -> DataFrame:
    """Rows lacking a usable position: a coordinate missing or not numeric."""
    lon = parse_coordinate(F.col("longitude"))
    lat = parse_coordinate(F.col("latitude"))
    usable = (F.col("longitude") != "") & (F.col("latitude") != "") & lon.isNotNull() & lat.isNotNull()
    return photos.filter(~F.coalesce(usable, F.lit(False)))


def invalid_coordinates(photos: DataFrame) -> DataFrame:
    """Rows that are not a valid position, with the first reason that applies."""
    reasons = photos.select(
        "photo_id", "longitude", "latitude",
        coordinate_problem(F.col("longitude"), F.col("latitude")).alias("reason"),
    )
    return reasons.filter(F.col("reason").isNotNull())


def _cell(value: Column, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return F.least(F.greatest(F.floor(value / CELL_DEGREES), F.lit(low)), F.lit(high)).cast("int")


def usable_boxes(regions: DataFrame) -> DataFrame:
    """Boxes that can contain a point: not inverted, no NaN edge."""
    ok = (
        (F.col("min_lon") <= F.col("max_lon"))
        & (F.col("min_lat") <= F.col("max_lat"))
        & ~F.isnan("min_lon") & ~F.isnan("max_lon") & ~F.isnan("min_lat") & ~F.isnan("max_lat")
    )
    return regions.filter(ok).select(*BOX_FIELDS)


def region_index(regions: DataFrame) -> DataFrame:
    """Grid index ``cell_lon, cell_lat, boxes``: the boxes touching each cell."""
    boxes = usable_boxes(regions)
    cells = boxes.select(
        F.explode(F.sequence(_cell(F.col("min_lon"), LON_CELLS), _cell(F.col("max_lon"), LON_CELLS))).alias("cell_lon"),
        "*",
    ).select(
        "cell_lon",
        F.explode(F.sequence(_cell(F.col("min_lat"), LAT_CELLS), _cell(F.col("max_lat"), LAT_CELLS))).alias("cell_lat"),
        F.struct(*BOX_FIELDS).alias("box"),
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(F.collect_list("box").alias("boxes"))


def _joinable_index(regions: DataFrame) -> DataFrame:
    """The grid index, marked for broadcast when its checked size allows it.

    The grid has a fixed number of cells, so the index size depends only on the
    region table, never on the fact data; it is measured here before
    broadcasting.  Beyond the limit the points are shuffled on their cell, and
    a cell holding a large share of the points (a popular place) is split by
    adaptive execution's skew-join handling, which replicates that cell's
    index row to every piece.
    """
    index = region_index(regions)
    return F.broadcast(index) if index_entries(regions) <= BROADCAST_INDEX_ENTRIES else index


def index_entries(regions: DataFrame) -> int:
    """Number of (cell, box) entries the grid index will hold, from the boxes alone."""
    boxes = usable_boxes(regions)
    cells = (
        (_cell(F.col("max_lon"), LON_CELLS) - _cell(F.col("min_lon"), LON_CELLS) + 1).cast("long")
        * (_cell(F.col("max_lat"), LAT_CELLS) - _cell(F.col("min_lat"), LAT_CELLS) + 1).cast("long")
    )
    return int(boxes.agg(F.coalesce(F.sum(cells), F.lit(0))).first()[0])


def _with_candidates(points: DataFrame, regions: DataFrame, how: str) -> DataFrame:
    finite = is_finite(F.col("lon")) & is_finite(F.col("lat"))
    keyed = points.withColumn("_cell_lon", F.when(finite, _cell(F.col("lon"), LON_CELLS))).withColumn(
        "_cell_lat", F.when(finite, _cell(F.col("lat"), LAT_CELLS))
    )
    index = _joinable_index(regions)
    cells = index.select(F.col("cell_lon").alias("_cell_lon"), F.col("cell_lat").alias("_cell_lat"), "boxes")
    joined = join_per_key(keyed, cells, ["_cell_lon", "_cell_lat"], how)
    lon, lat = F.col("lon"), F.col("lat")

    def contains(b: Column) -> Column:
        return (b["min_lon"] <= lon) & (lon <= b["max_lon"]) & (b["min_lat"] <= lat) & (lat <= b["max_lat"])

    def hit(b: Column) -> Column:
        d_lat = b["centre_lat"] - lat
        d_lon = b["centre_lon"] - lon
        return F.struct(
            F.sqrt(d_lat * d_lat + d_lon * d_lon).alias("distance"),
            b["region_id"].alias("region_id"),
            b["code"].alias("code"),
        )

    hits = F.transform(F.filter(F.coalesce(F.col("boxes"), F.array()), contains), hit)
    # Produce the hits through a one-row generator: later filters on them stay
    # above it instead of being pushed into the join condition, where the box
    # search would run a second time.
    return joined.select(*points.columns, F.inline_outer(F.array(F.struct(hits.alias("_hits")))))


def match_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Every containing box of each point: input columns plus ``region_id, code, distance``."""
    cands = _with_candidates(points, regions, "inner")
    exploded = cands.select(*points.columns, F.explode("_hits").alias("_hit"))
    return exploded.select(
        *points.columns,
        F.col("_hit.region_id").alias("region_id"),
        F.col("_hit.code").alias("code"),
        F.col("_hit.distance").alias("distance"),
    )


def assign_region(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Each point with its nearest containing box: input columns plus ``region_id, code``.

    Points in no box are dropped.  Duplicate input rows stay duplicated.
    """
    cands = _with_candidates(points, regions, "inner")
    best = cands.select(*points.columns, F.array_min("_hits").alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select(
        *points.columns,
        F.col("_best.region_id").alias("region_id"),
        F.col("_best.code").alias("code"),
    )


def locate(photos: DataFrame, regions: DataFrame, keep: list[str]) -> DataFrame:
    """Every row's ``keep`` columns and the ``code`` of its region, null where it has none.

    For tables of raw ``longitude`` and ``latitude`` texts; a row with a missing
    or non-numeric coordinate has no region.
    """
    points = photos.select(*keep, parse_coordinate(F.col("longitude")).alias("lon"), parse_coordinate(F.col("latitude")).alias("lat"))
    return _with_candidates(points, regions, "left").select(*keep, F.array_min("_hits")["code"].alias("code"))


def unmatched_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Points contained by no box (NaN and infinite points included)."""
    cands = _with_candidates(points, regions, "left")
    return cands.filter(F.size("_hits") == 0).select(*points.columns)


def overlap_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Points inside at least two boxes: input columns plus ``boxes`` and ``tied``.

    ``tied`` is true when the two nearest containing centres are at exactly the
    same distance.
    """
    cands = _with_candidates(points, regions, "inner")
    multi = cands.filter(F.size("_hits") >= 2).withColumn("_sorted", F.array_sort("_hits"))
    return multi.select(
        *points.columns,
        F.size("_hits").cast("int").alias("boxes"),
        (F.col("_sorted")[0]["distance"] == F.col("_sorted")[1]["distance"]).alias("tied"),
    )


def region_box_audit(regions: DataFrame) -> DataFrame:
    """Per box: ``point``, ``inverted`` and ``centre_outside`` flags."""
    c = F.col
    return regions.select(
        "region_id",
        "code",
        ((c("min_lon") == c("max_lon")) & (c("min_lat") == c("max_lat"))).alias("point"),
        ((c("min_lon") > c("max_lon")) | (c("min_lat") > c("max_lat"))).alias("inverted"),
        (
            ~(
                (c("min_lon") <= c("centre_lon")) & (c("centre_lon") <= c("max_lon"))
                & (c("min_lat") <= c("centre_lat")) & (c("centre_lat") <= c("max_lat"))
            )
        ).alias("centre_outside"),
    )


def region_overlap_pairs(regions: DataFrame) -> DataFrame:
    """Pairs of usable boxes sharing at least one point (touching edges count).

    Candidate pairs come from boxes listed under the same grid cell, so only
    nearby boxes are compared; each pair is reported once with
    ``region_a < region_b``.
    """
    boxes = usable_boxes(regions)
    cells = boxes.select(
        F.explode(F.sequence(_cell(F.col("min_lon"), LON_CELLS), _cell(F.col("max_lon"), LON_CELLS))).alias("cell_lon"),
        "*",
    ).select(
        "cell_lon",
        F.explode(F.sequence(_cell(F.col("min_lat"), LAT_CELLS), _cell(F.col("max_lat"), LAT_CELLS))).alias("cell_lat"),
        *BOX_FIELDS,
    )
    a = cells.select("cell_lon", "cell_lat", *[F.col(f).alias(f"a_{f}") for f in BOX_FIELDS])
    b = cells.select("cell_lon", "cell_lat", *[F.col(f).alias(f"b_{f}") for f in BOX_FIELDS])
    c = F.col
    pairs = a.join(b, ["cell_lon", "cell_lat"]).filter(
        (c("a_region_id") < c("b_region_id"))
        & (c("a_min_lon") <= c("b_max_lon")) & (c("b_min_lon") <= c("a_max_lon"))
        & (c("a_min_lat") <= c("b_max_lat")) & (c("b_min_lat") <= c("a_max_lat"))
    )
    return pairs.select(
        c("a_region_id").alias("region_a"), c("b_region_id").alias("region_b"),
        c("a_code").alias("code_a"), c("b_code").alias("code_b"),
    ).distinct()


def observed_region_extents(assigned: DataFrame) -> DataFrame:
    """Per region: matched rows, their bounding box and mean position."""
    return assigned.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.avg("lon").alias("mean_lon"), F.avg("lat").alias("mean_lat"),
    )
