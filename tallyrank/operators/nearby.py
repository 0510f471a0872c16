"""The nearest other photos of each photo, by exact search.

Photos at one place count as one place, which keeps the few smallest ids.
Places are sorted along a Z-shaped curve, on which near places mostly stand
near each other, and cut into blocks of even size, so a busy city gets many
small blocks and an ocean one large one.

1. Each block finds the nearest places within itself.  The distance to the last
   one needed bounds the search.
2. Only places whose circle of that radius reaches other blocks visit them.  A
   circle lies in nine squares of the curve's grid, and each square is one
   stretch of the curve, so the blocks it meets follow from where blocks begin.
3. The best of both steps are each place's list, of which every photo there
   takes all but itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.coords import parse_coordinate
from ..sources.tables import ensure_checkpoint_dir
from .joins import join_per_key
from .ranking import rank_within

#: Bits of a grid position on each axis; a cell is 360 / 2 ** BITS degrees wide.
BITS = 26
CELL = 360 / (1 << BITS)
#: Distances are compared to this many decimals; a search reaches that much farther.
DECIMALS = 9
#: Places in a block.
BLOCK_PLACES = 20_000
#: Neighbours on the curve, on each side, that give a first bound of the distance.
AROUND = 8
#: Pairs of places compared at once.
PAIRS = 1 << 20
_PLACE = "lon double, lat double, photos long, curve long"


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of ``x`` with a 0 before each."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


def _grid(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = lambda x: np.clip(np.floor((x + 180) / CELL), 0, (1 << BITS) - 1).astype(np.int64)
    return at(lon), at(lat)


def _curve(lon: Column, lat: Column) -> Column:
    def along(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for x, y in columns:
            x, y = _grid(x.to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False))
            yield pa.array(_spread(x) | (_spread(y) << 1))

    return F.arrow_udf(along, "long")(lon, lat)


def _squares(lon: np.ndarray, lat: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``place, low, high``: stretches of the curve that cover the circles around the places."""
    level = np.clip(np.ceil(np.log2(np.maximum(radius / CELL, 1))), 0, BITS).astype(np.int64)
    x, y = _grid(lon, lat)
    place, low, high = [], [], []
    for dx in (-1, 0, 1):
        for dy in (-1, 0, 1):
            cx, cy = (x >> level) + dx, (y >> level) + dy
            cells = (1 << BITS) >> level
            inside = np.flatnonzero((cx >= 0) & (cy >= 0) & (cx < cells) & (cy < cells))
            start = (_spread(cx[inside]) | (_spread(cy[inside]) << 1)) << (2 * level[inside])
            place.append(inside)
            low.append(start)
            high.append(start + (1 << (2 * level[inside])))
    return np.concatenate(place), np.concatenate(low), np.concatenate(high)


def _bound(lon: np.ndarray, lat: np.ndarray, photos: np.ndarray, wanted: int) -> np.ndarray:
    """A distance within which each place of a sorted block has ``wanted`` photos, or infinity."""
    steps = np.arange(-AROUND, AROUND + 1)
    at = np.arange(lon.size)[:, None] + steps
    usable = (at >= 0) & (at < lon.size)
    at = np.clip(at, 0, lon.size - 1)
    far = np.where(usable, np.hypot(lon[at] - lon[:, None], lat[at] - lat[:, None]), np.inf)
    order = np.argsort(far, axis=1)
    enough = np.cumsum(np.take_along_axis(photos[at] * usable, order, axis=1), axis=1) >= wanted
    last = np.take_along_axis(far, np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1), axis=1)[:, 0]
    return np.where(enough.any(axis=1), last, np.inf)


def _within(block: pa.Table, lon: np.ndarray, lat: np.ndarray, radius: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``query, place, distance``: the places of a sorted block nearest to each query, with ``wanted`` photos at least.

    Places beyond the query's ``radius`` are left out, and so are those beyond
    the distance, up to rounding, at which there are photos enough.
    """
    x, y, photos, curve = (block[c].to_numpy() for c in ("lon", "lat", "photos", "curve"))
    query, low, high = _squares(lon, lat, radius + 10.0**-DECIMALS)
    first, last = np.searchsorted(curve, low), np.searchsorted(curve, high)
    some = last > first
    order = np.argsort(query[some], kind="stable")
    query, first, size = query[some][order], first[some][order], (last - first)[some][order]
    reach = np.cumsum(size)
    ends = np.flatnonzero(np.r_[query[1:] != query[:-1], True][: query.size]) + 1  # whole queries only
    begin = 0
    while begin < query.size:
        stop = int(ends[max(np.searchsorted(ends, np.searchsorted(reach, (reach[begin - 1] if begin else 0) + PAIRS), "right") - 1, np.searchsorted(ends, begin, "right"))])
        n = size[begin:stop]
        q = np.repeat(query[begin:stop], n)
        p = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[begin:stop], n)
        far = np.hypot(x[p] - lon[q], y[p] - lat[q])
        near = far <= radius[q] + 10.0**-DECIMALS
        q, p, far = q[near], p[near], far[near]
        order = np.lexsort((far, q))
        q, p, far = q[order], p[order], far[order]
        new = np.r_[True, q[1:] != q[:-1]][: q.size]
        start = np.maximum.accumulate(np.where(new, np.arange(q.size), 0))
        before = np.r_[0, np.cumsum(photos[p])]
        # The distance at which the photos up to there are enough; equal ones stay, as ids decide.
        full = before[1:] - before[start] >= wanted
        limit = np.full(lon.size, np.inf)
        np.minimum.at(limit, q[full], far[full])
        keep = far <= limit[q] + 10.0**-DECIMALS
        yield q[keep], p[keep], far[keep]
        begin = stop


def _photos_near(block: pa.Table, query: np.ndarray, place: np.ndarray, far: np.ndarray, queries: int) -> pa.Array:
    """For each query a list of the photos at its places, from pairs sorted by query."""
    ids = block["ids"].combine_chunks().take(pa.array(place))
    pair = pc.list_parent_indices(ids).to_numpy()
    photos = pa.StructArray.from_arrays([pa.array(far[pair]), ids.flatten()], ["distance", "neighbour_id"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(query[pair], np.arange(queries + 1)), pa.int32()), photos)


def _other_blocks(begins: np.ndarray, lon: np.ndarray, lat: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place, at``: the blocks, besides its own, that the circle around each place reaches."""
    place, low, high = _squares(lon, lat, np.minimum(radius, 1000.0) + 10.0**-DECIMALS)
    first, last = np.searchsorted(begins, low, "right") - 1, np.searchsorted(begins, high - 1, "right") - 1
    first = np.maximum(first, 0)
    size = np.maximum(last - first + 1, 0)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
    place, at = np.unique(np.stack([np.repeat(place, size), at]), axis=1)
    own_block = np.searchsorted(begins, _spread(_grid(lon, lat)[0]) | (_spread(_grid(lon, lat)[1]) << 1), "right") - 1
    away = at != own_block[place]
    return place[away], at[away]


def nearest_places(places: DataFrame, wanted: int) -> DataFrame:
    """``lon, lat, photos, ids, near, complete``: each place with the ``wanted`` photos nearest to it, its own included.

    ``places`` has ``lon, lat, photos, ids``, each place once.  ``near`` lists
    ``rounded, neighbour_id, distance`` in order.  A place near the edge of its
    block has a row from every block it reaches, none of them ``complete``: the
    nearest photos are the first of all these lists together.
    """
    ensure_checkpoint_dir(places.sparkSession)
    placed = places.select("lon", "lat", "photos", "ids", _curve(F.col("lon"), F.col("lat")).alias("curve")).checkpoint(eager=True)
    blocks = max(1, -(-placed.count() // BLOCK_PLACES))
    dealt = placed.repartitionByRange(blocks, "curve").withColumn("block", F.spark_partition_id()).checkpoint(eager=True)
    # One row per block, that is per BLOCK_PLACES places.
    begins = dealt.groupBy("block").agg(F.min("curve").alias("begin")).orderBy("begin").toArrow()
    numbers, begins = begins["block"].to_numpy(), begins["begin"].to_numpy()
    found = "near array<struct<distance: double, neighbour_id: string>>"
    in_order = F.transform("near", lambda x: F.struct(F.round(x["distance"], DECIMALS).alias("rounded"), x["neighbour_id"], x["distance"]))
    nearest = F.slice(F.sort_array(in_order), 1, wanted).alias("near")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)  # a partition is a block
        if not rows:
            return
        block = pa.Table.from_batches(rows).sort_by("curve").combine_chunks()
        lon, lat, photos = (block[c].to_numpy() for c in ("lon", "lat", "photos"))
        query, place, far = (np.concatenate(x) for x in zip(*_within(block, lon, lat, _bound(lon, lat, photos, wanted), wanted)))
        # The last distance needed; infinity if the block has too few photos.  Every place finds itself at least.
        last = far[np.r_[query[1:] != query[:-1], True]]
        radius = np.where(np.bincount(query, photos[place]) >= wanted, last, np.inf)
        visitor, at = _other_blocks(begins, lon, lat, radius)
        visits = pa.ListArray.from_arrays(pa.array(np.searchsorted(visitor, np.arange(lon.size + 1)), pa.int32()), pa.array(numbers[at]))
        near = _photos_near(block, query, place, far, lon.size)
        out = block.select(["lon", "lat", "photos", "ids"]).append_column("radius", pa.array(radius))
        yield from out.append_column("visits", visits).append_column("near", near).to_batches()

    within = dealt.mapInArrow(own, f"lon double, lat double, photos long, ids array<string>, radius double, visits array<int>, {found}")
    within = within.withColumn("near", nearest).checkpoint(eager=True)
    visitors = within.select("lon", "lat", "radius", F.explode("visits").alias("block"))
    within = within.select("lon", "lat", "photos", "ids", "near", (F.size("visits") == 0).alias("complete"))
    if numbers.size < 2:
        return within

    def other(table: pa.Table, guests: pa.Table) -> pa.Table:
        table = table.sort_by("curve").combine_chunks()
        lon, lat, reach = (guests[c].to_numpy() for c in ("lon", "lat", "radius"))
        pairs = list(_within(table, lon, lat, np.minimum(reach, 1000.0), wanted)) if len(table) and len(guests) else []
        query, place, far = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 3
        return guests.select(["lon", "lat"]).append_column("near", _photos_near(table, query, place, far.astype(float), lon.size))

    beyond = dealt.groupBy("block").cogroup(visitors.groupBy("block")).applyInArrow(other, f"lon double, lat double, {found}")
    return within.unionByName(beyond.select("lon", "lat", nearest, F.lit(False).alias("complete")), allowMissingColumns=True)


def nearest_photos(photos: DataFrame, k: int = 5) -> DataFrame:
    """``photo_id, rank, neighbour_id, distance``: the ``k`` other photos taken nearest to each.

    Distances are planar, in degrees, and compared to ``DECIMALS`` decimals; ties
    go to the smaller id.  Rows without a valid position are skipped, and a photo
    listed at several takes the one with the smallest longitude, then latitude.
    """
    ensure_checkpoint_dir(photos.sparkSession)
    points = photos.select("photo_id", parse_coordinate(F.col("longitude")).alias("lon"), parse_coordinate(F.col("latitude")).alias("lat"))
    points = points.filter(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    points = points.groupBy("photo_id").agg(F.min(F.struct("lon", "lat")).alias("at")).select("photo_id", "at.lon", "at.lat").checkpoint(eager=True)
    # No photo needs more than k others and itself from one place.
    firsts = rank_within(points, ["lon", "lat"], [F.asc("photo_id")], k + 1)
    # Gathered by the same window, as they already stand together.
    place = Window.partitionBy("lon", "lat")
    gathered = firsts.withColumns({"photos": F.count(F.lit(1)).over(place), "ids": F.collect_list("photo_id").over(place)})
    places = gathered.filter("rank = 1").drop("photo_id", "rank")
    near = nearest_places(places, k + 1)
    # Most places know all their photos and have a complete list.  Only the others
    # merge their lists and look up their photos, of which one place may have very many.
    known = F.col("complete") & (F.col("photos") <= k)
    here = near.filter(known).select(F.explode("ids").alias("photo_id"), "near")
    listed = near.filter(~known).select("lon", "lat", F.inline("near"))
    best = rank_within(listed, ["lon", "lat"], [F.asc("rounded"), F.asc("neighbour_id")], k + 1)
    best = best.groupBy("lon", "lat").agg(F.sort_array(F.collect_list(F.struct("rounded", "neighbour_id", "distance"))).alias("near"))
    found = here.unionByName(join_per_key(points, best, ["lon", "lat"]).select("photo_id", "near"))
    others = F.slice(F.filter("near", lambda b: b["neighbour_id"] != F.col("photo_id")), 1, k)
    found = found.select("photo_id", F.posexplode(others).alias("at", "found"))
    return found.select("photo_id", (F.col("at") + 1).cast("int").alias("rank"), "found.neighbour_id", "found.distance")
