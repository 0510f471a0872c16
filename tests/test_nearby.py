"""Nearest photos against a comparison of all photos, on made-up positions."""

from __future__ import annotations

import math
import random

import pytest

from tallyrank.operators import nearby

PHOTOS = "photo_id string, longitude string, latitude string, lon string"


def _expected(rows, k=5):
    at = {}
    for photo, lon, lat, _ in rows:
        try:
            place = (float(lon), float(lat))
        except ValueError:
            continue
        if abs(place[0]) <= 180 and abs(place[1]) <= 90:
            at[photo] = min(at.get(photo, place), place)
    want = {}
    for photo, (x, y) in at.items():
        others = [(round(d, 9), other, d) for other, (a, b) in at.items() if other != photo for d in [math.hypot(a - x, b - y)]]
        for rank, (_, other, d) in enumerate(sorted(others)[:k], 1):
            want[photo, rank] = (other, pytest.approx(d, abs=1e-12))
    return want


@pytest.mark.parametrize("block", [40, 20_000])
def test_neighbours_match_a_comparison_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(nearby, "BLOCK_PLACES", block)
    rng = random.Random(9)
    places = [(rng.gauss(2.35, 0.01), rng.gauss(48.85, 0.01)) for _ in range(300)]  # a city
    places += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)]  # a few far apart
    places += [(5.0, 5.0)] * 40 + [(5.0, 5.0 + 1e-11 * i) for i in range(9)] + [(i / 10, -30.0) for i in range(30)]  # one spot, almost one spot, a line
    places += [(180, 90), (-180, -90), (0, 0), (-1e-7, -1e-7), (1e-7, 1e-7)]
    rows = [(str(i), repr(x), repr(y), "x") for i, (x, y) in enumerate(places)]
    rows += rows[::7] + [("3", "1", "1", "x"), ("bad", "abc", "1", "x"), ("bad2", "NaN", "1", "x"), ("bad3", "181", "1", "x"), ("bad4", "", "", "x")]
    got = nearby.nearest_photos(spark.createDataFrame(rows, PHOTOS).repartition(3)).collect()
    assert {(r.photo_id, r["rank"]): (r.neighbour_id, r.distance) for r in got} == _expected(rows)
    assert len(got) == 5 * len(places)


def test_few_photos(spark):
    find = lambda rows: sorted(map(tuple, nearby.nearest_photos(spark.createDataFrame(rows, PHOTOS)).collect()))
    assert find([]) == [] and find([("1", "2", "3", "")]) == []
    assert find([("1", "0", "0", ""), ("2", " 3 ", "4", ""), ("3", "0", "0", "")]) == [
        ("1", 1, "3", 0.0), ("1", 2, "2", 5.0), ("2", 1, "1", 5.0), ("2", 2, "3", 5.0), ("3", 1, "1", 0.0), ("3", 2, "2", 5.0)]


@pytest.mark.parametrize("block", [3, 20_000])
def test_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(nearby, "BLOCK_PLACES", block)
    rows = [(str(i), "1", "1", "") for i in range(9)] + [("a", "-0.0", "0", ""), ("b", "0", "-0.0", ""), ("", "1", "2", ""), ("c", None, "1", "")]
    rows += [("d", str(10 + i / 4), "3", "") for i in range(2)] + [(f"e{i}", str(20 + i), "5", "") for i in range(8)]
    photos = spark.createDataFrame(rows + rows, PHOTOS)
    got = {(r.photo_id, r["rank"]): (r.neighbour_id, r.distance) for r in nearby.nearest_photos(photos).collect()}
    assert got == _expected([r for r in rows if r[1] is not None])


def test_a_photo_without_id_has_no_neighbours_and_is_none(spark):
    rows = [(None, "0", "0", ""), ("1", "0", "0", ""), ("2", "0", "1", ""), ("3", "0", "3", "")]
    got = nearby.nearest_photos(spark.createDataFrame(rows + rows[:1], PHOTOS)).collect()
    assert {(r.photo_id, r["rank"]): (r.neighbour_id, r.distance) for r in got} == _expected(rows[1:]) and len(got) == 6


def test_lists_of_neighbours_stay_where_they_were_found(spark):
    """Only crowded places and those at the edge of a block send their lists through a shuffle."""
    rows = [(str(i), str(i % 50), str(i // 50), "") for i in range(400)] + [(f"x{i}", "70", "70", "") for i in range(20)]
    found = nearby.nearest_photos(spark.createDataFrame(rows, PHOTOS))
    assert found.count() == 5 * len(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan  # of the photos answered in place and those looked up
    here = plan.split("Union", 1)[1].split("Join", 1)[0]
    assert "Generate explode(ids" in here and "Window" not in here
