"""Region assignment and tag ranking on invented photos and boxes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import geo, tags
from tallyrank.sources.photos import PHOTO_FIELDS

REGIONS = [
    (0, "ZZ", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "YY", 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
    (2, "PT", 20.0, 20.0, 20.0, 20.0, 20.0, 20.0),
    (3, "XM", 179.0, -20.0, -179.0, -10.0, 180.0, -15.0),
]
REGION_SCHEMA = "region_id int, code string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double"

# (photo_id, longitude, latitude, user_tags, machine_tags); invented rows.
PHOTOS = [
    ("1", "1", "1", "sea,sun", ""),
    ("2", "8", "5", "sea,sea", ""),
    ("3", "9", "5", "new+york,caf%C3%A9", "geo%3Ak%3D1"),
    ("4", "16", "10", "", "m"),
    ("5", "20", "20", "a%2Cb", ""),
    ("6", "179.5", "-15", "x", ""),
    ("7", "", "5", "x", ""),
    ("8", "2", "2", "", ""),
    ("9", "50", "50", "%zz", ""),
    ("10", "NaN", "5", "x", ""),
]


@pytest.fixture()
def regions(spark):
    return spark.createDataFrame(REGIONS, REGION_SCHEMA)


@pytest.fixture()
def photos(spark):
    rows = []
    for pid, lon, lat, ut, mt in PHOTOS:
        values = {f: "" for f in PHOTO_FIELDS}
        values.update(photo_id=pid, longitude=lon, latitude=lat, user_tags=ut, machine_tags=mt, user_id=f"u{pid}")
        rows.append(tuple(values[f] for f in PHOTO_FIELDS))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in PHOTO_FIELDS))


def test_match_and_assign(photos, regions):
    points = geo.filter_geotagged(photos)
    assert points.count() == 9
    matched = geo.match_regions(points, regions)
    assert matched.count() == 8
    assigned = {r.photo_id: r.code for r in geo.assign_region(points, regions).collect()}
    assert assigned == {"1": "ZZ", "2": "ZZ", "3": "YY", "4": "YY", "5": "PT", "8": "ZZ"}


def test_assign_equals_range_join_then_nearest(photos, regions):
    points = geo.filter_geotagged(photos).withColumn("rid", F.monotonically_increasing_id())
    matched = geo.match_regions(points, regions)
    expected = matched.groupBy("rid").agg(F.min(F.struct("distance", "region_id")).alias("b"))
    expected = sorted((r.rid, r.b.region_id) for r in expected.collect())
    got = sorted((r.rid, r.region_id) for r in geo.assign_region(points, regions).collect())
    assert got == expected


def test_unmatched_and_overlaps(photos, regions):
    points = geo.filter_geotagged(photos)
    assert sorted(r.photo_id for r in geo.unmatched_points(points, regions).collect()) == ["10", "6", "9"]
    overlap = {r.photo_id: (r.boxes, r.tied) for r in geo.overlap_points(points, regions).collect()}
    assert overlap == {"2": (2, True), "3": (2, False)}


def test_explode_tags_rules(photos):
    rows = tags.explode_tags(photos).collect()
    by_photo = {}
    for r in sorted(rows, key=lambda r: (r.photo_id, r.pos)):
        by_photo.setdefault(r.photo_id, []).append(r.tag)
    assert by_photo["3"] == ["new york", "café", "geo:k=1"]
    assert by_photo["4"] == ["", "m"]
    assert by_photo["5"] == ["a", "b"]
    assert "8" not in by_photo and "9" not in by_photo


def test_top_tags_by_country_k2(photos, regions):
    assigned = geo.assign_region(geo.filter_geotagged(photos), regions)
    top = sorted((r.code, r.tag, r.n, r.rank) for r in tags.top_tags_by_country(assigned, k=2).collect())
    assert top == [
        ("PT", "a", 1, 1), ("PT", "b", 1, 2),
        ("YY", "", 1, 1), ("YY", "café", 1, 2),
        ("ZZ", "sea", 3, 1), ("ZZ", "sun", 1, 2),
    ]
    with pytest.raises(ValueError):
        tags.top_tags_by_country(assigned, k=0)


def test_region_audit_and_pairs(regions):
    audit = {r.code: (r.point, r.inverted, r.centre_outside) for r in geo.region_box_audit(regions).collect()}
    assert audit["PT"] == (True, False, False)
    assert audit["XM"] == (False, True, True)
    pairs = [(r.region_a, r.region_b) for r in geo.region_overlap_pairs(regions).collect()]
    assert pairs == [(0, 1)]


def test_invalid_coordinates_reasons(spark):
    rows = [("1", "", "5"), ("2", "abc", "5"), ("3", "NaN", "5"), ("4", "1e400", "1"), ("5", "200.0", "1"),
            ("6", "  12.5", "-91"), ("7", "12.5", "45")]
    df = spark.createDataFrame(rows, "photo_id string, longitude string, latitude string")
    got = {r.photo_id: r.reason for r in geo.invalid_coordinates(df).collect()}
    assert got == {"1": "missing", "2": "unparseable", "3": "not_finite", "4": "not_finite",
                   "5": "out_of_range", "6": "out_of_range"}


def test_full_ranking_spreads_a_hot_group(spark):
    import random

    from pyspark.sql import Window

    from tallyrank.operators.ranking import rank_all_within

    rng = random.Random(5)
    # One group holds most rows; counts repeat so ties are broken by tag.
    rows = [("HOT", f"t{i}", rng.randrange(50)) for i in range(3000)]
    rows += [(f"G{g}", f"t{i}", rng.randrange(5)) for g in range(20) for i in range(30)]
    df = spark.createDataFrame(rows, "code string, tag string, n long").repartition(9)
    order = [F.desc("n"), F.asc("tag")]
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = sorted(tuple(r) for r in rank_all_within(df, ["code"], order).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("code").orderBy(*order)))
    assert got == sorted(tuple(r) for r in want.collect())


def test_top_k_is_a_prefix_of_top_k_plus_one(spark, data_root):
    from tallyrank.plans import photos as photo_plans

    folder = f"{data_root}/sf0.01"
    five = sorted(tuple(r) for r in photo_plans.top_tags_by_country(spark, folder, k=5).collect())
    six = sorted(tuple(r) for r in photo_plans.top_tags_by_country(spark, folder, k=6).collect())
    assert five == [r for r in six if r[3] <= 5]
    ranked = sorted(tuple(r) for r in photo_plans.rank_tags(spark, folder).collect())
    assert six == [r for r in ranked if r[3] <= 6]


def test_index_size_bound_is_exact(spark, data_root):
    from tallyrank.plans import photos as photo_plans

    for tables in ("sf0.01", "odd"):
        regions = photo_plans.regions(spark, f"{data_root}/{tables}")
        built = geo.region_index(regions).agg(F.sum(F.size("boxes"))).first()[0]
        assert geo.index_entries(regions) == built


@pytest.mark.parametrize("task_pairs", [3, 300_000])
def test_tag_pairs_of_small_and_divided_regions(spark, monkeypatch, task_pairs):
    monkeypatch.setattr(tags, "TASK_PAIRS", task_pairs)
    rows = [("AA", "b,a,a,c", "")] * 5 + [("AA", "a,b", "m"), ("BB", "x,y", ""), (None, "x,y", ""), (None, "x,y", "")]
    rows += [("BB", "single", ""), ("BB", "", "m%3Ak"), ("BB", None, None), ("CC", "%zz,a", "b"), ("CC", "", "")]
    assigned = spark.createDataFrame(rows, "code string, user_tags string, machine_tags string").repartition(3)
    got = tags.tag_cooccurrence(assigned)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("AA", "a", "b", 6), ("AA", "a", "c", 5), ("AA", "b", "c", 5), ("AA", "a", "m", 1), ("AA", "b", "m", 1),
        ("BB", "x", "y", 1), ("BB", "", "m:k", 1), (None, "x", "y", 2),
    ], key=str)
    assert tags.tag_cooccurrence(assigned.limit(0)).collect() == []


def test_tag_pairs_of_a_small_region_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(tags, "TASK_PAIRS", 1)
    assigned = spark.createDataFrame([("AA", "a,b", "")], "code string, user_tags string, machine_tags string")
    plan = tags.tag_cooccurrence(assigned)._jdf.queryExecution().executedPlan().toString()
    counts, shuffles = (sum(what in line and "tag_b" in line for line in plan.splitlines()) for what in ("functions=[sum(rows", "Exchange hashpartitioning"))
    assert (counts, shuffles) == (2, 1)  # only divided regions add up counts of several tasks
