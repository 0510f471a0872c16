"""Open-choice photo queries checked by their properties on the odd tables."""

from __future__ import annotations

from tallyrank.plans import photos
from tallyrank.sources.photos import PHOTO_FIELDS


def test_latest_version_is_one_input_row_per_id(spark, data_root):
    folder = f"{data_root}/odd"
    source = photos.photos(spark, folder)
    kept = photos.latest_photo_version(spark, folder)
    assert kept.count() == source.select("photo_id").distinct().count()
    assert kept.select(*PHOTO_FIELDS).exceptAll(source.select(*PHOTO_FIELDS).distinct()).count() == 0


def test_duplicates_split_copies_from_versions(spark):
    base = {f: "x" for f in PHOTO_FIELDS}
    rows = [dict(base, photo_id="1"), dict(base, photo_id="1"), dict(base, photo_id="2"),
            dict(base, photo_id="2", title="other"), dict(base, photo_id="2"), dict(base, photo_id="3")]
    df = spark.createDataFrame([tuple(r[f] for f in PHOTO_FIELDS) for r in rows], ", ".join(f"{f} string" for f in PHOTO_FIELDS))
    from tallyrank.operators.photos import photo_duplicates

    got = {r.photo_id: (r.rows, r.versions) for r in photo_duplicates(df).collect()}
    assert got == {"1": (2, 1), "2": (3, 2)}


def test_sample_covers_every_region(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sample = photos.sample_photos_by_country(spark, folder)
    assigned = photos.assigned_photos(spark, folder, keep=["photo_id"])
    regions = {r.code for r in assigned.select("code").distinct().collect()}
    sampled = sample.collect()
    assert {r.code for r in sampled} == regions
    total = assigned.count()
    # About 1% of rows plus at most one extra per region.
    assert len(sampled) <= 0.01 * total + len(regions) + 4 * (0.01 * total) ** 0.5
    assert sample.join(assigned, ["photo_id", "code"], "left_anti").count() == 0
