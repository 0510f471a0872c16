"""Ingest jobs: validation, latest-version rule, re-runs and stopped runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyrank.operators import ingest as ops
from tallyrank.plans import ingest


def _record(photo_id: str, title: str) -> str:
    # A made-up 23-field photo record for the tests.
    fields = [photo_id, "1@N01", "nick", "2010-01-01 00:00:00.0", "1262304000", "cam", title, "",
              "a,b", "", "1.5", "2.5", "16", "u", "d", "lic", "lu", "1", "2", "s", "", "", "0"]
    return "\t".join(fields)


def _dumps(spark, rows):
    return spark.createDataFrame(
        [(f, n, dt.datetime(2014, 1, 1, 0, m), r) for f, n, m, r in rows],
        "dump_file string, line_no long, received_at timestamp, record string",
    )


def test_photo_ingest_rules_and_reruns(spark, scratch):
    rows = [
        ("d1.tsv", 1, 0, _record("10", "first")),
        ("d1.tsv", 2, 0, _record("11", "only") + "\r"),
        ("d1.tsv", 3, 0, "10\tshort"),
        ("d1.tsv", 4, 0, ""),
        ("d1.tsv", 5, 0, _record("12", "x") + "\textra"),
        ("d2.tsv", 1, 5, _record("10", "second")),
        ("d2.tsv", 2, 5, _record("10", "third")),
    ]
    work = f"{scratch}/photos"
    assert ingest.ingest_photo_dumps(spark, _dumps(spark, rows), work) == 7
    table = {r.photo_id: r.title for r in ingest.ingested_photos(spark, work).collect()}
    assert table == {"10": "third", "11": "only"}
    quarantine = {(r.dump_file, r.line_no): r.field_count for r in ingest.photo_dump_quarantine(spark, work).collect()}
    assert quarantine == {("d1.tsv", 3): 2, ("d1.tsv", 4): 1, ("d1.tsv", 5): 24}
    # Re-running with the same files changes nothing.
    assert ingest.ingest_photo_dumps(spark, _dumps(spark, rows), work) == 0
    assert {r.photo_id: r.title for r in ingest.ingested_photos(spark, work).collect()} == table
    # Later deliveries replace earlier ones.
    later = [("d3.tsv", 1, 1, _record("11", "older")), ("d4.tsv", 1, 9, _record("10", "newest"))]
    assert ingest.ingest_photo_dumps(spark, _dumps(spark, rows + later), work) == 2
    final = {r.photo_id: r.title for r in ingest.ingested_photos(spark, work).collect()}
    # d3 arrived at minute 1, after d1 at minute 0, so its copy of photo 11 wins.
    assert final == {"10": "newest", "11": "older"}


def test_stopped_run_is_invisible_and_redone(spark, scratch):
    rows = [("d1.tsv", 1, 0, _record("10", "a"))]
    work = f"{scratch}/photos"
    # Simulate a run that wrote its changes and stopped before committing.
    split = ops.split_dump_lines(_dumps(spark, rows))
    ops.latest_per_photo(ops.valid_photo_records(split)).write.parquet(f"{work}/changes/run=x/attempt=y")
    assert ingest.ingested_photos(spark, work).count() == 0
    assert ingest.ingest_photo_dumps(spark, _dumps(spark, rows), work) == 1
    assert [r.photo_id for r in ingest.ingested_photos(spark, work).collect()] == ["10"]


def test_purchase_validation(spark):
    lines = [
        "4/9/13 11:05;first;31.70;x;c;t;l",
        "12/31/08 23:59;last minute;5.00;x;c;t;l",
        "13/2/09 6:17;p;1.00;x;c;t;l",
        "2/30/09 6:17;p;1.00;x;c;t;l",
        "4/9/13 11:05;p;1.5;x;c;t;l",
        "4/9/13 11:05;p;1.50;x;c;t",
        "4/9/13 11:05;p;1.50;x;c;t;l;extra",
        "",
    ]
    log = spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(lines)], "source_file string, line_no long, record string")
    parsed = ops.parse_purchases(log)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_sold_at", 4: "bad_sold_at", 5: "bad_price",
                       6: "field_count", 7: "field_count", 8: "field_count"}
    clean = ops.clean_purchases(parsed).orderBy("line_no").select(
        F.date_format("sold_at", "yyyy-MM-dd HH:mm").alias("t"), "price").collect()
    assert [(r.t, r.price) for r in clean] == [("2013-04-09 11:05", Decimal("31.70")), ("2008-12-31 23:59", Decimal("5.00"))]


def test_snapshot_then_more_runs(spark, scratch):
    work = f"{scratch}/photos"
    first = [("d1.tsv", 1, 0, _record("10", "a")), ("d1.tsv", 2, 0, _record("11", "b"))]
    ingest.ingest_photo_dumps(spark, _dumps(spark, first), work)
    assert ingest.compact_photo_table(spark, work) is not None
    second = first + [("d2.tsv", 1, 3, _record("10", "c")), ("d2.tsv", 2, 3, _record("12", "d"))]
    ingest.ingest_photo_dumps(spark, _dumps(spark, second), work)
    want = {"10": "c", "11": "b", "12": "d"}
    assert {r.photo_id: r.title for r in ingest.ingested_photos(spark, work).collect()} == want
    ingest.compact_photo_table(spark, work)
    assert {r.photo_id: r.title for r in ingest.ingested_photos(spark, work).collect()} == want
