"""Moves between regions and trips on hand-built photo rows."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyrank.functions.dates import taken_seconds
from tallyrank.operators import journeys, neighbours, tags

PHOTOS = "user_id string, photo_id string, date_taken string, code string"


@pytest.mark.parametrize(
    "text,seconds",
    [
        ("1970-01-02 00:00:01.0", 86401), ("2008-02-29 23:59:59", 1204329599), ("2007-02-29 10:00:00", None), ("0000-00-00 00:00:00", None),
        ("2008-01-01 24:00:00", None), ("2008-01-01 10:00", None), ("2008-01-01 10:00:00.00", None), (" 2008-01-01 10:00:00", None), ("", None), (None, None),
        ("2011-03-27 02:30:00", 1301193000),  # skipped by summer time in some zones, but an existing time in UTC
    ],
)
def test_time_taken(spark, text, seconds):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = spark.createDataFrame([(text,)], "t string").select(taken_seconds(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == seconds


def test_moves_follow_time_then_photo(spark):
    rows = [
        ("u", "2", "2010-01-01 10:00:00.0", "BB"), ("u", "1", "2010-01-01 10:00:00", "AA"),  # same time: photo 1 first
        ("u", "9", "2009-05-05 00:00:00.0", "BB"), ("u", "9", "2009-05-05 00:00:00.0", "BB"),  # a copy
        ("u", "5", "", "CC"), ("v", "6", "2011-01-01 00:00:00.0", "BB"), ("v", "7", "2001-01-01 00:00:00.0", "AA"), ("w", "8", "2001-01-01 00:00:00.0", "CC"),
    ]
    got = {(r.from_code, r.to_code): (r.moves, r.users) for r in journeys.travel_flows(spark.createDataFrame(rows, PHOTOS)).collect()}
    assert got == {("BB", "AA"): (1, 1), ("AA", "BB"): (2, 2)}
    assert journeys.travel_flows(spark.createDataFrame([], PHOTOS)).collect() == []


def test_a_very_active_owner_is_followed_over_many_tasks(spark):
    rng = random.Random(4)
    rows = [("busy" if i % 3 else f"u{i % 50}", str(i), f"2010-01-{1 + i % 28:02} 10:{rng.randrange(60):02}:00", rng.choice("ABC")) for i in range(6000)]
    rows += [("busy", str(i), "2000-01-01 00:00:00", rng.choice("ABC")) for i in range(3000)]  # a camera without its clock set
    photos = spark.createDataFrame(rows, PHOTOS).repartition(6)
    want, before = {}, None
    for row in sorted(rows, key=lambda r: (r[0], r[2], r[1], r[3])):
        if before and before[0] == row[0] and before[3] != row[3]:
            want.setdefault((before[3], row[3]), []).append(row[0])
        before = row
    got = {(r.from_code, r.to_code): (r.moves, r.users) for r in journeys.travel_flows(photos).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a task
    try:
        linked = neighbours.with_previous(photos, ["user_id"], ["date_taken", "photo_id"], ["photo_id"]).cache()
        tasks = linked.filter("user_id = 'busy'").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1 and linked.filter("previous_photo_id IS NULL").count() == len({r[0] for r in rows})


def test_trips_end_after_a_day_without_photos(spark):
    rows = [
        ("u", "1", "2010-01-01 10:00:00.0", "BB"), ("u", "1", "2010-01-01 10:00:00.0", "BB"), ("u", "2", "2010-01-02 10:00:00.0", None),  # 24 hours: still one trip
        ("u", "1", "2010-01-03 09:00:00.0", "AA"), ("u", "3", "2010-01-04 09:00:01.0", None), ("u", "4", "0000-00-00 00:00:00", "CC"),
        ("v", "5", "2010-01-02 10:00:00.0", "AA"),
    ]
    at = lambda *x: datetime(*x, tzinfo=timezone.utc).timestamp()
    trips = journeys.photo_trips(spark.createDataFrame(rows, PHOTOS)).select("user_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "photos", "codes")
    assert sorted(map(tuple, trips.collect())) == [
        ("u", at(2010, 1, 1, 10), at(2010, 1, 3, 9), 2, ["AA", "BB"]), ("u", at(2010, 1, 4, 9, 0, 1), at(2010, 1, 4, 9, 0, 1), 1, []),
        ("v", at(2010, 1, 2, 10), at(2010, 1, 2, 10), 1, ["AA"]),
    ]


def test_trips_of_photos_listed_at_several_times(spark):
    rng = random.Random(5)
    day = lambda n: f"2010-{1 + n // 28:02}-{1 + n % 28:02} {rng.randrange(24):02}:{rng.randrange(60):02}:00"
    rows = [(rng.choice(["u", "v", "", None]), rng.choice([*"abcdefgh", "", None]), day(rng.randrange(200)), rng.choice(["AA", "BB", None])) for _ in range(400)]
    rows += rows[::3] + [("w", None, "2010-05-05 05:05:05", None), ("w", "a", "", "AA"), (None, "a", None, "AA")]
    want, of = [], {}
    for user, photo, taken, code in rows:
        if taken and user is not None:
            of.setdefault(user, []).append((datetime.fromisoformat(taken + "+00:00").timestamp(), photo, code))
    for user, listed in of.items():
        trips, before = [], None
        for row in sorted(listed, key=lambda r: r[0]):
            if before is None or row[0] - before > journeys.TRIP_GAP_SECONDS:
                trips.append([])
            trips[-1].append(row)
            before = row[0]
        want += [(user, t[0][0], t[-1][0], len({p for _, p, _ in t} - {None}), sorted({c for *_, c in t} - {None})) for t in trips]
    got = journeys.photo_trips(spark.createDataFrame(rows, PHOTOS).repartition(5))
    got = got.select("user_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "photos", "codes").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((u, int(a), int(b), n, c) for u, a, b, n, c in want), key=str) and len(want) > 50


def test_trips_read_and_shuffle_the_photos_once(spark):
    plan = journeys.photo_trips(spark.createDataFrame([("u", "1", "2010-01-01 10:00:00", "AA")], PHOTOS))._jdf.queryExecution()
    assert plan.optimizedPlan().collectLeaves().size() == 1
    assert sum("Exchange hashpartitioning" in line and "photo_id" in line for line in plan.executedPlan().toString().splitlines()) == 1


def test_distinctive_tags_leave_out_what_all_regions_use(spark):
    counts = [("AA", "sun", 90), ("BB", "sun", 1), ("CC", "sun", 5), ("AA", "pier", 10), ("BB", "pier", 30), ("AA", "fado", 4), ("CC", "b", 2), ("CC", "a", 2)]
    got = tags.distinctive_tags(spark.createDataFrame(counts, "code string, tag string, n long"), k=2)
    rows = {(r.code, r["rank"]): (r.tag, round(r.score, 4)) for r in got.collect()}
    # pier: ln(3/2) a use, fado: ln(3).
    assert rows == {("AA", 1): ("fado", 4.3944), ("AA", 2): ("pier", 4.0547), ("BB", 1): ("pier", 12.164), ("CC", 1): ("a", 2.1972), ("CC", 2): ("b", 2.1972)}
