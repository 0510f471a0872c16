"""Streaming jobs: restarts from the checkpoint neither lose nor double-count."""

from __future__ import annotations

from tallyrank.operators import sales as sales_ops
from tallyrank.operators import text as text_ops
from tallyrank.sources.lines import read_lines
from tallyrank.sources.sales import complete_sales
from tallyrank.streaming import jobs
from tallyrank.streaming.changelog import run_to_completion

LINE_SCHEMA = "book string, line_no long, line string"


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, schema, path):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_word_count_survives_restart(spark, scratch):
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    first = [("b", 1, "a b a"), ("b", 2, ""), ("b", 3, "c,\r")]
    second = [("b", 4, "a  b"), ("b", 5, "  "), ("b", 6, "")]
    _write(spark, first, LINE_SCHEMA, landing)
    run_to_completion(jobs.running_word_counts(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    # Restart the same query after more lines arrived.
    _write(spark, second, LINE_SCHEMA, landing)
    run_to_completion(jobs.running_word_counts(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    # A restart with nothing new must not count anything twice.
    run_to_completion(jobs.running_word_counts(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    got = {r.word: r.n for r in jobs.current_word_counts(spark, output).collect()}
    batch = spark.createDataFrame(first + second, LINE_SCHEMA)
    want = {r.word: r.n for r in text_ops.word_count(read_lines(batch)).collect()}
    assert got == want == {"a": 3, "b": 2, "c": 1, "": 3}


def test_empty_line_totals(spark, scratch):
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    _write(spark, [("b", 1, ""), ("b", 2, "\r"), ("b", 3, " ")], LINE_SCHEMA, landing)
    _write(spark, [("b", 4, "x"), ("b", 5, "")], LINE_SCHEMA, landing)
    run_to_completion(jobs.running_empty_lines(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    row = jobs.current_empty_lines(spark, output).first()
    assert (row.lines, row.empty_lines) == (5, 3)


def test_top_client_tracks_leader_changes(spark, scratch):
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    schema = "source_file string, line_no long, record string"

    def records(client, country, count, start):
        # Made-up purchase lines for the test.
        return [("f", start + i, f"5/6/12 7:08;P;1.00;card;{client};C;{country}") for i in range(count)]

    batches = [records("Zed", "B", 3, 0), records("Amy", "A", 2, 10) + [("f", 20, "short;line")],
               records("Amy", "C", 1, 30)]
    for rows in batches:
        _write(spark, rows, schema, landing)
    run_to_completion(jobs.running_top_client(_stream(spark, schema, landing), checkpoint, output))
    leader = [(r.client, r.n, r.countries) for r in jobs.current_top_client(spark, output).collect()]
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    want = [(r.client, r.n, r.countries) for r in sales_ops.top_client(complete_sales(everything)).collect()]
    assert leader == want == [("Amy", 3, ["A", "C"])]


def test_weekly_tag_counts_drop_late_rows(spark, scratch):
    import datetime as dt

    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    schema = "dump_file string, line_no long, received_at timestamp, record string"
    regions = spark.createDataFrame(
        [(0, "ZZ", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0)],
        "region_id int, code string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double",
    )
    monday = int(dt.datetime(2010, 1, 4, tzinfo=dt.timezone.utc).timestamp())

    def record(photo_id: str, day: float, tag: str) -> str:
        # A made-up photo record uploaded `day` days after a Monday.
        fields = [photo_id, "1@N01", "", "", str(int(monday + day * 86400)), "", "", "", tag, "", "1", "1",
                  "16", "", "", "", "", "", "", "", "", "", "0"]
        return "\t".join(fields)

    day = lambda n: dt.datetime(2014, 1, 1) + dt.timedelta(days=n)
    batches = [
        (day(0), [record("1", 0.5, "a"), record("2", 30.5, "b")]),
        (day(30), [record("3", 1.5, "a"), record("4", 60.5, "c")]),  # old photos in a punctual dump
        (day(31), [record("5", 2.5, "a")]),
        (day(2), [record("6", 1.5, "a")]),  # delivered weeks late
    ]
    for i, (received, rows) in enumerate(batches):
        _write(spark, [(f"d{i}", j + 1, received, r) for j, r in enumerate(rows)], schema, landing)
    run_to_completion(jobs.weekly_tag_counts(_stream(spark, schema, landing), regions, checkpoint, output, lateness="7 days"))
    got = sorted((r.week_start.isoformat(), r.tag, r.n) for r in jobs.current_weekly_tag_counts(spark, output).collect())
    assert got == [("2010-01-04", "a", 3), ("2010-02-01", "b", 1), ("2010-03-01", "c", 1)]


def test_compaction_keeps_the_current_table(spark, scratch):
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    first = [("b", 1, "a b a"), ("b", 2, "")]
    second = [("b", 3, "a c"), ("b", 4, "d")]
    third = [("b", 5, "c c")]
    _write(spark, first, LINE_SCHEMA, landing)
    _write(spark, second, LINE_SCHEMA, landing)
    run_to_completion(jobs.running_word_counts(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    assert jobs.compact_word_counts(spark, output) == 1
    _write(spark, third, LINE_SCHEMA, landing)
    run_to_completion(jobs.running_word_counts(_stream(spark, LINE_SCHEMA, landing), checkpoint, output))
    want = {"a": 3, "b": 1, "c": 3, "d": 1, "": 1}
    assert {r.word: r.n for r in jobs.current_word_counts(spark, output).collect()} == want
    assert jobs.compact_word_counts(spark, output) == 2
    assert {r.word: r.n for r in jobs.current_word_counts(spark, output).collect()} == want


def test_top_tags_follow_rising_tags(spark, scratch):
    from tallyrank.operators import geo, tags
    from tallyrank.sources.photos import PHOTO_FIELDS

    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    schema = ", ".join(f"{f} string" for f in PHOTO_FIELDS)
    regions = spark.createDataFrame(
        [(0, "ZZ", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0), (1, "YY", 20.0, 20.0, 30.0, 30.0, 25.0, 25.0)],
        "region_id int, code string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double",
    )

    def photo(i: int, lon: str, user_tags: str) -> tuple:
        # A made-up photo row for the test.
        values = {f: "" for f in PHOTO_FIELDS}
        values.update(photo_id=str(i), longitude=lon, latitude=lon, user_tags=user_tags)
        return tuple(values[f] for f in PHOTO_FIELDS)

    batches = [
        [photo(1, "1", "a,a,a,b,b,c"), photo(2, "21", "x")],
        [photo(3, "2", "c,c,c")],  # c rises above b, then above a
        [photo(4, "3", "b,b,b,b,b"), photo(5, "22", "y,y")],  # b leads, y passes x
    ]
    for rows in batches:
        _write(spark, rows, schema, landing)
    run_to_completion(jobs.running_top_tags(_stream(spark, schema, landing), regions, checkpoint, output, k=2))
    got = sorted(tuple(r) for r in jobs.current_top_tags(spark, output).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    assigned = geo.assign_region(geo.filter_geotagged(everything), regions)
    want = sorted(tuple(r) for r in tags.top_tags_by_country(assigned, k=2).collect())
    assert got == want == [("YY", "x", 1, 2), ("YY", "y", 2, 1), ("ZZ", "b", 7, 1), ("ZZ", "c", 4, 2)]


def test_streamed_photo_ingest_with_compaction(spark, scratch):
    import datetime as dt

    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    schema = "dump_file string, line_no long, received_at timestamp, record string"

    def record(photo_id: str, title: str) -> str:
        # A made-up 23-field photo record for the test.
        return "\t".join([photo_id, "u", "", "", "0", "", title] + [""] * 16)

    first = [("d1", 1, dt.datetime(2014, 1, 1), record("1", "old")), ("d1", 2, dt.datetime(2014, 1, 1), "bad\tline")]
    second = [("d2", 1, dt.datetime(2014, 2, 1), record("1", "new")), ("d2", 2, dt.datetime(2014, 2, 1), record("2", "b"))]
    _write(spark, first, schema, landing)
    run_to_completion(jobs.running_photo_ingest(_stream(spark, schema, landing), checkpoint, output))
    assert jobs.compact_ingested_photos(spark, output) == 0
    _write(spark, second, schema, landing)
    run_to_completion(jobs.running_photo_ingest(_stream(spark, schema, landing), checkpoint, output))
    table = {r.photo_id: r.title for r in jobs.current_ingested_photos(spark, output).collect()}
    assert table == {"1": "new", "2": "b"}
    assert [(r.dump_file, r.field_count) for r in jobs.current_photo_quarantine(spark, output).collect()] == [("d1", 2)]
