"""Reports, shards and staged tables written to disk and read back."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyrank.plans import photos as photo_plans
from tallyrank.plans import text as text_plans
from tallyrank.sources.lines import read_text_files
from tallyrank.sources.reports import read_report, read_shards, write_report, write_sharded
from tallyrank.sources.staging import stage_table

# Keys whose byte order differs from other orders: no text, upper case before
# lower, a carriage return, an accent, and two characters that UTF-16 would swap.
WORDS = [(key, place) for place, key in enumerate(["b", "\U0001f600", "", "\uff5e", "B", "b\ra", "\u00e0", "ba"])]


def _counts(spark, rows=WORDS):
    return spark.createDataFrame(rows, "word string, n long").repartition(4)


def test_report_is_one_file_sorted_by_utf8_bytes(spark, scratch):
    path = f"{scratch}/report"
    write_report(_counts(spark), path, "word", "n")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8", newline="") as handle:
        lines = handle.read().split("\n")[:-1]
    expected = sorted(WORDS, key=lambda r: r[0].encode("utf-8"))
    assert lines == [f"{w}\t{n}" for w, n in expected]
    back = [(r.line_no, r.line) for r in read_report(spark, path).orderBy("line_no").collect()]
    assert back == list(enumerate(lines, start=1))


def test_report_refuses_existing_location(spark, scratch):
    path = f"{scratch}/report"
    write_report(_counts(spark), path, "word", "n")
    with pytest.raises(AnalysisException):
        write_report(_counts(spark), path, "word", "n")


def test_shards_hold_each_key_once_and_sorted(spark, scratch):
    path = f"{scratch}/shards"
    write_sharded(_counts(spark), path, "word", "n", shards=3)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(files) == 3
    rows = read_shards(spark, path).collect()
    by_shard = {}
    for r in sorted(rows, key=lambda r: (r.shard, r.line_no)):
        by_shard.setdefault(r.shard, []).append(r.line.split("\t")[0])
    keys = [k for shard in by_shard.values() for k in shard]
    assert sorted(keys) == sorted(w for w, _ in WORDS)
    for shard in by_shard.values():
        assert shard == sorted(shard, key=lambda k: k.encode("utf-8"))


def test_shards_write_empty_files_for_unused_shards(spark, scratch):
    path = f"{scratch}/shards"
    write_sharded(_counts(spark, [("only", 1)]), path, "word", "n", shards=3)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    assert read_shards(spark, path).count() == 1


def test_large_shards_are_sorted_over_many_tasks(spark, scratch):
    path = f"{scratch}/shards"
    numbers = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id") % 7_000).alias("word"), F.col("id").alias("n")).repartition(9)
    write_sharded(numbers.groupBy("word").count(), path, "word", "count", shards=4)
    shards = {}
    for name in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(f"{path}/{name}", encoding="utf-8") as handle:
            shards[int(name[5:10])] = [line.split("\t")[0] for line in handle]
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(len(words) > 1000 and words == sorted(words) for words in shards.values())
    assert sorted(w for words in shards.values() for w in words) == sorted(f"k{i}" for i in range(7_000))


def test_sharded_word_counts_are_read_back_with_their_shard(spark, scratch):
    lines = [("a.txt", 1, "b a b"), ("a.txt", 2, ""), ("b.txt", 1, "a\tb c,"), ("b.txt", 2, "b")]
    spark.createDataFrame(lines, "book string, line_no long, line string").write.parquet(f"{scratch}/tables/book_lines.parquet")
    rows = text_plans.word_count_sharded_job(spark, f"{scratch}/tables", f"{scratch}/out", shards=2).collect()
    assert {r.word: r.n for r in rows} == {"b": 3, "a": 1, "": 1, "a\tb": 1, "c": 1} and len(rows) == 5
    for r in rows:
        name = next(f for f in os.listdir(f"{scratch}/out") if f.startswith(f"part-0000{r.shard}"))
        with open(f"{scratch}/out/{name}", encoding="utf-8") as handle:
            assert f"{r.word}\t{r.n}\n" in handle.readlines()


def test_text_files_are_numbered_in_file_order(spark, scratch):
    folder = f"{scratch}/books"
    os.makedirs(folder)
    lines = [f"line {i}" if i % 7 else "" for i in range(5000)]
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as handle:
        handle.write("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_text_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.line_no, r.line) for r in rows)
    assert got == list(enumerate(lines, start=1))


def test_stage_round_trip(spark, scratch):
    df = _counts(spark)
    back = stage_table(df, f"{scratch}/staged")
    assert sorted(back.collect()) == sorted(df.collect())


def test_staged_job_restarts_from_saved_counts(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    work = f"{scratch}/staged-job"
    first = sorted(photo_plans.country_top_tags_staged_job(spark, folder, work).collect())
    # A restart finds the saved stages and reuses them.
    second = sorted(photo_plans.country_top_tags_staged_job(spark, folder, work).collect())
    assert first == second == sorted(photo_plans.top_tags_by_country(spark, folder).collect())
    with open(next(os.path.join(f"{work}/report", f) for f in os.listdir(f"{work}/report") if f.startswith("part-")), encoding="utf-8") as handle:
        report = handle.read().split("\n")[:-1]
    ordered = sorted(first, key=lambda r: (r.code.encode("utf-8"), r.rank))
    assert report == [f"{r.code}\t{r.tag} : {r.n}" for r in ordered]


def test_raw_photo_and_purchase_files(spark, scratch):
    from tallyrank.sources.photos import PHOTO_FIELDS, read_photo_files
    from tallyrank.sources.sales import complete_sales, read_sales_files

    os.makedirs(f"{scratch}/photos")
    os.makedirs(f"{scratch}/sales")
    # Made-up records for the test: one full photo line, one short line.
    full = "\t".join(f"v{i}" for i in range(23))
    with open(f"{scratch}/photos/dump.tsv", "w", encoding="utf-8") as handle:
        handle.write(full + "\r\n" + "1\t2\n")
    with open(f"{scratch}/sales/log.txt", "w", encoding="utf-8") as handle:
        handle.write("f0;f1;f2;f3;f4;f5;f6\n\nf0;f1\n")
    rows = sorted(read_photo_files(spark, f"{scratch}/photos").collect(), key=lambda r: r.line_no)
    assert [r.photo_id for r in rows] == ["v0", "1"]
    assert rows[0][PHOTO_FIELDS[-1]] == "v22" and rows[1].date_taken is None
    log = read_sales_files(spark, f"{scratch}/sales")
    assert log.count() == 3
    assert [tuple(r) for r in complete_sales(log).collect()] == [("f1", "f4", "f6")]


def test_staged_job_resumes_after_stage_one(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    work = f"{scratch}/resume"
    # A stopped run that completed only stage one.
    stage_table(photo_plans.tag_counts(spark, folder), f"{work}/counts")
    before = sorted(os.listdir(f"{work}/counts"))
    ranked = photo_plans.country_top_tags_staged_job(spark, folder, work)
    assert sorted(os.listdir(f"{work}/counts")) == before
    assert sorted(ranked.collect()) == sorted(photo_plans.top_tags_by_country(spark, folder).collect())
    assert os.path.exists(f"{work}/report/_SUCCESS")


def test_nonempty_job_reports_skipped_lines(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    result = text_plans.run_word_count_nonempty_job(spark, folder, f"{scratch}/nonempty")
    assert result.empty_lines == text_plans.count_empty_lines(spark, folder).first().empty_lines
    written = {r.word: r.n for r in text_plans.word_count_nonempty_job(spark, folder, f"{scratch}/again").collect()}
    assert written == {r.word: r.n for r in text_plans.word_count_nonempty(spark, folder).collect()}


def test_word_count_over_text_files(spark, scratch):
    os.makedirs(f"{scratch}/corpus")
    # Made-up book files for the test; one uses CRLF line ends.
    with open(f"{scratch}/corpus/a.txt", "w", encoding="utf-8", newline="") as handle:
        handle.write("The the\r\n\r\na,,  b\r\n")
    with open(f"{scratch}/corpus/b.txt", "w", encoding="utf-8", newline="") as handle:
        handle.write("the\n\n \n")
    got = {r.word: r.n for r in text_plans.word_count_files(spark, f"{scratch}/corpus").collect()}
    assert got == {"The": 1, "the": 2, "": 3, "a,": 1, "b": 1}
