"""Jobs on raw text files, their reports checked line by line."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tallyrank import cli
from tallyrank.plans import photos, sales, text

REGIONS = "region_id int, code string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double"


def _write(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(lines))
    return folder


def _report(path):
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(f"{path}/{parts[0]}", encoding="utf-8", newline="") as handle:
        return handle.read().split("\n")[:-1]


def _photo(tags, lon, lat, machine="", more="\trest"):
    """A photo line made up for the test; the first eight fields do not matter to it."""
    return "\t" * 8 + f"{tags}\t{machine}\t{lon}\t{lat}{more}"


@pytest.fixture()
def photo_source(spark, scratch):
    files = _write(f"{scratch}/photos", {
        "one.tsv": [_photo("sea,sun", 1, 1) + "\r\n", _photo("sea,b%2Ca", 1, 1, more="") + "\r\n", "\n", "cut\tshort\n", "\t" * 11 + "\n"],
        "two.tsv": [_photo("sun", " 9 ", 9, "m:a=1") + "\n", _photo("x", "east", 1) + "\n", _photo("far", 50, 50) + "\n", _photo("%zz", 1, 1) + "\n", _photo("sea", 1, 1, more="")],
    })
    spark.createDataFrame([(1, "LO", 0.0, 0.0, 5.0, 5.0, 2.0, 2.0), (2, "HI", 5.0, 5.0, 10.0, 10.0, 8.0, 8.0)], REGIONS).write.parquet(f"{scratch}/regions")
    return files, f"{scratch}/regions"


def test_top_tags_of_photo_files(spark, scratch, photo_source):
    files, regions = photo_source
    ranked = photos.country_top_tags_files_job(spark, files, regions, f"{scratch}/report", k=3)
    assert _report(f"{scratch}/report") == ["HI\tm:a=1 : 1", "HI\tsun : 1", "LO\tsea : 3", "LO\ta : 1", "LO\tb : 1"]
    assert sorted(map(tuple, ranked.collect())) == [("HI", "m:a=1", 1, 1), ("HI", "sun", 1, 2), ("LO", "a", 1, 2), ("LO", "b", 1, 3), ("LO", "sea", 3, 1)]
    with pytest.raises(AnalysisException):
        photos.country_top_tags_files_job(spark, files, regions, f"{scratch}/report")


def test_purchase_reports_of_files(spark, scratch):
    # Made-up lines; only product, client and country (fields 1, 4 and 6) are read.
    line = lambda product, client, country: f"t;{product};1.00;p;{client};c;{country}"
    files = _write(f"{scratch}/log", {
        "a.txt": [line("cup", "ann", "Y") + "\r\n", line("cup", "ann", "X") + "\n", "short;line\n", "\n"],
        "b.txt": [line("mug", "bo", "Y") + "\r\n", line("mug", "bo", "Y") + "\n", line("cup", "ann", "Y ") + "\n", line("jar", "cy", "X")],
    })
    rows = sales.purchase_reports_files_job(spark, files, f"{scratch}/out")
    assert _report(f"{scratch}/out/client") == ["ann\t[X, Y, Y ]"]
    assert _report(f"{scratch}/out/product") == ["X\tcup", "Y\tmug", "Y \tcup"]
    assert sorted(map(tuple, rows.collect())) == [("client", "ann", "[X, Y, Y ]"), ("product", "X", "cup"), ("product", "Y", "mug"), ("product", "Y ", "cup")]
    with pytest.raises(AnalysisException):
        sales.purchase_reports_files_job(spark, files, f"{scratch}/out")
    nothing = _write(f"{scratch}/empty", {"a.txt": ["short;line\n"]})
    assert sales.purchase_reports_files_job(spark, nothing, f"{scratch}/none").collect() == []


def test_word_count_of_text_files(spark, scratch):
    files = _write(f"{scratch}/books", {"a.txt": ["b a,\r\n", "\r\n"], "b.txt": ["a B"]})
    assert {r.word: r.n for r in text.word_count_files_job(spark, files, f"{scratch}/words").collect()} == {"": 1, "B": 1, "a": 2, "b": 1}
    assert _report(f"{scratch}/words") == ["\t1", "B\t1", "a\t2", "b\t1"]


def test_commands_read_files(spark, scratch, photo_source, capsys):
    files, regions = photo_source
    assert cli.main(["country-top-tags-files", files, f"{scratch}/tags", "--k", "1", "--regions", regions]) == 0
    assert _report(f"{scratch}/tags") == ["HI\tm:a=1 : 1", "LO\tsea : 3"]
    assert cli.main(["word-count-files", _write(f"{scratch}/t", {"a.txt": ["x x\n"]}), f"{scratch}/words"]) == 0
    assert cli.main(["purchase-reports-files", _write(f"{scratch}/p", {"a.txt": ["t;cup;1;p;ann;c;X\n"]}), f"{scratch}/sales"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out == [f"2 ranked tags written to {scratch}/tags", f"1 words written to {scratch}/words", f"2 lines written to {scratch}/sales/client and {scratch}/sales/product"]
    with pytest.raises(SystemExit):
        cli.main(["country-top-tags-files", files, f"{scratch}/again"])
