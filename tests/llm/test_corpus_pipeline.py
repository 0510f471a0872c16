"""Each stage of the corpus pipeline on small documents made up for these tests."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline

WORDS = "the river runs past old mills and quiet gardens where people walk on sunday before they go home again".split()
SCHEMA = "doc_id long, text string, lang string, row string, n_chars int"  # "row" is a name that stages use themselves


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"r{i}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def _text(seed: int, n: int = 60) -> str:
    return " ".join(WORDS[hashlib.md5(f"{seed}:{i}".encode()).digest()[0] % len(WORDS)] for i in range(n))


def test_languages_fill_missing_labels_and_keep_given_ones(spark):
    english = [(i, _text(i), "en") for i in range(0, 60, 2)]
    greek = [(i, "το ποτάμι περνά από παλιούς μύλους και ήσυχους κήπους " * 4, "el") for i in range(1, 60, 2)]
    odd = [(100, _text(100), None), (101, "οι κήποι και οι μύλοι από το ποτάμι", None), (102, _text(102), "xx"), (103, None, "en"), (104, "", "en"), (105, "12 + 3", None)]
    docs = spark.createDataFrame([(i, t, lang, "r", 0) for i, t, lang in english + greek + odd], SCHEMA)
    out = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert out.columns == docs.columns
    got = {r.doc_id: (r.text, r.lang, r.row) for r in out.collect()}
    want = {i: (t, lang, "r") for i, t, lang in english + greek + odd if i < 103}
    want |= {100: (want[100][0], "en", "r"), 101: (want[101][0], "el", "r")}
    assert got == want


def test_one_of_near_copies_stays(spark):
    texts = [_text(1), _text(2), _text(1) + " Today", None, "", _text(2), None]
    out = corpus_pipeline.keep_one_of_near_copies(spark, _docs(spark, texts), "")
    assert {r.doc_id: (r.text, r.row) for r in out.collect()} == {i: (texts[i], f"r{i}") for i in (0, 1, 3, 4, 6)}


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = _text(7, 20)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [item, f"{_text(8)} {item} {_text(9)}", _text(8), None, "", f"{_text(10, 600)} {item}"]
    out = corpus_pipeline.drop_contaminated(spark, _docs(spark, texts), str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == [2, 3, 4, 5]  # in the last, under a twentieth is hit


def test_secrets_are_hidden_and_other_texts_stay(spark):
    value = hashlib.sha256(b"made up").hexdigest()[:24]
    texts = [f"set password = {value} now", _text(3), None, "", "-" * 32, f"{value}"]
    out = corpus_pipeline.redact_secrets(spark, _docs(spark, texts), "")
    got = {r.doc_id: (r.text, r.n_chars, r.row) for r in out.collect()}
    hidden = {0: "set [SECRET] now", 5: "[SECRET]"}
    assert got == {i: (hidden.get(i, t), len(hidden.get(i, t) or ""), f"r{i}") for i, t in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_decode_to_the_text(spark):
    texts = [_text(4), None, "", "Ωδή 😀\r\n  12345"]
    got = {r.doc_id: (r.n_tokens, len(r.ids) // 4, r.intact) for r in corpus_pipeline.encode_tokens(spark, _docs(spark, texts), "").collect()}
    assert all(n == ids and intact for n, ids, intact in got.values())
    assert [got[i][0] > 0 for i in range(4)] == [True, False, False, True]


def test_stages_return_no_rows_for_no_documents(spark, tmp_path):
    spark.createDataFrame([("a", _text(7))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    empty = _docs(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, empty, str(tmp_path))
        assert out.columns == empty.columns and out.isEmpty()
