"""Approximate queries against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

from tallyrank.operators import sketches as sketch_ops
from tallyrank.operators import tags
from tallyrank.plans import photos, sketches, text


def test_distinct_words_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    estimate = sketches.approx_distinct_words(spark, folder).first().distinct_words
    exact = text.vocabulary_size(spark, folder).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_ranks_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = sorted(r.n for r in text.word_count(spark, folder).collect())
    rows = sketches.approx_word_frequency_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.99]
    size = len(counts)
    for r in rows:
        below = sum(1 for c in counts if c < r.value)
        at_most = sum(1 for c in counts if c <= r.value)
        target = r.q * size
        assert below - 0.01 * size <= target <= at_most + 0.01 * size


def test_heavy_hitters_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.tag: r.n for r in tags.global_tag_counts(photos.photos(spark, folder)).collect()}
    total = sum(exact.values())
    got = {r.tag: r.n for r in sketches.approx_heavy_hitter_tags(spark, folder).collect()}
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[t] >= 0.0005 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.0005 * total for t in got)


def test_misra_gries_on_a_skewed_stream(spark):
    # One item holds a third of the rows, the rest is a long tail of singletons.
    rows = [("hot",)] * 3000 + [(f"t{i}",) for i in range(6000)] + [("warm",)] * 100
    df = spark.createDataFrame(rows, "item string").repartition(5)
    got = {r.item: r.n for r in sketch_ops.heavy_hitters(df, "item", 0.01, 0.005).collect()}
    assert set(got) == {"hot", "warm"}
    assert 3000 - 0.005 * 9100 <= got["hot"] <= 3000


def test_heavy_hitters_stay_in_the_engine(spark):
    df = spark.range(60000).selectExpr("if(id % 3 = 0, 'hot', concat('t', id)) AS item")
    found = sketch_ops.heavy_hitters(df, "item", 0.01, 0.005)
    assert "InPandas" not in found._jdf.queryExecution().toString()
    (row,) = found.collect()
    assert row.item == "hot" and 20000 <= row.n <= 20000 + 0.005 * 60000


def test_tag_counts_estimate_never_below(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {(r.code, r.tag): r.n for r in sketches.approx_tag_counts_by_country(spark, folder).collect()}
    exact = {(r.code, r.tag): r.n for r in photos.tag_counts(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)


def test_distinct_users_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r.code: r.users for r in sketches.approx_distinct_users_by_country(spark, folder).collect()}
    exact = {r.code: r.users for r in photos.users_per_country(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= max(1, 0.05 * exact[c]) for c in exact)
