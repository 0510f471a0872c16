"""Purchase analytics on a small invented log."""

from __future__ import annotations

from tallyrank.operators import sales
from tallyrank.sources.sales import complete_sales, read_sales


def _log(spark, records):
    return spark.createDataFrame(
        [("export.txt", i + 1, r) for i, r in enumerate(records)], "source_file string, line_no long, record string"
    )


def _bought(product, client, country):
    """A complete purchase line made up for the test; only these three fields are counted."""
    return f"6/30/11 8:15;{product};2.40;Cash;{client};Port;{country}"


def test_leader_counts_records_of_all_countries(spark):
    # Two countries with two records each beat one country with three.
    log = _log(spark, [_bought("p", "local", "AA")] * 3 + [_bought("p", "roamer", "BB"), _bought("q", "roamer", "AA")] * 2)
    assert [tuple(r) for r in sales.top_client(complete_sales(log)).collect()] == [("roamer", 4, ["AA", "BB"])]
    ranked = sales.top_clients(complete_sales(log), 5).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [("roamer", 4, 1), ("local", 3, 2)]


def test_product_is_chosen_within_its_country(spark):
    # "wide" has most records overall, but leads in one country only.
    log = _log(spark, [_bought("wide", "c", x) for x in ("AA", "BB", "CC", "CC")] + [_bought("own", "c", x) for x in ("AA", "AA", "BB", "BB")])
    best = {r.country: (r.product, r.n) for r in sales.top_product_by_country(complete_sales(log)).collect()}
    assert best == {"AA": ("own", 2), "BB": ("own", 2), "CC": ("wide", 2)}


def test_short_records_do_not_count(spark):
    # Six fields, six filled fields before an empty seventh, nothing at all, and one field too many.
    log = _log(spark, ["a;b;c;d;short;f", "a;b;c;d;short;f;", "", ";;;;;;", _bought("p", "full", "AA") + ";more"])
    assert [tuple(r) for r in complete_sales(log).collect()] == [("p", "full", "AA")]
    fields = {r.line_no: (r.fields, r.sold_at, r.client, r.country) for r in read_sales(log).collect()}
    assert fields == {1: (6, "a", "short", None), 2: (6, "a", "short", None), 3: (1, "", None, None), 4: (0, None, None, None), 5: (8, "6/30/11 8:15", "full", "AA")}


def test_empty_input_gives_no_leader(spark):
    empty = spark.createDataFrame([], "product string, client string, country string")
    assert sales.top_client(empty).collect() == []


def test_ties_go_to_the_smallest_name(spark):
    # Made-up purchases with equal counts.
    rows = [("P2", "bob", "X"), ("P1", "bob", "X"), ("P2", "Bob", "Y"), ("P1", "Bob", "Y"),
            ("Zed", "al", "Z"), ("Abe", "al", "Z"), (" Abe", "al", "Z")]
    s = spark.createDataFrame(rows, "product string, client string, country string")
    leader = [(r.client, r.n) for r in sales.top_client(s).collect()]
    assert leader == [("al", 3)]
    tie = spark.createDataFrame(rows[:4], "product string, client string, country string")
    assert [(r.client, r.n) for r in sales.top_client(tie).collect()] == [("Bob", 2)]
    best = {r.country: r.product for r in sales.top_product_by_country(s).collect()}
    assert best == {"X": "P1", "Y": "P1", "Z": " Abe"}


def test_scores_count_clients_with_less(spark):
    # Eleven clients; their revenue and purchases rise with ties, and the last one bought first.
    amounts = [1, 1, 1, 2, 2, 3, 4, 5, 6, 6, 7]
    rows = [(f"c{i:02}", f"2013-01-{20 - i:02} 10:00:00", str(a)) for i, a in enumerate(amounts) for _ in range(2 if i == 5 else 1)]
    clean = spark.createDataFrame(rows, "client string, at string, price string").selectExpr("client", "cast(at as timestamp) as sold_at", "cast(price as decimal(12,2)) as price")
    got = {r.client: (r.recency, r.frequency, r.money) for r in sales.client_value_segments(clean).collect()}
    revenue = [a * (2 if i == 5 else 1) for i, a in enumerate(amounts)]
    score = lambda value, values: 1 + 5 * sum(v < value for v in values) // len(values)
    assert got == {f"c{i:02}": (score(-i, [-j for j in range(11)]), 5 if i == 5 else 1, score(revenue[i], revenue)) for i in range(11)}
    assert sales.client_value_segments(clean.limit(0)).collect() == []
