"""Purchase analytics over complete purchase records (``product, client, country``).

Values are taken exactly as written: case and spaces matter, and ``#ERR`` is a
product like any other.  Repeated records count again.  Every per-client or
per-country figure is an aggregate with partial aggregation, so a hot client
is reduced on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..sources.tables import ensure_checkpoint_dir
from .ranking import rank_all_within, top_k_overall, top_one_per_group


def client_country_counts(sales: DataFrame) -> DataFrame:
    """``client, country, n``: records per client and country."""
    return sales.groupBy("client", "country").agg(F.count(F.lit(1)).alias("n"))


def client_activity(sales: DataFrame) -> DataFrame:
    """``client, n, countries``: records and sorted distinct countries per client.

    Built on ``client_country_counts``, so each client's country list is
    assembled from at most one row per country.
    """
    per_country = client_country_counts(sales)
    return per_country.groupBy("client").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.array_sort(F.collect_list("country")).alias("countries"),
    )


def product_counts_by_country(sales: DataFrame) -> DataFrame:
    """``country, product, n``: records per country and product."""
    return sales.groupBy("country", "product").agg(F.count(F.lit(1)).alias("n"))


def top_product_by_country(sales: DataFrame) -> DataFrame:
    """``country, product, n``: the product with most records in each country.

    Ties go to the smallest product name.  Counted by records, not revenue.
    """
    return leading_products(product_counts_by_country(sales))


def leading_products(counts: DataFrame) -> DataFrame:
    """``country, product, n``: each country's product with the largest ``n``, ties by name."""
    return top_one_per_group(counts, ["country"], F.struct(-F.col("n"), F.col("product")), ["product", "n"])


def top_clients(sales: DataFrame, k: int = 10) -> DataFrame:
    """``client, n, rank``: the ``k`` clients with most records, ties by name."""
    counts = sales.groupBy("client").agg(F.count(F.lit(1)).alias("n"))
    return top_k_overall(counts, [F.desc("n"), F.asc("client")], k).select("client", "n", "rank")


def top_client(sales: DataFrame) -> DataFrame:
    """``client, n, countries`` for the client with most records (ties by name).

    The leader is found from per-client counts alone; only the leader's
    country rows are then gathered.  Empty input gives no rows.
    """
    return leading_client(client_country_counts(sales))


def leading_client(per_country: DataFrame) -> DataFrame:
    """``client, n, countries`` of the client with the largest sum of ``n``, from ``client, country, n``."""
    totals = per_country.groupBy("client").agg(F.sum("n").cast("bigint").alias("n"))
    leader = top_k_overall(totals, [F.desc("n"), F.asc("client")], 1).select("client", "n")
    countries = per_country.join(F.broadcast(leader.select("client")), "client").groupBy("client").agg(
        F.array_sort(F.collect_list("country")).alias("countries")
    )
    return leader.join(countries, "client").select("client", "n", "countries")


def countries_text(countries: F.Column) -> F.Column:
    """Render a country list as ``[A, B]``."""
    return F.concat(F.lit("["), F.array_join(countries, ", "), F.lit("]"))


def top_product_by_revenue(clean: DataFrame) -> DataFrame:
    """``country, product, revenue``: the product with the largest summed price.

    Input is clean typed purchase rows; ties go to the smallest product name.
    """
    revenue = clean.groupBy("country", "product").agg(F.sum("price").alias("revenue"))
    return top_one_per_group(revenue, ["country"], F.struct(-F.col("revenue"), F.col("product")), ["product", "revenue"])


def monthly_purchases(clean: DataFrame) -> DataFrame:
    """``country, month, purchases, revenue`` per country and calendar month (UTC)."""
    monthly = clean.withColumn("month", F.date_format(utc_date(F.unix_seconds("sold_at")), "yyyy-MM"))
    return monthly.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )


def repeat_clients(clean: DataFrame) -> DataFrame:
    """``country, client, months``: clients with purchases in two or more months there (UTC)."""
    month = F.trunc(utc_date(F.unix_seconds("sold_at")), "month")
    months = clean.select("country", "client", month.alias("month")).distinct()
    return months.groupBy("country", "client").agg(F.count(F.lit(1)).alias("months")).filter("months > 1")


def client_retention(clean: DataFrame) -> DataFrame:
    """``first_month, months_later, clients``: who of a month's new clients bought again later.

    A client's months are few, so they are kept in one array instead of
    joining each purchase with the client's first month.
    """
    month = F.trunc(utc_date(F.unix_seconds("sold_at")), "month")
    months = clean.groupBy("client").agg(F.collect_set(month).alias("months"))
    pairs = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    return pairs.groupBy("first_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("clients"))


def client_value_segments(clean: DataFrame) -> DataFrame:
    """``client, last_sold_at, purchases, revenue`` with scores ``recency, frequency, money`` from 1 to 5.

    A score is one more than the whole fifths of all clients that have a smaller
    value, so 5 is best and equal values score alike.  It follows from the four
    values at the fifths' ends, which are read off a ranking spread over tasks.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    clients = clean.groupBy("client").agg(
        F.max("sold_at").alias("last_sold_at"), F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("decimal(22,2)").alias("revenue")
    ).checkpoint(eager=True)
    n = clients.count()
    ends = sorted({-(-i * n // 5) for i in range(1, 5)})
    scored = clients
    for score, value in [("recency", F.unix_seconds("last_sold_at")), ("frequency", F.col("purchases")), ("money", F.col("revenue"))]:
        ranked = rank_all_within(clients.select(value.alias("value")), [], [F.asc("value")])
        limits = {r["rank"]: r["value"] for r in ranked.filter(F.col("rank").isin(ends)).collect()}
        # A client is above the i-th fifth if the last client of that fifth has less.
        above = [(value > F.lit(limits[-(-i * n // 5)])).cast("int") for i in range(1, 5)] if n else []
        scored = scored.withColumn(score, sum(above, F.lit(1)))
    return scored
