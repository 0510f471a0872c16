"""Purchase queries and jobs over the ``purchase_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales as ops
from ..sources.reports import write_report
from ..sources.sales import complete_sales, read_sales as split_sale_records, scan_sales_files
from ..sources.staging import require_new, stage_table
from ..sources.tables import load_table, new_location


def purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw purchase lines."""
    return load_table(spark, tables_dir, "purchase_log")


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete records only: ``product, client, country``."""
    return complete_sales(purchase_log(spark, tables_dir))


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines split into the seven named fields."""
    return split_sale_records(purchase_log(spark, tables_dir)).drop("fields")


def malformed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than seven fields, empty lines included."""
    parsed = split_sale_records(purchase_log(spark, tables_dir).select("source_file", "line_no", "record").withColumn("_raw", F.col("record")))
    return parsed.filter(F.col("fields") < 7).select(
        "source_file", "line_no", F.col("_raw").alias("record"), F.col("fields").cast("int").alias("fields")
    )


def client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, n, countries`` per client."""
    return ops.client_activity(sales(spark, tables_dir))


def client_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, country, n``."""
    return ops.client_country_counts(sales(spark, tables_dir))


def top_product_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with most records in each country."""
    return ops.top_product_by_country(sales(spark, tables_dir))


def top_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client with most records, with their countries."""
    return ops.top_client(sales(spark, tables_dir))


def product_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, product, n``."""
    return ops.product_counts_by_country(sales(spark, tables_dir))


def top_clients_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten clients with most records, with rank."""
    return ops.top_clients(sales(spark, tables_dir), k)


def top_client_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the leading client as ``client<TAB>[country, ...]`` and return the row.

    Short records are skipped instead of failing the job.
    """
    output = output or new_location(spark, "top-client")
    require_new(spark, output)
    leader = stage_table(top_client(spark, tables_dir), new_location(spark, "top-client-row"))
    write_report(leader, output, "client", ops.countries_text(F.col("countries")))
    return leader


def top_product_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write ``country<TAB>product`` lines sorted by country and return the rows."""
    output = output or new_location(spark, "top-product")
    require_new(spark, output)
    best = stage_table(top_product_by_country(spark, tables_dir), new_location(spark, "top-product-rows"))
    write_report(best, output, "country", "product")
    return best


def purchase_reports_files_job(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Write both purchase reports from one read of raw purchase files.

    ``<output>/client`` gets one line, the client with most records and their
    countries; ``<output>/product`` the most sold product of each country, by
    country.  Returns the lines as ``report, name, value``.  The files are read
    once, into counts per client, country and product, from which both reports
    follow.  Writing over either report fails before anything is read.
    """
    output = output.rstrip("/")
    require_new(spark, f"{output}/client", f"{output}/product")
    counts = scan_sales_files(spark, files).groupBy("client", "country", "product").agg(F.count(F.lit(1)).alias("n"))
    counts = stage_table(counts, new_location(spark, "purchase-counts"))
    total = F.sum("n").alias("n")
    leader = ops.leading_client(counts.groupBy("client", "country").agg(total))
    best = ops.leading_products(counts.groupBy("country", "product").agg(total))
    lines = leader.select(F.lit("client").alias("report"), F.col("client").alias("name"), ops.countries_text(F.col("countries")).alias("value"))
    lines = lines.unionByName(best.select(F.lit("product").alias("report"), F.col("country").alias("name"), F.col("product").alias("value")))
    lines = stage_table(lines, new_location(spark, "purchase-report-lines"))
    for report in ("client", "product"):
        write_report(lines.filter(F.col("report") == report), f"{output}/{report}", "name", "value")
    return lines


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed purchase rows (the ingest job's clean table, not written)."""
    from ..operators import ingest

    return ingest.clean_purchases(ingest.parse_purchases(purchase_log(spark, tables_dir)))


def top_product_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the largest summed price in each country."""
    return ops.top_product_by_revenue(clean_purchases(spark, tables_dir))


def monthly_purchases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases and revenue per country and month."""
    return ops.monthly_purchases(clean_purchases(spark, tables_dir))


def repeat_clients_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients who bought in a country in at least two calendar months."""
    return ops.repeat_clients(clean_purchases(spark, tables_dir))


def client_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clients new in a month, how many bought again in each later month."""
    return ops.client_retention(clean_purchases(spark, tables_dir))


def client_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client scored from 1 to 5 on how recently, how often and for how much they bought."""
    return ops.client_value_segments(clean_purchases(spark, tables_dir))
