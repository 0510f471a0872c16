"""Command-line runner for the batch jobs.

    spark-submit --py-files tallyrank.zip -m tallyrank.cli <job> <source> <output> [--k K] [--regions TABLE]

or ``python -m tallyrank.cli ...`` with PySpark installed.  ``source`` is the
folder that holds the input tables as ``<name>.parquet``; for the ``-files`` jobs
it names raw text files or their folder.  Report jobs refuse an
existing ``output``; the ingest jobs and the staged top-tags job reuse their
folder, so running them again loads only new files or resumes saved stages.
The session's ``spark.checkpoint.dir`` must name a folder every executor can
reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import ingest, photos, sales, text

JOBS = {
    "word-count": "one sorted word<TAB>count report of the corpus",
    "word-count-files": "the same over plain text files",
    "corpus-index": "for each word its books, lines and places, as a table for look-ups",
    "word-count-sharded": "word counts as three sorted shards",
    "word-count-nonempty": "word counts over non-empty lines; prints the skipped lines",
    "most-frequent-word": "the most frequent token and its count",
    "country-top-tags": "the K leading tags of every region, code<TAB>tag : n",
    "country-top-tags-files": "the same over raw photo files; needs --regions",
    "country-top-tags-staged": "the same in two stages, resumable from the saved counts",
    "top-client": "the client with most purchases and their countries",
    "top-product": "the most sold product of every country",
    "purchase-reports-files": "both of these reports from raw purchase files",
    "ingest-photo-dumps": "load new photo dump files into the photo table",
    "ingest-purchases": "validate purchase lines into a clean table and a quarantine",
}


def run(spark: SparkSession, job: str, tables_dir: str, output: str, k: int = 5, regions: str | None = None) -> str:
    """Run one job and return a one-line summary."""
    if job == "word-count":
        rows = text.word_count_job(spark, tables_dir, output).count()
        return f"{rows} words written to {output}"
    if job == "word-count-files":
        rows = text.word_count_files_job(spark, tables_dir, output).count()
        return f"{rows} words written to {output}"
    if job == "corpus-index":
        rows = text.corpus_index_job(spark, tables_dir, output).count()
        return f"index of {rows} entries in {output}"
    if job == "word-count-sharded":
        rows = text.word_count_sharded_job(spark, tables_dir, output).count()
        return f"{rows} words written to 3 shards in {output}"
    if job == "word-count-nonempty":
        result = text.run_word_count_nonempty_job(spark, tables_dir, output)
        return f"report in {output}; {result.empty_lines} empty lines skipped"
    if job == "most-frequent-word":
        row = text.most_frequent_word_job(spark, tables_dir, output).first()
        return f"{row.word!r} occurs {row.n} times" if row else "empty corpus"
    if job == "country-top-tags":
        rows = photos.country_top_tags_job(spark, tables_dir, output, k=k).count()
        return f"{rows} ranked tags written to {output}"
    if job == "country-top-tags-files":
        rows = photos.country_top_tags_files_job(spark, tables_dir, regions, output, k=k).count()
        return f"{rows} ranked tags written to {output}"
    if job == "country-top-tags-staged":
        rows = photos.country_top_tags_staged_job(spark, tables_dir, output, k=k).count()
        return f"{rows} ranked tags; stages and report in {output}"
    if job == "top-client":
        row = sales.top_client_job(spark, tables_dir, output).first()
        return f"{row.client} with {row.n} purchases" if row else "no purchases"
    if job == "top-product":
        rows = sales.top_product_job(spark, tables_dir, output).count()
        return f"{rows} countries written to {output}"
    if job == "purchase-reports-files":
        rows = sales.purchase_reports_files_job(spark, tables_dir, output).count()
        return f"{rows} lines written to {output}/client and {output}/product"
    if job == "ingest-photo-dumps":
        rows = ingest.photo_dump_ingest_job(spark, tables_dir, output).count()
        return f"photo table in {output} holds {rows} photos"
    if job == "ingest-purchases":
        rows = ingest.purchase_log_ingest_job(spark, tables_dir, output).count()
        return f"{rows} clean purchases in {output}/clean"
    raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyrank", description="Run a tallyrank batch job.")
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v}" for k, v in JOBS.items()))
    parser.add_argument("source", help="folder of input tables, or raw text files for the -files jobs")
    parser.add_argument("output")
    parser.add_argument("--k", type=int, default=5, help="tags per region for the top-tags jobs")
    parser.add_argument("--regions", help="Parquet table of region boxes, for country-top-tags-files")
    args = parser.parse_args(argv)
    if args.k <= 0:
        parser.error("--k must be positive")
    if args.job == "country-top-tags-files" and not args.regions:
        parser.error("country-top-tags-files needs --regions")
    spark = SparkSession.builder.appName(f"tallyrank {args.job}").getOrCreate()
    print(run(spark, args.job, args.source, args.output, args.k, args.regions))
    return 0


if __name__ == "__main__":
    sys.exit(main())
