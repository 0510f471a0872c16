"""tallyrank: frequency and ranking analytics on Spark.

Word counts over book corpora, reverse geocoding of photo metadata with a
region-box table, per-region tag rankings, and purchase-log analytics, all as
plain DataFrame functions built from Spark's own expressions.

Layout:
    functions  column expressions (splitting, tokens, tags, coordinates)
    sources    readers and writers (raw lines, reports, shards, staged tables)
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs and table-level queries over a folder of tables
    streaming  Structured Streaming versions of the running jobs
    cli        command-line runner for the batch jobs
"""

__version__ = "0.1.0"
