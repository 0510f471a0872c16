"""Whole jobs and table-level queries.

Every function takes a ``SparkSession`` and ``tables_dir``, the folder that
holds the input tables as ``<name>.parquet``, and returns a DataFrame.  Jobs
that write files take an ``output`` location; when it is omitted they write
below the session's shared checkpoint folder.
"""
