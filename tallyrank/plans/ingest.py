"""Loading delivered raw files into clean tables, safely across restarts.

Photo dumps are loaded incrementally.  The work folder holds:

    changes/run=<r>/attempt=<a>/     valid records of the run, one per photo id
    quarantine/run=<r>/attempt=<a>/  malformed lines of the run
    manifest/run=<r>/attempt=<a>/    the dump files the run processed

A run handles only dump files absent from the manifest, and its manifest entry
is written last: it is the commit.  Readers see committed attempts only, so a
run stopped half-way leaves nothing visible and the next run redoes its files.
Nothing is ever overwritten or deleted.  The photo table is the latest record
per photo id over all committed changes (merge on read).

``compact_photo_table`` writes the current table to
``snapshots/id=<s>/table`` and then the list of runs it covers to
``snapshots/id=<s>/runs`` (its commit).  Readers start from the snapshot that
covers most runs and add only the committed runs it does not cover.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ops
from ..sources.photos import PHOTO_FIELDS
from ..sources.staging import staged_table_exists
from ..sources.tables import ensure_checkpoint_dir, load_table, new_location


def _committed(spark: SparkSession, work_dir: str) -> DataFrame | None:
    manifest = f"{work_dir}/manifest"
    if not _exists(spark, manifest):
        return None
    return spark.read.parquet(manifest)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def _committed_part(spark: SparkSession, work_dir: str, part: str) -> DataFrame | None:
    """Rows of ``part`` from committed attempts only.

    The run list holds one row per completed run (it grows with job runs, not
    with data); while it is small, Spark broadcasts it and the data stay in place.
    """
    committed = _committed(spark, work_dir)
    if committed is None or not _exists(spark, f"{work_dir}/{part}"):
        return None
    data = spark.read.option("basePath", f"{work_dir}/{part}").parquet(f"{work_dir}/{part}")
    runs = committed.select("run", "attempt").distinct()
    return data.join(runs, ["run", "attempt"], "left_semi")


def ingest_photo_dumps(spark: SparkSession, dumps: DataFrame, work_dir: str) -> int:
    """Load the dump files not yet committed; return how many lines were read.

    Safe to re-run: files already committed are skipped, and a stopped run
    leaves only uncommitted attempt folders, which readers ignore.
    """
    committed = _committed(spark, work_dir)
    new_lines = dumps
    if committed is not None:
        new_lines = dumps.join(committed.select("dump_file").distinct(), "dump_file", "left_anti")
    # One number reaches the driver: whether any line is new.
    if new_lines.limit(1).count() == 0:
        return 0
    run = uuid.uuid4().hex
    attempt = uuid.uuid4().hex
    split = ops.split_dump_lines(new_lines)
    suffix = f"run={run}/attempt={attempt}"
    ops.latest_per_photo(ops.valid_photo_records(split)).write.parquet(f"{work_dir}/changes/{suffix}")
    ops.photo_quarantine(split).write.parquet(f"{work_dir}/quarantine/{suffix}")
    files = new_lines.groupBy("dump_file").agg(F.count(F.lit(1)).alias("lines"))
    files.write.parquet(f"{work_dir}/manifest/{suffix}")
    return int(spark.read.parquet(f"{work_dir}/manifest/{suffix}").agg(F.sum("lines")).first()[0])


def _newest_snapshot(spark: SparkSession, work_dir: str) -> tuple[str, DataFrame] | None:
    """The committed snapshot covering most runs, with its run list."""
    base = f"{work_dir}/snapshots"
    if not _exists(spark, base):
        return None
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    committed = [
        entry.getPath().toString()
        for entry in fs.listStatus(root)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "runs/_SUCCESS"))
    ]
    if not committed:
        return None
    covered = [spark.read.parquet(f"{path}/runs").withColumn("_snapshot", F.lit(path)) for path in committed]
    union = covered[0]
    for more in covered[1:]:
        union = union.unionByName(more)
    best = union.groupBy("_snapshot").agg(F.count(F.lit(1)).alias("_runs")).orderBy(F.desc("_runs"), "_snapshot").first()
    path = best["_snapshot"]
    return path, spark.read.parquet(f"{path}/runs")


def ingested_photos(spark: SparkSession, work_dir: str, with_provenance: bool = False) -> DataFrame:
    """The loaded photo table: one row per photo id over all committed runs."""
    changes = _committed_part(spark, work_dir, "changes")
    snapshot = _newest_snapshot(spark, work_dir)
    if changes is None:
        schema = ", ".join(f"{f} string" for f in PHOTO_FIELDS)
        return spark.createDataFrame([], schema)
    if snapshot is not None:
        path, runs = snapshot
        newer = changes.join(runs, ["run", "attempt"], "left_anti").drop("run", "attempt")
        changes = spark.read.parquet(f"{path}/table").unionByName(newer.select(*PHOTO_FIELDS, *ops.PROVENANCE))
    else:
        changes = changes.drop("run", "attempt")
    latest = ops.latest_per_photo(changes)
    return latest if with_provenance else latest.select(*PHOTO_FIELDS)


def compact_photo_table(spark: SparkSession, work_dir: str) -> str | None:
    """Write the current photo table as a snapshot; return its folder."""
    committed = _committed(spark, work_dir)
    if committed is None:
        return None
    # The run list is fixed before the table is computed from the committed
    # runs of that later moment, so the table covers at least the listed runs.
    ensure_checkpoint_dir(spark)
    runs = committed.select("run", "attempt").distinct().checkpoint(eager=True)
    table = ingested_photos(spark, work_dir, with_provenance=True)
    path = f"{work_dir}/snapshots/id={uuid.uuid4().hex}"
    table.write.parquet(f"{path}/table")
    runs.write.parquet(f"{path}/runs")
    return path


def photo_dump_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Malformed dump lines of all committed runs."""
    quarantine = _committed_part(spark, work_dir, "quarantine")
    if quarantine is None:
        return spark.createDataFrame([], "dump_file string, line_no long, field_count int, record string")
    return quarantine.drop("run", "attempt")


def photo_dump_ingest_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every delivered dump file once and return the photo table."""
    work_dir = (work_dir or new_location(spark, "photo-ingest")).rstrip("/")
    dumps = load_table(spark, tables_dir, "photo_dumps")
    ingest_photo_dumps(spark, dumps, work_dir)
    return ingested_photos(spark, work_dir)


def purchase_log_ingest_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate purchase lines, write the clean table and the quarantine.

    ``<output>/clean`` holds typed rows, ``<output>/quarantine`` the rejected
    lines with a reason.  Returns the clean table read back.  When a completed
    clean table is already at ``output`` (a re-run), it is returned as is.
    """
    output = (output or new_location(spark, "purchase-ingest")).rstrip("/")
    clean_path, quarantine_path = f"{output}/clean", f"{output}/quarantine"
    if not staged_table_exists(spark, clean_path):
        parsed = ops.parse_purchases(load_table(spark, tables_dir, "purchase_log"))
        if not staged_table_exists(spark, quarantine_path):
            ops.purchase_quarantine(parsed).write.parquet(quarantine_path)
        ops.clean_purchases(parsed).write.parquet(clean_path)
    return spark.read.parquet(clean_path)
