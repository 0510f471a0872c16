"""Photo queries and jobs over the ``photos``, ``photo_dumps`` and ``regions`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo, journeys, nearby, photos as photo_ops, tag_links, tags
from ..sources.photos import read_photos as split_photo_records, scan_photo_files
from ..sources.reports import write_report
from ..sources.staging import require_new, stage_table, staged_table_exists
from ..sources.tables import load_table, new_location

FLAGSHIP_K = 5


def photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored photo listing (23 string columns)."""
    return load_table(spark, tables_dir, "photos")


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region box table."""
    return load_table(spark, tables_dir, "regions")


def assigned_photos(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Geotagged photo rows with their region; ``keep`` picks the carried columns."""
    keep = keep if keep is not None else ["photo_id", "user_id", "user_tags", "machine_tags"]
    points = geo.filter_geotagged(photos(spark, tables_dir), keep=keep)
    return geo.assign_region(points, regions(spark, tables_dir))


def read_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump lines split into ``dump_file, line_no`` and the 23 fields."""
    return split_photo_records(load_table(spark, tables_dir, "photo_dumps").select("dump_file", "line_no", "record"))


def filter_geotagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with numeric coordinates: ``photo_id, user_id, user_tags, machine_tags, lon, lat``."""
    return geo.filter_geotagged(photos(spark, tables_dir))


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``photo_id, pos, tag`` for every tag occurrence of every row."""
    return tags.explode_tags(photos(spark, tables_dir).select("photo_id", "user_tags", "machine_tags"))


def match_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every containing box of each geotagged row, with the distance to its centre."""
    points = geo.filter_geotagged(photos(spark, tables_dir), keep=["photo_id"])
    return geo.match_regions(points, regions(spark, tables_dir))


def assign_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geotagged row with its nearest containing box; unmatched rows drop."""
    return assigned_photos(spark, tables_dir, keep=["photo_id", "user_id"]).select(
        "photo_id", "user_id", "lon", "lat", "region_id", "code"
    )


def unmatched_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geotagged rows inside no box, NaN and infinite positions included."""
    points = geo.filter_geotagged(photos(spark, tables_dir), keep=["photo_id"])
    return geo.unmatched_points(points, regions(spark, tables_dir))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a valid position and the first reason that applies."""
    return geo.invalid_coordinates(photos(spark, tables_dir).select("photo_id", "longitude", "latitude"))


def region_box_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point, inverted and centre-outside flags for every box."""
    return geo.region_box_audit(regions(spark, tables_dir))


def region_overlap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geotagged rows inside two or more boxes, with whether the nearest centre is tied."""
    points = geo.filter_geotagged(photos(spark, tables_dir), keep=["photo_id"])
    return geo.overlap_points(points, regions(spark, tables_dir))


def region_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of boxes that share at least one point."""
    return geo.region_overlap_pairs(regions(spark, tables_dir))


def observed_region_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: matched rows, their bounding box and mean position."""
    return geo.observed_region_extents(assigned_photos(spark, tables_dir, keep=[]))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, tag, n``: tag occurrences per region."""
    return tags.tag_counts(assigned_photos(spark, tables_dir, keep=["user_tags", "machine_tags"]))


def rank_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, tag, n, rank``: every tag of every region in rank order."""
    return tags.rank_tags(tag_counts(spark, tables_dir))


def top_tags_by_country(spark: SparkSession, tables_dir: str, k: int = FLAGSHIP_K) -> DataFrame:
    """Flagship query: the ``k`` most frequent tags of each region."""
    return tags.top_tags(tag_counts(spark, tables_dir), k)


def tag_counts_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, year, tag, n`` over rows with a usable year taken."""
    return tags.tag_counts_by_year(assigned_photos(spark, tables_dir, keep=["date_taken", "user_tags", "machine_tags"]))


def top_tags_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leading tags per region and year taken."""
    return tags.top_tags_by_year(assigned_photos(spark, tables_dir, keep=["date_taken", "user_tags", "machine_tags"]))


def top_tags_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent tags over all rows."""
    return tags.top_tags_global(photos(spark, tables_dir).select("user_tags", "machine_tags"), k=20)


def user_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's three most used tags."""
    return tags.user_top_tags(photos(spark, tables_dir).select("user_id", "user_tags", "machine_tags"), k=3)


def tag_photo_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photos and owners per region and tag."""
    return tags.tag_photo_counts(assigned_photos(spark, tables_dir))


def tag_cooccurrence_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, matched rows carrying both tags of a pair."""
    return tags.tag_cooccurrence(assigned_photos(spark, tables_dir, keep=["user_tags", "machine_tags"]))


def machine_tag_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine tags counted by namespace."""
    return tags.machine_tag_namespaces(photos(spark, tables_dir).select("machine_tags"))


def photo_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo ids listed more than once, with row and version counts."""
    return photo_ops.photo_duplicates(photos(spark, tables_dir))


def latest_photo_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per photo id (deterministic choice among versions)."""
    return photo_ops.latest_photo_version(photos(spark, tables_dir))


def media_type_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo and video row counts per region."""
    return photo_ops.media_type_by_country(assigned_photos(spark, tables_dir, keep=["media_marker"]))


def photos_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows and distinct photo ids per region."""
    return photo_ops.photos_per_country(assigned_photos(spark, tables_dir, keep=["photo_id"]))


def users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct owners per region."""
    return photo_ops.users_per_country(assigned_photos(spark, tables_dir, keep=["user_id"]))


def sample_photos_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of each region's matched rows, at least one per region."""
    assigned = assigned_photos(spark, tables_dir, keep=["photo_id", "user_id", "user_tags", "machine_tags"])
    return photo_ops.sample_per_region(assigned, fraction=0.01).select("photo_id", "code")


def distinctive_tags_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tags that set each region apart from the others."""
    return tags.distinctive_tags(tag_counts(spark, tables_dir), k=5)


def travel_flows_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often photo owners move from one region to another."""
    return journeys.travel_flows(assigned_photos(spark, tables_dir, keep=["user_id", "photo_id", "date_taken"]))


def photo_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's trips, with their photos and regions."""
    return journeys.photo_trips(geo.locate(photos(spark, tables_dir), regions(spark, tables_dir), ["user_id", "photo_id", "date_taken"]))


def nearest_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each photo with a position, the five other photos taken nearest to it."""
    return nearby.nearest_photos(photos(spark, tables_dir).select("photo_id", "longitude", "latitude"), k=5)


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of two or more tags that many photos carry together, for tag suggestions."""
    return tag_links.frequent_tag_sets(photos(spark, tables_dir))


def tag_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each tag is among the tags that photographers use together."""
    return tag_links.tag_importance(photos(spark, tables_dir))


# ---------------------------------------------------------------- jobs


def tag_report_line():
    """Report value of a ranked tag: ``tag : n``."""
    return F.concat(F.col("tag"), F.lit(" : "), F.col("n").cast("string"))


def country_top_tags_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, k: int = FLAGSHIP_K
) -> DataFrame:
    """Geocode photos, rank tags per region and write ``code<TAB>tag : n`` lines.

    Lines are ordered by code, then rank.  Returns the ranked rows.  Writing
    into an existing ``output`` fails.
    """
    output = output or new_location(spark, "country-top-tags")
    require_new(spark, output)
    staged = stage_table(top_tags_by_country(spark, tables_dir, k), new_location(spark, "top-tags-ranked"))
    write_report(staged, output, "code", tag_report_line(), order_by=["code", "rank"])
    return staged


def country_top_tags_files_job(spark: SparkSession, files: str, region_table: str, output: str, k: int = FLAGSHIP_K) -> DataFrame:
    """The flagship job on raw photo files: tab-separated lines in, ``code<TAB>tag : n`` lines out.

    ``files`` names the text files or their folder, ``region_table`` the Parquet
    table of region boxes.  Lines without all fields up to the latitude are
    skipped.  Returns the ranked rows; writing into an existing ``output`` fails
    before anything is read.
    """
    require_new(spark, output)
    points = geo.filter_geotagged(scan_photo_files(spark, files), keep=["user_tags", "machine_tags"])
    ranked = tags.top_tags_by_country(geo.assign_region(points, spark.read.parquet(region_table)), k)
    staged = stage_table(ranked, new_location(spark, "top-tags-ranked"))
    write_report(staged, output, "code", tag_report_line(), order_by=["code", "rank"])
    return staged


def country_top_tags_staged_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, k: int = FLAGSHIP_K
) -> DataFrame:
    """Two-stage flagship: save all tag counts, then rank from the saved table.

    Stage one writes ``<work_dir>/counts``; when a completed stage one is
    already there (a restarted run), it is reused instead of recomputed.  Stage
    two ranks from that table only and writes ``<work_dir>/report``.
    """
    work_dir = (work_dir or new_location(spark, "country-top-tags-staged")).rstrip("/")
    counts_path = f"{work_dir}/counts"
    if staged_table_exists(spark, counts_path):
        counts = spark.read.parquet(counts_path)
    else:
        counts = stage_table(tag_counts(spark, tables_dir), counts_path)
    ranked_path = f"{work_dir}/ranked"
    if staged_table_exists(spark, ranked_path):
        ranked = spark.read.parquet(ranked_path)
    else:
        ranked = stage_table(tags.top_tags(counts, k), ranked_path)
    report_path = f"{work_dir}/report"
    if not staged_table_exists(spark, report_path):
        write_report(ranked, report_path, "code", tag_report_line(), order_by=["code", "rank"])
    return ranked


def stage_tag_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Save the full per-region tag count table and return it read back."""
    output = output or new_location(spark, "tag-counts")
    return stage_table(tag_counts(spark, tables_dir), output)


def tag_trends_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's five leading tags per upload month, against the month before."""
    assigned = assigned_photos(spark, tables_dir, keep=["date_uploaded", "user_tags", "machine_tags"])
    return tags.tag_trends(assigned, k=5)


def top_tags_by_country_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leading tags per region and upload week (Monday start, UTC)."""
    assigned = assigned_photos(spark, tables_dir, keep=["date_uploaded", "user_tags", "machine_tags"])
    return tags.top_tags_by_week(assigned, k=5)
