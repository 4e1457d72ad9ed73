"""Queries that run the ingestion and cleaning jobs over the archive."""

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.distance_report import validate_ride_files
from farelane.jobs.loads import (
    deduplicate_feed,
    load_segment_files,
    load_trip_files,
    quarantine_segment_lines,
    read_loaded_segments,
)
from farelane.jobs.segment_archive import SegmentArchive
from farelane.sources.replay import replay_files, restored_files
from farelane.sources.tables import Tables, load_segments, load_table
from farelane.storage.scratch import create_scratch_folder


def segment_file_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load depot segments into a typed table in two runs; the second also sees the files already loaded."""
    replay = replay_files(spark, tables, "segment_lines", deliveries=2)
    output_dir = create_scratch_folder(spark, "load")
    for _ in replay:
        load_segment_files(
            spark, replay.landing, f"{output_dir}/segments", f"{output_dir}/ledger"
        )
    return read_loaded_segments(spark, f"{output_dir}/segments")


def segment_line_quarantine(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the segment lines that the jobs reject, each with its rejection reason."""
    lines = load_table(spark, tables, "segment_lines")
    output_dir = create_scratch_folder(spark, "quarantine")
    rejected = quarantine_segment_lines(
        lines, f"{output_dir}/lines", f"{output_dir}/counts"
    )
    return rejected.select("line_id", "file_name", "reason", "raw_line")


def trip_file_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the archived trip files into a typed table partitioned by month."""
    output_dir = create_scratch_folder(spark, "trips")
    with restored_files(spark, tables, "trip_lines") as input_dir:
        return load_trip_files(spark, input_dir, output_dir)


def trip_end_file_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each ride file's validation errors and whether the distance job could process it."""
    return validate_ride_files(load_table(spark, tables, "trip_end_lines"))


def segment_archive_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Archive the feed, upsert the depot files with their duplicates and corrections, and return the result."""
    archive = SegmentArchive(spark, create_scratch_folder(spark, "archive"))
    archive.merge_feed(load_segments(spark, tables))
    archive.merge_lines(load_table(spark, tables, "segment_lines"))
    return archive.read()


def segment_deduplication(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate resent feed rows, keeping the first occurrence and the number of copies."""
    deduplicated = deduplicate_feed(
        load_table(spark, tables, "gps_segments"), create_scratch_folder(spark, "feed")
    )
    return deduplicated.select(
        "segment_id", "taxi_id", "received_at", "copies", "last_received_at"
    )
