"""Trip reconstruction by time ordering and by endpoint linking, and a comparison of the two methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import sum_if
from farelane.functions.flags import calculate_fare, is_airport_trip
from farelane.jobs.airport_revenue import reconstruct_trips
from farelane.jobs.trip_history import consolidate_trips
from farelane.jobs.trip_table import TripTable
from farelane.operators.linking import link_trips
from farelane.operators.segments import COORDINATES
from farelane.operators.touching import find_touching_components
from farelane.operators.trips import TRIP_KEYS, chain_trips
from farelane.plans.ingest.loads import segment_archive_upsert
from farelane.sources.replay import (
    DEFAULT_NUM_DELIVERIES,
    arrival_batch_id,
    restored_files,
)
from farelane.sources.ride_files import parse_timed_rides
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_segments,
    load_table,
)
from farelane.sources.trip_files import read_trips
from farelane.storage.scratch import create_scratch_folder, scratch_scope

_FLAG_COLUMNS = ("too_fast", "near_airport")
_ENDPOINT_COLUMNS = (
    "start_ts",
    "start_lat",
    "start_lon",
    "end_ts",
    "end_lat",
    "end_lon",
)
_METRIC_COLUMNS = ("segments", "hours", "path_km", "straight_km")


def trip_reconstruction_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconstruct occupied trips from the segment files by endpoint linking, then read back the trip files."""
    output_dir = create_scratch_folder(spark, "trips")
    with restored_files(spark, tables, "segment_lines") as input_dir:
        reconstruct_trips(spark, input_dir, output_dir)
    return read_trips(spark, output_dir).select(
        "taxi_id", "start_ts", "hours", *COORDINATES, *_FLAG_COLUMNS
    )


def time_ordered_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build occupied and vacant trips by chaining the feed's segments in time order."""
    return chain_trips(load_segments(spark, tables)).select(
        "trip_id", *TRIP_KEYS, *_ENDPOINT_COLUMNS, *_METRIC_COLUMNS, *_FLAG_COLUMNS
    )


def endpoint_linked_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build occupied and vacant trips from the feed by endpoint linking, including path length and end time."""
    return link_trips(load_segments(spark, tables)).select(
        *TRIP_KEYS, *_ENDPOINT_COLUMNS, *_METRIC_COLUMNS, *_FLAG_COLUMNS
    )


def linking_rule_comparison(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the two methods' trip counts and airport revenue per taxi and status."""
    segments = load_segments(spark, tables)

    def summarise_trips(trips: DataFrame, method: str) -> DataFrame:
        return trips.groupBy(*TRIP_KEYS).agg(
            F.sum("segments").alias("segments"),
            F.count("*").alias(f"{method}_trips"),
            sum_if(is_airport_trip(), calculate_fare()).alias(f"{method}_revenue"),
        )

    linked_summary = summarise_trips(link_trips(segments), "linked").drop("segments")
    comparison = summarise_trips(chain_trips(segments), "ordered").join(
        linked_summary, list(TRIP_KEYS)
    )
    return comparison.select(
        *TRIP_KEYS,
        "segments",
        "ordered_trips",
        "linked_trips",
        "ordered_revenue",
        "linked_revenue",
    )


def endpoint_components(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign segments to connected components by shared endpoints. A trip never spans components."""
    return find_touching_components(load_segments(spark, tables))


def trip_table_incremental_update(spark: SparkSession, tables: Tables) -> DataFrame:
    """Update the stored trip table incrementally from feed batches in arrival order, and return its contents."""
    segments = load_segments(spark, tables)
    table = TripTable(spark, create_scratch_folder(spark, "trips"))
    batch_id_col = arrival_batch_id(segments, DEFAULT_NUM_DELIVERIES)
    for batch_id in range(DEFAULT_NUM_DELIVERIES):
        table.update(segments.filter(batch_id_col == batch_id), f"batch-{batch_id}")
    return table.read().select(
        "trip_id",
        "taxi_id",
        "start_ts",
        "end_ts",
        "segments",
        "straight_km",
        *_FLAG_COLUMNS,
    )


def trip_history_consolidation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge, deduplicate and price occupied trips from the feed, depot files, trip archive and ride extracts."""
    output_dir = create_scratch_folder(spark, "history")
    rides = parse_timed_rides(load_table(spark, tables, "trip_end_lines"))
    with scratch_scope():
        return consolidate_trips(
            segment_archive_upsert(spark, tables),
            load_archived_trips(spark, tables),
            rides,
            output_dir,
        )
