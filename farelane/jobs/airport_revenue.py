"""Airport revenue report: reconstruct trips from segment files, then compute total revenue and fares by date."""

import logging

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.linking import link_trips
from farelane.operators.revenue import airport_fares_with_date, total_revenue
from farelane.operators.segments import with_segment_metrics
from farelane.rules import DEFAULT_RULES, Rules
from farelane.sources.report_files import write_dated_fares, write_total
from farelane.sources.segment_files import read_segments
from farelane.sources.trip_files import read_trips, write_trips
from farelane.storage.outputs import require_disjoint_paths, write_table
from farelane.storage.scratch import materialize, scratch_scope

TRIP_FORMATS = ("text", "parquet")

_log = logging.getLogger(__name__)


@scratch_scope()
def reconstruct_trips(
    spark: SparkSession,
    segments_path: str,
    trips_path: str,
    rules: Rules = DEFAULT_RULES,
    trip_format: str = "text",
) -> None:
    """Link the segments in a file or directory into trips, and write the occupied trips."""
    _validate_trip_format(trip_format, rules)
    require_disjoint_paths(spark, segments_path, trips_path)
    # Occupied segments never link to empty ones, so filter first. Materialize so the text is parsed only once.
    occupied_df = materialize(
        read_segments(spark, segments_path).filter("is_full").drop("file_name")
    )
    trips_df = link_trips(with_segment_metrics(occupied_df, rules), rules)
    if trip_format == "text":
        write_trips(trips_df, trips_path)
    else:
        write_table(trips_df, trips_path)
    _log.info("Wrote the full trips to %s", trips_path)


def report_total(
    spark: SparkSession,
    trips_path: str,
    total_path: str,
    rules: Rules = DEFAULT_RULES,
    trip_format: str = "text",
) -> None:
    """Write the total revenue and count of the airport trips in a file or directory."""
    require_disjoint_paths(spark, trips_path, total_path)
    write_total(
        total_revenue(_read_stored_trips(spark, trips_path, rules, trip_format), rules),
        total_path,
    )
    _log.info("Wrote the total airport revenue to %s", total_path)


def report_dated_fares(
    spark: SparkSession,
    trips_path: str,
    dated_path: str,
    rules: Rules = DEFAULT_RULES,
    trip_format: str = "text",
    split_dates: bool = False,
) -> None:
    """Write the fare of each airport trip with a non-zero distance, keyed by start date."""
    require_disjoint_paths(spark, trips_path, dated_path)
    fares_df = airport_fares_with_date(
        _read_stored_trips(spark, trips_path, rules, trip_format), rules
    )
    write_dated_fares(fares_df, dated_path, split_dates)
    _log.info("Wrote the dated fares to %s", dated_path)


def report_airport_revenue(
    spark: SparkSession,
    segments_path: str,
    trips_path: str,
    total_path: str,
    dated_path: str,
    rules: Rules = DEFAULT_RULES,
    trip_format: str = "text",
    split_dates: bool = True,
) -> None:
    """Reconstruct trips from segment files once, then write the total airport revenue and the fares by date.

    Segment files cover few dates, so by default a date may span several files instead of being written by one task.
    """
    require_disjoint_paths(spark, segments_path, trips_path, total_path, dated_path)
    reconstruct_trips(spark, segments_path, trips_path, rules, trip_format)
    report_total(spark, trips_path, total_path, rules, trip_format)
    report_dated_fares(spark, trips_path, dated_path, rules, trip_format, split_dates)


def _read_stored_trips(
    spark: SparkSession, path: str, rules: Rules, trip_format: str
) -> DataFrame:
    _validate_trip_format(trip_format, rules)
    return (
        read_trips(spark, path) if trip_format == "text" else spark.read.parquet(path)
    )


def _validate_trip_format(trip_format: str, rules: Rules) -> None:
    if trip_format not in TRIP_FORMATS:
        raise ValueError(
            f"trip_format must be one of {TRIP_FORMATS}, not {trip_format!r}"
        )
    if trip_format == "text" and rules.measure == "path":
        raise ValueError(
            "trip lines do not hold the path driven; store the trips as parquet to price it"
        )
