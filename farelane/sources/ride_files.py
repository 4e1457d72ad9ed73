"""Ride files: the start and end point of one hired ride per line, delimited by single spaces.

12 1625100970 37.78799 -122.40812 1625101631 37.72686 -122.4196
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.fields import EPOCH_SECONDS, ID, SPACE_DELIMITED_NUMBER
from farelane.functions.geometry import straight_line_km
from farelane.sources.text import Layout, is_valid, read_lines, split_fields

# The taxi ID and the two timestamps are neither parsed nor validated.
RIDE_LAYOUT: Layout = {
    "start_lat": (2, SPACE_DELIMITED_NUMBER),
    "start_lon": (3, SPACE_DELIMITED_NUMBER),
    "end_lat": (5, SPACE_DELIMITED_NUMBER),
    "end_lon": (6, SPACE_DELIMITED_NUMBER),
}
TIMED_RIDE_LAYOUT: Layout = {
    "taxi_id": (0, ID),
    "start_ts": (1, EPOCH_SECONDS),
    "end_ts": (4, EPOCH_SECONDS),
    **RIDE_LAYOUT,
}


def parse_ride_fields(lines: DataFrame) -> DataFrame:
    """Add the coordinates and ``km`` to every line. Filter on ``is_valid_ride`` to keep the valid ones."""
    return split_fields(lines, " ", RIDE_LAYOUT).withColumn("km", straight_line_km())


def is_valid_ride() -> Column:
    """Return a predicate that is true when all four coordinates were parsed successfully."""
    return is_valid(RIDE_LAYOUT)


def parse_rides(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into rides. An invalid line is dropped, or fails the job if ``strict`` is set."""
    predicate = is_valid_ride()
    if strict:
        error_message = F.format_string(
            "invalid ride line in %s: [%s]", "file_name", "raw_line"
        )
        predicate = F.assert_true(predicate, error_message).isNull()
    return parse_ride_fields(lines).filter(predicate).drop("raw_line")


def parse_timed_rides(lines: DataFrame) -> DataFrame:
    """Parse rides that also have a valid taxi ID and timestamps, using the segment column names."""
    return (
        split_fields(lines, " ", TIMED_RIDE_LAYOUT)
        .filter(is_valid(TIMED_RIDE_LAYOUT))
        .drop("raw_line")
    )


def get_rejected_rides(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rides`` drops."""
    return parse_ride_fields(lines).filter(~is_valid_ride()).select(*lines.columns)


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Read rides from a file or folder. Any invalid line, even a blank one, fails the job."""
    return parse_rides(read_lines(spark, path), strict=True)
