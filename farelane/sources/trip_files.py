"""Trip files: one trip per line, in ten comma-separated fields.

12,0.25,37.77493,-122.41942,37.61855,-122.38106,true,false,true,2023-03-04 08:15:00
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.fields import FLAG, ID, NUMBER, TIMESTAMP
from farelane.functions.geometry import straight_line_km
from farelane.functions.times import format_time
from farelane.sources.text import Layout, is_valid, read_lines, split_fields
from farelane.storage.outputs import write_lines

TRIP_LAYOUT: Layout = {
    "taxi_id": (0, ID),
    "hours": (1, NUMBER),
    "start_lat": (2, NUMBER),
    "start_lon": (3, NUMBER),
    "end_lat": (4, NUMBER),
    "end_lon": (5, NUMBER),
    "is_full": (6, FLAG),
    "too_fast": (7, FLAG),
    "near_airport": (8, FLAG),
    "start_ts": (9, TIMESTAMP),
}


def parse_trip_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``straight_km`` to every line. Filter on ``is_valid_trip`` to keep the valid ones."""
    return split_fields(lines, ",", TRIP_LAYOUT).withColumn(
        "straight_km", straight_line_km()
    )


def is_valid_trip() -> Column:
    """Return a predicate that is true when every field was parsed successfully."""
    return is_valid(TRIP_LAYOUT)


def parse_trips(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed trip columns, dropping invalid lines."""
    return parse_trip_fields(lines).filter(is_valid_trip()).drop("raw_line")


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid trips from a file or folder."""
    return parse_trips(read_lines(spark, path))


def write_trips(trips: DataFrame, path: str) -> None:
    """Write trip files whose values round-trip through ``read_trips``."""
    fields = [
        format_time(name) if name == "start_ts" else F.col(name).cast("string")
        for name in TRIP_LAYOUT
    ]
    write_lines(trips, F.concat_ws(",", *fields), path)
