"""Test data helpers on a simple grid. Most moves go due north in whole steps of 0.01 degrees, so results are easy to check by hand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.tables import SCHEMAS
from tests.odd_tables import AIRPORT, Move, LatLon, make_moves, make_feed_df, make_df

STEP_KM = 1.1119508372419142
AIRPORT_RAMP = (AIRPORT[0] + 0.005, AIRPORT[1] + 0.005)
FAR_FROM_AIRPORT = (38.9, -121.5)


def north(steps: float) -> LatLon:
    """Return the point the given number of steps north of the centre of grid cell 3770:-12241."""
    return 37.705 + steps / 100, -122.405


def offset_from_airport(steps_north: float, steps_east: float = 0) -> LatLon:
    return AIRPORT[0] + steps_north / 100, AIRPORT[1] + steps_east / 100


def calculate_expected_revenue(*steps: float) -> float:
    """Return the total revenue of trips with the given straight-line distances, measured in steps."""
    return sum(3.25 + 1.79 * STEP_KM * trip_steps for trip_steps in steps)


def make_airport_trip(taxi_id: int, steps: float, begins: float = 0) -> list[Move]:
    """Return a two-move airport trip. It goes via the ramp because a due-north move is never flagged as near the airport."""
    return make_moves(
        taxi_id, AIRPORT, AIRPORT_RAMP, offset_from_airport(steps), begins=begins
    )


def format_trip_line(
    start_ts: str = "2022-03-13 02:15:00",
    steps: float = 1,
    taxi_id: int = 1,
    flags: str = "true,false,true",
    **ends: LatLon,
) -> str:
    start = ends.get("start", north(0))
    end = ends.get("end", north(steps))
    return f"{taxi_id},0.25,{start[0]},{start[1]},{end[0]},{end[1]},{flags},{start_ts}"


def feed(spark: SparkSession, *moves: Move) -> dict[str, DataFrame]:
    return {"gps_segments": make_feed_df(spark, moves)}


def create_trip_lines_table(spark: SparkSession, *lines: str) -> dict[str, DataFrame]:
    return table(
        spark,
        "trip_lines",
        [(line_id, "file", line) for line_id, line in enumerate(lines, start=1)],
    )


def table(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> dict[str, DataFrame]:
    return {table_name: make_df(spark, rows, SCHEMAS[table_name])}
