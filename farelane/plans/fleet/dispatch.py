"""Dispatch efficiency queries: how well vacant taxis are matched to passenger demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.flags import is_at_airport, is_paid, is_pickup
from farelane.functions.geometry import equirectangular_km, point_from_prefix
from farelane.functions.grid import cell_name_for_point
from farelane.functions.times import HOUR, MINUTE
from farelane.operators.meter import meter_events, with_next_pickup
from farelane.operators.proximity import Reach, with_nearest_other_taxi
from farelane.operators.quantiles import MEDIAN, exact_quantiles
from farelane.operators.schedules import assign_cars
from farelane.operators.sharing import find_sharing_partners
from farelane.sources.tables import Tables, load_archived_trips, load_segments
from farelane.storage.scratch import materialize

MAX_NEXT_FARE_WAIT_SECONDS = 4 * HOUR
VACANT_TAXI_SEARCH_RANGE = Reach(km=3.0, seconds_before=2 * MINUTE, seconds_after=0)
RIDE_SHARING_MAX_KM = 2.0
RIDE_SHARING_MAX_SECONDS = 15 * MINUTE
DEADHEAD_SPEED_KMH = 25.0


def time_to_next_fare(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count taxis rehired within four hours per drop-off cell, with the median wait and distance to pickup."""
    events = meter_events(load_segments(spark, tables))
    dropoffs = materialize(
        with_next_pickup(
            events, MAX_NEXT_FARE_WAIT_SECONDS, "end_lat", "end_lon"
        ).select(
            cell_name_for_point(point_from_prefix("end_")).alias("cell"),
            "wait_seconds",
            equirectangular_km(
                point_from_prefix("end_"), point_from_prefix("pickup.end_")
            ).alias("km"),
        )
    )
    measures = ["wait_seconds", "km"]
    unpivoted = dropoffs.select(
        "cell",
        F.inline(
            F.array(*(record(measure=name, value=F.col(name)) for name in measures))
        ),
    )
    medians = (
        exact_quantiles(unpivoted, ["cell", "measure"], "value", {"median": MEDIAN})
        .groupBy("cell")
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                    f"median_{name}"
                )
                for name in measures
            )
        )
    )
    counts = dropoffs.groupBy("cell").agg(
        F.count("*").alias("dropoffs"), F.count("wait_seconds").alias("rehired")
    )
    return counts.join(medians, "cell", "left")


def nearest_empty_taxi(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the nearest other taxi reported vacant within 3 km in the two minutes before each pickup."""
    segments = load_segments(spark, tables)
    position_columns = ["segment_id", "taxi_id", *_end_point_columns("end_ts")]
    pickups = segments.filter(is_pickup()).select(*position_columns)
    vacant_positions = segments.filter(~F.col("is_full")).select(*position_columns)
    return with_nearest_other_taxi(
        pickups, vacant_positions, VACANT_TAXI_SEARCH_RANGE
    ).select(
        "segment_id",
        "taxi_id",
        F.col("nearest.segment_id").alias("empty_segment_id"),
        F.col("nearest.taxi_id").alias("empty_taxi_id"),
        "nearest.km",
    )


def shareable_airport_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Match airport departures to other taxis' departures that start within 15 minutes and end within 2 km."""
    is_airport_departure = (
        is_paid()
        & is_at_airport(point_from_prefix("start_"))
        & ~is_at_airport(point_from_prefix("end_"))
    )
    trips = (
        load_archived_trips(spark, tables)
        .filter(is_airport_departure)
        .select("line_id", "taxi_id", *_end_point_columns("start_ts"))
    )
    return find_sharing_partners(trips, RIDE_SHARING_MAX_KM, RIDE_SHARING_MAX_SECONDS)


def minimum_fleet_plan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign each date's paid trips to the minimum number of cars, assuming 25 km/h between trips."""
    return assign_cars(
        load_archived_trips(spark, tables).filter(is_paid()), DEADHEAD_SPEED_KMH
    )


def _end_point_columns(timestamp_col: str) -> list[Column]:
    return [
        F.col(timestamp_col).alias("ts"),
        F.col("end_lat").alias("lat"),
        F.col("end_lon").alias("lon"),
    ]
