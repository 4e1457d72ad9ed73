"""Export airport trip routes as newline-delimited GeoJSON for mapping tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.flags import is_airport_trip
from farelane.operators.revenue import filter_airport_trips
from farelane.operators.runs import concatenated
from farelane.operators.trips import build_occupied_trips
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.outputs import write_lines

_FEATURE_SCHEMA = (
    "geometry struct<coordinates: array<array<double>>>, "
    "properties struct<trip_id: bigint, taxi_id: bigint, fare: double>, trip_date date"
)


def export_routes(
    segments_df: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Write each airport trip as a LineString feature on its own line, partitioned by trip date."""
    with_route_df = segments_df.withColumn("route", F.array(_geojson_position("end_")))
    trips_df = filter_airport_trips(
        build_occupied_trips(
            with_route_df, rules, where=is_airport_trip(), also={"route": concatenated}
        ),
        rules,
    )
    feature = record(
        type="Feature",
        geometry=record(
            type="LineString",
            coordinates=F.concat(F.array(_geojson_position("start_")), "route"),
        ),
        properties=F.struct("trip_id", "taxi_id", "trip_date", "fare"),
    )
    write_lines(trips_df, F.to_json(feature), path, partition_by="trip_date")


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported trips, with each route in the ``lats`` and ``lons`` array columns."""
    return spark.read.json(path, _FEATURE_SCHEMA, mode="FAILFAST").select(
        "properties.trip_id",
        "properties.taxi_id",
        "trip_date",
        "properties.fare",
        F.transform("geometry.coordinates", lambda position: position[1]).alias("lats"),
        F.transform("geometry.coordinates", lambda position: position[0]).alias("lons"),
    )


def _geojson_position(prefix: str) -> Column:
    """Build a position array in GeoJSON order: longitude, then latitude."""
    return F.array(f"{prefix}lon", f"{prefix}lat")
