"""Schemas and loaders for the fleet's source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.operators.segments import feed_to_segments
from farelane.sources.ride_files import parse_rides
from farelane.sources.trip_files import parse_trips

# Either a folder containing one <name>.parquet per table, or a mapping of table name to DataFrame.
Tables = str | Mapping[str, DataFrame]

SCHEMAS = {
    "gps_segments": (
        "segment_id bigint, taxi_id bigint, "
        "start_ts timestamp, start_lat double, start_lon double, start_status string, "
        "end_ts timestamp, end_lat double, end_lon double, end_status string, received_at timestamp"
    ),
    "segment_lines": "line_id bigint, file_name string, received_at timestamp, raw_line string",
    "trip_lines": "line_id bigint, file_name string, raw_line string",
    "trip_end_lines": "file_name string, raw_line string",
    "places": (
        "place_id bigint, place_name string, place_kind string, "
        "lat double, lon double, radius_deg double"
    ),
    "city_zones": "zone_id bigint, zone_name string, boundary array<struct<lat: double, lon: double>>",
    "tariffs": "tariff_id bigint, plan_name string, valid_from date, flag_drop double, per_km double",
}


def load_table(spark: SparkSession, tables: Tables, table_name: str) -> DataFrame:
    """Load a raw table with its declared schema."""
    if isinstance(tables, Mapping):
        return tables[table_name].to(StructType.fromDDL(SCHEMAS[table_name]))
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables}/{table_name}.parquet"
    )


def load_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the valid segments of the live feed, with their distances, durations and flags."""
    return feed_to_segments(load_table(spark, tables, "gps_segments"))


def load_archived_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the valid trips from the trip archive, with their flags as recorded."""
    return parse_trips(load_table(spark, tables, "trip_lines"))


def load_rides(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the valid rides from the ride extracts, with their distances."""
    return parse_rides(load_table(spark, tables, "trip_end_lines"))
