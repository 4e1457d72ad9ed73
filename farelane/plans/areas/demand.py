"""Passenger demand and revenue by origin and destination."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.flags import calculate_fare, is_paid
from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import (
    FINE_CELLS_PER_DEGREE,
    explode_adjacent,
    cell_name_for_point,
    format_cell_name,
    cell_indices,
)
from farelane.functions.times import utc_hour
from farelane.jobs.taxi_summaries import estimate_distinct_taxis, store_taxi_summaries
from farelane.operators.components import connected_components
from farelane.operators.meter import meter_events
from farelane.operators.places import join_passed_places
from farelane.operators.ranking import top_n_with_share
from farelane.operators.revenue import revenue_with_airport_breakdown, trip_totals
from farelane.operators.segments import COORDINATES
from farelane.operators.trips import explode_trip_segments
from farelane.operators.zones import ZoneIndex
from farelane.rules import DEFAULT_RULES
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_segments,
    load_table,
)
from farelane.storage.scratch import materialize, create_scratch_folder

TOP_CELLS = 10

# A fine cell is dense if it meets both a minimum count and a minimum share of trip starts, so at most 2000 qualify.
MIN_DENSE_TRIPS = 3
DENSE_CELL_SHARE_DENOMINATOR = 2000


def pickup_hotspots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top ten cells by pickups for each hour of the day, with their drop-off counts."""
    counts = (
        meter_events(load_segments(spark, tables))
        .groupBy(
            utc_hour("end_ts").alias("day_hour"),
            cell_name_for_point(point_from_prefix("end_")).alias("cell"),
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .filter(F.col("pickups") > 0)
    )
    top_cells = top_n_with_share(
        counts, "day_hour", "pickups", [F.desc("pickups"), "cell"], TOP_CELLS
    )
    return top_cells.select(
        "day_hour",
        "rank_no",
        "cell",
        "pickups",
        "dropoffs",
        F.col("share").alias("hour_share"),
    )


def pickup_density_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group fine cells with a high density of trip starts into contiguous clusters."""
    row, column = cell_indices(point_from_prefix("start_"), FINE_CELLS_PER_DEGREE)
    trips_by_cell = (
        load_archived_trips(spark, tables)
        .filter(is_paid())
        .groupBy(row.alias("row"), column.alias("column"))
    )
    cells = materialize(
        trips_by_cell.agg(F.count("*").alias("trips")).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    trip_count = F.col("trips")
    total_trips = cells.agg(F.zeroifnull(F.sum("trips"))).first()[0]
    dense_cells = cells.filter(
        (trip_count >= MIN_DENSE_TRIPS)
        & (trip_count * DENSE_CELL_SHARE_DENOMINATOR >= total_trips)
    )

    adjacent_cells = dense_cells.withColumn(
        "row", explode_adjacent(F.col("row"))
    ).withColumn("column", explode_adjacent(F.col("column")))
    neighbours = adjacent_cells.select("row", "column", F.col("node").alias("a")).join(
        dense_cells, ["row", "column"]
    )
    edges = neighbours.select(
        F.lit("city").alias("graph"), "a", F.col("node").alias("b")
    )
    cluster_window = Window.partitionBy("component")
    cell_name = format_cell_name(F.col("row"), F.col("column"))
    return dense_cells.join(connected_components(edges), "node").select(
        cell_name.alias("fine_cell"),
        trip_count,
        F.min(cell_name).over(cluster_window).alias("cluster_id"),
        F.count("*").over(cluster_window).alias("cluster_cells"),
        F.sum(trip_count).over(cluster_window).alias("cluster_trips"),
    )


def place_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the trip count, distinct taxi count and revenue of the paid trips that pass each place."""
    places = load_table(spark, tables, "places")
    segments = (
        explode_trip_segments(
            load_segments(spark, tables).filter("is_full"), COORDINATES
        )
        .filter(is_paid())
        .select("trip_id", "taxi_id", calculate_fare().alias("fare"), "segment.*")
    )
    totals = trip_totals(
        join_passed_places(segments, places, DEFAULT_RULES.airport_radius_deg),
        ["place_id"],
    )
    metrics = [F.zeroifnull(name).alias(name) for name in ("trips", "taxis", "revenue")]
    return places.join(totals, "place_id", "left").select(
        "place_id", "place_name", *metrics
    )


def zone_flow_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate paid trips and revenue by origin and destination zone, with a breakdown for airport trips."""
    zone_index = ZoneIndex(load_table(spark, tables, "city_zones"))
    trips = load_archived_trips(spark, tables).filter(is_paid())
    trips = zone_index.locate(trips, point_from_prefix("start_"), "from_zone_id")
    trips = zone_index.locate(trips, point_from_prefix("end_"), "to_zone_id")
    return revenue_with_airport_breakdown(trips, "from_zone_id", "to_zone_id")


def approx_distinct_taxis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct taxis that start paid trips in each cell, per month and overall."""
    paid_trips = load_archived_trips(spark, tables).filter(is_paid())
    summaries = store_taxi_summaries(
        paid_trips, create_scratch_folder(spark, "summaries")
    )
    return estimate_distinct_taxis(summaries, F.col("month")).union(
        estimate_distinct_taxis(summaries, F.lit("all"))
    )
