"""Route analyses based on the path each trip takes from start to end."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.flags import calculate_fare, is_airport_trip, is_paid
from farelane.functions.geometry import (
    Point,
    equirectangular_km,
    point_from_prefix,
    straight_line_km,
)
from farelane.functions.grid import cell_name_for_point, cell_id
from farelane.jobs.route_export import export_routes, read_routes
from farelane.models.anomalies import score_trips
from farelane.models.roads import infer_roads
from farelane.models.routing import with_road_km
from farelane.operators.ordered import Ordering, with_previous
from farelane.operators.quantiles import MEDIAN, exact_quantiles
from farelane.operators.revenue import trip_totals
from farelane.operators.similarity import similar_routes
from farelane.operators.simplification import simplify_routes
from farelane.operators.skew import join_aggregates
from farelane.operators.spikes import repair_spikes
from farelane.operators.trips import (
    build_occupied_trips,
    extract_route_points,
    explode_trip_segments,
)
from farelane.rules import Rules
from farelane.session import get_max_group_rows
from farelane.sources.tables import Tables, load_segments
from farelane.storage.scratch import materialize, create_scratch_folder

SIMPLIFICATION_TOLERANCE_DEG = 0.05 / 111
MIN_DETOUR_TRIP_KM = 1
MIN_DETOUR_PEERS = 3
DETOUR_FACTOR = 1.25
CORRIDOR_SUPPORT_DENOMINATOR = 100
MIN_COMPARED_CELLS = 5
MIN_SIMILARITY = 0.6


def trip_route_export(spark: SparkSession, tables: Tables) -> DataFrame:
    """Export the route of every airport trip as GeoJSON and read the result back."""
    output_path = create_scratch_folder(spark, "routes")
    export_routes(load_segments(spark, tables), output_path)
    return read_routes(spark, output_path)


def trip_route_simplification(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the points of each occupied trip's route, simplified with a tolerance of about 50 metres."""
    points = extract_route_points(load_segments(spark, tables).filter("is_full"))
    simplified_points = simplify_routes(points, SIMPLIFICATION_TOLERANCE_DEG)
    return simplified_points.withColumn("point_no", F.col("point_no").cast("int"))


def trip_detours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag trips whose path is much longer than the median for the same start and end cells.

    Only trips with a straight-line distance of at least 1 km and no implausibly fast segment are included.
    """
    cell_pair_keys = ["from_cell", "to_cell"]
    trip_columns = ["trip_id", "taxi_id", "straight_km", "path_km"]
    is_eligible = ~F.col("too_fast") & (straight_line_km() >= MIN_DETOUR_TRIP_KM)
    eligible_trips = build_occupied_trips(
        load_segments(spark, tables), Rules(fast_rule="any"), where=is_eligible
    )
    trips = materialize(
        eligible_trips.select(
            *trip_columns,
            cell_id(point_from_prefix("start_")).alias("from_cell"),
            cell_id(point_from_prefix("end_")).alias("to_cell")
        )
    )
    medians = exact_quantiles(
        trips, cell_pair_keys, "path_km", {"median_path_km": MEDIAN}
    )
    is_detour = (F.col("n") >= MIN_DETOUR_PEERS) & (
        F.col("path_km") > DETOUR_FACTOR * F.col("median_path_km")
    )
    return join_aggregates(trips, medians, cell_pair_keys).select(
        *trip_columns,
        F.col("n").alias("peers"),
        "median_path_km",
        is_detour.alias("is_detour")
    )


def airport_corridors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the three-cell sequences traversed by at least 1% of airport trips."""
    cell_columns = {
        "left": cell_name_for_point(point_from_prefix("start_")),
        "entered": cell_name_for_point(point_from_prefix("end_")),
    }
    segments = load_segments(spark, tables).filter("is_full").withColumns(cell_columns)
    is_first = F.col("segment_no") == 0
    changes_cell = F.col("left") != F.col("entered")
    trip_segments = materialize(
        explode_trip_segments(segments, list(cell_columns), where=is_airport_trip())
        .select(
            "trip_id",
            "taxi_id",
            calculate_fare().alias("fare"),
            "segment_no",
            "segment.*",
        )
        .filter(is_first | changes_cell)
    )
    total_trip_count = trip_segments.agg(F.count_if(is_first)).scalar()

    # A trip's segments are contiguous, so two consecutive cell transitions define a corridor.
    segment_ordering = Ordering(
        ["trip_id"], ["segment_no"], F.col("segment_no") / get_max_group_rows(spark)
    )
    corridor_keys = ["first_cell", "second_cell", "third_cell"]
    return (
        with_previous(
            trip_segments.filter(changes_cell),
            segment_ordering,
            ["left"],
            F.isnotnull("previous"),
        )
        .select("previous.left", "left", "entered", "trip_id", "taxi_id", "fare")
        .toDF(*corridor_keys, "trip_id", "taxi_id", "fare")
        .transform(trip_totals, corridor_keys)
        .filter(F.col("trips") * CORRIDOR_SUPPORT_DENOMINATOR >= total_trip_count)
    )


def similar_airport_routes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Match each airport trip to another taxi's airport trip with a similar set of cells, if one exists."""

    def union_arrays(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column)))

    endpoint_cells = F.array(
        cell_id(point_from_prefix("start_")), cell_id(point_from_prefix("end_"))
    )
    segments = load_segments(spark, tables).withColumn("cells", endpoint_cells)
    is_eligible = is_airport_trip() & (F.size("cells") >= MIN_COMPARED_CELLS)
    return similar_routes(
        build_occupied_trips(segments, where=is_eligible, also={"cells": union_arrays}),
        MIN_SIMILARITY,
    )


def road_matched_trip_distance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each paid trip's distance and fare on the road network inferred from the fleet's GPS tracks.

    An isolated GPS spike is replaced by a segment that skips it, and that segment is routed. Any remaining
    implausible jumps in a trip count only by their net displacement, so jumps that cancel out add no distance.
    """
    segments = load_segments(spark, tables)
    routed_segments = with_road_km(
        repair_spikes(segments).filter("is_full"), infer_roads(segments)
    )
    start = point_from_prefix("start_")
    end = point_from_prefix("end_")
    is_jump = F.col("too_fast").cast("int")
    segment_metrics = {
        "matched": F.col("matched").cast("int"),
        "road_km": F.col("road_km") * (1 - is_jump),
        "jumped_north": (end.lat - start.lat) * is_jump,
        "jumped_east": (end.lon - start.lon) * is_jump,
    }
    trips = build_occupied_trips(
        routed_segments.withColumns(segment_metrics),
        also=dict.fromkeys(segment_metrics, F.sum),
    ).filter(is_paid())
    displaced_start = Point(
        start.lat + F.col("jumped_north"), start.lon + F.col("jumped_east")
    )
    road_km = F.col("road_km") + equirectangular_km(start, displaced_start)
    return trips.select(
        "trip_id",
        "taxi_id",
        "straight_km",
        "path_km",
        road_km.alias("road_km"),
        (F.col("matched") / F.col("segments")).alias("matched_share"),
        calculate_fare().alias("fare"),
        calculate_fare(km=road_km).alias("road_fare"),
    )


def anomalous_trip_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute an anomaly score for every occupied trip from its route, speed and meter pattern."""
    return score_trips(load_segments(spark, tables))
