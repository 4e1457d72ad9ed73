"""Taxi flows, speeds and travel times between areas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.flags import is_at_airport, is_paid, is_plausible_segment
from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import FINE_CELLS_PER_DEGREE, cell_name_for_point
from farelane.functions.times import MINUTE, utc_hour
from farelane.jobs.open_data import publish_trips
from farelane.operators.pagerank import page_rank
from farelane.operators.paths import shortest_path_costs
from farelane.operators.quantiles import MEDIAN, exact_quantiles
from farelane.operators.ranking import frequent_items
from farelane.operators.zones import ZoneIndex
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_rides,
    load_segments,
    load_table,
)
from farelane.storage.scratch import create_scratch_folder

FREE_FLOW_QUANTILE = 0.85
CATCHMENT_SECONDS = 30 * MINUTE

# The estimation error is under 0.05% of all rides, so this reports every flow of at least 0.5% and none below 0.4%.
MIN_REPORTED_FLOW_SHARE = 0.0045


def speed_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute mean and median speed of occupied taxis per cell and hour of the day, plus each cell's free-flow speed."""
    all_day_sentinel = -1
    samples = (
        load_segments(spark, tables)
        .filter(is_plausible_segment() & F.col("is_full"))
        .withColumn("cell", cell_name_for_point(point_from_prefix("start_")))
        .withColumn(
            "start_hour",
            F.explode(F.array(utc_hour("start_ts"), F.lit(all_day_sentinel))),
        )
    )
    probabilities = {"median_kmh": MEDIAN, "free_flow_kmh": FREE_FLOW_QUANTILE}
    speeds = exact_quantiles(
        samples,
        ["cell", "start_hour"],
        "speed_kmh",
        probabilities,
        also={"km": F.sum, "hours": F.sum},
    )
    is_all_day = F.col("start_hour") == all_day_sentinel
    free_flow_kmh = F.max(F.when(is_all_day, F.col("free_flow_kmh"))).over(
        Window.partitionBy("cell")
    )
    return speeds.select(
        "cell",
        "start_hour",
        F.col("n").alias("segments"),
        (F.col("km") / F.col("hours")).alias("mean_kmh"),
        "median_kmh",
        free_flow_kmh.alias("free_flow_kmh"),
    ).filter(~is_all_day)


def airport_travel_time_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the fine cells within 30 minutes of the airport, using shortest paths over observed taxi movements."""
    endpoint_cells = {
        "source": cell_name_for_point(
            point_from_prefix("start_"), FINE_CELLS_PER_DEGREE
        ),
        "target": cell_name_for_point(point_from_prefix("end_"), FINE_CELLS_PER_DEGREE),
    }
    segments = (
        load_segments(spark, tables)
        .filter(is_plausible_segment())
        .withColumns(endpoint_cells)
    )
    edges = exact_quantiles(
        segments.filter(F.col("source") != F.col("target")),
        list(endpoint_cells),
        "seconds",
        {"cost": MEDIAN},
    )
    airport_nodes = segments.filter(is_at_airport(point_from_prefix("end_"))).select(
        F.col("target").alias("node")
    )
    return shortest_path_costs(edges, airport_nodes, CATCHMENT_SECONDS).toDF(
        "fine_cell", "travel_seconds"
    )


def cell_flow_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each cell's PageRank in the graph of paid trips, which shows where taxis end up in the long run."""
    flows = (
        load_archived_trips(spark, tables)
        .filter(is_paid())
        .groupBy(
            cell_name_for_point(point_from_prefix("start_")).alias("source"),
            cell_name_for_point(point_from_prefix("end_")).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(flows).toDF("cell", "trips_out", "trips_in", "score")


def approx_frequent_flows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the cell-to-cell flows with at least 0.5% of all rides, in a single pass with bounded-size sketches."""
    flow_key = F.concat_ws(
        " ",
        cell_name_for_point(point_from_prefix("start_")),
        cell_name_for_point(point_from_prefix("end_")),
    )
    frequent_flows = frequent_items(
        load_rides(spark, tables), flow_key, MIN_REPORTED_FLOW_SHARE
    )
    cells = F.split("item", " ")
    return frequent_flows.select(cells[0], cells[1], "count", "all_rows").toDF(
        "from_cell", "to_cell", "rides", "all_rides"
    )


def zone_driving_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum occupied and empty kilometres and hours per zone. Driving outside all zones gets a null ``zone_id``."""
    zones = load_table(spark, tables, "city_zones")
    plausible_segments = load_segments(spark, tables).filter(is_plausible_segment())
    pieces = ZoneIndex(zones).divide(
        plausible_segments,
        point_from_prefix("start_"),
        point_from_prefix("end_"),
        "zone_id",
    )
    prorated_metrics = {
        f"{status}_{metric}": F.when(
            F.col("is_full") == (status == "full"), F.col(metric) * F.col("share")
        )
        for metric in ("km", "hours")
        for status in ("full", "empty")
    }
    all_zone_ids = zones.select("zone_id").union(spark.range(1).select(F.lit(None)))
    return (
        pieces.withColumns(prorated_metrics)
        .unionByName(all_zone_ids, allowMissingColumns=True)
        .groupBy("zone_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in prorated_metrics))
    )


def trip_open_data_release(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the published cell-to-cell paid trips, at the finest grain (day, month or year) with at least five taxis."""
    output_dir = create_scratch_folder(spark, "open-data")
    return publish_trips(
        load_archived_trips(spark, tables),
        f"{output_dir}/release",
        f"{output_dir}/counts",
    )
