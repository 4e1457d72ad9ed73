"""Per-segment metrics, and data quality and latency checks for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.flags import is_plausible_segment
from farelane.functions.geometry import (
    Point,
    equirectangular_km,
    point_from_prefix,
    is_same_point,
)
from farelane.functions.times import (
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    utc_date,
)
from farelane.jobs.track_table import store_tracks
from farelane.operators.ordered import (
    with_preceding_aggregates,
    cumulative_max,
    time_order,
    track_order,
    with_previous,
)
from farelane.operators.quantiles import MEDIAN, exact_quantiles
from farelane.operators.segments import is_valid_segment, with_segment_metrics
from farelane.operators.spikes import repair_spikes
from farelane.rules import DEFAULT_RULES
from farelane.sources.tables import Tables, load_segments, load_table
from farelane.storage.outputs import write_table
from farelane.storage.scratch import create_scratch_folder


def segment_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each segment's distance, duration and speed, and whether it is occupied, too fast or near the airport."""
    metric_cols = ["km", "hours", "speed_kmh", "is_full", "too_fast", "near_airport"]
    return load_segments(spark, tables).select("segment_id", "taxi_id", *metric_cols)


def feed_quality_by_taxi(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count each type of data quality issue per taxi, to identify devices that need repair."""
    status = F.col("end_status")
    issue_conditions = {
        "too_fast": F.col("too_fast"),
        "zero_time": F.col("seconds") == 0,
        "negative_time": F.col("seconds") < 0,
        "stationary": is_same_point(
            point_from_prefix("start_"), point_from_prefix("end_")
        ),
        "odd_status": status.isNull() | ~status.isin("E", "M"),
    }
    feed = with_segment_metrics(load_table(spark, tables, "gps_segments")).withColumn(
        "usable", is_valid_segment()
    )
    return feed.groupBy("taxi_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("usable")).alias("unusable"),
        *(
            F.count_if(F.col("usable") & condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )


def feed_arrival_delay(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily arrival delay quantiles in seconds, and the number of segments that arrive out of order."""
    segments = load_segments(spark, tables).withColumns(
        {
            "end_date": utc_date("end_ts"),
            "delay": seconds_between("end_ts", "received_at"),
        }
    )
    probabilities = {"median_delay": MEDIAN, "p99_delay": 0.99, "max_delay": 1}
    delays = exact_quantiles(
        segments, ["end_date"], "delay", probabilities
    ).withColumnRenamed("n", "segments")

    # Break ties by end time, so that rows received together are not out of order relative to each other.
    arrival_order = time_order(["taxi_id"], "received_at", "end_ts", "segment_id")
    out_of_order_counts = (
        with_preceding_aggregates(
            segments, arrival_order, latest_end=cumulative_max(F.col("end_ts"))
        )
        .groupBy("end_date")
        .agg(F.count_if(F.col("latest_end") > F.col("end_ts")).alias("overtaken"))
    )
    return delays.join(out_of_order_counts, "end_date")


def track_breaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find every time gap, overlap and position jump between consecutive segments of a taxi."""
    gap_seconds = seconds_between("previous.end_ts", "start_ts")
    previous_end = point_from_prefix("previous.end_")
    current_start = point_from_prefix("start_")
    has_jumped = ~is_same_point(previous_end, current_start)
    break_kind = (
        F.when(gap_seconds > 0, "gap")
        .when(gap_seconds < 0, "overlap")
        .when(has_jumped, "jump")
    )
    lag_cols = ["segment_id", "end_ts", "end_lat", "end_lon"]
    return with_previous(
        load_segments(spark, tables), track_order(), lag_cols, break_kind.isNotNull()
    ).select(
        "segment_id",
        F.col("previous.segment_id").alias("previous_id"),
        "taxi_id",
        break_kind.alias("kind"),
        gap_seconds.alias("gap_seconds"),
        equirectangular_km(previous_end, current_start).alias("gap_km"),
    )


def shared_taxi_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find taxi ids whose positions within one minute are too far apart for a single car, and when that happens."""
    south_west = Point(F.min("start_lat"), F.min("start_lon"))
    north_east = Point(F.max("start_lat"), F.max("start_lon"))
    spread_by_minute = (
        load_segments(spark, tables)
        .filter(is_plausible_segment())
        .groupBy("taxi_id", period_start("start_ts", MINUTE).alias("minute"))
        .agg(equirectangular_km(south_west, north_east).alias("spread_km"))
    )
    conflict_minute = F.when(
        F.col("spread_km") > DEFAULT_RULES.max_kmh * MINUTE / HOUR, F.col("minute")
    )
    taxi_stats = spread_by_minute.groupBy("taxi_id").agg(
        F.count("*").alias("active_minutes"),
        F.count(conflict_minute).alias("conflict_minutes"),
        F.min(conflict_minute).alias("first_conflict"),
        F.max(conflict_minute).alias("last_conflict"),
    )
    return taxi_stats.filter(F.col("conflict_minutes") > 0)


def shared_id_track_separation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the track table and return each plausible segment's track, a sequence of moves one car could have driven."""
    tracks = store_tracks(
        load_table(spark, tables, "gps_segments"),
        create_scratch_folder(spark, "tracks"),
    )
    return tracks.select("segment_id", "taxi_id", "track_id")


def gps_spike_repair(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge the two implausible segments around each outlier GPS fix, then write and return the resulting segments."""
    repaired = write_table(
        repair_spikes(load_segments(spark, tables)),
        create_scratch_folder(spark, "repaired"),
    )
    return repaired.select(
        "segment_id", "taxi_id", "start_ts", "end_ts", "km", "is_full", "repaired"
    )
