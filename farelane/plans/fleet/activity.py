"""Taxi location and utilisation metrics, computed from the feed's plausible segments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.aggregates import record, sum_if
from farelane.functions.flags import (
    is_at_airport,
    is_pickup,
    is_plausible_segment,
    status_is_full,
)
from farelane.functions.geometry import point_from_prefix, interpolate_point
from farelane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
)
from farelane.operators.intervals import hourly_concurrency, split_by_period
from farelane.operators.ordered import track_order
from farelane.operators.runs import RunSpec, first, last, merge_runs
from farelane.operators.stops import find_stops
from farelane.sources.tables import Tables, load_segments

SHIFT_BREAK_SECONDS = 2 * HOUR
VISIT_BREAK_SECONDS = 30 * MINUTE
SNAPSHOT_INTERVAL_SECONDS = 5 * MINUTE


def taxi_daily_utilisation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute occupied and vacant hours and kilometres per taxi and day, splitting segments at midnight."""
    seconds = seconds_between("part_start", "part_end")
    hours = seconds / HOUR
    km = F.col("km") * (seconds / F.col("seconds"))
    is_full = F.col("is_full")
    daily_totals = (
        split_by_period(_load_steady_segments(spark, tables), DAY)
        .groupBy("taxi_id", utc_date("period_start").alias("work_date"))
        .agg(
            sum_if(is_full, hours).alias("full_hours"),
            sum_if(~is_full, hours).alias("empty_hours"),
            sum_if(is_full, km).alias("full_km"),
            sum_if(~is_full, km).alias("empty_km"),
        )
    )
    return daily_totals.withColumn(
        "occupancy", F.col("full_hours") / (F.col("full_hours") + F.col("empty_hours"))
    )


def taxi_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize each taxi's segments into shifts, starting a new shift after a gap of over two hours.

    Segments that start in the same clock hour cannot be that far apart, so they are pre-aggregated
    before the shuffle. Even a skewed taxi ID then contributes only one row per hour to its window.
    """
    aggregations = {
        "segments": F.count("*"),
        "pickups": F.count_if(is_pickup()),
        "driven_km": F.sum("km"),
        "full_km": sum_if(F.col("is_full"), F.col("km")),
    }
    hourly_totals = (
        _load_steady_segments(spark, tables)
        .groupBy("taxi_id", period_index("start_ts", HOUR))
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("start_ts")
    max_previous_end_ts = F.max("end_ts").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_totals.withColumn(
            "after_break",
            seconds_between(max_previous_end_ts, "start_ts") > SHIFT_BREAK_SECONDS,
        )
        .withColumn("shift_no", F.count_if("after_break").over(taxi_window))
        .groupBy("taxi_id", "shift_no")
        .agg(
            F.min("start_ts").alias("shift_start"),
            F.max("end_ts").alias("shift_end"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .drop("shift_no")
    )


def taxi_stops(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect stops, where a taxi stays within 100 metres of one point for at least five minutes."""
    return find_stops(_load_steady_segments(spark, tables))


def airport_visits(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per airport visit, with whether the taxi was occupied on arrival and on departure."""

    def continues_run(previous: Callable[[str], Column]) -> Column:
        gap_seconds = seconds_between(previous("end_ts"), "start_ts")
        return (previous("there") == F.col("there")) & (
            gap_seconds <= VISIT_BREAK_SECONDS
        )

    segments = _load_steady_segments(spark, tables).withColumns(
        {
            "there": is_at_airport(point_from_prefix("end_")),
            "visit_id": F.col("segment_id"),
            "first_seen": F.col("end_ts"),
            "last_seen": F.col("end_ts"),
            "segments": F.lit(1),
            "came_full": status_is_full("start_status"),
            "left_full": F.col("is_full"),
        }
    )
    output_aggregations = {
        "first_seen": F.min,
        "last_seen": F.max,
        "segments": F.sum,
        "came_full": first,
        "left_full": last,
    }
    aggregations = {
        "there": first,
        "visit_id": first,
        "start_ts": first,
        "end_ts": last,
        **output_aggregations,
    }
    visits = merge_runs(
        segments,
        RunSpec(track_order(), continues_run, aggregations, where=F.col("there")),
    )
    return visits.select("visit_id", "taxi_id", *output_aggregations)


def fleet_position_snapshots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Interpolate each taxi's position at every five-minute tick covered by one of its segments."""
    ticks = split_by_period(
        _load_steady_segments(spark, tables), SNAPSHOT_INTERVAL_SECONDS
    ).withColumnRenamed("period_start", "tick")
    position = interpolate_point(
        point_from_prefix("start_"),
        point_from_prefix("end_"),
        seconds_between("start_ts", "tick") / F.col("seconds"),
    )
    state = record(lat=position.lat, lon=position.lon, is_full=F.col("is_full"))
    sortable_state = F.struct(*track_order().by, state.alias("state"))
    return (
        ticks.filter(F.col("tick") >= F.col("start_ts"))
        .groupBy("taxi_id", "tick")
        .agg(F.max(sortable_state).alias("latest"))
        .select("taxi_id", "tick", "latest.segment_id", "latest.state.*")
    )


def fleet_peak_occupancy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the hourly peak and mean number of concurrently occupied taxis, and the time of the peak."""
    concurrency = hourly_concurrency(
        _load_steady_segments(spark, tables).filter("is_full"), "taxi_id"
    )
    return concurrency.withColumnsRenamed({"peak": "peak_taxis", "mean": "mean_taxis"})


def _load_steady_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    return load_segments(spark, tables).filter(is_plausible_segment())
