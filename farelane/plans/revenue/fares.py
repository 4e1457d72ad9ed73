"""Airport revenue broken down by trip, time and taxi."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import record, sum_if
from farelane.functions.flags import (
    is_at_airport,
    calculate_fare,
    has_moved,
    is_airport_trip,
    is_paid,
)
from farelane.functions.geometry import point_from_prefix
from farelane.functions.times import format_month, utc_hour, utc_week_day
from farelane.operators.ranking import top_n_with_share
from farelane.operators.revenue import (
    filter_airport_trips,
    daily_revenue,
    revenue_with_airport_breakdown,
)
from farelane.operators.trips import build_occupied_trips
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_segments,
    load_table,
)
from farelane.sources.trip_files import is_valid_trip, parse_trip_fields

TOP_TAXIS = 10


def airport_daily_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute airport trip counts and revenue per start date directly from the feed."""
    return daily_revenue(
        build_occupied_trips(load_segments(spark, tables), where=is_airport_trip())
    )


def airport_trip_fares(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each airport trip in the feed with its fare and direction: from, to, within or passing."""
    starts_at_airport = is_at_airport(point_from_prefix("start_"))
    ends_at_airport = is_at_airport(point_from_prefix("end_"))
    direction = (
        F.when(starts_at_airport & ends_at_airport, "within")
        .when(starts_at_airport, "from")
        .when(ends_at_airport, "to")
        .otherwise("passing")
    )
    trips = filter_airport_trips(
        build_occupied_trips(load_segments(spark, tables), where=is_airport_trip())
    )
    return trips.select(
        "trip_id",
        "taxi_id",
        "start_ts",
        "straight_km",
        "fare",
        direction.alias("direction"),
    )


def airport_filter_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the trip lines and revenue remaining after each filter of the dated fares report."""
    filters = {
        "valid": is_valid_trip(),
        "full": F.col("is_full"),
        "not_too_fast": ~F.col("too_fast"),
        "near_airport": F.col("near_airport"),
        "moved": has_moved(),
    }
    cumulative_filter = F.lit(True)
    previous_count = F.count("*")
    stages = [
        record(
            stage_no=1, stage="read", remaining=previous_count, removed=0, revenue=None
        )
    ]
    for stage_no, (stage, condition) in enumerate(filters.items(), start=2):
        cumulative_filter &= condition
        remaining_count = F.count_if(cumulative_filter)
        metrics = {
            "remaining": remaining_count,
            "removed": previous_count - remaining_count,
            "revenue": sum_if(cumulative_filter, calculate_fare()),
        }
        stages.append(record(stage_no=stage_no, stage=stage, **metrics))
        previous_count = remaining_count
    lines = parse_trip_fields(load_table(spark, tables, "trip_lines"))
    return lines.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def airport_share_by_week_hour(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute fleet revenue and the airport trips' share of it for each hour of the week."""
    paid_trips = load_archived_trips(spark, tables).filter(is_paid())
    group_keys = utc_week_day("start_ts").alias("week_day"), utc_hour("start_ts").alias(
        "start_hour"
    )
    hourly_revenue = revenue_with_airport_breakdown(paid_trips, *group_keys)
    return hourly_revenue.withColumn(
        "airport_share", F.col("airport_revenue") / F.col("revenue")
    )


def top_airport_taxis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each month's top ten taxis by airport revenue, with their shares of the monthly total."""
    monthly_revenue = (
        filter_airport_trips(load_archived_trips(spark, tables), moved_only=True)
        .groupBy(format_month("trip_date").alias("trip_month"), "taxi_id")
        .agg(F.count("*").alias("trips"), F.sum("fare").alias("revenue"))
    )
    # Round so that floating-point error, which depends on summation order, does not break ties.
    order_by = [F.round("revenue", 4).desc(), "taxi_id"]
    top_taxis = top_n_with_share(
        monthly_revenue, "trip_month", "revenue", order_by, TOP_TAXIS
    )
    return top_taxis.select(
        "trip_month",
        "rank_no",
        "taxi_id",
        "trips",
        "revenue",
        F.col("share").alias("month_share"),
    )
