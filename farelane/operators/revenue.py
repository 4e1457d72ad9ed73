"""Airport revenue aggregations over trips, whether reconstructed from the feed or read from trip files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import sum_if
from farelane.functions.flags import calculate_fare, has_moved, is_airport_trip
from farelane.functions.times import utc_date
from farelane.rules import DEFAULT_RULES, Rules

DAILY_SCHEMA = "trip_date date, trips bigint, revenue double"


def filter_airport_trips(
    trips: DataFrame, rules: Rules = DEFAULT_RULES, moved_only: bool = False
) -> DataFrame:
    """Return occupied trips that pass the speed check and are near the airport, adding ``fare`` and ``trip_date``.

    A trip that ends where it started is charged the base fare. It counts towards totals, but is
    excluded from revenue time series via ``moved_only``.
    """
    condition = is_airport_trip() & has_moved() if moved_only else is_airport_trip()
    return trips.filter(condition).withColumns(
        {"fare": calculate_fare(rules), "trip_date": utc_date("start_ts")}
    )


def total_revenue(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with ``total_revenue`` and ``trip_count``, or no rows if there are no airport trips."""
    totals = filter_airport_trips(trips, rules).agg(
        F.sum("fare").alias("total_revenue"), F.count("*").alias("trip_count")
    )
    return totals.filter(F.col("trip_count") > 0)


def airport_fares_with_date(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``trip_date`` and ``revenue`` of every airport trip that moved."""
    return filter_airport_trips(trips, rules, moved_only=True).select(
        "trip_date", F.col("fare").alias("revenue")
    )


def daily_revenue(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate airport trips that moved into daily ``trips`` and ``revenue``, omitting dates with no trips."""
    by_date = airport_fares_with_date(trips, rules).groupBy("trip_date")
    return by_date.agg(F.count("*").alias("trips"), F.sum("revenue").alias("revenue"))


def revenue_with_airport_breakdown(
    paid_trips: DataFrame, *groups: Column | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate paid trips into ``trips``, ``revenue``, ``airport_trips`` and ``airport_revenue`` per group."""
    return paid_trips.groupBy(*groups).agg(
        F.count("*").alias("trips"),
        F.sum(calculate_fare(rules)).alias("revenue"),
        F.count_if("near_airport").alias("airport_trips"),
        sum_if(F.col("near_airport"), calculate_fare(rules)).alias("airport_revenue"),
    )


def fill_missing_dates(
    daily_totals: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Zero-fill missing dates in daily revenue. The range defaults to the input's earliest and latest dates."""
    date_range = F.sequence(
        F.lit(start_date) if start_date else F.min("trip_date"),
        F.lit(end_date) if end_date else F.max("trip_date"),
    )
    calendar = daily_totals.agg(date_range.alias("dates")).select(
        F.explode("dates").alias("trip_date")
    )
    filled = calendar.join(daily_totals, "trip_date", "left")
    return filled.withColumns(
        {name: F.zeroifnull(name) for name in ("trips", "revenue")}
    )


def trip_totals(sightings: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Deduplicate trips within each group, then aggregate ``trips``, distinct ``taxis`` and ``revenue``."""
    trips = sightings.groupBy(*groups, "taxi_id", "trip_id").agg(
        F.max("fare").alias("fare")
    )
    return trips.groupBy(*groups).agg(
        F.count("*").alias("trips"),
        F.count_distinct("taxi_id").alias("taxis"),
        F.sum("fare").alias("revenue"),
    )
