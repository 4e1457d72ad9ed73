"""Airport revenue time series. Trips are aggregated by day first, so windows process one row per day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.functions.times import format_month
from farelane.operators.revenue import (
    filter_airport_trips,
    daily_revenue,
    fill_missing_dates,
)
from farelane.sources.tables import Tables, load_archived_trips
from farelane.storage.scratch import materialize

HISTORY_WEEKS = 8
FORECAST_START = date(2023, 1, 1)
FORECAST_DAYS = 28


def airport_revenue_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Roll up airport trips, distinct taxis and revenue by day, month and year, with a grand total."""
    daily_taxi_totals = (
        filter_airport_trips(load_archived_trips(spark, tables), moved_only=True)
        .groupBy("trip_date", "taxi_id")
        .agg(F.count("*").alias("trips"), F.sum("fare").alias("revenue"))
    )
    periods = {
        "year": F.date_format("trip_date", "yyyy"),
        "month": format_month("trip_date"),
        "day": F.date_format("trip_date", "yyyy-MM-dd"),
    }
    grains_finest_first = list(reversed(periods))
    grain = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in grains_finest_first), F.lit("all")
    )
    return (
        daily_taxi_totals.withColumns(periods)
        .rollup(*periods)
        .agg(
            F.sum("trips").alias("trips"),
            F.count_distinct("taxi_id").alias("taxis"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {"grain": grain, "period": F.coalesce(*grains_finest_first, F.lit("all"))}
        )
        .select("grain", "period", "trips", "taxis", "revenue")
    )


def airport_revenue_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return gap-filled daily revenue with its seven-day moving average, month-to-date total and one-week lag."""
    series = _load_daily_revenue_series(spark, tables)
    window_end_date = F.explode(
        F.sequence("trip_date", F.date_add("trip_date", 6))
    ).alias("trip_date")
    moving_averages = (
        series.select(window_end_date, "revenue")
        .groupBy("trip_date")
        .agg(F.avg("revenue").alias("avg_7d"))
    )
    month_window = Window.partitionBy(F.trunc("trip_date", "month")).orderBy(
        "trip_date"
    )
    return series.join(moving_averages, "trip_date").withColumns(
        {
            "month_to_date": F.sum("revenue").over(month_window),
            "week_before": F.lag("revenue").over(_weekday_window()),
        }
    )


def unusual_revenue_days(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find days with revenue over twice, or under half, the same weekday's median for the previous eight weeks."""
    revenue = F.col("revenue")
    baseline = F.col("usual_revenue")
    history = F.collect_list(revenue).over(
        _weekday_window().rowsBetween(-HISTORY_WEEKS, -1)
    )
    anomaly_type = F.when(revenue > 2 * baseline, "high").when(
        revenue < baseline / 2, "low"
    )
    return (
        _load_daily_revenue_series(spark, tables)
        .withColumn("history", F.sort_array(history))
        .filter(F.size("history") == HISTORY_WEEKS)
        .withColumn("usual_revenue", F.get("history", HISTORY_WEEKS // 2 - 1))
        .select("trip_date", revenue, baseline, anomaly_type.alias("kind"))
        .filter((baseline != 0) & F.isnotnull("kind"))
    )


def airport_revenue_forecast(
    spark: SparkSession, tables: Tables, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily airport revenue from the data before ``start``, alongside the actuals.

    Each forecast is the trimmed mean of the same weekday over the eight weeks before ``start``. The highest
    and lowest values are dropped so that a one-off event or outage does not distort the forecast.
    """
    first_date = start - timedelta(weeks=HISTORY_WEEKS)
    last_date = start + timedelta(days=FORECAST_DAYS - 1)
    series = fill_missing_dates(
        materialize(daily_revenue(load_archived_trips(spark, tables))),
        first_date,
        last_date,
    )
    is_history = F.col("trip_date") < F.lit(start)
    history = F.collect_list(F.when(is_history, F.col("revenue"))).over(
        Window.partitionBy(F.weekday("trip_date"))
    )
    trimmed_history = F.slice(F.sort_array(history), 2, HISTORY_WEEKS - 2)
    forecast = F.aggregate("ordinary", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "ordinary"
    )
    return (
        series.withColumn("ordinary", trimmed_history)
        .filter(~is_history)
        .select(
            "trip_date",
            F.col("revenue").alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
        )
    )


def _load_daily_revenue_series(spark: SparkSession, tables: Tables) -> DataFrame:
    return fill_missing_dates(
        materialize(daily_revenue(load_archived_trips(spark, tables)))
    )


def _weekday_window() -> WindowSpec:
    return Window.partitionBy(F.weekday("trip_date")).orderBy("trip_date")
