"""Pricing trips under plans whose rates change over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.aggregates import sum_if
from farelane.functions.geometry import is_finite
from farelane.functions.times import format_month
from farelane.storage.scratch import materialize


def build_tariff_periods(tariffs_df: DataFrame) -> DataFrame:
    """Build each plan's validity periods, ``[valid_from, valid_to)``, which together cover all time.

    A null bound is open-ended. The period before a plan's first version has null rates. Drafts are ignored,
    and if two versions take effect on the same date, the one with the higher id applies.
    """
    valid_df = tariffs_df.filter(
        F.isnotnull("valid_from")
        & is_finite(F.col("flag_drop"))
        & is_finite(F.col("per_km"))
    )
    with_initial_period_df = valid_df.unionByName(
        valid_df.select("plan_name").distinct(), allowMissingColumns=True
    )
    version_window = Window.partitionBy("plan_name").orderBy(
        F.asc_nulls_first("valid_from"), "tariff_id"
    )
    return with_initial_period_df.withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )


def reprice_by_month(trips_df: DataFrame, tariffs_df: DataFrame) -> DataFrame:
    """Compute monthly revenue under each plan for trips with ``trip_date``, ``straight_km`` and ``fare``.

    Prices are linear in distance and only change between days, so trips are pre-aggregated by day before
    the join with the tariffs.
    """
    daily_totals_df = materialize(
        trips_df.groupBy("trip_date")
        .agg(
            F.count("*").alias("trips"),
            F.sum("straight_km").alias("km"),
            F.sum("fare").alias("fares"),
        )
        .withColumn("month", F.trunc("trip_date", "month"))
    )
    min_month, max_month = (
        F.lit(month).cast("date")
        for month in daily_totals_df.agg(F.min("month"), F.max("month")).first()
    )
    first_month = F.greatest(F.trunc("valid_from", "month"), min_month)
    last_month = F.least(F.trunc("valid_to", "month"), max_month)
    months = F.when(
        first_month <= last_month,
        F.sequence(first_month, last_month, F.expr("interval 1 month")),
    )
    periods_df = build_tariff_periods(tariffs_df).withColumn("month", F.explode(months))

    trip_date = F.col("trip_date")
    trip_count = F.col("trips")
    is_priced = F.isnotnull("valid_from")
    is_effective = (~is_priced | (trip_date >= F.col("valid_from"))) & (
        F.isnull("valid_to") | (trip_date < F.col("valid_to"))
    )
    return (
        daily_totals_df.join(periods_df, "month")
        .filter(is_effective)
        .groupBy("plan_name", format_month("month").alias("trip_month"))
        .agg(
            F.sum(F.when(is_priced, trip_count).otherwise(0)).alias("priced_trips"),
            F.sum(F.when(~is_priced, trip_count).otherwise(0)).alias("unpriced_trips"),
            sum_if(
                is_priced,
                trip_count * F.col("flag_drop") + F.col("km") * F.col("per_km"),
            ).alias("revenue"),
            sum_if(is_priced, F.col("fares")).alias("base_revenue"),
        )
    )
