"""Operations on non-empty, half-open time intervals from ``start_ts`` (inclusive) to ``end_ts`` (exclusive)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.times import HOUR, period_index, seconds_between


def split_by_period(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Split each interval into one row per period it overlaps, adding ``period_start``, ``part_start`` and ``part_end``."""
    period = F.col("_period")
    period_start = F.timestamp_seconds(period * period_seconds)
    period_end = F.timestamp_seconds((period + 1) * period_seconds)
    bounds = {
        "period_start": period_start,
        "part_start": F.greatest("start_ts", period_start),
        "part_end": F.least("end_ts", period_end),
    }
    return (
        intervals.withColumn(
            "_period",
            F.explode(
                F.sequence(
                    period_index("start_ts", period_seconds),
                    period_index("end_ts", period_seconds),
                )
            ),
        )
        .filter(period_start < F.col("end_ts"))
        .withColumns(bounds)
        .drop("_period")
    )


def hourly_concurrency(intervals: DataFrame, entity_col: str) -> DataFrame:
    """Return the ``peak`` and ``mean`` number of active entities, and the ``peak_at`` time, per ``hour_start``.

    Intervals become +1/-1 events, which are aggregated per timestamp before each running sum. Window
    partitions are therefore bounded by the number of distinct timestamps in an hour, regardless of fleet size.
    """
    events = F.array(
        record(at=F.col("part_start"), step=1), record(at=F.col("part_end"), step=-1)
    )
    entity_deltas = (
        split_by_period(intervals, HOUR)
        .select(F.col("period_start").alias("hour_start"), entity_col, F.inline(events))
        .groupBy("hour_start", entity_col, "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    # An entity counts once even if its intervals overlap, so only transitions to or from zero matter.
    active_intervals = F.sum("step").over(
        Window.partitionBy("hour_start", entity_col).orderBy("at")
    )
    concurrency = (
        entity_deltas.withColumn(
            "change",
            (active_intervals > 0).cast("int")
            - (active_intervals > F.col("step")).cast("int"),
        )
        .groupBy("hour_start", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("hour_start").orderBy("at")),
        )
        .withColumn("seconds_left", HOUR - seconds_between("hour_start", "at"))
    )
    return concurrency.groupBy("hour_start").agg(
        F.max("level").alias("peak"),
        F.max_by("at", F.struct("level", "seconds_left")).alias("peak_at"),
        (F.sum(F.col("change") * F.col("seconds_left")) / HOUR).alias("mean"),
    )
