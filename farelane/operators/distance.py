"""Ride distance distributions and their drift between files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.geometry import round_km
from farelane.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    cumulative_sum,
    with_previous,
)
from farelane.operators.quantiles import log_scale
from farelane.operators.skew import join_aggregates
from farelane.storage.scratch import materialize


def distance_distribution(rides: DataFrame) -> DataFrame:
    """Return the ride count ``n`` for each distinct ``distance_km``."""
    return rides.groupBy(F.col("km").alias("distance_km")).agg(F.count("*").alias("n"))


def coarsen_histogram(histogram: DataFrame, decimals: int) -> DataFrame:
    """Round distances half up to ``decimals`` places and sum the counts per rounded distance."""
    rounded_km = round_km(F.col("distance_km"), decimals).alias("distance_km")
    return histogram.groupBy(rounded_km).agg(F.sum("n").alias("n"))


def drift_between_files(rides: DataFrame, decimals: int = 3) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between the ride distances of each file and the previous file."""
    counts = materialize(
        rides.groupBy("file_name", round_km(F.col("km"), decimals).alias("km")).count()
    )
    file_totals = counts.groupBy("file_name").agg(F.sum("count").alias("n"))
    by_name = Ordering([], ["file_name"], F.ascii("file_name"))
    file_pairs = with_previous(
        file_totals, by_name, ["file_name", "n"], F.isnotnull("previous")
    ).select(
        "file_name",
        F.col("previous.file_name").alias("previous_file"),
        "n",
        F.col("previous.n").alias("previous_n"),
    )
    sides = F.array(
        record(side=F.col("file_name"), is_later=True),
        record(side=F.col("previous_file"), is_later=False),
    )
    exploded_pairs = file_pairs.select("*", F.inline(sides))

    count = F.col("count")
    is_later = F.col("is_later")
    paired_counts = (
        join_aggregates(
            counts.withColumnRenamed("file_name", "side"), exploded_pairs, ["side"]
        )
        .groupBy(*file_pairs.columns, "km")
        .agg(
            F.sum(F.when(is_later, count).otherwise(0)).alias("later"),
            F.sum(F.when(~is_later, count).otherwise(0)).alias("earlier"),
        )
    )
    by_km = Ordering(["file_name"], ["km"], log_scale(F.col("km")))
    later, earlier = F.col("later"), F.col("earlier")
    cumulative_counts = with_preceding_aggregates(
        materialize(paired_counts),
        by_km,
        later_below=cumulative_sum(later),
        earlier_below=cumulative_sum(earlier),
    )
    cdf_difference = (F.col("later_below") + later) / F.col("n") - (
        F.col("earlier_below") + earlier
    ) / F.col("previous_n")
    return cumulative_counts.groupBy(*file_pairs.columns).agg(
        F.max(F.abs(cdf_difference)).alias("ks_distance")
    )
