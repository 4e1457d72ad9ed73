"""Publish daily airport revenue and restate it when late segments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.revenue import DAILY_SCHEMA
from farelane.storage.scratch import materialize
from farelane.storage.versioned import VersionedTable, partition_values

# Revenue changes of half a cent or less do not trigger a restatement.
MATERIALITY_THRESHOLD = 0.005


def get_published_revenue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the published revenue table, partitioned by date."""
    return VersionedTable(spark, path, DAILY_SCHEMA, "trip_date")


def publish_daily_revenue(daily_df: DataFrame, path: str) -> DataFrame:
    """Synchronize the published table with a full snapshot of daily revenue.

    Only dates that differ are updated, inserted or deleted. Returns one row per date on either side, with
    the ``first_`` (published) and ``final_`` (new) trip count and revenue, and a ``restated`` flag.
    """
    table = get_published_revenue_table(daily_df.sparkSession, path)
    published_df = table.read().toDF("trip_date", "first_trips", "first_revenue")
    new_df = daily_df.select(
        "trip_date",
        F.col("trips").alias("final_trips"),
        F.col("revenue").alias("final_revenue"),
    )
    joined_df = published_df.join(new_df, "trip_date", "full")
    joined_df = joined_df.withColumns(
        {name: F.zeroifnull(name) for name in joined_df.columns[1:]}
    )
    count_changed = F.col("first_trips") != F.col("final_trips")
    revenue_changed = (
        F.abs(F.col("first_revenue") - F.col("final_revenue")) > MATERIALITY_THRESHOLD
    )
    comparison_df = materialize(
        joined_df.withColumn("restated", count_changed | revenue_changed)
    )

    restated_df = comparison_df.filter("restated")
    if restated_dates := partition_values(restated_df, "trip_date"):
        replacement_df = restated_df.filter(F.col("final_trips") > 0).select(
            *new_df.columns
        )
        table.replace(
            restated_dates, replacement_df.toDF("trip_date", "trips", "revenue")
        )
    return comparison_df
