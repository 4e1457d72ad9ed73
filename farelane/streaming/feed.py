"""Streaming source, watermarks and heartbeats for the live feed.

The feed lands as Parquet files in ``received_at`` order. Watermarks are derived from that column, never
from device timestamps: one device reporting a future date must not cause all other rows to be treated as late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.flags import ALLOWED_DELAY_SECONDS
from farelane.sources.tables import SCHEMAS
from farelane.sources.text import file_stream_reader

MAX_TIMESTAMP = "9999-12-31 23:59:59Z"


def stream_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream feed rows from the Parquet files under a landing directory."""
    return (
        file_stream_reader(spark).schema(SCHEMAS["gps_segments"]).parquet(landing_dir)
    )


def with_arrival_watermark(
    on_time_df: DataFrame, feed_df: DataFrame, event_time_col: str
) -> DataFrame:
    """Add a watermark on ``event_time_col`` that lags the full feed's ``received_at``.

    The watermark is defined on a separate branch that reads only ``received_at`` and emits no rows.
    """
    arrival_times_df = feed_df.select(F.col("received_at").alias(event_time_col))
    watermarked_df = arrival_times_df.withWatermark(
        event_time_col, f"{ALLOWED_DELAY_SECONDS + 1} seconds"
    )
    return watermarked_df.filter(F.isnull(event_time_col)).unionByName(
        on_time_df, allowMissingColumns=True
    )


def batch_watermark(batch_df: DataFrame) -> Column:
    """Return the earliest event time an on-time row can have after this batch, or null if the batch is empty."""
    max_received_seconds = batch_df.agg(F.max(F.unix_seconds("received_at"))).first()[0]
    return F.timestamp_seconds(
        F.lit(max_received_seconds).cast("bigint") - ALLOWED_DELAY_SECONDS
    )


def send_heartbeat(spark: SparkSession, landing_dir: str, received_at: str) -> None:
    """Signal that all rows up to ``received_at`` have landed, so that watermarks advance on an idle feed.

    A heartbeat is a row with only ``received_at`` set. A heartbeat at ``MAX_TIMESTAMP`` marks the end of the feed.
    """
    heartbeat = {"received_at": received_at}
    schema = StructType.fromDDL(SCHEMAS["gps_segments"])
    columns = [
        F.lit(heartbeat.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(
        f"{landing_dir}/heartbeats"
    )
