"""Real-time fleet monitoring jobs that use Spark's built-in stateful aggregations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelane.functions.aggregates import record
from farelane.functions.flags import is_at_airport, is_dropoff, is_on_time, is_pickup
from farelane.functions.geometry import point_from_prefix
from farelane.operators.segments import feed_to_segments
from farelane.storage.versioned import VersionedTable
from farelane.streaming.base import StreamJob, upsert_into
from farelane.streaming.feed import stream_feed, with_arrival_watermark

BURST_GAP = "10 minutes"
MIN_BURST_SEGMENTS = 2


class LatestState(StreamJob):
    """Tracks each taxi's latest position and status. A late segment never overwrites a newer one."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        taxi_state = record(
            seen_at=F.col("end_ts"),
            segment_id=F.col("segment_id"),
            lat=F.col("end_lat"),
            lon=F.col("end_lon"),
            is_full=F.col("is_full"),
        )
        latest_state_df = (
            feed_to_segments(stream_feed(self.spark, self.landing), self.rules)
            .groupBy("taxi_id")
            .agg(F.max(taxi_state).alias("latest"), F.count("*").alias("segments"))
            .select(
                "taxi_id",
                "latest.*",
                is_at_airport(point_from_prefix("latest."), self.rules).alias(
                    "at_airport"
                ),
                "segments",
            )
        )
        return {"taxis": upsert_into(self.table, latest_state_df, "taxi_id")}

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        schema = (
            "taxi_id bigint, segment_id bigint, seen_at timestamp, lat double, lon double, "
            "is_full boolean, at_airport boolean, segments bigint"
        )
        return VersionedTable(self.spark, f"{self.output}/taxis", schema)


class AirportTraffic(StreamJob):
    """Counts airport taxis, pickups and drop-offs in one-hour windows that slide every fifteen minutes.

    Aggregating per taxi and then per window gives an exact distinct taxi count without keeping a set
    of IDs in state. Each window is emitted once, after the watermark passes its end.
    """

    def writers(self) -> Mapping[str, DataStreamWriter]:
        feed_df = stream_feed(self.spark, self.landing)
        airport_df = feed_to_segments(feed_df, self.rules).filter(
            is_at_airport(point_from_prefix("end_"), self.rules) & is_on_time("end_ts")
        )
        per_taxi_df = (
            with_arrival_watermark(airport_df, feed_df, "end_ts")
            .groupBy(F.window("end_ts", "1 hour", "15 minutes"), "taxi_id")
            .agg(
                F.count("*").alias("segments"),
                F.count_if(is_pickup()).alias("pickups"),
                F.count_if(is_dropoff()).alias("dropoffs"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("segments", "pickups", "dropoffs")
        ]
        per_window_df = per_taxi_df.groupBy("window").agg(
            F.count("*").alias("taxis"), *sum_exprs
        )
        metrics_df = per_window_df.withColumn(
            "window_start", F.col("window.start")
        ).drop("window")
        return {"windows": self.append_to("windows", metrics_df)}

    def read(self) -> DataFrame:
        schema = "window_start timestamp, segments bigint, taxis bigint, pickups bigint, dropoffs bigint"
        return self.stored("windows", schema)


class SpeedAlerts(StreamJob):
    """Emits one alert per burst of implausible speed readings from a taxi, after its session window closes."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        feed_df = stream_feed(self.spark, self.landing)
        too_fast_df = feed_to_segments(feed_df, self.rules).filter(
            F.col("too_fast") & is_on_time("end_ts")
        )
        bursts_df = (
            with_arrival_watermark(too_fast_df, feed_df, "end_ts")
            .groupBy(F.session_window("end_ts", BURST_GAP), "taxi_id")
            .agg(
                F.min("end_ts").alias("first_at"),
                F.max("end_ts").alias("last_at"),
                F.count("*").alias("segments"),
                F.max("km").alias("max_km"),
            )
        )
        alerts_df = bursts_df.filter(F.col("segments") >= MIN_BURST_SEGMENTS).drop(
            "session_window"
        )
        return {"alerts": self.append_to("alerts", alerts_df)}

    def read(self) -> DataFrame:
        schema = "taxi_id bigint, first_at timestamp, last_at timestamp, segments bigint, max_km double"
        return self.stored("alerts", schema)
