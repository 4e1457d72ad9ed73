"""Streaming jobs whose results depend on the order of a taxi's segments.

Per-key streaming state would send all vehicles that share an ID to one task. These jobs instead store
pending rows in the output table's ``open`` partition (the partition column is ``shelf``), and run the
skew-safe batch operators over that partition and each new micro-batch. Finalized rows move to their date
partition in the same atomic commit, so each batch processes about one hour of feed data regardless of
how long the stream has run.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelane.functions.flags import is_at_airport, calculate_fare, is_on_time
from farelane.functions.geometry import point_from_prefix, straight_line_km
from farelane.functions.times import HOUR, utc_date
from farelane.operators.meter import meter_events, with_next_pickup
from farelane.operators.segments import feed_to_segments, is_valid_segment
from farelane.operators.trips import (
    PIECE_ORDER,
    PIECE_SCHEMA,
    segments_to_pieces,
    chain_pieces,
)
from farelane.sources.tables import SCHEMAS
from farelane.storage.scratch import materialize, scratch_scope
from farelane.storage.versioned import VersionedTable
from farelane.streaming.base import StreamJob
from farelane.streaming.feed import batch_watermark, stream_feed

OPEN = "open"
MAX_TURNAROUND_SECONDS = 2 * HOUR


def _partition_key(is_final: Column, timestamp_col: str) -> Column:
    return F.when(is_final, utc_date(timestamp_col).cast("string")).otherwise(OPEN)


class LiveTrips(StreamJob):
    """Builds and prices occupied trips. Segments that arrive over an hour after they start go to the ``late`` table."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        feed_df = stream_feed(self.spark, self.landing)
        return {
            "trips": feed_df.writeStream.foreachBatch(self._advance),
            "late": self.append_to(
                "late", feed_df.filter(is_valid_segment() & ~is_on_time("start_ts"))
            ),
        }

    def read(self) -> DataFrame:
        """Return finalized trips and the current state of open ones. Trips flagged ``too_fast`` have a null fare."""
        stored_df = self.table.read()
        open_trips_df = chain_pieces(self.table.read([OPEN]), self.rules)
        finalized_df = (
            stored_df.filter(F.col("shelf") != OPEN)
            .drop("shelf")
            .withColumn("straight_km", straight_line_km())
        )
        trips_df = finalized_df.union(open_trips_df.select(*finalized_df.columns))
        return trips_df.withColumn(
            "fare", F.when(~F.col("too_fast"), calculate_fare(self.rules))
        )

    def late_segments(self) -> DataFrame:
        """Return the segments that arrived too late to be included in a trip."""
        return self.stored("late", SCHEMAS["gps_segments"])

    @scratch_scope()
    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        open_df = self.table.read([OPEN]).drop("shelf")
        incoming_df = segments_to_pieces(
            feed_to_segments(batch_df, self.rules).filter(
                F.col("is_full") & is_on_time("start_ts")
            )
        )
        pieces_df = open_df.union(incoming_df.select(*open_df.columns))
        is_before_watermark = (
            F.col("start_ts") < batch_watermark(batch_df)
        ).eqNullSafe(True)
        trips_df = materialize(
            chain_pieces(pieces_df.filter(is_before_watermark), self.rules).select(
                *open_df.columns
            )
        )

        # Trips have no inactivity timeout, so each taxi's latest trip stays open until the next one starts.
        latest_df = trips_df.groupBy("taxi_id").agg(
            F.max_by("trip_id", F.struct(*PIECE_ORDER)).alias("latest_id")
        )
        flagged_df = trips_df.join(
            latest_df.drop("taxi_id"), F.col("trip_id") == F.col("latest_id"), "left"
        )
        partitioned_df = flagged_df.withColumn(
            "shelf", _partition_key(F.isnull("latest_id"), "start_ts")
        ).drop("latest_id")
        pending_df = pieces_df.filter(~is_before_watermark).withColumn(
            "shelf", F.lit(OPEN)
        )
        self.table.replace(
            [OPEN], partitioned_df.unionByName(pending_df), str(batch_id)
        )

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        return VersionedTable(
            self.spark, f"{self.output}/trips", f"{PIECE_SCHEMA}, shelf string", "shelf"
        )


class AirportTurnarounds(StreamJob):
    """Matches each airport drop-off with the taxi's next airport pickup within two hours."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        return {
            "turnarounds": stream_feed(
                self.spark, self.landing
            ).writeStream.foreachBatch(self._advance)
        }

    def read(self) -> DataFrame:
        """Return all drop-offs processed so far. Matches for open drop-offs are provisional."""
        dropoffs_df = self.table.read().filter(~F.col("is_pickup"))
        return dropoffs_df.select(
            F.col("segment_id").alias("dropoff_id"),
            "taxi_id",
            F.col("end_ts").alias("dropoff_at"),
            "pickup_id",
            "wait_seconds",
        )

    @scratch_scope()
    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = ["segment_id", "taxi_id", "end_ts", "is_pickup"]
        airport_df = feed_to_segments(batch_df, self.rules).filter(
            is_at_airport(point_from_prefix("end_"), self.rules) & is_on_time("end_ts")
        )
        events_df = (
            self.table.read([OPEN])
            .select(*columns)
            .union(meter_events(airport_df).select(*columns))
        )
        watermark = batch_watermark(batch_df)

        deadline = F.col("end_ts") + F.make_dt_interval(
            secs=F.lit(MAX_TURNAROUND_SECONDS)
        )
        is_final = F.coalesce("pickup.end_ts", deadline) < watermark
        dropoffs_df = with_next_pickup(events_df, MAX_TURNAROUND_SECONDS).withColumns(
            {
                "pickup_id": F.col("pickup.segment_id"),
                "shelf": _partition_key(is_final, "end_ts"),
            }
        )
        # A pickup older than the watermark can be evicted: every drop-off it could match is already final.
        is_expired = (F.col("end_ts") < watermark).eqNullSafe(True)
        pickups_df = events_df.filter(F.col("is_pickup") & ~is_expired).withColumn(
            "shelf", F.lit(OPEN)
        )
        self.table.replace(
            [OPEN],
            dropoffs_df.unionByName(pickups_df, allowMissingColumns=True),
            str(batch_id),
        )

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        schema = (
            "segment_id bigint, taxi_id bigint, end_ts timestamp, is_pickup boolean, "
            "pickup_id bigint, wait_seconds double, shelf string"
        )
        return VersionedTable(self.spark, f"{self.output}/turnarounds", schema, "shelf")
