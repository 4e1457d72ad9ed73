"""Streaming jobs over text files. These use no watermark, so late data is never dropped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelane.functions.times import HOUR, period_index, utc_date
from farelane.operators.revenue import DAILY_SCHEMA, daily_revenue
from farelane.operators.skew import join_aggregates
from farelane.sources.ride_files import parse_rides, get_rejected_rides
from farelane.sources.segment_files import (
    SEGMENT_LAYOUT,
    SEGMENT_SCHEMA,
    parse_segments,
    get_rejected_segments,
)
from farelane.sources.trip_files import parse_trips
from farelane.storage.scratch import materialize, scratch_scope
from farelane.storage.versioned import VersionedTable, partition_values
from farelane.streaming.base import StreamJob, upsert_into

BINS_PER_KM = 10


class SegmentIngest(StreamJob):
    """Appends deduplicated valid segments to a date-partitioned table, and quarantines invalid lines.

    A duplicate may arrive years later, so deduplicating in streaming state would need state as large
    as the table. Each micro-batch is instead anti-joined against the existing partitions that it touches.
    This also makes batch replays idempotent.
    """

    def writers(self) -> Mapping[str, DataStreamWriter]:
        lines_df = self.lines()
        segments_df = parse_segments(lines_df).select(
            *SEGMENT_LAYOUT, utc_date("start_ts").alias("start_date")
        )
        return {
            "segments": segments_df.writeStream.foreachBatch(self._append_unseen),
            "quarantine": self.append_to("quarantine", get_rejected_segments(lines_df)),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined invalid lines."""
        return self.stored(
            "quarantine", "file_name string, raw_line string, reason string"
        )

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        return VersionedTable(
            self.spark,
            f"{self.output}/segments",
            f"{SEGMENT_SCHEMA}, start_date date",
            "start_date",
        )

    @scratch_scope()
    def _append_unseen(self, batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        existing_df = self.table.read(partition_values(incoming_df, "start_date"))

        # A late row forces a scan of its whole date partition, but only rows with the same taxi and hour are shuffled.
        hour = period_index("start_ts", HOUR).alias("hour")
        batch_keys_df = incoming_df.select("taxi_id", hour).distinct()
        candidates_df = join_aggregates(
            existing_df.select("*", hour), batch_keys_df, batch_keys_df.columns
        )
        self.table.append(
            incoming_df.distinct().join(candidates_df, incoming_df.columns, "left_anti")
        )


class DailyRevenue(StreamJob):
    """Incrementally updates airport revenue per trip start date as trip files arrive."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        revenue_df = daily_revenue(parse_trips(self.lines()), self.rules)
        return {"days": upsert_into(self.table, revenue_df, "trip_date")}

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        return VersionedTable(self.spark, f"{self.output}/days", DAILY_SCHEMA)


class DistanceHistogram(StreamJob):
    """Maintains ride counts per 100-metre distance bin, and quarantines invalid lines."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        lines_df = self.lines()
        rides_by_bin = parse_rides(lines_df).groupBy(
            F.floor(F.col("km") * BINS_PER_KM).alias("bin_no")
        )
        return {
            "bins": upsert_into(
                self.table, rides_by_bin.agg(F.count("*").alias("n")), "bin_no"
            ),
            "quarantine": self.append_to("quarantine", get_rejected_rides(lines_df)),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined invalid lines."""
        return self.stored("quarantine", "file_name string, raw_line string")

    @property
    def table(self) -> VersionedTable:
        """The job's output table."""
        return VersionedTable(
            self.spark, f"{self.output}/bins", "bin_no bigint, n bigint"
        )
