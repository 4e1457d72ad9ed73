"""Segment archive that merges the live feed with resent and corrected records from depot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import utc_date
from farelane.operators.skew import broadcast_if_small
from farelane.sources.segment_files import SEGMENT_SCHEMA, parse_segments
from farelane.storage.scratch import materialize, scratch_scope
from farelane.storage.versioned import VersionedTable, partition_values

RECORD_KEY = ("taxi_id", "start_ts", "start_lat", "start_lon")
_PRECEDENCE_COLUMNS = ("received_at", "from_file", "source_id")
_VALUE_COLUMNS = ("end_ts", "end_lat", "end_lon", "is_full")
_SCHEMA = f"{SEGMENT_SCHEMA}, received_at timestamp, from_file boolean, source_id bigint, start_date date"


class SegmentArchive:
    """Segment table keyed by taxi, start time and start point, and partitioned by start date.

    The most recently received version is kept. Ties prefer file records over feed records, then the highest id.
    The precedence columns are stored with each row, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, "start_date")

    def merge_feed(self, segments_df: DataFrame) -> None:
        """Upsert already validated segments from the live feed."""
        self._merge(
            segments_df.withColumns(
                {"from_file": F.lit(False), "source_id": F.col("segment_id")}
            )
        )

    def merge_lines(self, lines_df: DataFrame) -> None:
        """Parse segment lines and upsert the valid records. Requires ``line_id`` and ``received_at`` columns."""
        self._merge(
            parse_segments(lines_df).withColumns(
                {"from_file": F.lit(True), "source_id": F.col("line_id")}
            )
        )

    def read(self) -> DataFrame:
        """Return the current records with an ``origin`` column of ``feed`` or ``file``."""
        origin = F.when(F.col("from_file"), "file").otherwise("feed")
        return self.table.read().select(
            *RECORD_KEY, *_VALUE_COLUMNS, "received_at", origin.alias("origin")
        )

    @scratch_scope()
    def _merge(self, df: DataFrame) -> None:
        """Upsert rows, computing them once. New partitions are committed as staged; only existing ones are rewritten."""
        df = df.select(
            utc_date("start_ts").alias("start_date"),
            *RECORD_KEY,
            *_PRECEDENCE_COLUMNS,
            *_VALUE_COLUMNS,
        )
        update = self.table.stage(_get_latest_versions(df))
        late_df = update.read_staged(self.table.partitions())
        late_keys_df = materialize(late_df.select("start_date", *RECORD_KEY))
        dates = partition_values(late_keys_df, "start_date")

        # Usually few new rows target existing partitions, so broadcasting their keys avoids shuffling existing rows.
        existing_df = self.table.read(dates)
        join_key = list(RECORD_KEY)
        upsert_keys_df = broadcast_if_small(late_keys_df.select(*join_key))
        versions_df = late_df.unionByName(
            existing_df.join(upsert_keys_df, join_key, "left_semi")
        )
        update.replace(
            dates,
            _get_latest_versions(versions_df),
            kept=existing_df.join(upsert_keys_df, join_key, "left_anti"),
        )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS)).alias("best")
    return (
        versions_df.groupBy("start_date", *RECORD_KEY)
        .agg(latest)
        .select("start_date", *RECORD_KEY, "best.*")
    )
