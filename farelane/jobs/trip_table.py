"""A table of occupied trips, updated incrementally as batches of segments arrive."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import utc_date
from farelane.operators.skew import join_materialized
from farelane.operators.trips import (
    PIECE_ORDER,
    PIECE_SCHEMA,
    segments_to_pieces,
    chain_pieces,
)
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.scratch import materialize, scratch_scope
from farelane.storage.versioned import VersionedTable, partition_values


class TripTable:
    """Occupied trips built from all ingested segments, including late and out-of-order ones.

    Segments and trips are both partitioned by start date. A batch can only affect a taxi's trips from the
    last one that started before its earliest new segment onwards, so only those are recomputed. A small index
    of each taxi's active dates identifies the relevant partitions, and no others are read or rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        schema = f"{PIECE_SCHEMA}, start_date date"
        self.segments = VersionedTable(spark, f"{path}/segments", schema, "start_date")
        self.trips = VersionedTable(
            spark, f"{path}/trips", f"{schema}, straight_km double", "start_date"
        )
        self.taxis = VersionedTable(
            spark, f"{path}/taxis", "taxi_id bigint, dates array<date>"
        )

    def read(self) -> DataFrame:
        """Return the current trips."""
        return self.trips.read()

    @scratch_scope()
    def update(self, segments: DataFrame, batch_id: str) -> None:
        """Ingest a batch of segments with their metrics. Replaying a committed ``batch_id`` is a no-op."""
        if self.trips.has_batch(batch_id):
            return
        new_pieces = segments_to_pieces(segments.filter("is_full")).withColumn(
            "start_date", utc_date("start_ts")
        )
        batch_taxis = self._note_dates(new_pieces)
        self.segments.append(new_pieces, batch_id)
        restart_points = self._restart_points(batch_taxis)

        def flag_for_rebuild(pieces: DataFrame) -> DataFrame:
            is_past_restart = F.isnull("restart") | (
                F.struct(*PIECE_ORDER) >= F.col("restart")
            )
            joined = join_materialized(
                pieces,
                restart_points.select("taxi_id", "earliest", "restart"),
                ["taxi_id"],
                "left",
            )
            return joined.withColumn(
                "is_reopened", F.isnotnull("earliest") & is_past_restart
            )

        restart_date = utc_date(F.coalesce("restart.start_ts", "earliest"))
        affected_dates = restart_points.select(
            F.explode(F.filter("dates", lambda date: date >= restart_date)).alias(
                "date"
            )
        )
        partitions = partition_values(affected_dates, "date")

        rebuilt_trips = chain_pieces(
            flag_for_rebuild(self.segments.read(partitions)).filter("is_reopened"),
            self.rules,
        )
        unchanged_trips = flag_for_rebuild(self.trips.read(partitions)).filter(
            ~F.col("is_reopened")
        )
        self.trips.replace(
            partitions,
            rebuilt_trips.withColumn("start_date", utc_date("start_ts")),
            batch_id,
            unchanged_trips,
        )

    def _note_dates(self, new_pieces: DataFrame) -> DataFrame:
        """Upsert the active ``dates`` of each taxi in the batch, and return them with its ``earliest`` new start time."""
        aggregations = [
            F.min("start_ts").alias("earliest"),
            F.collect_set("start_date").alias("new"),
        ]
        batch_summary = new_pieces.groupBy("taxi_id").agg(*aggregations)
        merged_dates = F.sort_array(
            F.array_union("new", F.coalesce("dates", "new")), asc=False
        )
        batch_taxis = batch_summary.join(
            self.taxis.read(), "taxi_id", "left"
        ).withColumn("dates", merged_dates)
        batch_taxis = materialize(batch_taxis.drop("new"))
        self.taxis.upsert(batch_taxis.drop("earliest"), "taxi_id")
        return batch_taxis

    def _restart_points(self, batch_taxis: DataFrame) -> DataFrame:
        """Add ``restart``, each taxi's last stored trip before its earliest new start time.

        That trip is almost always on the same date or the taxi's previous active date. If not, the lookback is widened.
        """
        past_dates = F.filter("dates", lambda date: date <= utc_date("earliest"))
        searched_dates, unresolved = set(), batch_taxis
        for lookback in (2 * 4**attempt for attempt in count()):
            searched_dates |= partition_values(
                unresolved.select(
                    F.explode(F.slice(past_dates, 1, lookback)).alias("date")
                ),
                "date",
            )
            trips = join_materialized(
                self.trips.read(searched_dates), batch_taxis.drop("dates"), ["taxi_id"]
            )
            earlier_trips = trips.filter(F.col("start_ts") < F.col("earliest")).groupBy(
                "taxi_id"
            )
            latest_trips = earlier_trips.agg(
                F.max(F.struct(*PIECE_ORDER)).alias("restart")
            )
            restart_points = materialize(
                batch_taxis.join(latest_trips, "taxi_id", "left")
            )
            is_resolved = (F.size(past_dates) <= lookback) | (
                utc_date("restart.start_ts") >= F.get(past_dates, lookback - 1)
            )
            if (
                unresolved := restart_points.filter(~is_resolved.eqNullSafe(True))
            ).isEmpty():
                return restart_points
