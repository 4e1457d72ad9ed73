"""Each query replays the archive in batches and runs its job after every batch, resuming from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from farelane.session import SHUFFLE_PARTITIONS
from farelane.sources.replay import Replay, replay_feed, replay_files
from farelane.sources.tables import Tables
from farelane.storage.scratch import create_scratch_folder
from farelane.streaming.base import StreamJob
from farelane.streaming.feed import MAX_TIMESTAMP, send_heartbeat
from farelane.streaming.files import DailyRevenue, DistanceHistogram, SegmentIngest
from farelane.streaming.monitors import AirportTraffic, LatestState, SpeedAlerts
from farelane.streaming.sequences import AirportTurnarounds, LiveTrips


def stream_segment_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the deduplicated valid segments after all segment files have arrived."""
    return _run(SegmentIngest, replay_files(spark, tables, "segment_lines")).drop(
        "start_date"
    )


def stream_airport_daily_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return daily airport revenue after all trip files have arrived."""
    return _run_streaming_aggregation(
        DailyRevenue, replay_files(spark, tables, "trip_lines")
    )


def stream_distance_histogram(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ride counts per 100-metre distance bin after all ride files have arrived."""
    return _run_streaming_aggregation(
        DistanceHistogram, replay_files(spark, tables, "trip_end_lines")
    )


def stream_trip_reconstruction(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconstruct occupied trips and their fares from the segments that arrive on time."""
    trips = _run(LiveTrips, replay_feed(spark, tables))
    return trips.select(
        "trip_id",
        "taxi_id",
        "start_ts",
        "end_ts",
        "segments",
        "too_fast",
        "near_airport",
        "fare",
    )


def stream_taxi_latest_state(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each taxi's last known position and status at the end of the feed."""
    return _run_streaming_aggregation(LatestState, replay_feed(spark, tables))


def stream_airport_turnarounds(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each airport drop-off with the wait until the taxi's next airport pickup."""
    return _run(AirportTurnarounds, replay_feed(spark, tables))


def stream_airport_traffic(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count segments, taxis, pickups and drop-offs at the airport in one-hour sliding windows."""
    return _run_streaming_aggregation(
        AirportTraffic, replay_feed(spark, tables), close_feed=True
    )


def stream_speed_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one alert for each burst of impossible speeds in the feed."""
    return _run_streaming_aggregation(
        SpeedAlerts, replay_feed(spark, tables), close_feed=True
    )


def _run_streaming_aggregation(
    kind: type[StreamJob], replay: Replay, close_feed: bool = False
) -> DataFrame:
    """Run the job with state partitions capped at the current core count, as its checkpoint lasts only for the replay."""
    spark = replay.spark
    state_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    return _run(kind, replay, close_feed, state_partitions)


def _run(
    kind: type[StreamJob],
    replay: Replay,
    close_feed: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the job after each batch. With ``close_feed``, send a final heartbeat to flush its open windows."""
    job = kind(
        replay.spark,
        replay.landing,
        create_scratch_folder(replay.spark, "stream"),
        state_partitions=state_partitions,
    )
    for remaining_batches in replay:
        if close_feed and not remaining_batches:
            send_heartbeat(replay.spark, replay.landing, MAX_TIMESTAMP)
        job.catch_up()
    return job.read()
