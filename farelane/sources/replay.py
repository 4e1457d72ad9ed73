"""Replay archived rows, unchanged, in their original ingestion format.

The file-based jobs and streaming jobs read from landing folders. These functions rebuild such a folder
from the archive tables, so that historical data runs through exactly the same code as new deliveries.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import Tables, load_table
from farelane.storage import files
from farelane.storage.scratch import create_scratch_folder, scratch_scope

DEFAULT_NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Replay:
    """An iterable of staged deliveries. Each iteration step moves the next one into ``landing``."""

    spark: SparkSession
    prepared: str
    landing: str

    def __iter__(self) -> Iterator[int]:
        """Publish the deliveries in order, yielding the number remaining after each."""
        names = files.list_names(self.spark, self.prepared)
        delivery_ids = sorted(
            int(name.split("=")[1]) for name in names if name.startswith("delivery=")
        )
        for num_delivered, delivery_id in enumerate(delivery_ids, start=1):
            target_path = f"{self.landing}/delivery-{delivery_id}"
            files.publish(
                self.spark, f"{self.prepared}/delivery={delivery_id}", target_path
            )
            yield len(delivery_ids) - num_delivered


@contextmanager
def restored_files(spark: SparkSession, tables: Tables, name: str) -> Iterator[str]:
    """Yield a temporary folder with a table's archived lines as text files, partitioned by original file name."""
    with scratch_scope():
        folder = create_scratch_folder(spark, "files")
        lines = load_table(spark, tables, name).select("file_name", "raw_line")
        lines.write.mode("append").partitionBy("file_name").text(folder)
        yield folder


def replay_files(
    spark: SparkSession,
    tables: Tables,
    name: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> Replay:
    """Prepare a replay of archived lines as text files, assigned to deliveries by a hash of the file name."""
    replay = _create_replay(spark)
    delivery_id = F.pmod(F.xxhash64("file_name"), F.lit(deliveries)).alias("delivery")
    lines = load_table(spark, tables, name).select(delivery_id, "file_name", "raw_line")
    lines.write.mode("append").partitionBy("delivery", "file_name").text(
        replay.prepared
    )
    return replay


def replay_feed(
    spark: SparkSession, tables: Tables, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Replay:
    """Prepare a replay of the archived feed as Parquet files, in arrival order."""
    replay = _create_replay(spark)
    feed = load_table(spark, tables, "gps_segments")
    batched_feed = feed.withColumn("delivery", arrival_batch_id(feed, deliveries))
    batched_feed.write.mode("append").partitionBy("delivery").parquet(replay.prepared)
    return replay


def arrival_batch_id(feed: DataFrame, num_batches: int) -> Column:
    """Return a zero-based batch ID that splits a feed by ``received_at`` into batches of roughly equal size."""
    received_micros = F.unix_micros("received_at")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = feed.select(received_micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    return sum(
        ((received_micros > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def _create_replay(spark: SparkSession) -> Replay:
    return Replay(
        spark,
        create_scratch_folder(spark, "prepared"),
        create_scratch_folder(spark, "landing"),
    )
