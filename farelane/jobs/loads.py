"""Ingestion jobs: load text files into typed tables, quarantine invalid lines and deduplicate the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import utc_date, utc_month
from farelane.sources.segment_files import (
    SEGMENT_SCHEMA,
    parse_segments,
    get_rejected_segments,
)
from farelane.sources.text import MAX_BATCH_BYTES, stream_lines
from farelane.sources.trip_files import read_trips
from farelane.storage.outputs import read_table, require_disjoint_paths, write_table


def load_segment_files(
    spark: SparkSession,
    folder: str,
    table_path: str,
    ledger_path: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Incrementally append new segment files to a table partitioned by date.

    Runs as a streaming query with an ``availableNow`` trigger. The checkpoint at ``ledger_path`` tracks
    the loaded files, and the file sink's metadata log hides uncommitted rows from interrupted runs.
    """
    require_disjoint_paths(spark, folder, table_path, ledger_path)
    df = parse_segments(stream_lines(spark, folder, batch_bytes)).withColumn(
        "start_date", utc_date("start_ts")
    )
    # Without rebalancing, every task would write a small file to each date partition it has late records for.
    writer = (
        df.hint("rebalance", "start_date")
        .writeStream.partitionBy("start_date")
        .trigger(availableNow=True)
    )
    writer.start(
        table_path, format="parquet", checkpointLocation=ledger_path
    ).awaitTermination()


def read_loaded_segments(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the rows committed by ``load_segment_files``."""
    return read_table(
        spark, table_path, f"file_name string, {SEGMENT_SCHEMA}, start_date date"
    )


def load_trip_files(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Rebuild and return the trips table, partitioned by month, from a directory of trip files."""
    require_disjoint_paths(spark, folder, table_path)
    trips_df = read_trips(spark, folder).withColumn("trip_month", utc_month("start_ts"))
    return write_table(trips_df, table_path, partition_by="trip_month")


def quarantine_segment_lines(
    lines_df: DataFrame, lines_path: str, counts_path: str
) -> DataFrame:
    """Write the invalid lines and their counts per file and reason, and return the quarantined lines."""
    require_disjoint_paths(lines_df.sparkSession, lines_path, counts_path)
    rejected_df = write_table(get_rejected_segments(lines_df), lines_path)
    write_table(
        rejected_df.groupBy("file_name", "reason").agg(F.count("*").alias("lines")),
        counts_path,
    )
    return rejected_df


def deduplicate_feed(feed_df: DataFrame, table_path: str) -> DataFrame:
    """Deduplicate the feed by payload, keeping the earliest received row, then write and return the table.

    Adds ``copies`` (the number of rows with that payload) and ``last_received_at`` to each row.
    """
    payload_cols = [
        name for name in feed_df.columns if name not in ("segment_id", "received_at")
    ]
    grouped_df = feed_df.groupBy(*payload_cols).agg(
        F.min(F.struct("received_at", "segment_id")).alias("first"),
        F.count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
    )
    deduplicated_df = grouped_df.select("*", "first.*").select(
        *feed_df.columns, "copies", "last_received_at"
    )
    return write_table(deduplicated_df, table_path)
