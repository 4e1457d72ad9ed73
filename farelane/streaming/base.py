"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.rules import DEFAULT_RULES, Rules
from farelane.session import SHUFFLE_PARTITIONS, session_settings
from farelane.sources.text import MAX_BATCH_BYTES, stream_lines
from farelane.storage.outputs import read_table
from farelane.storage.versioned import VersionedTable

# Merge session windows before the shuffle, so that a hot taxi_id key sends few rows to its task.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# A query copies the session config on start, so jobs must not modify it concurrently.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that reads from ``landing`` and writes results and checkpoints under ``output``.

    ``state_partitions`` overrides the session's shuffle partition count. For a stateful aggregation, Spark
    fixes this count permanently on the first run, and each partition adds overhead to every micro-batch.

    Text file jobs process a backlog in micro-batches of about ``batch_bytes``. Feed jobs read all
    available files in one micro-batch, since file timestamps may not match arrival order.
    """

    spark: SparkSession
    landing: str
    output: str
    rules: Rules = DEFAULT_RULES
    state_partitions: int | None = None
    batch_bytes: int = MAX_BATCH_BYTES

    @abstractmethod
    def writers(self) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        settings, queries = dict(_STREAM_SETTINGS), []
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        with _start_lock, session_settings(self.spark, settings):
            for name, writer in self.writers().items():
                configured_writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    configured_writer.start(
                        checkpointLocation=f"{self.output}/checkpoints/{name}"
                    )
                )
        return queries

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def lines(self) -> DataFrame:
        """Stream lines from the text files in the landing directory."""
        return stream_lines(self.spark, self.landing, self.batch_bytes)

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the named Parquet table with exactly-once semantics."""
        return df.writeStream.format("parquet").option("path", f"{self.output}/{name}")

    def stored(self, name: str, schema: str) -> DataFrame:
        """Read the named Parquet table, or return an empty DataFrame if it has not been written yet."""
        return read_table(self.spark, f"{self.output}/{name}", schema)


def upsert_into(
    table: VersionedTable, aggregates_df: DataFrame, key: str
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation into a table.

    Each micro-batch contains the full updated totals for the changed keys, so replaying it is idempotent.
    """
    return aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, key)
    )
