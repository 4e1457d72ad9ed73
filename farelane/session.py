"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS = "spark.farelane.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.farelane.maxBroadcastRows"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "farelane", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, leaving master and resources to ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or buffer."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that the library will broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
