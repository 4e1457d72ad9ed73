"""Validation, metrics and flags for segments, the movements between two GPS fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.fields import all_not_null
from farelane.functions.flags import (
    is_too_fast,
    passes_airport,
    speed_kmh,
    status_is_full,
)
from farelane.functions.geometry import (
    has_valid_coordinates,
    point_from_prefix,
    straight_line_km,
)
from farelane.functions.times import HOUR, seconds_between
from farelane.rules import DEFAULT_RULES, Rules

COORDINATES = ("start_lat", "start_lon", "end_lat", "end_lon")


def is_valid_segment() -> Column:
    """Check that a feed row has a taxi id, both timestamps and valid start and end coordinates. Never null."""
    has_required_fields = all_not_null("taxi_id", "start_ts", "end_ts", *COORDINATES)
    return (
        has_required_fields
        & has_valid_coordinates(point_from_prefix("start_"))
        & has_valid_coordinates(point_from_prefix("end_"))
    )


def with_segment_metrics(
    segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``km``, ``seconds``, ``hours``, ``speed_kmh``, ``too_fast`` and ``near_airport``."""
    km, hours = F.col("km"), F.col("seconds") / HOUR
    with_base_metrics = segments.withColumns(
        {"km": straight_line_km(), "seconds": seconds_between("start_ts", "end_ts")}
    )
    return with_base_metrics.withColumns(
        {
            "hours": hours,
            "speed_kmh": speed_kmh(km, hours),
            "too_fast": is_too_fast(km, hours, rules.max_kmh),
            "near_airport": passes_airport(
                point_from_prefix("start_"), point_from_prefix("end_"), rules
            ),
        }
    )


def feed_to_segments(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid feed rows with segment metrics and an ``is_full`` flag derived from ``end_status``."""
    valid_segments = feed.filter(is_valid_segment()).withColumn(
        "is_full", status_is_full("end_status")
    )
    return with_segment_metrics(valid_segments, rules)
