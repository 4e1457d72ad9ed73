"""Sessionize segments into trips: time-ordered runs of one taxi's contiguous occupied, or empty, segments.

A *piece* is a partial trip, from a single segment up to the whole trip. Merging pieces preserves
their schema, so a stored open trip can be extended incrementally with newly arrived segments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.geometry import (
    Point,
    point_from_prefix,
    is_same_point,
    straight_line_km,
)
from farelane.functions.times import HOUR
from farelane.operators.ordered import time_order
from farelane.operators.runs import (
    MergeFunctions,
    RunSpec,
    first,
    last,
    merge_runs,
    explode_run_members,
)
from farelane.rules import DEFAULT_RULES, Rules

TRIP_KEYS = ("taxi_id", "is_full")

# Pieces are sorted by the start time, end time and id of their first segment.
PIECE_ORDER = ("start_ts", "first_end_ts", "trip_id")

PIECE_SCHEMA = (
    "taxi_id bigint, is_full boolean, trip_id bigint, start_ts timestamp, first_end_ts timestamp, "
    "start_lat double, start_lon double, last_start_ts timestamp, end_ts timestamp, "
    "end_lat double, end_lon double, segments bigint, seconds double, path_km double, "
    "too_fast boolean, near_airport boolean"
)


def segments_to_pieces(segments: DataFrame) -> DataFrame:
    """Convert each segment, with its metrics already computed, to a single-segment piece."""
    return segments.withColumns(
        {
            "trip_id": F.col("segment_id"),
            "first_end_ts": F.col("end_ts"),
            "last_start_ts": F.col("start_ts"),
            "segments": F.lit(1).cast("bigint"),
            "path_km": F.col("km"),
        }
    )


def chain_pieces(
    pieces: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    where: Column | None = None,
    also: MergeFunctions | None = None,
    keys: Sequence[str] = TRIP_KEYS,
) -> DataFrame:
    """Merge each run of contiguous pieces into one row and add ``hours`` and ``straight_km``.

    Args:
        where: filter on the trips' flags or other aggregated columns, applied early.
        also: additional per-trip aggregations, such as ``{"km": F.max}``.
        keys: partition columns; only pieces with the same key values are merged.
    """
    return _with_trip_metrics(
        merge_runs(pieces, _build_trip_runs(rules, where, also, keys))
    )


def chain_trips(
    segments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    where: Column | None = None,
    also: MergeFunctions | None = None,
) -> DataFrame:
    """Merge segments with metrics into one row per trip, keyed by its first ``segment_id``. Time gaps do not split trips."""
    return chain_pieces(segments_to_pieces(segments), rules, where=where, also=also)


def build_occupied_trips(
    segments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    where: Column | None = None,
    also: MergeFunctions | None = None,
) -> DataFrame:
    """Build the trips that carry a passenger. The filter on empty segments is pushed down to the scan."""
    return chain_trips(segments.filter("is_full"), rules, where=where, also=also)


def explode_trip_segments(
    segments: DataFrame,
    columns: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    *,
    where: Column | None = None,
) -> DataFrame:
    """Return one row per segment with its trip's columns, a zero-based ``segment_no`` and a ``segment`` struct of ``columns``."""
    members = explode_run_members(
        segments_to_pieces(segments),
        _build_trip_runs(rules, where, None, TRIP_KEYS),
        F.struct(*columns),
    )
    return _with_trip_metrics(
        members.withColumnsRenamed({"member": "segment", "member_no": "segment_no"})
    )


def extract_route_points(segments: DataFrame) -> DataFrame:
    """Return ``point_no``, ``lat`` and ``lon`` for each trip's start point, followed by each segment's end point."""
    segment_no = F.col("segment_no")
    start = record(point_no=segment_no, lat=F.col("start_lat"), lon=F.col("start_lon"))
    end = record(
        point_no=segment_no + 1,
        lat=F.col("segment.end_lat"),
        lon=F.col("segment.end_lon"),
    )
    points = F.when(segment_no == 0, F.array(start, end)).otherwise(F.array(end))
    return explode_trip_segments(segments, ["end_lat", "end_lon"]).select(
        "trip_id", "segments", F.inline(points)
    )


def _connects_to_previous(previous: Callable[[str], Column]) -> Column:
    return is_same_point(
        Point(previous("end_lat"), previous("end_lon")), point_from_prefix("start_")
    )


def _build_trip_runs(
    rules: Rules, where: Column | None, also: MergeFunctions | None, keys: Sequence[str]
) -> RunSpec:
    merge_functions = {
        **dict.fromkeys(
            ["trip_id", "start_ts", "first_end_ts", "start_lat", "start_lon"], first
        ),
        **dict.fromkeys(["last_start_ts", "end_ts", "end_lat", "end_lon"], last),
        **dict.fromkeys(["segments", "seconds", "path_km"], F.sum),
        "too_fast": F.bool_and if rules.fast_rule == "all" else F.bool_or,
        "near_airport": F.bool_or,
        **(also or {}),
    }
    return RunSpec(
        time_order(keys, *PIECE_ORDER), _connects_to_previous, merge_functions, where
    )


def _with_trip_metrics(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"hours": F.col("seconds") / HOUR, "straight_km": straight_line_km()}
    )
