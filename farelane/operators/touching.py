"""Connected components of segments that share endpoints, regardless of their order in time.

Two segments with the same taxi and status touch when one ends exactly where the other starts. A *junction*
is a point where at least one segment ends and one starts, and all segments meeting there are connected.
Linking through junctions avoids generating every pair of segments at a frequently visited point.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.times import HOUR, MICROS_PER_SECOND
from farelane.operators.components import connected_components, min_component_labels
from farelane.operators.ordered import SLICE, Ordering, with_bounded_slices
from farelane.operators.segments import COORDINATES
from farelane.operators.skew import (
    join_aggregates,
    disable_broadcast,
    split_skewed_groups,
)
from farelane.operators.trips import TRIP_KEYS
from farelane.storage.scratch import materialize


def find_touching_components(segments: DataFrame) -> DataFrame:
    """Return each segment's ``component_id`` (the lowest segment id in its component) and ``component_size``."""
    start_micros = F.unix_micros("start_ts").alias("start_micros")
    unskewed_df, skewed_df = split_skewed_groups(
        segments.select("segment_id", *TRIP_KEYS, start_micros, *COORDINATES), TRIP_KEYS
    )
    labelled_df = _label_groups(unskewed_df.drop("start_micros"), TRIP_KEYS).drop(
        "rows_back"
    )
    if skewed_df is not None:
        labelled_df = labelled_df.unionByName(
            label_skewed_components(skewed_df).drop("start_micros")
        )
    return labelled_df.select("segment_id", "taxi_id", "component_id", "component_size")


def label_skewed_components(segments: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to segments of taxis with too many rows for one task.

    Most segments touch their neighbours in time, so slices by ``start_micros`` are first labelled independently.
    Only the junctions shared between these local components (*parts*) need the distributed algorithm.
    The segments are materialized once, and are assigned a ``segment_id`` at that point if they lack one.
    """
    has_ids = "segment_id" in segments.columns
    if not has_ids:
        segments = segments.withColumn("segment_id", F.monotonically_increasing_id())
    start_hours = F.col("start_micros") / (HOUR * MICROS_PER_SECOND)
    sliced_df = with_bounded_slices(
        segments, Ordering(TRIP_KEYS, ["start_micros", "segment_id"], start_hours)
    )
    labelled_df = _label_groups(sliced_df, [*TRIP_KEYS, SLICE])
    if not has_ids:
        # Ids generated before a shuffle are only tie-breakers: a retried task could assign them differently.
        labelled_df = labelled_df.withColumn(
            "segment_id", F.monotonically_increasing_id()
        )
        labelled_df = labelled_df.withColumn(
            "component_id", F.col("segment_id") - F.col("rows_back")
        )
    parts_df = materialize(
        labelled_df.select(*segments.columns, F.col("component_id").alias("part"))
    )

    labels_df = connected_components(
        materialize(_build_junction_edges(parts_df))
    ).withColumnRenamed("node", "part")
    members_df = (
        parts_df.groupBy("part")
        .count()
        .join(disable_broadcast(labels_df), "part", "left")
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "part"))
    )
    components_df = members_df.groupBy("component").agg(
        F.min("part").alias("component_id"), F.sum("count").alias("component_size")
    )
    part_labels_df = join_aggregates(members_df, components_df, ["component"]).drop(
        "component", "count"
    )
    return join_aggregates(parts_df, part_labels_df, ["part"]).drop("part")


def _build_junction_edges(parts_df: DataFrame) -> DataFrame:
    """Build an edge from each part at a junction to the part with the lowest id at that junction."""
    junction_keys = [*TRIP_KEYS, "lat", "lon"]
    endpoints_df = explode_endpoints(parts_df)
    is_shared = (F.min("is_start") != F.max("is_start")) & (
        F.min("part") != F.max("part")
    )
    junctions_df = (
        endpoints_df.groupBy(*junction_keys)
        .agg(F.min("part").alias("b"), is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    return (
        join_aggregates(endpoints_df, junctions_df, junction_keys)
        .filter(F.col("part") != F.col("b"))
        .select(F.struct(*TRIP_KEYS).alias("graph"), F.col("part").alias("a"), "b")
        .distinct()
    )


def _label_groups(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = f"{segments.schema.toDDL()}, component_id bigint, component_size bigint, rows_back bigint"
    return segments.groupBy(*keys).applyInArrow(_label_track, schema)


def explode_endpoints(segments: DataFrame) -> DataFrame:
    """Explode each segment into two rows, one per endpoint, adding ``lat``, ``lon`` and ``is_start``."""
    start = record(lat=F.col("start_lat"), lon=F.col("start_lon"), is_start=True)
    end = record(lat=F.col("end_lat"), lon=F.col("end_lon"), is_start=False)
    return segments.select("*", F.inline(F.array(start, end)))


def factorize_points(segments: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Return zero-based codes for the start and end points, and the number of distinct points. Runs on executors."""
    points = np.empty(2 * segments.num_rows, dtype=complex)
    for side, side_points in zip(("start", "end"), np.split(points, 2)):
        side_points.real, side_points.imag = (
            segments[f"{side}_lat"].to_numpy(),
            segments[f"{side}_lon"].to_numpy(),
        )
    # Sort in place to avoid the several copies of the array that np.unique would hold in memory.
    sort_order = points.argsort()
    codes = np.zeros(len(points), dtype=np.int32)
    points.sort()
    codes[sort_order[1:]] = np.cumsum(points[1:] != points[:-1], dtype=np.int32)
    return *np.split(codes, 2), int(codes.max(initial=-1)) + 1


def _label_track(segments: pa.Table) -> pa.Table:
    """Label the connected components among the segments of one taxi and status. Runs on executors.

    Graph nodes are the segments in id order, followed by the points. ``rows_back`` is each row's offset from
    the first segment of its component.
    """
    segments = segments.sort_by("segment_id")
    num_segments = segments.num_rows
    start_codes, end_codes, num_points = factorize_points(segments)
    segment_idx = np.tile(np.arange(num_segments), 2)
    point_codes = np.concatenate([start_codes, end_codes])
    is_junction = np.isin(point_codes, start_codes) & np.isin(point_codes, end_codes)
    labels = min_component_labels(
        num_segments + num_points,
        segment_idx[is_junction],
        num_segments + point_codes[is_junction],
    )[:num_segments]
    labelled = segments.append_column(
        "component_id", segments["segment_id"].take(labels)
    )
    labelled = labelled.append_column(
        "component_size", pa.array(np.bincount(labels)[labels])
    )
    return labelled.append_column(
        "rows_back", pa.array(np.arange(num_segments) - labels)
    )
