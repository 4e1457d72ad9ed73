"""Douglas-Peucker simplification of routes of any length.

A *span* is the part of a route between two retained points. Spans that fit in one task are simplified locally,
thousands per batch. Longer spans are repeatedly split at their farthest point with Spark aggregations until they fit.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import point_from_prefix, stretch_distance
from farelane.operators.skew import join_aggregates, split_skewed_groups
from farelane.storage.scratch import materialize

# Distances within this tolerance of the maximum count as ties, and the earliest tied point is chosen.
TIE_TOLERANCE_DEG = 1e-12

_SPAN_KEYS = ["trip_id", "span"]
_SCHEMA = "trip_id bigint, point_no bigint, lat double, lon double"


def simplify_routes(points_df: DataFrame, tolerance_deg: float) -> DataFrame:
    """Return ``trip_id``, ``point_no`` (zero-based), ``lat`` and ``lon`` of the points retained in each route."""
    spans_df = points_df.select(
        "trip_id", "point_no", "lat", "lon", F.lit(0).cast("bigint").alias("span")
    )
    simplified_dfs = []
    while spans_df is not None:
        unskewed_df, skewed_df = split_skewed_groups(materialize(spans_df), _SPAN_KEYS)
        simplified_dfs.append(_simplify_spans_locally(unskewed_df, tolerance_deg))
        spans_df = None if skewed_df is None else _split_spans(skewed_df, tolerance_deg)
    return reduce(DataFrame.union, simplified_dfs)


def _split_spans(spans_df: DataFrame, tolerance_deg: float) -> DataFrame:
    """Split each span at its farthest point, or keep only its endpoints if that point is within tolerance."""
    point_struct = F.struct("point_no", "lat", "lon")
    point_no = F.col("point_no")
    endpoints_df = spans_df.groupBy(*_SPAN_KEYS).agg(
        F.min(point_struct).alias("a"), F.max(point_struct).alias("b")
    )
    is_interior = (point_no > F.col("a.point_no")) & (point_no < F.col("b.point_no"))
    distances_df = join_aggregates(spans_df, endpoints_df, _SPAN_KEYS).withColumn(
        "offset",
        F.when(
            is_interior,
            stretch_distance(
                point_from_prefix(), point_from_prefix("a."), point_from_prefix("b.")
            ),
        ),
    )
    max_distances_df = distances_df.groupBy(*_SPAN_KEYS).agg(
        F.max("offset").alias("greatest")
    )
    pivots_df = (
        join_aggregates(
            distances_df,
            max_distances_df.filter(F.col("greatest") > tolerance_deg),
            _SPAN_KEYS,
        )
        .filter(F.col("offset") >= F.col("greatest") - TIE_TOLERANCE_DEG)
        .groupBy(*_SPAN_KEYS)
        .agg(F.min(point_no).alias("pivot"))
    )
    pivot = F.col("pivot")
    new_span_ids = (
        F.when(point_no == pivot, F.array("span", "pivot"))
        .when(point_no > pivot, F.array("pivot"))
        .otherwise(F.array("span"))
    )
    remaining_df = join_aggregates(distances_df, pivots_df, _SPAN_KEYS, "left").filter(
        pivot.isNotNull() | ~is_interior
    )
    return remaining_df.select(
        "trip_id", "point_no", "lat", "lon", F.explode(new_span_ids).alias("span")
    )


def _simplify_spans_locally(spans_df: DataFrame, tolerance_deg: float) -> DataFrame:
    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pa.RecordBatch.from_struct_array(batch["points"].flatten())
            span_sizes = batch["points"].value_lengths().to_numpy()
            coords = points["lon"].to_numpy() + 1j * points["lat"].to_numpy()
            keep_mask = _douglas_peucker_mask(coords, span_sizes, tolerance_deg) | (
                points["point_no"].to_numpy() == 0
            )
            trip_ids = pa.array(np.repeat(batch["trip_id"].to_numpy(), span_sizes))
            yield points.add_column(0, "trip_id", trip_ids).filter(keep_mask)

    sorted_points = F.sort_array(
        F.collect_list(
            F.struct(F.col("point_no").cast("bigint").alias("point_no"), "lat", "lon")
        )
    )
    return (
        spans_df.groupBy(*_SPAN_KEYS)
        .agg(sorted_points.alias("points"))
        .mapInArrow(simplify_batches, _SCHEMA)
    )


def _douglas_peucker_mask(
    coords: np.ndarray, span_sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Mask the points to keep in consecutive spans, leaving each first point to the previous span. Runs on executors."""
    high = np.cumsum(span_sizes) - 1
    low = high - span_sizes + 1
    keep_mask = np.zeros(len(coords), dtype=bool)
    keep_mask[high] = True
    while (has_interior := high - low > 1).any():
        low, high = low[has_interior], high[has_interior]
        counts = high - low - 1
        offsets = np.cumsum(counts) - counts
        span_idx = np.repeat(np.arange(len(low)), counts)
        interior_idx = np.arange(counts.sum()) - offsets[span_idx] + low[span_idx] + 1
        distances = _point_to_segment_distances(
            coords[interior_idx], coords[low[span_idx]], coords[high[span_idx]]
        )
        max_distances = np.maximum.reduceat(distances, offsets)
        pivots = np.minimum.reduceat(
            np.where(
                distances >= max_distances[span_idx] - TIE_TOLERANCE_DEG,
                interior_idx,
                len(coords),
            ),
            offsets,
        )
        needs_split = max_distances > tolerance
        keep_mask[pivots[needs_split]] = True
        low = np.concatenate([low[needs_split], pivots[needs_split]])
        high = np.concatenate([pivots[needs_split], high[needs_split]])
    return keep_mask


def _point_to_segment_distances(
    p: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute ``stretch_distance`` in NumPy for points encoded as complex numbers. Runs on executors."""
    projection = np.divide(p - a, b - a, out=np.zeros_like(p), where=a != b).real
    return np.abs(p - a - np.clip(projection, 0, 1) * (b - a))
