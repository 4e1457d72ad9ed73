"""Spatial join between segments and circular geofences around places.

Most segments are a few hundred metres long, but a GPS outlier can produce one that spans continents, and a
radius can be just as large. No single resolution suits both, so the join uses a hierarchical grid with each level
four times coarser. A segment and a place are joined at the finest level at which both cover few cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import (
    Point,
    is_finite,
    point_from_prefix,
    stretch_distance,
)
from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize

_FINEST_CELL_DEG = 1 / 128
_COARSEST_LEVEL = 8
_PLACE_SPAN_CELLS = 16
_CELL_KEYS = ["_level", "_row", "_column"]


def join_passed_places(
    segments: DataFrame, places: DataFrame, default_radius_deg: float
) -> DataFrame:
    """Join each segment to the ``place_id`` of every geofence it intersects. The result may contain duplicates.

    Segments must have valid coordinates. Places with an invalid centre or radius never match.
    """
    index = materialize(_index_places(places, default_radius_deg))
    native_level = F.when(F.col("_place_native"), F.col("_level"))
    index_size, place_levels = index.agg(
        F.count("*"), F.collect_set(native_level)
    ).first()

    start = point_from_prefix("start_")
    end = point_from_prefix("end_")
    bbox_min = Point(F.least(start.lat, end.lat), F.least(start.lon, end.lon))
    bbox_max = Point(F.greatest(start.lat, end.lat), F.greatest(start.lon, end.lon))
    levels = F.array_distinct(
        F.array(*(F.greatest("_native", F.lit(level)) for level in place_levels or [0]))
    )
    with_levels = segments.withColumn(
        "_native", _grid_level(bbox_min, bbox_max, 1)
    ).withColumn("_level", F.explode(levels))
    return (
        join_materialized(
            _explode_to_cells(with_levels, bbox_min, bbox_max),
            index,
            _CELL_KEYS,
            size=index_size,
        )
        .filter(F.col("_place_native") | (F.col("_level") == F.col("_native")))
        .filter(
            stretch_distance(point_from_prefix(), start, end) <= F.col("radius_deg")
        )
        .select(*segments.columns, "place_id")
    )


def _index_places(places: DataFrame, default_radius_deg: float) -> DataFrame:
    """Return the cells covered by each geofence's bounding box, at its native grid level and all coarser levels."""
    centre = point_from_prefix()
    radius = F.col("radius_deg")
    valid_places = places.withColumn(
        "radius_deg", F.coalesce(radius, F.lit(default_radius_deg))
    ).filter(
        is_finite(centre.lat) & is_finite(centre.lon) & (radius >= 0) & ~F.isnan(radius)
    )
    padded_radius = radius * (1 + 1e-9) + 1e-9
    bbox_min = Point(
        _clamp(centre.lat - padded_radius, 90), _clamp(centre.lon - padded_radius, 180)
    )
    bbox_max = Point(
        _clamp(centre.lat + padded_radius, 90), _clamp(centre.lon + padded_radius, 180)
    )
    native_level = _grid_level(bbox_min, bbox_max, _PLACE_SPAN_CELLS)
    with_levels = valid_places.withColumn(
        "_level", F.explode(F.sequence(native_level, F.lit(_COARSEST_LEVEL)))
    )
    return _explode_to_cells(with_levels, bbox_min, bbox_max).select(
        *_CELL_KEYS,
        (F.col("_level") == native_level).alias("_place_native"),
        "place_id",
        "lat",
        "lon",
        "radius_deg"
    )


def _grid_level(bbox_min: Point, bbox_max: Point, max_cells: int) -> Column:
    """Return the finest grid level at which the bounding box is at most ``max_cells`` cells wide."""
    extent = F.greatest(bbox_max.lat - bbox_min.lat, bbox_max.lon - bbox_min.lon) / (
        max_cells * _FINEST_CELL_DEG
    )
    return F.ceil(F.log(4.0, F.greatest(extent, F.lit(1.0)))).cast("int")


def _explode_to_cells(df: DataFrame, bbox_min: Point, bbox_max: Point) -> DataFrame:
    cell_size = F.pow(4, "_level") * _FINEST_CELL_DEG
    grid_rows, grid_columns = (
        F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
        for low, high in zip(bbox_min, bbox_max)
    )
    return df.withColumn("_row", F.explode(grid_rows)).withColumn(
        "_column", F.explode(grid_columns)
    )


def _clamp(degrees: Column, limit: float) -> Column:
    return F.least(F.greatest(degrees, F.lit(-limit)), F.lit(limit))
