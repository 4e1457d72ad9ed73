"""Point-in-polygon lookup of city zones, and splitting of line segments at zone borders.

Containment uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of times.
Zones are indexed on a grid whose cells store only the edges that such a ray could intersect, so a lookup costs one
equi-join and a few edge tests, regardless of how many vertices the zones have.

Spark evaluates higher-order array functions without codegen, so they are only used for cells that contain a border.
Any other cell is entirely inside one zone or outside all zones, which is precomputed when the index is built.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.fields import all_not_null
from farelane.functions.geometry import (
    Point,
    is_finite,
    point_from_prefix,
    interpolate_point,
)
from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize

_CELL_KEYS = ["_row", "_column"]


class ZoneIndex:
    """A grid-based spatial index of zones, built once and reused across lookups.

    Zones with fewer than three vertices, or with a non-finite vertex, are ignored.
    """

    def __init__(self, zones: DataFrame) -> None:
        edges = _explode_polygon_edges(zones)
        # The grid spans the 1st to 99th percentile of the vertices. Anything outside is clamped to its outermost cells.
        percentile_bounds = [
            F.percentile_approx(f"edge.a.{axis}", [0.01, 0.99])
            for axis in ("lat", "lon")
        ]
        vertex_count, lat_range, lon_range = edges.agg(
            F.count("*"), *percentile_bounds
        ).first()
        self._lats = lat_range or (0.0, 1.0)
        self._lons = lon_range or (0.0, 1.0)
        self._side = math.isqrt(vertex_count) + 1

        self._cells = materialize(self._list_edges(edges))
        self._listed_edges = self._cells.agg(F.zeroifnull(F.sum("edge_count"))).first()[
            0
        ]

    def locate(self, df: DataFrame, point: Point, output_col: str) -> DataFrame:
        """Add ``output_col`` with the lowest id of the zones containing each row's point, or null if there is none."""
        zone_id = F.when(
            is_finite(point.lat) & ~F.isnan(point.lon), _min_containing_zone_id(point)
        )
        return self._with_zones(df, point).select(
            *df.columns, zone_id.alias(output_col)
        )

    def divide(self, df: DataFrame, a: Point, b: Point, output_col: str) -> DataFrame:
        """Split each row's line segment from ``a`` to ``b`` into pieces that cross no zone border, one row per piece.

        Each piece has its fraction of the segment in ``share``, and its zone, as ``locate`` assigns it, in
        ``output_col``. A zero-length segment yields one piece. Segments are split at grid lines first, so a single
        cell holds every edge that a piece can intersect and the pieces of a row never need to be regrouped.
        """
        low, high = F.col("_low"), F.col("_high")
        pieces = df.withColumns({"_low": F.lit(0.0), "_high": F.lit(1.0)})
        pieces = self._cut_at_lines(
            self._cut_at_lines(pieces, a.lat, b.lat, self._lats),
            a.lon,
            b.lon,
            self._lons,
        )
        midpoint = interpolate_point(a, b, (low + high) / 2)
        endpoint_lats = [
            interpolate_point(a, b, fraction).lat for fraction in (low, high)
        ]
        pieces = pieces.withColumns(
            {"_south": F.least(*endpoint_lats), "_north": F.greatest(*endpoint_lats)}
        )
        pieces = _split_at_borders(self._with_zones(pieces, midpoint), a, b)
        return pieces.withColumns({"_lat": midpoint.lat, "_lon": midpoint.lon}).select(
            *df.columns,
            _min_containing_zone_id(point_from_prefix("_")).alias(output_col),
            (high - low).alias("share"),
        )

    def _with_zones(self, df: DataFrame, point: Point) -> DataFrame:
        with_cell_keys = df.withColumns(
            {
                "_row": self._step(point.lat, self._lats),
                "_column": self._step(point.lon, self._lons),
            }
        )
        return join_materialized(
            with_cell_keys, self._cells, _CELL_KEYS, "left", size=self._listed_edges
        )

    def _cut_at_lines(
        self,
        pieces: DataFrame,
        start: Column,
        end: Column,
        axis_range: tuple[float, float],
    ) -> DataFrame:
        """Split each piece at the grid lines it crosses along one axis, going from ``start`` to ``end``."""
        low = F.col("_low")
        high = F.col("_high")
        cell_index = F.col("_step")
        first_index, last_index = (
            self._step(start + fraction * (end - start), axis_range)
            for fraction in (low, high)
        )
        cell_width = ((axis_range[1] - axis_range[0]) or 1.0) / self._side
        crossings = [
            F.try_divide(axis_range[0] + line_index * cell_width - start, end - start)
            for line_index in (cell_index, cell_index + 1)
        ]
        bounds = {
            "_low": F.when(cell_index == first_index, low).otherwise(
                F.greatest(low, F.least(*crossings))
            ),
            "_high": F.when(cell_index == last_index, high).otherwise(
                F.least(high, F.greatest(*crossings))
            ),
        }
        exploded = pieces.withColumn(
            "_step", F.explode(F.sequence(first_index, last_index))
        )
        return exploded.withColumns(bounds).filter(low < high).drop("_step")

    def _list_edges(self, edges: DataFrame) -> DataFrame:
        """Build each cell's index entry: the lowest covering zone id, the border edges, and the edges to test per zone."""
        row_indices = [self._step(F.col(f"edge.{end}.lat"), self._lats) for end in "ab"]
        lons = [F.col(f"edge.{end}.lon") for end in "ab"]
        edges_by_row = (
            edges.withColumn("_row", F.explode(F.sequence(*row_indices)))
            .groupBy("zone_id", "_row")
            .agg(
                F.collect_list("edge").alias("edges"),
                self._step(F.min(F.least(*lons)), self._lons).alias("west"),
                self._step(F.max(F.greatest(*lons)), self._lons).alias("east"),
            )
        )
        cells = edges_by_row.withColumn(
            "_column", F.explode(F.sequence("west", "east"))
        )
        cell_edges, shortcut_edges = self._edges_to_test(
            F.col("edges"), F.col("_column")
        )
        cells = cells.withColumns({"here": cell_edges, "shortcuts": shortcut_edges})

        def spans_row(edge: Column) -> Column:
            a, b = _edge_endpoints(edge)
            is_a_north, is_b_north = (
                self._step(end.lat, self._lats) > F.col("_row") for end in (a, b)
            )
            return all_not_null(a.lat, b.lat) & (is_a_north != is_b_north)

        has_border = F.size("here") > 0
        has_odd_crossings = F.size(F.filter("shortcuts", spans_row)) % 2 == 1
        border_zone = F.when(
            has_border,
            record(zone_id=F.col("zone_id"), edges=F.concat("here", "shortcuts")),
        )
        return cells.groupBy(*_CELL_KEYS).agg(
            F.min(F.when(~has_border & has_odd_crossings, F.col("zone_id"))).alias(
                "_covering"
            ),
            F.array_distinct(
                F.flatten(
                    F.collect_list(F.transform("here", _normalize_edge_direction))
                )
            ).alias("_borders"),
            F.collect_list(border_zone).alias("_zones"),
            (1 + F.zeroifnull(F.sum(F.size(border_zone["edges"])))).alias("edge_count"),
        )

    def _edges_to_test(
        self, edges: Column, column_index: Column
    ) -> tuple[Column, Column]:
        """Reduce a zone's edges in a grid row to those in the given column, plus one shortcut per polyline east of it.

        A shortcut connects a polyline's endpoints. A ray crosses the polyline an odd number of times if and only if
        it crosses the shortcut.
        """

        def column_indices(edge: Column) -> list[Column]:
            return [self._step(edge[end]["lon"], self._lons) for end in "ab"]

        cell_edges = F.filter(
            edges,
            lambda edge: column_index.between(
                F.least(*column_indices(edge)), F.greatest(*column_indices(edge))
            ),
        )
        east_edges = F.filter(
            edges, lambda edge: F.least(*column_indices(edge)) > column_index
        )
        polyline_starts = F.array_except(east_edges["a"], east_edges["b"])
        polyline_ends = F.array_except(east_edges["b"], east_edges["a"])
        return F.zip_with(cell_edges["a"], cell_edges["b"], _make_edge), F.zip_with(
            polyline_starts, polyline_ends, _make_edge
        )

    def _step(self, degrees: Column, axis_range: tuple[float, float]) -> Column:
        low, high = axis_range
        cell_index = F.floor((degrees - low) / ((high - low) or 1.0) * self._side)
        return F.least(F.greatest(cell_index, F.lit(-1)), F.lit(self._side))


def _make_edge(a: Column, b: Column) -> Column:
    return record(a_lat=a["lat"], a_lon=a["lon"], b_lat=b["lat"], b_lon=b["lon"])


def _normalize_edge_direction(edge: Column) -> Column:
    """Orient the edge from south to north, so that an edge shared by two zones can be deduplicated."""
    a, b = _edge_endpoints(edge)
    is_northward = (a.lat < b.lat) | ((a.lat == b.lat) & (a.lon <= b.lon))
    return F.when(is_northward, edge).otherwise(
        record(a_lat=b.lat, a_lon=b.lon, b_lat=a.lat, b_lon=a.lon)
    )


def _edge_endpoints(edge: Column) -> list[Point]:
    return [Point(edge[f"{end}_lat"], edge[f"{end}_lon"]) for end in "ab"]


def _min_containing_zone_id(point: Point) -> Column:
    def crosses_ray(edge: Column) -> Column:
        a, b = _edge_endpoints(edge)
        crossing_lon = a.lon + F.try_divide(
            (point.lat - a.lat) * (b.lon - a.lon), b.lat - a.lat
        )
        return ((a.lat > point.lat) != (b.lat > point.lat)) & (crossing_lon > point.lon)

    containing_zones = F.filter(
        "_zones", lambda zone: F.size(F.filter(zone["edges"], crosses_ray)) % 2 == 1
    )
    return F.least(
        "_covering",
        F.when(F.size("_zones") > 0, F.array_min(containing_zones["zone_id"])),
    )


def _intersection_fraction(a: Point, b: Point, edge: Column) -> Column:
    """Return the fraction along the line from ``a`` to ``b`` where an edge intersects it; null unless that is a single point."""
    delta_lat = b.lat - a.lat
    delta_lon = b.lon - a.lon
    c, d = (Point(end.lat - a.lat, end.lon - a.lon) for end in _edge_endpoints(edge))
    # Edges that share a vertex compute the same side of the line for it, so a crossing at a vertex is never missed.
    side_c, side_d = (
        delta_lon * vertex.lat - delta_lat * vertex.lon for vertex in (c, d)
    )
    return F.when(
        side_c * side_d <= 0,
        F.try_divide(c.lon * d.lat - c.lat * d.lon, side_d - side_c),
    )


def _split_at_borders(pieces: DataFrame, a: Point, b: Point) -> DataFrame:
    """Split each piece where it intersects its cell's ``_borders``, testing only edges that overlap ``_south`` to ``_north``."""
    low = F.col("_low")
    high = F.col("_high")
    part_index = F.col("_number")
    candidate_edges = F.filter(
        "_borders",
        lambda edge: (edge["a_lat"] <= F.col("_north"))
        & (edge["b_lat"] >= F.col("_south")),
    )
    fractions = F.transform(
        candidate_edges, lambda edge: _intersection_fraction(a, b, edge)
    )
    split_points = F.sort_array(
        F.filter(fractions, lambda fraction: (fraction > low) & (fraction < high))
    )
    with_split_points = pieces.withColumn(
        "_cuts", F.when(F.size("_borders") > 0, split_points).otherwise(F.array())
    )
    parts = with_split_points.withColumn(
        "_number", F.explode(F.sequence(F.lit(0), F.size("_cuts")))
    )
    bounds = {
        "_low": F.coalesce(F.get("_cuts", part_index - 1), low),
        "_high": F.coalesce(F.get("_cuts", part_index), high),
    }
    return parts.withColumns(bounds).filter(low < high)


def _explode_polygon_edges(zones: DataFrame) -> DataFrame:
    ring = F.col("boundary")
    is_valid_ring = (F.size(ring) >= 3) & F.forall(
        ring, lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
    )
    # Index the vertices so that those with identical coordinates remain distinct.
    indexed_ring = F.transform(
        ring, lambda vertex, index: vertex.withField("number", index)
    )
    edges = F.transform(
        ring,
        lambda vertex, index: record(
            a=vertex, b=F.get(ring, (index + 1) % F.size(ring))
        ),
    )
    return (
        zones.filter(is_valid_ring)
        .withColumn("boundary", indexed_ring)
        .select("zone_id", F.explode(edges).alias("edge"))
    )
