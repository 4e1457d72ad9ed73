"""Road network inference from the fleet's GPS fixes.

Fixes are a minute apart, so the straight line between two of them cuts corners and does not follow the
road. In aggregate, however, the fixes trace every street. Each small grid cell that contains fixes becomes
a *node* at their centroid. Two nearby nodes are linked unless a third is closer to both (the relative
neighbourhood graph), so links follow corners and bridge gaps in a trace without crossing city blocks.

Links are computed per map tile, so the work per task is bounded by area regardless of traffic volume.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import is_plausible_segment
from farelane.functions.geometry import EARTH_RADIUS_KM, Point, point_from_prefix
from farelane.functions.grid import CELL_IDS_PER_ROW, cell_id
from farelane.operators.touching import explode_endpoints

NODES_PER_DEGREE = 2000
TILE_NODES = 64
TILE = ["tile_row", "tile_column"]

# Maximum link length, in cells.
_LINK_RADIUS_CELLS = 5
# A cell is treated as GPS noise if an adjacent cell has over this many times as many fixes. No route passes through it.
_SCATTER_RATIO = 8

_LINK_SCHEMA = "a bigint, a_lat double, a_lon double, b bigint, b_lat double, b_lon double, km double"


def infer_roads(segments: DataFrame) -> DataFrame:
    """Infer undirected road links from plausible segments: nodes ``a`` and ``b``, their coordinates, and ``km``."""
    fixes_by_node = explode_endpoints(segments.filter(is_plausible_segment())).groupBy(
        point_to_node_id(point_from_prefix()).alias("node")
    )
    nodes = fixes_by_node.agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count("*").alias("fixes"),
    )
    for name, cell_index in zip(TILE, node_to_cell(F.col("node"))):
        first_tile, last_tile = (
            F.floor((cell_index + sign * (_LINK_RADIUS_CELLS + 1)) / TILE_NODES)
            for sign in (-1, 1)
        )
        nodes = nodes.withColumn(name, F.explode(F.sequence(first_tile, last_tile)))
    return nodes.groupBy(*TILE).applyInArrow(_infer_tile_links, _LINK_SCHEMA)


def point_to_node_id(point: Point) -> Column:
    """Return the ID of the node whose cell contains the point."""
    return cell_id(point, NODES_PER_DEGREE)


def node_to_cell(node_id: Column) -> tuple[Column, Column]:
    """Return a node's grid row and column, counted from the south pole and the antimeridian."""
    return F.floor(node_id / CELL_IDS_PER_ROW), node_id % CELL_IDS_PER_ROW


def _infer_tile_links(tile: tuple, nodes: pa.Table) -> pa.Table:
    """Compute the links of one tile's nodes on an executor. ``nodes`` includes a margin from adjacent tiles."""
    nodes = nodes.sort_by("node")
    ids, lats, lons, fix_counts = (
        nodes[name].to_numpy() for name in ("node", "lat", "lon", "fixes")
    )
    rows, columns = np.divmod(ids, CELL_IDS_PER_ROW)
    tile_nodes = np.flatnonzero(
        (rows // TILE_NODES == tile[0].as_py())
        & (columns // TILE_NODES == tile[1].as_py())
    )
    is_road = _SCATTER_RATIO * fix_counts >= fix_counts[
        _find_neighbour_indices(ids, 1)
    ].max(axis=1)

    def distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        east_offset = np.cos(np.radians((lats[a] + lats[b]) / 2)) * (lons[b] - lons[a])
        return EARTH_RADIUS_KM * np.radians(np.hypot(lats[b] - lats[a], east_offset))

    neighbours = _find_neighbour_indices(ids, _LINK_RADIUS_CELLS)[tile_nodes]
    distances = np.where(
        is_road[neighbours] & (neighbours != tile_nodes[:, None]),
        distance_km(tile_nodes[:, None], neighbours),
        np.inf,
    )
    source_idx, neighbour_idx = np.nonzero(
        np.isfinite(distances)
        & is_road[tile_nodes, None]
        & (neighbours > tile_nodes[:, None])
    )
    third_node_km = np.maximum(
        distances[source_idx],
        distance_km(
            neighbours[source_idx], neighbours[source_idx, neighbour_idx, None]
        ),
    ).min(axis=1)
    is_direct = third_node_km >= distances[source_idx, neighbour_idx]
    noise_idx = np.flatnonzero(
        ~is_road[tile_nodes] & np.isfinite(distances).any(axis=1)
    )

    source_idx = np.concatenate([source_idx[is_direct], noise_idx])
    neighbour_idx = np.concatenate(
        [neighbour_idx[is_direct], distances[noise_idx].argmin(axis=1)]
    )
    links = {"km": distances[source_idx, neighbour_idx]}
    for endpoint, indices in (
        ("a", tile_nodes[source_idx]),
        ("b", neighbours[source_idx, neighbour_idx]),
    ):
        links |= {
            endpoint: ids[indices],
            f"{endpoint}_lat": lats[indices],
            f"{endpoint}_lon": lons[indices],
        }
    return pa.table(links)


def _find_neighbour_indices(ids: np.ndarray, radius: int) -> np.ndarray:
    """For each node, return the indices of the nodes in all cells within ``radius``.

    ``ids`` must be sorted. Empty cells map to the node's own index.
    """
    offsets = np.arange(-radius, radius + 1)
    neighbour_ids = (
        ids[:, None] + (offsets[:, None] * CELL_IDS_PER_ROW + offsets).ravel()
    )
    indices = np.searchsorted(ids, neighbour_ids).clip(max=len(ids) - 1)
    return np.where(
        ids[indices] == neighbour_ids, indices, np.arange(len(ids))[:, None]
    )
