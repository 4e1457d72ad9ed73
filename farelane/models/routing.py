"""Shortest-path distances on the inferred road network.

Each segment is routed in a map tile that, together with its eight neighbours, contains every plausible
route. Tile sizes grow in powers of two, and longer segments use larger tiles. Each node pair (a *hop*) is
routed once. Skewed tiles are split by a hash of the origin node, and their links are replicated to each part.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import is_plausible_segment
from farelane.functions.geometry import (
    EARTH_RADIUS_KM,
    equirectangular_km,
    point_from_prefix,
)
from farelane.functions.grid import explode_adjacent
from farelane.models.roads import (
    NODES_PER_DEGREE,
    TILE,
    TILE_NODES,
    point_to_node_id,
    node_to_cell,
)
from farelane.operators.components import min_component_labels
from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize, materialize_and_release

# A route this much longer than the straight line indicates a road missing from the network, not a real detour.
MAX_DETOUR_FACTOR = 2.0
MAX_DETOUR_KM = 0.4

HOPS_PER_TASK = 4000

_CELL_KM = math.radians(EARTH_RADIUS_KM / NODES_PER_DEGREE)
_INNER_ENDPOINT_COLUMNS = ["first_lat", "first_lon", "last_lat", "last_lon"]
_ROUTE_SCHEMA = ", ".join(
    [
        "a bigint",
        "b bigint",
        *(f"{name} double" for name in ["inner_km", *_INNER_ENDPOINT_COLUMNS]),
    ]
)


def with_road_km(segments: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``road_km`` and a ``matched`` flag. Segments not matched to the network fall back to their own ``km``.

    A route runs from the start fix through the path's inner nodes (excluding the two fixes' own nodes) to the
    end fix, so it is never shorter than the straight line.
    """
    hops = segments.withColumns(
        {
            "a": point_to_node_id(point_from_prefix("start_")),
            "b": point_to_node_id(point_from_prefix("end_")),
        }
    )
    max_route_km = MAX_DETOUR_FACTOR * F.col("km") + MAX_DETOUR_KM
    node_pairs = materialize(
        _assign_tiles(
            hops.filter(is_plausible_segment())
            .groupBy("a", "b")
            .agg(F.max(max_route_km).alias("longest_km"))
        )
    )
    routes = materialize_and_release(_compute_routes(node_pairs, roads), node_pairs)

    network_km = (
        equirectangular_km(point_from_prefix("start_"), point_from_prefix("first_"))
        + F.col("inner_km")
        + equirectangular_km(point_from_prefix("last_"), point_from_prefix("end_"))
    )
    route_km = (
        F.when(F.isnull("inner_km"), None)
        .when(F.col("inner_km") < 0, F.col("km"))
        .otherwise(network_km)
    )
    return (
        join_materialized(hops, routes, ["a", "b"], "left")
        .withColumn(
            "matched",
            (is_plausible_segment() & (route_km <= max_route_km)).eqNullSafe(True),
        )
        .withColumn(
            "road_km", F.when(F.col("matched"), route_km).otherwise(F.col("km"))
        )
        .drop(*routes.columns)
    )


def _assign_tiles(hops: DataFrame) -> DataFrame:
    """Assign each hop a tile size and index. A route always stays within half its length of the hop's midpoint."""
    row, column = (
        (a + b) / 2 for a, b in zip(node_to_cell(F.col("a")), node_to_cell(F.col("b")))
    )
    radius_rows = F.col("longest_km") / 2 / _CELL_KM + 2
    max_abs_lat = F.least(
        F.abs(row / NODES_PER_DEGREE - 90) + radius_rows / NODES_PER_DEGREE, F.lit(90)
    )
    radius_columns = F.least(
        radius_rows / F.cos(F.radians(max_abs_lat)), F.lit(360 * NODES_PER_DEGREE)
    )
    tile_level = F.greatest(F.ceil(F.log2(radius_columns / TILE_NODES)), F.lit(0))
    sized_hops = hops.withColumn(
        "side", (TILE_NODES * F.pow(2, tile_level)).cast("int")
    )
    return sized_hops.withColumns(
        {name: _tile_index(cell_index) for name, cell_index in zip(TILE, (row, column))}
    )


def _tile_index(cell_index: Column) -> Column:
    return F.floor(cell_index / F.col("side"))


def _compute_routes(node_pairs: DataFrame, roads: DataFrame) -> DataFrame:
    tile_keys = ["side", *TILE]
    tile_sizes = [size for (size,) in node_pairs.select("side").distinct().collect()]
    tiled_roads = roads.withColumn(
        "side", F.explode(F.lit(tile_sizes).cast("array<int>"))
    )
    for name, cell_index in zip(TILE, node_to_cell(F.col("a"))):
        tiled_roads = tiled_roads.withColumn(
            name, explode_adjacent(_tile_index(cell_index))
        )
    tiles = materialize(
        node_pairs.groupBy(*tile_keys).agg(
            F.ceil(F.count("*") / HOPS_PER_TASK).alias("parts")
        )
    )
    hops = join_materialized(node_pairs, tiles, tile_keys).withColumn(
        "part", F.pmod(F.xxhash64("a"), "parts")
    )
    links = join_materialized(tiled_roads, tiles, tile_keys).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    hops, links = (df.drop("parts").groupBy(*tile_keys, "part") for df in (hops, links))
    return hops.cogroup(links).applyInArrow(_route_tile, _ROUTE_SCHEMA)


def _route_tile(hops: pa.Table, links: pa.Table) -> pa.Table:
    """Return each routable hop's first and last inner node and the ``inner_km`` between them.

    Runs on an executor. ``inner_km`` is negative for a route with no inner nodes.
    """
    endpoint_ids = np.concatenate([links["a"], links["b"], hops["a"], hops["b"]])
    node_ids, node_indices = np.unique(endpoint_ids, return_inverse=True)
    link_a, link_b, origins, targets = np.split(
        node_indices, np.cumsum([len(links), len(links), len(hops)])
    )
    adjacency = [[] for _ in node_ids]
    coordinates = np.zeros((len(node_ids), 2))
    for a, b, km in zip(link_a.tolist(), link_b.tolist(), links["km"].to_pylist()):
        adjacency[a].append((b, km))
        adjacency[b].append((a, km))
    for endpoint, indices in (("a", link_a), ("b", link_b)):
        coordinates[indices] = np.column_stack(
            [links[f"{endpoint}_lat"], links[f"{endpoint}_lon"]]
        )

    components = min_component_labels(len(node_ids), link_a, link_b)
    limits_by_origin = defaultdict(dict)
    for origin, target, km in zip(
        origins.tolist(), targets.tolist(), hops["longest_km"].to_pylist()
    ):
        if components[origin] == components[target] and adjacency[origin]:
            limits_by_origin[origin][target] = km
    routes = [
        (origin, *route)
        for origin, limits in limits_by_origin.items()
        for route in _dijkstra(adjacency, origin, limits)
    ]
    *route_nodes, inner_km = np.array(routes).reshape(-1, 5).T
    a, b, first, last = np.array(route_nodes, int)
    inner_endpoints = dict(
        zip(_INNER_ENDPOINT_COLUMNS, (*coordinates[first].T, *coordinates[last].T))
    )
    return pa.table(
        {"a": node_ids[a], "b": node_ids[b], "inner_km": inner_km, **inner_endpoints}
    )


def _dijkstra(
    adjacency: list[list[tuple[int, float]]], origin: int, limits: dict[int, float]
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (target, first inner node, last inner node, inner km) for each target within its distance limit."""
    settled = {}
    heap = [(0.0, origin, origin, origin)]
    remaining_targets = len(limits)
    max_km = max(limits.values())
    while heap and remaining_targets:
        km, node, first, last = heappop(heap)
        if node in settled:
            continue
        settled[node] = km
        remaining_targets -= node in limits
        if km <= limits.get(node, -1):
            yield node, first, last, (
                -1.0 if last == origin else settled[last] - settled[first]
            )
        for neighbour, link_km in adjacency[node]:
            if neighbour not in settled and km + link_km <= max_km:
                heappush(
                    heap,
                    (
                        km + link_km,
                        neighbour,
                        neighbour if node == origin else first,
                        node,
                    ),
                )
