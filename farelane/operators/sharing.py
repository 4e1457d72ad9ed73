"""Find trips that could have shared a taxi because they have similar start times and destinations.

Time and space are bucketed into blocks, and pairwise comparison is used only for sparse blocks. In a
skewed block, partners are counted without enumerating the pairs: the block is split recursively, as in
a k-d tree, and each node entirely within the search radius is resolved by binary search on time. Only
nodes that overlap the boundary of the radius are split further.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farelane.functions.geometry import EARTH_RADIUS_KM
from farelane.operators.proximity import (
    BLOCK_KEYS,
    Reach,
    explode_to_neighbour_blocks,
    with_block_keys,
    join_nearby,
)
from farelane.operators.skew import (
    find_skewed_groups,
    join_aggregates,
    join_materialized,
)
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize

_BRUTE_FORCE_THRESHOLD = 128
_LEAF_SIZE = 32
_TOLERANCE_KM = 1e-9
_NO_MATCH = np.iinfo(np.int64).max
_PARTNER_STATS_SCHEMA = (
    "line_id bigint, partners bigint, seconds_apart bigint, partner_line_id bigint"
)


def find_sharing_partners(trips: DataFrame, km: float, seconds: int) -> DataFrame:
    """For each trip, count the in-range trips of other taxis and find the one closest in time.

    ``trips`` has ``line_id``, ``taxi_id``, the start time ``ts`` in whole seconds, and the
    destination's ``lat`` and ``lon``. Ties are broken by the lowest line id.
    """
    dedup_keys = ["taxi_id", "ts", "lat", "lon"]
    trips = materialize(trips)
    deduplicated = trips.groupBy(*dedup_keys).agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("copies")
    )
    distinct_trips = materialize(deduplicated.withColumn("time", F.unix_seconds("ts")))

    closest = F.min(F.struct("seconds_apart", "partner_line_id")).alias("closest")
    partial_stats = _compute_partner_stats(distinct_trips, Reach(km, seconds, seconds))
    partner_stats = partial_stats.groupBy("line_id").agg(
        F.sum("partners").alias("partners"), closest
    )
    return join_aggregates(
        trips,
        distinct_trips.join(partner_stats, "line_id").drop("line_id"),
        dedup_keys,
        "left",
    ).select(
        "line_id",
        F.zeroifnull("partners").alias("partners"),
        "closest.partner_line_id",
        "closest.seconds_apart",
    )


def _compute_partner_stats(trips: DataFrame, reach: Reach) -> DataFrame:
    """Return partial results to aggregate per trip, each with a partner count and the closest of those partners."""
    candidates = with_block_keys(trips, reach)
    skewed_blocks = find_skewed_groups(candidates, BLOCK_KEYS, _BRUTE_FORCE_THRESHOLD)
    if skewed_blocks is None:
        return _compare_pairwise(trips, trips, reach)
    sparse_candidates = candidates.join(skewed_blocks, BLOCK_KEYS, "left_anti").select(
        *trips.columns
    )
    return _compare_pairwise(trips, sparse_candidates, reach).unionByName(
        _search_skewed_blocks(trips, skewed_blocks, reach)
    )


def _compare_pairwise(
    trips: DataFrame, candidates: DataFrame, reach: Reach
) -> DataFrame:
    return join_nearby(trips, candidates, reach).select(
        "line_id",
        F.col("other.copies").alias("partners"),
        F.abs(F.col("other.time") - F.col("time")).alias("seconds_apart"),
        F.col("other.line_id").alias("partner_line_id"),
    )


def _search_skewed_blocks(
    trips: DataFrame, skewed_blocks: DataFrame, reach: Reach
) -> DataFrame:
    """Chunk each block's own trips (candidates) and those in or around it (probes), then search each chunk pair (tile)."""
    probes = explode_to_neighbour_blocks(trips, reach)
    candidates = with_block_keys(trips, reach)
    chunk_rows = get_max_group_rows(trips.sparkSession) / 4
    size_exprs = {"seeker_chunks": F.count("*"), "offer_chunks": F.max("group_rows")}
    blocks = probes.join(skewed_blocks, BLOCK_KEYS).groupBy(*BLOCK_KEYS)
    chunk_counts = materialize(
        blocks.agg(
            *(
                F.ceil(size / chunk_rows).alias(name)
                for name, size in size_exprs.items()
            )
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        # Spark can cogroup two DataFrames derived from the same source only if their columns are re-aliased.
        return (
            join_materialized(df, chunk_counts, BLOCK_KEYS)
            .withColumn(salt_col, F.pmod(F.xxhash64("line_id"), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .select(F.array(*BLOCK_KEYS, *size_exprs), *_Trips._fields)
            .toDF("tile", *_Trips._fields)
            .groupBy("tile")
        )

    def search(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(probe_table, candidate_table, reach)

    probe_tiles = group_by_tile(probes, *size_exprs)
    candidate_tiles = group_by_tile(candidates, *reversed(size_exprs))
    return probe_tiles.cogroup(candidate_tiles).applyInArrow(
        search, _PARTNER_STATS_SCHEMA
    )


class _Trips(NamedTuple):
    """Columnar batch of trips used within a task, with one NumPy array per column."""

    line_id: np.ndarray
    taxi_id: np.ndarray
    time: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    copies: np.ndarray

    def take(self, indices: np.ndarray) -> "_Trips":
        """Return the trips at the given indices."""
        return _Trips(*(column[indices] for column in self))


def _search_tile(
    probe_table: pa.Table, candidate_table: pa.Table, reach: Reach
) -> pa.Table:
    """Return partner stats for the probes that have a partner among the candidates. Runs within a task."""
    combined = _Trips(
        *(
            np.concatenate([probe_table[name], candidate_table[name]])
            for name in _Trips._fields
        )
    )
    trips = combined._replace(
        taxi_id=np.unique(combined.taxi_id, return_inverse=True)[1]
    )
    partner_counts = np.zeros(len(probe_table), dtype=np.int64)
    best_gap, best_line_id = np.full((2, len(probe_table)), _NO_MATCH)

    def update_stats(
        probe_idx: np.ndarray, counts: np.ndarray, *candidates: _Trips
    ) -> None:
        partner_counts[probe_idx] += counts
        for candidate in candidates:
            gap = _seconds_apart(trips.take(probe_idx), candidate, reach)
            line_id = candidate.line_id
            is_better = (counts > 0) & np.where(
                gap == best_gap[probe_idx],
                line_id < best_line_id[probe_idx],
                gap < best_gap[probe_idx],
            )
            best_gap[probe_idx[is_better]], best_line_id[probe_idx[is_better]] = (
                gap[is_better],
                line_id[is_better],
            )

    def search(probe_idx: np.ndarray, candidates: _Trips) -> None:
        min_km, max_km = _distance_bounds_km(
            trips.lat[probe_idx], trips.lon[probe_idx], candidates
        )
        all_in_range = max_km < reach.km - _TOLERANCE_KM
        inside_idx = probe_idx[all_in_range]
        boundary_idx = probe_idx[~all_in_range & (min_km <= reach.km + _TOLERANCE_KM)]
        if len(inside_idx):
            update_stats(
                inside_idx,
                *_find_partners_by_time(trips.take(inside_idx), candidates, reach)
            )
        if len(boundary_idx) and len(candidates.time) <= _LEAF_SIZE:
            update_stats(
                boundary_idx,
                *_find_partners_brute_force(
                    trips.take(boundary_idx[:, None]), candidates, reach
                )
            )
        elif len(boundary_idx):
            for half in np.array_split(
                np.argsort(max(candidates.lat, candidates.lon, key=np.ptp)), 2
            ):
                search(boundary_idx, candidates.take(half))

    if len(candidate_table):
        search(
            np.arange(len(probe_table)),
            trips.take(len(probe_table) + np.arange(len(candidate_table))),
        )
    stats = {
        "partners": partner_counts,
        "seconds_apart": best_gap,
        "partner_line_id": best_line_id,
    }
    return pa.table({"line_id": probe_table["line_id"], **stats}).filter(
        pa.array(partner_counts > 0)
    )


def _distance_bounds_km(
    lat: np.ndarray, lon: np.ndarray, candidates: _Trips
) -> list[np.ndarray]:
    """Return lower and upper bounds on the distance from each point to any of the candidates."""
    half_height = np.ptp(candidates.lat) / 2
    half_width = np.ptp(candidates.lon) / 2
    mid_lat = candidates.lat.min() + half_height
    mid_lon = candidates.lon.min() + half_width
    delta_lat, delta_lon, cos_lat = np.abs(
        [lat - mid_lat, lon - mid_lon, np.cos(np.radians(lat + mid_lat) / 2)]
    )
    intervals = [
        (delta_lat, half_height),
        (delta_lon, half_width),
        (cos_lat, np.radians(half_height) / 2),
    ]
    return [
        _equirectangular_km(
            *(np.maximum(midpoint + sign * margin, 0) for midpoint, margin in intervals)
        )
        for sign in (-1, 1)
    ]


def _equirectangular_km(
    delta_lat: np.ndarray, delta_lon: np.ndarray, cos_lat: np.ndarray
) -> np.ndarray:
    return EARTH_RADIUS_KM * np.radians(
        np.sqrt(delta_lat**2 + (cos_lat * delta_lon) ** 2)
    )


def _seconds_apart(probes: _Trips, candidates: _Trips, reach: Reach) -> np.ndarray:
    """Return the absolute time gap, or ``_NO_MATCH`` for pairs outside the time window or from the same taxi."""
    gap = np.abs(probes.time - candidates.time)
    return np.where(
        (gap <= reach.seconds_after) & (probes.taxi_id != candidates.taxi_id),
        gap,
        _NO_MATCH,
    )


def _find_partners_brute_force(
    probes: _Trips, candidates: _Trips, reach: Reach
) -> tuple[np.ndarray, _Trips]:
    """Compare a column vector of probes with a few candidates, returning partner counts and the closest partner, if any."""
    candidates = candidates.take(np.argsort(candidates.line_id))
    km = _equirectangular_km(
        probes.lat - candidates.lat,
        probes.lon - candidates.lon,
        np.cos(np.radians(probes.lat + candidates.lat) / 2),
    )
    gaps = np.where(
        km <= reach.km, _seconds_apart(probes, candidates, reach), _NO_MATCH
    )
    return (gaps != _NO_MATCH) @ candidates.copies, candidates.take(gaps.argmin(axis=1))


def _find_partners_by_time(
    probes: _Trips, candidates: _Trips, reach: Reach
) -> tuple[np.ndarray, _Trips, _Trips]:
    """Return partner counts and the closest later and earlier candidates. All candidates must be within the radius."""

    def count_in_window(
        candidate_times: np.ndarray, probe_times: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(candidate_times)
        low, high = candidate_times[order].searchsorted(
            [probe_times - reach.seconds_before, probe_times + reach.seconds_after + 1]
        )
        prefix_sums = np.append(0, np.cumsum(candidates.copies[order]))
        return prefix_sums[high] - prefix_sums[low]

    def find_closest(direction: int) -> _Trips:
        ordered = candidates.take(
            np.lexsort((candidates.line_id, direction * candidates.time))
        )
        last_idx = len(ordered.time) - 1
        first_idx = np.minimum(
            (direction * ordered.time).searchsorted(direction * probes.time), last_idx
        )
        taxi_changes = np.flatnonzero(np.diff(ordered.taxi_id)) + 1
        next_taxi_idx = np.append(taxi_changes, last_idx)[
            taxi_changes.searchsorted(first_idx, "right")
        ]
        return ordered.take(
            np.where(
                ordered.taxi_id[first_idx] == probes.taxi_id, next_taxi_idx, first_idx
            )
        )

    # Offset each taxi into a disjoint time range, so the same search counts only the trips of the probe's own taxi.
    same_taxi_counts = count_in_window(
        candidates.time + (candidates.taxi_id << 40),
        probes.time + (probes.taxi_id << 40),
    )
    return (
        count_in_window(candidates.time, probes.time) - same_taxi_counts,
        find_closest(1),
        find_closest(-1),
    )
