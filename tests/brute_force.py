"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np

from tests.odd_tables import AIRPORT, LatLon


def km(a: LatLon, b: LatLon) -> float:
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    return 6371.009 * math.hypot(
        delta_lat, delta_lon * math.cos(math.radians((a[0] + b[0]) / 2))
    )


class Leg(NamedTuple):
    """A trip segment. Field order defines the sort order used when linking trips."""

    start_ts: datetime
    end_ts: datetime
    start: LatLon
    end: LatLon

    def hours(self) -> float:
        return (self.end_ts - self.start_ts).total_seconds() / 3600

    def too_fast(self) -> bool:
        return self.hours() >= 0 and km(self.start, self.end) > 200 * self.hours()

    def near_airport(self) -> bool:
        start, end, airport = (
            complex(*point) for point in (self.start, self.end, AIRPORT)
        )
        return (
            start.imag != end.imag
            and abs(((airport - start) / (end - start)).imag * (end - start)) <= 1 / 111
        )


class Trip(NamedTuple):
    taxi_id: int
    is_full: bool
    legs: list[Leg]

    def ends(self) -> tuple[float, ...]:
        return *self.legs[0].start, *self.legs[-1].end

    def hours(self) -> float:
        return sum(leg.hours() for leg in self.legs)

    def flags(self) -> tuple[bool, bool]:
        return all(leg.too_fast() for leg in self.legs), any(
            leg.near_airport() for leg in self.legs
        )

    def km(self) -> float:
        return km(self.legs[0].start, self.legs[-1].end)

    def airport_fare(self) -> float:
        return (
            3.25 + 1.79 * self.km()
            if self.is_full and self.flags() == (False, True)
            else 0.0
        )


def linked_trips(segments: Iterable[Sequence]) -> list[Trip]:
    """Link segments into trips by merging each piece (a list of legs) into the first later piece it connects to.

    Each input row holds taxi_id, is_full, start and end timestamps, and four coordinates.
    """
    queues = defaultdict(list)
    for taxi_id, is_full, start_ts, end_ts, *coords in segments:
        queues[taxi_id, is_full].append(
            [Leg(start_ts, end_ts, tuple(coords[:2]), tuple(coords[2:]))]
        )
    trips = []
    for key, pieces in queues.items():
        pieces.sort()
        for head_index, head in enumerate(pieces):
            remaining = list(enumerate(pieces))[head_index + 1 :]
            candidates = {
                index: head + piece
                for index, piece in remaining
                if piece[0].start == head[-1].end
            }
            candidates |= {
                index: piece + head
                for index, piece in remaining
                if piece[-1].end == head[0].start
            }
            if candidates:
                pieces[min(candidates)] = candidates[min(candidates)]
            else:
                trips.append(Trip(*key, head))
    return trips


def greedy_matching(edges: Iterable[tuple]) -> dict[int, int]:
    """Greedily match left nodes to right nodes, visiting ``(*sort_keys, left, right)`` edges in ascending order."""
    matches, matched_right = {}, set()
    for *_, a, b in sorted(edges):
        if a not in matches and b not in matched_right:
            matches[a] = b
            matched_right.add(b)
    return matches


def assign_tracks(segments: Sequence[tuple]) -> list[tuple[int, int, int]]:
    """Return ``(segment_id, taxi_id, track_id)`` for each segment.

    Expects plausible segments as ``(segment_id, taxi_id, start_ts, start_point, end_ts, end_point)`` rows.
    """
    id_by_move = {segment[1:]: segment[0] for segment in sorted(segments, reverse=True)}
    moves, edges = sorted(id_by_move), []
    start_keys = [move[:2] for move in moves]
    for move in moves:
        taxi_id, _, _, end_ts, end_point = move
        max_start_ts = end_ts + timedelta(seconds=600)
        for candidate in moves[
            bisect_left(start_keys, (taxi_id, end_ts)) : bisect_right(
                start_keys, (taxi_id, max_start_ts)
            )
        ]:
            gap_seconds = (candidate[1] - end_ts).total_seconds()
            gap_km = km(end_point, candidate[2])
            if gap_km / (gap_seconds / 3600) <= 200 if gap_seconds else gap_km == 0:
                edges.append(
                    (
                        gap_seconds,
                        round(gap_km, 6),
                        id_by_move[move],
                        id_by_move[candidate],
                    )
                )
    predecessors = {b: a for a, b in greedy_matching(edges).items()}
    track_ids = {}
    for move_id in map(id_by_move.get, moves):
        track_ids[move_id] = (
            track_ids[predecessors[move_id]] if move_id in predecessors else move_id
        )
    return [(*segment[:2], track_ids[id_by_move[segment[1:]]]) for segment in segments]


def douglas_peucker(
    route: Sequence[LatLon], tolerance: float, low: int, high: int
) -> set[int]:
    """Return the indices from ``low`` to ``high`` that are retained by Douglas-Peucker simplification."""

    def distance_to_segment(index: int) -> float:
        p = np.subtract(route[index], route[low])
        direction = np.subtract(route[high], route[low])
        projection = (
            np.clip(p @ direction / (direction @ direction), 0, 1)
            if direction.any()
            else 0
        )
        return math.hypot(*(p - projection * direction))

    distances = {index: distance_to_segment(index) for index in range(low + 1, high)}
    max_distance = max(distances.values(), default=0)
    if max_distance <= tolerance:
        return {low, high}
    pivot = min(
        index
        for index, distance in distances.items()
        if distance >= max_distance - 1e-12
    )
    return douglas_peucker(route, tolerance, low, pivot) | douglas_peucker(
        route, tolerance, pivot, high
    )


def page_rank(weights: Mapping[tuple[str, str], int]) -> dict[str, float]:
    """Compute PageRank scores by solving a dense linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))).tolist(),
        )
    )


def shortest_path_costs(
    edges: Sequence[tuple], destinations: Iterable[Hashable], max_cost: float
) -> dict[Hashable, float]:
    costs = dict.fromkeys(destinations, 0.0)
    previous_costs = None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for source, target, cost in edges:
            candidate_cost = costs.get(target, math.inf) + cost
            if candidate_cost <= costs.get(source, max_cost):
                costs[source] = candidate_cost
    return costs


def roc_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
