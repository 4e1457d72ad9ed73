"""Maximum bipartite matching of trip ends to the trip starts a vehicle can reach in time. Runs on executors.

Nearly every later start is reachable, so each end's adjacency list is stored as an integer bitset, with the earliest
start in the highest bit. Each search step is then a single bitwise AND.
"""

from typing import NamedTuple

import numpy as np

from farelane.functions.geometry import EARTH_RADIUS_KM
from farelane.functions.times import HOUR


class GpsFixes(NamedTuple):
    """Parallel arrays of times (in seconds) and coordinates."""

    seconds: np.ndarray
    lat: np.ndarray
    lon: np.ndarray


def match_successors(ends: GpsFixes, starts: GpsFixes, speed_kmh: float) -> np.ndarray:
    """For each start, return the index of its end in a maximum matching, or -1 if it is unmatched."""
    if not len(starts.seconds):
        return np.empty(0, np.int64)
    latest_first = np.argsort(-starts.seconds, kind="stable")
    matched_ends = np.empty(len(starts.seconds), np.int64)
    with np.errstate(all="ignore"):
        adjacency = _find_feasible_successors(
            ends, GpsFixes(*(column[latest_first] for column in starts)), speed_kmh
        )
    matched_ends[latest_first] = _maximum_matching(
        adjacency, np.argsort(-ends.seconds, kind="stable").tolist(), len(matched_ends)
    )
    return matched_ends


def _find_feasible_successors(
    ends: GpsFixes, starts: GpsFixes, speed_kmh: float
) -> list[int]:
    """Return a bitset of reachable starts for each end.

    A detour via the median point is never shorter than the direct route, so most pairs need no distance calculation.
    """
    centre = (np.median(starts.lat), np.median(starts.lon))
    seconds_per_degree = 1.001 * np.radians(EARTH_RADIUS_KM) / speed_kmh * HOUR
    centre_arrivals, centre_departures = (
        fixes.seconds
        + sign
        * (
            seconds_per_degree * np.hypot(fixes.lat - centre[0], fixes.lon - centre[1])
            + 1
        )
        for fixes, sign in ((ends, 1), (starts, -1))
    )
    adjacency = []
    later_start_counts = np.searchsorted(-starts.seconds, -ends.seconds)
    for seconds, lat, lon, arrival, num_later in zip(
        *ends, centre_arrivals, later_start_counts
    ):
        is_reachable = centre_departures[:num_later] > arrival
        undecided = np.flatnonzero(~is_reachable)
        east = np.cos(np.radians((starts.lat[undecided] + lat) / 2)) * np.radians(
            starts.lon[undecided] - lon
        )
        km = EARTH_RADIUS_KM * np.sqrt(
            np.radians(starts.lat[undecided] - lat) ** 2 + east**2
        )
        is_reachable[undecided] = (
            starts.seconds[undecided] - seconds > km / speed_kmh * HOUR
        )
        adjacency.append(
            int.from_bytes(
                np.packbits(is_reachable, bitorder="little").tobytes(), "little"
            )
        )
    return adjacency


def _maximum_matching(
    adjacency: list[int], pending_ends: list[int], num_starts: int
) -> list[int]:
    """Find augmenting paths by depth-first search, in phases that visit each start once (Pothen and Fan, 1990).

    The first phase is greedy: it assigns each end in turn the earliest free start, without reassigning any.
    """
    matched_ends = [-1] * num_starts
    all_starts = (1 << num_starts) - 1
    free, unvisited = all_starts, 0
    while True:
        unmatched_ends = []
        for root in pending_ends:
            path_ends, path_starts = [root], []
            while path_ends and not adjacency[path_ends[-1]] & free:
                if candidates := adjacency[path_ends[-1]] & unvisited:
                    path_starts.append(candidates.bit_length() - 1)
                    unvisited ^= 1 << path_starts[-1]
                    path_ends.append(matched_ends[path_starts[-1]])
                else:
                    del path_ends[-1], path_starts[-1:]
            if not path_ends:
                unmatched_ends.append(root)
                continue
            path_starts.append((adjacency[path_ends[-1]] & free).bit_length() - 1)
            free ^= 1 << path_starts[-1]
            for end, start in zip(path_ends, path_starts):
                matched_ends[start] = end
        if len(unmatched_ends) == len(pending_ends):
            return matched_ends
        pending_ends = unmatched_ends
        unvisited = all_starts
