"""In-memory greedy matching of unlinked ends to starts within one task, without enumerating candidate pairs.

Mutual best candidates are always matched, regardless of the other rows. The nearest-neighbour chain algorithm
follows best candidates from any end until it reaches such a pair, then resumes from the rest of the chain.
This takes about three searches per match, and each search scans few rows however many are within reach.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.functions.geometry import EARTH_RADIUS_KM
from farelane.functions.times import HOUR, MICROS_PER_SECOND

_MILLIMETRES_PER_KM = 10**6
_INITIAL_SCAN_SIZE = 64


class Reach(NamedTuple):
    """The maximum time gap and maximum implied speed allowed between an end and a start."""

    seconds: int
    kmh: float


class MatchCandidate(NamedTuple):
    """A candidate endpoint for a match. Better candidates sort first in tuple order."""

    micros: int
    millimetres: int
    node: int
    place: int


def greedy_match(
    endpoints: pa.Table, reach: Reach, cutoffs: Sequence[tuple | None] = (None, None)
) -> np.ndarray:
    """Return the matched (end, start) node pairs for rows of ``node``, ``starts``, ``micros``, ``lat`` and ``lon``.

    The input may omit rows, provided that no omitted end or start would rank at or before its side's cutoff as a
    candidate. In that case, only matches that cannot depend on the omitted rows are returned.
    """
    sides = _build_endpoint_indexes(endpoints, reach)
    unresolved = (set(), set())
    matches = []
    for seed in range(len(sides[0].nodes)):
        # The chain alternates between sides, with ends at even positions.
        chain = [seed] if sides[0].is_free[seed] and seed not in unresolved[0] else []
        while chain:
            other_side = len(chain) % 2
            candidate = sides[other_side].first_choice(
                *sides[1 - other_side].fix(chain[-1])
            )
            if (
                candidate is None
                or candidate.place in unresolved[other_side]
                or cutoffs[other_side]
                and candidate[:3] > cutoffs[other_side]
            ):
                for side in (0, 1):
                    unresolved[side].update(chain[side::2])
                break
            if chain[-2:-1] == [candidate.place]:
                positions = (chain.pop(), chain.pop())[:: 1 if other_side else -1]
                matches.append(
                    [side.take(position) for side, position in zip(sides, positions)]
                )
            else:
                chain.append(candidate.place)
    return np.array(matches, np.int64).reshape(-1, 2)


def find_best_candidates(endpoints: pa.Table, reach: Reach) -> np.ndarray:
    """Return the node, start flag and first three best-candidate fields for each row with a candidate within reach."""
    sides = _build_endpoint_indexes(endpoints, reach)
    results = []
    for is_start, side in enumerate(sides):
        for position, node in enumerate(side.nodes.tolist()):
            if side.is_free[position]:
                candidate = sides[1 - is_start].first_choice(*side.fix(position))
            if candidate is not None:
                results.append((node, is_start, *candidate[:3]))
    return np.array(results, np.int64).reshape(-1, 5)


class _EndpointIndex:
    """A search index over either the ends or the starts, sorted by time, coordinates and node id.

    Timestamps of ends are negated so that searches always scan forward. Among rows with the same GPS fix, only
    the first is marked free; the next becomes free once that one is matched.
    """

    def __init__(self, endpoints: pa.Table, direction: int, reach: Reach) -> None:
        columns = [
            direction * endpoints["micros"].to_numpy(),
            *(endpoints[name].to_numpy() for name in ("lat", "lon", "node")),
        ]
        order = np.lexsort(columns[::-1])
        self._times, self._lats, self._lons, self.nodes = (
            column[order] for column in columns
        )
        self._reach = reach
        self._is_twin = np.zeros(len(order) + 1, bool)
        self._is_twin[1:-1] = np.all(
            [
                array[1:] == array[:-1]
                for array in (self._times, self._lats, self._lons)
            ],
            axis=0,
        )
        self._free_bytes = bytearray((~self._is_twin[:-1]).tobytes())
        self.is_free = np.frombuffer(self._free_bytes, bool)

    def fix(self, position: int) -> tuple[int, float, float]:
        """Return a row's time, negated for lookup in the opposite index, and its latitude and longitude."""
        return -self._times[position], self._lats[position], self._lons[position]

    def take(self, position: int) -> int:
        """Mark a row as matched and return its node id."""
        self.is_free[position] = False
        if self._is_twin[position + 1]:
            self.is_free[position + 1] = True
        return self.nodes[position]

    def first_choice(self, time: int, lat: float, lon: float) -> MatchCandidate | None:
        """Return the best unmatched candidate for a GPS fix.

        The search expands in time until it finds a candidate, then expands by latitude around the point.
        """
        low, high = np.searchsorted(
            self._times, [time, time + self._reach.seconds * MICROS_PER_SECOND + 1]
        ).tolist()
        best, scan_size = None, _INITIAL_SCAN_SIZE
        while best is None:
            if (low := self._free_bytes.find(1, low, high)) < 0:
                return None
            best = self._best_between(low, min(low + scan_size, high), time, lat, lon)
            low, scan_size = low + scan_size, 2 * scan_size

        high = int(np.searchsorted(self._times, time + best.micros, "right"))
        middle = low + int(np.searchsorted(self._lats[low:high], lat))
        scan_size = _INITIAL_SCAN_SIZE
        while low < high:
            scan_low = max(low, middle - scan_size)
            scan_high = min(high, middle + scan_size)
            best = min(
                best, self._best_between(scan_low, scan_high, time, lat, lon) or best
            )
            lat_radius = math.degrees(
                (best.millimetres + 1) / _MILLIMETRES_PER_KM / EARTH_RADIUS_KM
            )
            low, high = (
                low
                + np.searchsorted(
                    self._lats[low:high], [lat - lat_radius, lat + lat_radius]
                )
            ).tolist()
            if scan_low <= low and high <= scan_high:
                break
            scan_size *= 4
        return best

    def _best_between(
        self, low: int, high: int, time: int, lat: float, lon: float
    ) -> MatchCandidate | None:
        positions = low + np.flatnonzero(self.is_free[low:high])
        gap_micros = self._times[positions] - time
        lats = self._lats[positions]
        scaled_dlon = np.cos(np.radians((lats + lat) / 2)) * np.radians(
            self._lons[positions] - lon
        )
        distance_km = EARTH_RADIUS_KM * np.sqrt(
            np.radians(lats - lat) ** 2 + scaled_dlon**2
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            reachable = np.flatnonzero(
                ~(
                    distance_km / (gap_micros / MICROS_PER_SECOND / HOUR)
                    > self._reach.kmh
                )
            )
        if not len(reachable):
            return None
        positions = positions[reachable]
        fields = [
            gap_micros[reachable],
            np.floor(distance_km[reachable] * _MILLIMETRES_PER_KM + 0.5),
            self.nodes[positions],
            positions,
        ]
        best = np.lexsort(fields[2::-1])[0]
        return MatchCandidate(*(int(field[best]) for field in fields))


def _build_endpoint_indexes(
    endpoints: pa.Table, reach: Reach
) -> tuple[_EndpointIndex, _EndpointIndex]:
    return _EndpointIndex(
        endpoints.filter(pc.invert(endpoints["starts"])), -1, reach
    ), _EndpointIndex(endpoints.filter(endpoints["starts"]), 1, reach)
