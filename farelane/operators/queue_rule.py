"""Queue-based endpoint linking of trip pieces, run on an Arrow table within a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.operators.components import find_roots
from farelane.operators.segments import COORDINATES
from farelane.operators.touching import factorize_points
from farelane.operators.trips import TRIP_KEYS

# Timestamps are passed to Python as epoch microseconds to avoid time zone conversion.
QUEUE_ORDER = ("start_micros", "end_micros", *COORDINATES)

# A merged trip sums these columns and takes the ``start_`` columns from its first piece and the ``end_`` columns
# from its last. All other columns come from the absorbing piece.
SUM_COLUMNS = ("seconds", "path_km", "segments", "fast_segments", "near_segments")
PIECE_COLUMNS = (
    *TRIP_KEYS,
    "start_micros",
    "start_lat",
    "start_lon",
    "end_micros",
    "end_lat",
    "end_lon",
    *SUM_COLUMNS,
)


def absorb_pieces(
    pieces: pa.Table, num_to_process: int, by: Sequence[str] = QUEUE_ORDER
) -> pa.Table:
    """Queue pieces in ascending order of ``by``, process the first ``num_to_process`` and return the merged result."""
    row_indices = (
        pc.sort_indices(pieces, [(name, "ascending") for name in by])
        .to_numpy()
        .astype(np.int32)
    )
    starts, ends, point_count = factorize_points(pieces)
    absorbers, start_sources, end_sources = _choose_absorbers(
        starts[row_indices], ends[row_indices], point_count, num_to_process
    )
    return merge_pieces(
        pieces, row_indices, find_roots(absorbers), start_sources, end_sources
    )


def merge_pieces(
    pieces: pa.Table,
    row_indices: np.ndarray,
    roots: np.ndarray,
    start_sources: np.ndarray,
    end_sources: np.ndarray,
) -> pa.Table:
    """Merge pieces that share a root into one row, with the start of the first piece and the end of the last.

    ``row_indices`` maps each queue position to its table row, which avoids a sorted copy of the table.
    """
    unique_roots = np.flatnonzero(np.bincount(roots))

    def merge_column(name: str) -> pa.Array | pa.ChunkedArray:
        column = pieces[name]
        if name in SUM_COLUMNS:
            return pa.array(
                np.bincount(roots, weights=column.to_numpy()[row_indices])[unique_roots]
            ).cast(column.type)
        source = (
            start_sources[unique_roots]
            if name.startswith("start_")
            else end_sources[unique_roots] if name.startswith("end_") else unique_roots
        )
        return column.take(row_indices[source])

    return pa.table({name: merge_column(name) for name in pieces.column_names})


class _OpenEndpointIndex:
    """Index from point to the queue positions of pending pieces, for one endpoint (start or end).

    The positions at each point form a skew heap whose root is stored in ``first_at``. The queue length is the null
    sentinel. All heaps share flat arrays, since a Python list per point would use far more memory than the pieces.
    """

    def __init__(self, points: np.ndarray, point_count: int) -> None:
        self._none = sentinel = len(points)
        positions = np.arange(sentinel, dtype=np.int32)
        by_point = np.argsort(points, kind="stable")
        heap_roots, left, right = (
            np.full(size, sentinel, dtype=np.int32)
            for size in (point_count, sentinel, sentinel)
        )
        np.minimum.at(heap_roots, points, positions)
        has_next = np.diff(points[by_point]) == 0
        left[by_point[:-1][has_next]] = by_point[1:][has_next]
        self.points, self.sources, self.first_at = map(
            memoryview, (points.astype(np.int32), positions, heap_roots)
        )
        self._left = memoryview(left)
        self._right = memoryview(right)

    def withdraw(self, position: int) -> None:
        """Pop a position from the heap at its point. It must be the root of that heap."""
        self.first_at[self.points[position]] = self._meld(
            self._left[position], self._right[position]
        )

    def hand_over(self, head: int, absorber: int) -> None:
        """Replace the absorbing piece's endpoint with that of the queue head."""
        self.withdraw(absorber)
        point = self.points[head]
        self.points[absorber], self.sources[absorber] = point, self.sources[head]
        self._left[absorber] = self._right[absorber] = self._none
        self.first_at[point] = self._meld(self.first_at[point], absorber)

    def _meld(self, a: int, b: int) -> int:
        """Merge the heaps rooted at ``a`` and ``b`` and return the new root."""
        root, other = (a, b) if a < b else (b, a)
        parent = root
        while other != self._none:
            child = self._right[parent]
            if other < child:
                child, other = other, child
            self._left[parent], self._right[parent] = child, self._left[parent]
            parent = child
        return root


def _choose_absorbers(
    start_points: np.ndarray,
    end_points: np.ndarray,
    point_count: int,
    num_to_process: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each queue position's absorber (itself if none) and the positions that supplied its start and end."""
    starts = _OpenEndpointIndex(start_points, point_count)
    ends = _OpenEndpointIndex(end_points, point_count)
    absorbers = np.arange(len(start_points), dtype=np.int32)
    for head in range(num_to_process):
        starts.withdraw(head)
        ends.withdraw(head)
        predecessor = ends.first_at[starts.points[head]]
        successor = starts.first_at[ends.points[head]]
        absorber, endpoint_index = (
            (predecessor, ends) if predecessor <= successor else (successor, starts)
        )
        if absorber < len(absorbers):
            endpoint_index.hand_over(head, absorber)
            absorbers[head] = absorber
    return absorbers, np.asarray(starts.sources), np.asarray(ends.sources)
