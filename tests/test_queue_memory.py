"""Test that linking has low per-task memory overhead beyond its input pieces."""

import tracemalloc

import numpy as np
import pyarrow as pa

from farelane.operators import long_queues
from farelane.operators.queue_rule import PIECE_COLUMNS, absorb_pieces


def make_track_pieces(lats, **extra_columns):
    """Build an Arrow table with one piece per step of a synthetic track."""
    steps = np.arange(len(lats) - 1)
    columns = {
        **dict.fromkeys(PIECE_COLUMNS, np.ones(len(steps))),
        "start_micros": steps,
        "end_micros": steps + 1,
    }
    constants = {
        name: np.full(len(steps), value) for name, value in extra_columns.items()
    }
    return pa.table(
        {**columns, "start_lat": lats[:-1], "end_lat": lats[1:], **constants}
    )


def test_linking_peak_memory_is_below_input_size():
    pieces = make_track_pieces(np.linspace(37, 38, 40_001))
    # Warm up first so that lazy imports are excluded from the measurement.
    absorb_pieces(pieces.slice(0, 10), 10)
    tracemalloc.start()
    try:
        trips = absorb_pieces(pieces, len(pieces))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected_trip = {"start_lat": 37, "end_lat": 38, "segments": 40_000}
    assert trips.select(list(expected_trip)).to_pylist() == [expected_trip]
    assert peak_bytes < pieces.nbytes


def test_long_stationary_run_is_compacted_incrementally():
    queue_stats = {
        "component_id": 0,
        "start_arriving": 200_000,
        "end_leaving": 200_000,
        "start_most_open": 0,
    }
    batches = make_track_pieces(
        np.full(200_001, 37.0), **queue_stats, is_surplus=False
    ).to_batches(10_000)
    compacted = pa.Table.from_batches(long_queues._compact_chunks(iter(batches)))
    assert len(compacted) <= 8 and sum(compacted["segments"].to_pylist()) == 200_000

    batch_iter = iter(batches)
    next(long_queues._compact_chunks(batch_iter))
    assert len(list(batch_iter)) > len(batches) / 2
