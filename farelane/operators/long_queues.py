"""Endpoint linking for connected components of segments that are too large for one task.

A piece is *open* if it has been processed and the piece that absorbs it, if any, has not. Open pieces never
connect to each other, so those at one point all end there or all start there, and are matched in queue order.
This allows two exact compaction steps, which all tasks run in parallel:

- The number of duplicate moving pieces that can be linked is bounded by the number of matching endpoints.
  The surplus pieces are already complete trips.
- Stationary pieces are assigned round-robin to the open pieces at their point. Those that are guaranteed to
  go to the same open piece are merged up front.

The remaining queue is processed sequentially, one block at a time. Each block is linked only against the
pieces that are still open, without scanning the rest of the queue.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import point_from_prefix, is_same_point
from farelane.functions.times import HOUR, MICROS_PER_SECOND
from farelane.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    cumulative_sum,
)
from farelane.operators.queue_rule import (
    PIECE_COLUMNS,
    QUEUE_ORDER,
    absorb_pieces,
    merge_pieces,
)
from farelane.operators.segments import COORDINATES
from farelane.operators.skew import join_aggregates, join_materialized
from farelane.operators.touching import explode_endpoints
from farelane.storage.scratch import (
    materialize,
    materialize_all,
    materialize_and_release,
)

_SORT_COLUMNS = (*QUEUE_ORDER, "segment_id")
_POINT_KEYS = ["component_id", "lat", "lon"]
_PIECE_KEYS = ["component_id", "place"]

# The least common multiple of 1 through this value already exceeds the row count of any task.
_MAX_ROTATING_PIECES = 24

# Compaction is exact on any contiguous chunk of a queue, so a task need not load its whole partition.
_CHUNK_ROWS = 50_000


def link_long_queues(pieces: DataFrame, limit: int) -> Iterator[DataFrame]:
    """Link pieces that have a ``component_id`` and a ``segment_id``, and yield the trips in batches.

    Each batch must be consumed before the next is requested. No task receives more than twice ``limit`` pieces.
    """
    compacted = materialize(_compact_queues(pieces, limit))
    yield compacted.filter("is_surplus").select(*PIECE_COLUMNS)

    queue = _with_queue_positions(compacted.filter(~F.col("is_surplus")), limit)
    position = F.col("place")
    open_pieces = materialize(queue.limit(0))
    for start in range(0, queue.agg(F.max(position)).first()[0] + 1, limit):
        linked = materialize_all(
            queue.sparkSession, _process_block(open_pieces, queue, start, limit)
        )
        is_open = F.greatest("start_last_visit", "end_last_visit") >= start + limit
        yield linked.filter(~is_open).select(*PIECE_COLUMNS)
        open_pieces = materialize_and_release(
            linked.filter(is_open), open_pieces, linked
        )


def _with_endpoint_stats(pieces: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all endpoints at the same point, as ``start_<name>`` and ``end_<name>``."""
    point_stats = (
        explode_endpoints(pieces)
        .groupBy(*_POINT_KEYS)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    point_stats = materialize(point_stats)
    for prefix in ("start_", "end_"):
        renamed = point_stats.toDF(
            "component_id", *(prefix + name for name in point_stats.columns[1:])
        )
        pieces = join_materialized(pieces, renamed, renamed.columns[: len(_POINT_KEYS)])
    return pieces


def _compact_queues(pieces: DataFrame, limit: int) -> DataFrame:
    is_start = F.col("is_start")
    is_moving = ~is_same_point(point_from_prefix("start_"), point_from_prefix("end_"))
    with_counts = _with_endpoint_stats(
        pieces,
        leaving=F.count_if(is_start),
        arriving=F.count_if(~is_start),
        most_open=F.greatest(
            F.count_if(is_moving & is_start), F.count_if(is_moving & ~is_start)
        ),
    ).withColumn("is_surplus", F.lit(False))

    sort_keys = ["component_id", *_SORT_COLUMNS]
    partitioned = with_counts.repartitionByRange(
        math.ceil(pieces.count() / limit), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    compacted = partitioned.mapInArrow(_compact_chunks, with_counts.schema)
    return compacted.select("component_id", "segment_id", "is_surplus", *PIECE_COLUMNS)


def _compact_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < _CHUNK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        yield from _merge_stationary(
            _mark_surplus(pa.Table.from_batches(chunk))
        ).to_batches()


def _find_run_starts(chunk: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in ``component_id`` or any of ``columns``."""
    arrays = [chunk[name].to_numpy() for name in ("component_id", *columns)]
    return np.flatnonzero(
        np.append(True, np.any([array[1:] != array[:-1] for array in arrays], axis=0))
    )


def _is_stationary(chunk: pa.Table) -> np.ndarray:
    start_lat, start_lon, end_lat, end_lon = (
        chunk[name].to_numpy() for name in COORDINATES
    )
    return (start_lat == end_lat) & (start_lon == end_lon)


def _mark_surplus(chunk: pa.Table) -> pa.Table:
    run_starts = _find_run_starts(chunk, QUEUE_ORDER)
    duplicate_index = np.arange(len(chunk)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(chunk))
    )
    max_links = chunk["start_arriving"].to_numpy() + chunk["end_leaving"].to_numpy()
    is_surplus = pa.array((duplicate_index >= max_links) & ~_is_stationary(chunk))
    return chunk.set_column(chunk.num_columns - 1, "is_surplus", is_surplus)


def _merge_stationary(chunk: pa.Table) -> pa.Table:
    """Merge each stationary piece into the last piece of its run that is a whole number of periods away.

    The round-robin period is a multiple of every possible number of open pieces at the point. At least one
    piece at the start of each run is left unmerged, because it opens a new trip if none is open.
    """
    indices = np.arange(len(chunk))
    run_starts = _find_run_starts(chunk, COORDINATES)
    run_stops = np.append(run_starts[1:], len(chunk))
    max_open = chunk["start_most_open"].to_numpy()
    targets = indices.copy()
    is_mergeable_run = _is_stationary(chunk)[run_starts] & (run_stops - run_starts > 2)
    for start, stop in zip(
        run_starts[is_mergeable_run].tolist(), run_stops[is_mergeable_run].tolist()
    ):
        period = math.lcm(*range(1, min(max_open[start], _MAX_ROTATING_PIECES) + 1))
        to_merge = indices[stop - (stop - start - 1) // period * period : stop]
        targets[to_merge] = stop - 1 - (stop - 1 - to_merge) % period
    return merge_pieces(chunk, indices, targets, indices, indices)


def _with_queue_positions(pieces: DataFrame, limit: int) -> DataFrame:
    """Add each piece's queue position (``place``) and the last position that visits each of its endpoints.

    The output files are range partitioned by position.
    """
    ordering = Ordering(
        ["component_id"],
        _SORT_COLUMNS,
        F.col("start_micros") / (HOUR * MICROS_PER_SECOND),
    )
    numbered = materialize(
        with_preceding_aggregates(
            pieces, ordering, place=cumulative_sum(F.lit(1))
        ).select(*_PIECE_KEYS, *PIECE_COLUMNS)
    )
    with_last_visit = _with_endpoint_stats(numbered, last_visit=F.max("place"))
    return materialize_and_release(
        with_last_visit.repartitionByRange(
            math.ceil(numbered.count() / limit), "place"
        ),
        numbered,
    )


def _process_block(
    open_pieces: DataFrame, queue: DataFrame, start: int, limit: int
) -> Iterator[DataFrame]:
    """Link the open pieces with one block of the queue, and yield the pieces that remain."""
    position = F.col("place")
    block = queue.filter(position.between(start, start + limit - 1))
    while True:
        join_keys = (
            explode_endpoints(block)
            .select(*_POINT_KEYS, (~F.col("is_start")).alias("is_start"))
            .distinct()
        )
        adjacent = (
            join_aggregates(
                explode_endpoints(open_pieces), join_keys, join_keys.columns
            )
            .select(*block.columns)
            .distinct()
        )
        candidates = materialize(adjacent.orderBy("place").limit(limit))
        open_pieces = open_pieces.join(candidates, _PIECE_KEYS, "left_anti")
        if candidates.count() < limit:
            yield open_pieces.unionByName(
                _link_block(candidates.unionByName(block), start + limit)
            )
            return
        # More open pieces may connect to this block, so defer processing the block's own pieces.
        linked = materialize(_link_block(candidates.unionByName(block), start))
        open_pieces = open_pieces.unionByName(linked.filter(position < start))
        block = linked.filter(position >= start)


def _link_block(pieces: DataFrame, stop_position: int) -> DataFrame:
    def link_component(queue: pa.Table) -> pa.Table:
        return absorb_pieces(
            queue, int((queue["place"].to_numpy() < stop_position).sum()), by=["place"]
        )

    return pieces.groupBy("component_id").applyInArrow(link_component, pieces.schema)
