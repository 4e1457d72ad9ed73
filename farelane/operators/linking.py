"""Trip reconstruction by endpoint linking, using the queue rule that produces the trip files.

Segments are queued in time order per taxi and status. The head of the queue is merged into the first
queued piece (partial trip) that ends where the head starts or starts where the head ends; that piece
keeps its position. A head with no match is a completed trip. Unlike chaining in time order, this
separates vehicles that report under the same ID and is robust to clock errors.

Each merge depends on all earlier ones, so a queue is processed sequentially within a task. The number
of pieces per task is bounded, and the result is exact at any scale:

1. A queue within the size limit is processed in a single task.
2. An oversized queue is split into independent connected components of segments that share endpoints.
3. A component that is still too large is reduced and, if necessary, processed in blocks (``long_queues``).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import straight_line_km
from farelane.functions.times import HOUR
from farelane.operators.long_queues import link_long_queues
from farelane.operators.queue_rule import PIECE_COLUMNS, absorb_pieces
from farelane.operators.skew import split_skewed_groups
from farelane.operators.touching import label_skewed_components
from farelane.operators.trips import TRIP_KEYS
from farelane.rules import DEFAULT_RULES, Rules
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize_all


def link_trips(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Link measured segments using the queue rule and return one row per trip, occupied or empty."""
    pieces = segments.withColumns(
        {
            "start_micros": F.unix_micros("start_ts"),
            "end_micros": F.unix_micros("end_ts"),
            "path_km": F.col("km"),
            "segments": F.lit(1).cast("bigint"),
            "fast_segments": F.col("too_fast").cast("bigint"),
            "near_segments": F.col("near_airport").cast("bigint"),
        }
    ).select(*PIECE_COLUMNS)
    small_queues, oversized_queues = split_skewed_groups(pieces, TRIP_KEYS)
    trips = _link_queues(small_queues, *TRIP_KEYS)
    if oversized_queues is not None:
        trips = trips.unionByName(
            materialize_all(
                segments.sparkSession, _link_oversized_components(oversized_queues)
            )
        )

    min_fast_segments = F.col("segments") if rules.fast_rule == "all" else F.lit(1)
    return trips.withColumns(
        {
            "start_ts": F.timestamp_micros("start_micros"),
            "end_ts": F.timestamp_micros("end_micros"),
            "hours": F.col("seconds") / HOUR,
            "straight_km": straight_line_km(),
            "too_fast": F.col("fast_segments") >= min_fast_segments,
            "near_airport": F.col("near_segments") > 0,
        }
    ).drop("start_micros", "end_micros", "fast_segments", "near_segments")


def _link_queues(pieces: DataFrame, *keys: str) -> DataFrame:
    def link_queue(queue: pa.Table) -> pa.Table:
        return absorb_pieces(queue, queue.num_rows)

    return (
        pieces.groupBy(*keys)
        .applyInArrow(link_queue, pieces.schema)
        .select(*PIECE_COLUMNS)
    )


def _link_oversized_components(pieces: DataFrame) -> Iterator[DataFrame]:
    max_group_rows = get_max_group_rows(pieces.sparkSession)
    pieces = label_skewed_components(pieces)
    component_size = F.col("component_size")
    component_id = F.col("component_id")
    total_rows, max_component_size = pieces.agg(
        F.count("*"), F.max(component_size)
    ).first()

    # Hash small components into shared buckets, since a Python UDF call costs more than linking a few pieces.
    rows_per_bucket = max_group_rows / 16
    shared_bucket = -1 - F.pmod(
        F.xxhash64(component_id), F.lit(math.ceil(total_rows / rows_per_bucket))
    )
    bucketed_pieces = pieces.withColumn(
        "bundle",
        F.when(component_size > rows_per_bucket, component_id).otherwise(shared_bucket),
    )
    yield _link_queues(
        bucketed_pieces.filter(component_size <= max_group_rows).select(
            *PIECE_COLUMNS, "bundle"
        ),
        *TRIP_KEYS,
        "bundle"
    )
    if max_component_size > max_group_rows:
        yield from link_long_queues(
            pieces.filter(component_size > max_group_rows).drop("component_size"),
            max_group_rows,
        )
