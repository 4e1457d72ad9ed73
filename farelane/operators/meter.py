"""Pickup and drop-off events, derived from changes in a taxi's meter status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import is_dropoff, is_pickup
from farelane.functions.times import epoch_hours, seconds_between
from farelane.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    cumulative_min,
)


def meter_events(segments: DataFrame) -> DataFrame:
    """Return the pickup and drop-off segments, with an ``is_pickup`` flag."""
    return segments.filter(is_pickup() | is_dropoff()).withColumn(
        "is_pickup", F.col("is_full")
    )


def with_next_pickup(
    events: DataFrame, within_seconds: float, *columns: str
) -> DataFrame:
    """Join each drop-off to the same taxi's earliest pickup strictly after it (an as-of join).

    Adds ``wait_seconds`` and a ``pickup`` struct of ``end_ts``, ``segment_id`` and the given
    columns. Both are null if no pickup follows within ``within_seconds``. Ties go to the lowest segment id.
    """
    # Sort latest first, with drop-offs before pickups at the same timestamp so that they do not match.
    descending_order = Ordering(
        ["taxi_id"], ["_rewound", "is_pickup", "segment_id"], -epoch_hours("end_ts")
    )
    pickup_struct = F.when(
        F.col("is_pickup"), F.struct("end_ts", "segment_id", *columns)
    )
    with_sort_key = events.withColumn("_rewound", -F.unix_micros("end_ts"))
    dropoffs = with_preceding_aggregates(
        with_sort_key, descending_order, pickup=cumulative_min(pickup_struct)
    ).filter(~F.col("is_pickup"))

    wait_seconds = seconds_between("end_ts", "pickup.end_ts")
    is_within_limit = wait_seconds <= within_seconds
    pickup_columns = {
        "pickup": F.when(is_within_limit, F.col("pickup")),
        "wait_seconds": F.when(is_within_limit, wait_seconds),
    }
    return dropoffs.withColumns(pickup_columns).drop("_rewound")
