"""Spatiotemporal proximity joins between events.

Events have the columns ``taxi_id``, ``ts``, ``lat`` and ``lon``. Time and space are bucketed into blocks
the size of the search range, so each event is compared only with events in its own and adjacent blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.geometry import (
    EARTH_RADIUS_KM,
    equirectangular_km,
    point_from_prefix,
    round_km,
)
from farelane.functions.grid import explode_adjacent
from farelane.functions.times import MICROS_PER_SECOND
from farelane.operators.ranking import first_two_distinct_taxis
from farelane.operators.skew import estimate_input_bytes, join_materialized, salted_join
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, materialize_all

BLOCK_KEYS = ["_period", "_row", "_column"]

# Up to this many candidates per block, a brute-force comparison is cheaper than another pass.
_CANDIDATE_THRESHOLD = 256
# A single vehicle reports far fewer rows than this within a block's time window.
_HOT_ID_ROWS = 32
_KM_DECIMALS = 6

# With the default group limit, inputs of up to 8 MB are joined without checking for skewed blocks.
_FALLBACK_BYTES_PER_ROW = 16


class Reach(NamedTuple):
    """Search range around an event: a radius in km and a time window in whole seconds."""

    km: float
    seconds_before: int
    seconds_after: int


def join_nearby(
    events: DataFrame, others: DataFrame, reach: Reach, has_crowds: bool = False
) -> DataFrame:
    """Join each event to every in-range ``other`` (a struct) with a different ``taxi_id``, adding the distance ``km``.

    Aggregate the result by event immediately, so that the matched pairs are never shuffled.
    With ``has_crowds``, the join key prevents an id that is hot in a block from joining to itself there.
    """
    keys = BLOCK_KEYS
    probes = explode_to_neighbour_blocks(events, reach)
    targets = with_block_keys(others, reach).select(
        *BLOCK_KEYS, F.struct(*others.columns).alias("other")
    )
    if has_crowds:
        keys, (probes, targets) = [*BLOCK_KEYS, "_crowd"], isolate_hot_ids(
            probes, targets
        )

    max_group_rows = get_max_group_rows(events.sparkSession)
    if estimate_input_bytes(others) <= max_group_rows * _FALLBACK_BYTES_PER_ROW:
        candidate_pairs = targets.join(probes, keys)
    else:
        # Cost is quadratic in block size, so salted chunks are much smaller than the usual group limit.
        candidate_pairs = salted_join(
            targets,
            probes,
            keys,
            "inner",
            4 * math.isqrt(max_group_rows),
            F.xxhash64("other"),
        )

    delta_micros = F.unix_micros("other.ts") - F.unix_micros("ts")
    return (
        candidate_pairs.filter(F.col("taxi_id") != F.col("other.taxi_id"))
        .filter(
            delta_micros.between(
                -reach.seconds_before * MICROS_PER_SECOND,
                reach.seconds_after * MICROS_PER_SECOND,
            )
        )
        .select(
            *events.columns,
            "other",
            equirectangular_km(point_from_prefix(), point_from_prefix("other.")).alias(
                "km"
            )
        )
        .filter(F.col("km") <= reach.km)
    )


def isolate_hot_ids(
    probes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_crowd`` join key that gives each hot id in a block its own value. All other ids share a default.

    An id is hot if it has many targets in the block. Each probe is replicated for the default key and for
    every hot id in its block except its own.
    """
    targets_with_id = targets.withColumn("_owner", F.col("other.taxi_id"))
    hot_ids = materialize(
        targets_with_id.groupBy(*BLOCK_KEYS, "_owner")
        .count()
        .filter(F.col("count") > _HOT_ID_ROWS)
    )
    hot_key = F.col("_owner").cast("string")
    default_key = F.lit("")
    with_counts = join_materialized(
        targets_with_id, hot_ids, [*BLOCK_KEYS, "_owner"], "left"
    )
    keyed_targets = with_counts.select(
        *targets.columns,
        F.when(F.isnull("count"), default_key).otherwise(hot_key).alias("_crowd")
    )
    replicated_probes = join_materialized(probes, hot_ids, BLOCK_KEYS).filter(
        F.col("taxi_id") != F.col("_owner")
    )
    return (
        probes.withColumn("_crowd", default_key).union(
            replicated_probes.select(*probes.columns, hot_key)
        ),
        keyed_targets,
    )


def with_nearest_other_taxi(
    events: DataFrame, others: DataFrame, reach: Reach
) -> DataFrame:
    """Add a ``nearest`` column with the closest in-range row of ``others`` that belongs to a different taxi.

    Both inputs have ``segment_id`` and ``taxi_id``. ``nearest`` is null or a struct of those two and
    ``km``. Distances are compared at millimetre precision, and ties are broken by the lowest segment id.

    For dense data, the search starts with a small radius and expands only for events that are still
    unmatched, so the cost per event stays low regardless of fleet size.
    """
    (max_block_rows,) = (
        with_block_keys(others, reach)
        .groupBy(*BLOCK_KEYS)
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()
    )
    if max_block_rows <= _CANDIDATE_THRESHOLD:
        return _with_nearest(events, others, reach, has_crowds=False)
    num_expansions = math.ceil(math.log(max_block_rows / _CANDIDATE_THRESHOLD, 8))
    return materialize_all(
        events.sparkSession,
        _search_expanding_radius(events, others, reach, num_expansions),
    )


def _search_expanding_radius(
    events: DataFrame, others: DataFrame, reach: Reach, num_expansions: int
) -> Iterator[DataFrame]:
    others = materialize(
        first_two_distinct_taxis(others, ["ts", "lat", "lon"], "segment_id")
    )
    for step in range(num_expansions, 0, -1):
        radius_km = reach.km / 4**step
        results = materialize(
            _with_nearest(events, others, reach._replace(km=radius_km), has_crowds=True)
        )
        # A match on the boundary could tie with one just outside it, so it is retried with the next radius.
        is_resolved = (
            F.col("nearest.km") < radius_km - 2 * 10**-_KM_DECIMALS
        ).eqNullSafe(True)
        yield results.filter(is_resolved)
        events = results.filter(~is_resolved).drop("nearest")
    yield _with_nearest(events, others, reach, has_crowds=True)


def _with_nearest(
    events: DataFrame, others: DataFrame, reach: Reach, has_crowds: bool
) -> DataFrame:
    candidate = record(
        rank=round_km(F.col("km"), _KM_DECIMALS),
        segment_id=F.col("other.segment_id"),
        taxi_id=F.col("other.taxi_id"),
        km=F.col("km"),
    )
    matches = join_nearby(events, others, reach, has_crowds)
    return events.join(
        matches.groupBy("segment_id").agg(F.min(candidate).alias("nearest")),
        "segment_id",
        "left",
    )


def with_block_keys(events: DataFrame, reach: Reach) -> DataFrame:
    """Add the ``BLOCK_KEYS`` columns identifying the block that contains each event."""
    keyed_events = events.withColumns(
        {"_period": _block_period(reach, 0), "_row": _block_row(reach)}
    )
    return keyed_events.withColumn("_column", _block_column(reach))


def explode_to_neighbour_blocks(events: DataFrame, reach: Reach) -> DataFrame:
    """Replicate each event for every block that could contain a match, adding the ``BLOCK_KEYS`` columns."""
    periods = F.sequence(
        _block_period(reach, -reach.seconds_before),
        _block_period(reach, reach.seconds_after),
    )
    return (
        events.withColumn("_row", explode_adjacent(_block_row(reach)))
        .withColumn("_column", explode_adjacent(_block_column(reach)))
        .withColumn("_period", F.explode(periods))
    )


def _block_period(reach: Reach, offset_seconds: int) -> Column:
    return F.floor(
        (F.unix_seconds("ts") + offset_seconds)
        / max(reach.seconds_before, reach.seconds_after, 1)
    )


def _block_row(reach: Reach) -> Column:
    return F.floor(F.radians("lat") / _block_angle(reach))


def _block_column(reach: Reach) -> Column:
    """Return the grid column. Columns widen towards the poles, using the minimum cosine of any pair involving this row."""
    angle = _block_angle(reach)
    min_cosine = F.greatest(
        F.abs(F.cos((F.col("_row") + 0.5) * angle)) - angle, F.lit(0.0)
    )
    return F.floor(F.radians("lon") * min_cosine / angle)


def _block_angle(reach: Reach) -> float:
    """Return the block size in radians, slightly larger than the search radius so that rounding never drops a match."""
    return reach.km / EARTH_RADIUS_KM * 1.001
