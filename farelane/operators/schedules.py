"""Minimum fleet needed to serve a day's trips (Vazifeh et al., "Addressing the minimum fleet problem", 2018).

Each link from the end of one trip to the start of another saves a car, so a maximum bipartite matching of ends to
starts gives the minimum fleet. The matching is stored as *pairs* of an end ``a`` and a start ``b``, with one side null
if unmatched. Any subset of pairs can be rematched independently without reducing the number of links. A date that
fits in one task is solved exactly in a single pass. Larger dates are iteratively repartitioned and rematched, cycling
through temporal, random and spatial partitioning, until the fleet size converges.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.geometry import equirectangular_km, point_from_prefix
from farelane.functions.times import DAY, HOUR, utc_date
from farelane.operators.components import connected_components
from farelane.operators.skew import find_skewed_groups, join_aggregates
from farelane.operators.successors import GpsFixes, match_successors
from farelane.session import get_max_group_rows
from farelane.storage.scratch import (
    materialize,
    materialize_all,
    materialize_and_release,
)

# A task stores one bit per combination of an end and a later start: about 70 MB for this many ends and starts in total.
MAX_TASK_FIXES = 1 << 16

# Stop iterating once this many consecutive rounds have together reduced the fleet by no more than this ratio.
_MAX_STALLED_ROUNDS = 6
_MIN_IMPROVEMENT_RATIO = 0.001
_STRIP_DEGREES = 0.03


def assign_cars(trips: DataFrame, kmh: float) -> DataFrame:
    """Return each trip's ``line_id``, ``trip_date``, ``car_id`` and ``empty_km`` from the car's previous trip (0 if none).

    Trip duration is ``hours``, rounded half up to seconds. Trips without positive ``hours`` are excluded. A car can
    serve another trip on the same date if the gap exceeds the travel time at ``kmh``. Its id is that of its first trip.
    """
    start_seconds = F.unix_seconds("start_ts").cast("double")
    duration_seconds = F.floor(F.col("hours") * HOUR + 0.5)
    end, start = (
        record(
            id=F.col("line_id"),
            seconds=seconds,
            lat=F.col(f"{side}_lat"),
            lon=F.col(f"{side}_lon"),
        )
        for side, seconds in (
            ("end", start_seconds + duration_seconds),
            ("start", start_seconds),
        )
    )
    unmatched_endpoints = F.inline(
        F.array(record(a=end, b=None), record(a=None, b=start))
    )
    initial_pairs = materialize(
        trips.filter(F.col("hours") > 0).select(
            utc_date("start_ts").alias("graph"), unmatched_endpoints
        )
    )
    pairs = materialize_all(trips.sparkSession, _match_by_date(initial_pairs, kmh))

    empty_km = (
        F.when(F.isnull("a"), 0.0)
        .otherwise(equirectangular_km(point_from_prefix("a."), point_from_prefix("b.")))
        .alias("empty_km")
    )
    trip_nodes = pairs.filter(F.isnotnull("b")).select(
        F.col("b.id").alias("node"), "graph", empty_km
    )
    components = materialize(
        connected_components(
            pairs.selectExpr("graph", "a.id AS a", "b.id AS b").dropna()
        )
    )
    first_trips = components.join(
        pairs.filter(F.isnull("a")).selectExpr("b.id AS node"), "node"
    ).toDF("car_id", "component")
    assignments = trip_nodes.join(
        join_aggregates(components, first_trips, ["component"]), "node", "left"
    )
    return assignments.selectExpr(
        "node AS line_id",
        "graph AS trip_date",
        "coalesce(car_id, node) AS car_id",
        "empty_km",
    )


def _match_by_date(pairs: DataFrame, kmh: float) -> Iterator[DataFrame]:
    max_task_rows = min(get_max_group_rows(pairs.sparkSession), MAX_TASK_FIXES)
    if (skewed_dates := find_skewed_groups(pairs, ["graph"], max_task_rows)) is None:
        yield _rematch_groups(pairs, kmh)
        return
    yield _rematch_groups(pairs.join(skewed_dates, "graph", "left_anti"), kmh)

    pairs = materialize(pairs.join(skewed_dates, "graph", "left_semi"))
    fleet_sizes = []
    for iteration in count():
        row_count, num_unmatched_starts = pairs.agg(
            F.count("*"), F.count_if(F.isnull("a"))
        ).first()
        fleet_sizes.append(num_unmatched_starts)
        if (
            iteration >= _MAX_STALLED_ROUNDS
            and fleet_sizes[iteration - _MAX_STALLED_ROUNDS]
            <= (1 + _MIN_IMPROVEMENT_RATIO) * fleet_sizes[iteration]
        ):
            break
        repartitioned = pairs.repartitionByRange(
            math.ceil(2 * row_count / max_task_rows),
            "graph",
            *_partition_sort_order(iteration),
        )
        pairs = materialize_and_release(
            _rematch_groups(
                repartitioned.withColumn("part", F.spark_partition_id()), kmh, "part"
            ),
            pairs,
        )
    yield pairs


def _partition_sort_order(iteration: int) -> list[Column]:
    """Return range-partitioning keys: temporal to cut idle gaps, spatial to find short links, or random to use the slack."""
    endpoint = F.coalesce(*("ab" if iteration % 2 else "ba"))
    angle = iteration * math.pi * (3 - math.sqrt(5))
    random_key = F.xxhash64("a.id", "b.id", F.lit(iteration))
    across_strip = endpoint["lat"] * math.cos(angle) + endpoint["lon"] * math.sin(angle)
    along_strip = endpoint["lon"] * math.cos(angle) - endpoint["lat"] * math.sin(angle)
    time_key = F.pmod(endpoint["seconds"] + DAY * angle / math.tau, F.lit(DAY))
    return [
        *([time_key], [], [F.floor(across_strip / _STRIP_DEGREES), along_strip])[
            iteration % 3
        ],
        random_key,
    ]


def _rematch_groups(pairs: DataFrame, kmh: float, *keys: str) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        ends, starts = (group[side].drop_null() for side in "ab")
        ends, starts = (
            side.take(pc.sort_indices(pc.struct_field(side, "id")))
            for side in (ends, starts)
        )
        fixes = (
            GpsFixes(
                *(pc.struct_field(side, name).to_numpy() for name in GpsFixes._fields)
            )
            for side in (ends, starts)
        )
        predecessors = match_successors(*fixes, kmh)
        unmatched_ends = np.delete(
            np.arange(len(ends)), predecessors[predecessors >= 0]
        )
        end_idx = np.append(predecessors, unmatched_ends)
        start_idx = np.append(np.arange(len(starts)), np.full(len(unmatched_ends), -1))
        pair_columns = {
            "a": ends.take(pa.array(end_idx, mask=end_idx < 0)),
            "b": starts.take(pa.array(start_idx, mask=start_idx < 0)),
        }
        return pa.table(
            {"graph": pa.repeat(group["graph"][0], len(end_idx)), **pair_columns}
        )

    return pairs.groupBy("graph", *keys).applyInArrow(
        match_group, pairs.select("graph", "a", "b").schema
    )
