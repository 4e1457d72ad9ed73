"""Stop detection: periods in which a taxi stays near one point, allowing for GPS jitter.

Each stop depends on where the previous one ended, but no stop can span a long time gap or two distant fixes. Tracks are
therefore split into sessions (the ``stretch`` column) that are searched independently; nearly all are too short to search.
A session that fits in one task is searched there. Larger ones are searched block by block, and a run that crosses a block
boundary is extended with Spark aggregations, so a stationary taxi takes a single iteration regardless of its row count.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import (
    EARTH_RADIUS_KM,
    Point,
    equirectangular_km,
    point_from_prefix,
)
from farelane.functions.times import MICROS_PER_SECOND, MINUTE, seconds_between
from farelane.operators.ordered import track_order
from farelane.operators.runs import RunSpec, first, last, explode_run_members
from farelane.operators.segments import COORDINATES
from farelane.operators.skew import join_aggregates, join_materialized
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, materialize_all

_STOP_COLUMNS = [
    "stop_id",
    "taxi_id",
    "start_micros",
    "lat",
    "lon",
    "end_micros",
    "segments",
    "full_segments",
]
_RUN_SCHEMA = (
    "stop_id bigint, taxi_id bigint, start_micros bigint, lat double, lon double, end_micros bigint, "
    "segments bigint, full_segments bigint, stretch bigint, anchor bigint, is_open boolean"
)
_INITIAL_SCAN_SIZE = 32


class StopRule(NamedTuple):
    """Stop thresholds: the radius, the minimum duration and the maximum gap between reports."""

    km: float = 0.1
    min_seconds: int = 5 * MINUTE
    max_pause_seconds: int = 10 * MINUTE


def find_stops(segments_df: DataFrame, rule: StopRule = StopRule()) -> DataFrame:
    """Return one row per stop in steady segments with metrics, using the id and start point of its first segment.

    A taxi's first segment is an *anchor*. An anchor's run continues while all fixes stay within the radius of its start
    and no gap is too long. A run that meets the minimum duration is a stop, and the segment after it becomes the next
    anchor. Otherwise the segment after the current anchor does.
    """
    stops_df = materialize_all(
        segments_df.sparkSession, _search_sessions(segments_df, rule)
    )
    timestamp_cols = {
        f"{side}_ts": F.timestamp_micros(f"{side}_micros") for side in ("start", "end")
    }
    return stops_df.withColumns(timestamp_cols).select(
        *(name.replace("micros", "ts") for name in _STOP_COLUMNS)
    )


def _search_sessions(segments_df: DataFrame, rule: StopRule) -> Iterator[DataFrame]:
    sessions_df = materialize(_sessionize(segments_df, rule))
    session_size = F.col("size")
    max_rows = get_max_group_rows(segments_df.sparkSession)
    total_rows, max_session_size = sessions_df.agg(
        F.count("*"), F.zeroifnull(F.max(session_size))
    ).first()

    # Batch small sessions into shared groups, since a Python UDF call costs more than searching one session.
    batch_rows = max_rows / 16
    num_batches = max(
        math.ceil(total_rows / batch_rows),
        segments_df.sparkSession.sparkContext.defaultParallelism,
    )
    batch_id = F.when(session_size > batch_rows, F.xxhash64("stretch")).otherwise(
        F.pmod(F.xxhash64("stretch"), F.lit(num_batches))
    )
    yield _search_groups(
        sessions_df.filter(session_size <= max_rows).withColumn("bundle", batch_id),
        "bundle",
        rule,
    ).select(*_STOP_COLUMNS)
    if max_session_size > max_rows:
        yield from _search_in_blocks(
            materialize(sessions_df.filter(session_size > max_rows)), max_rows, rule
        )


def _sessionize(segments_df: DataFrame, rule: StopRule) -> DataFrame:
    """Return segments of long enough sessions, with session id (``stretch``), ``size`` and position (``place``)."""

    def may_share_run(a: Point, b: Point) -> Column:
        # Near a pole, two points within the radius of a third can be more than twice the radius apart.
        return (equirectangular_km(a, b) <= 2.1 * rule.km) | (
            F.abs(a.lat) > 90 - 10 * rule.km
        )

    def continues_session(previous: Callable[[str], Column]) -> Column:
        is_short_gap = (
            seconds_between(previous("end_ts"), "start_ts") <= rule.max_pause_seconds
        )
        is_close = may_share_run(
            Point(previous("end_lat"), previous("end_lon")), point_from_prefix("start_")
        )
        return is_short_gap & is_close & previous("is_short") & F.col("is_short")

    micros_cols = [
        F.unix_micros(f"{side}_ts").alias(f"{side}_micros") for side in ("start", "end")
    ]
    session_cols = {
        "stretch": F.col("segment_id"),
        "size": F.lit(1),
        "until": F.col("end_ts"),
    }
    flagged_df = segments_df.withColumns(
        session_cols
        | {
            "is_short": may_share_run(
                point_from_prefix("start_"), point_from_prefix("end_")
            )
        }
    )
    aggregations = dict.fromkeys(
        ["stretch", "is_short", "start_ts", "start_lat", "start_lon"], first
    )
    aggregations |= dict.fromkeys(["end_ts", "end_lat", "end_lon"], last) | {
        "size": F.sum,
        "until": F.max,
    }
    may_contain_stop = F.col("is_short") & (
        seconds_between("start_ts", "until") >= rule.min_seconds
    )
    member = F.struct("segment_id", "is_full", *micros_cols, *COORDINATES)
    members_df = explode_run_members(
        flagged_df,
        RunSpec(track_order(), continues_session, aggregations, may_contain_stop),
        member,
    )
    return members_df.select(
        "taxi_id", "stretch", "size", F.col("member_no").alias("place"), "member.*"
    )


def _search_in_blocks(
    sessions_df: DataFrame, block_rows: int, rule: StopRule
) -> Iterator[DataFrame]:
    cursors_df = materialize(
        sessions_df.select("stretch", F.lit(0).alias("cursor")).distinct()
    )
    position = F.col("place")
    while not cursors_df.isEmpty():
        blocks_df = join_materialized(sessions_df, cursors_df, ["stretch"]).filter(
            (position - F.col("cursor")).between(0, block_rows - 1)
        )
        runs_df = materialize(_search_groups(blocks_df, "stretch", rule))
        yield runs_df.filter("NOT is_open").select(*_STOP_COLUMNS)

        anchors_df = runs_df.filter("is_open").select(
            "stretch", F.struct("anchor", *_STOP_COLUMNS[:5]).alias("run")
        )
        extended_df = materialize(
            _extend_open_runs(
                join_aggregates(sessions_df, anchors_df, ["stretch"]).filter(
                    position >= F.col("run.anchor")
                ),
                rule,
            )
        )
        is_stop = (
            F.col("end_micros") - F.col("start_micros")
            >= rule.min_seconds * MICROS_PER_SECOND
        )
        yield extended_df.filter(is_stop).select(*_STOP_COLUMNS)
        next_cursor = F.when(is_stop, F.col("exit")).otherwise(
            F.greatest(F.least("hopeful", "exit"), F.col("anchor") + 1)
        )
        cursors_df = materialize(
            extended_df.filter(F.isnotnull("exit")).select(
                "stretch", next_cursor.alias("cursor")
            )
        )


def _extend_open_runs(remaining_df: DataFrame, rule: StopRule) -> DataFrame:
    """Complete each open run, adding the positions of its ``exit`` row and the first later anchor near it (``hopeful``)."""

    def is_within_radius(centre: Point, prefix: str) -> Column:
        return (
            F.greatest(
                *(
                    equirectangular_km(centre, point_from_prefix(f"{prefix}{side}_"))
                    for side in ("start", "end")
                )
            )
            <= rule.km
        )

    outside_by_session = remaining_df.filter(
        ~is_within_radius(point_from_prefix("run."), "")
    ).groupBy("stretch")
    with_exit_df = join_aggregates(
        remaining_df,
        outside_by_session.agg(F.min(F.struct("place", *COORDINATES)).alias("out")),
        ["stretch"],
        "left",
    )
    position = F.col("place")
    is_in_run = F.isnull("out") | (position < F.col("out.place"))
    return (
        with_exit_df.groupBy("stretch", "run", F.col("out.place").alias("exit"))
        .agg(
            F.max(F.when(is_in_run, F.col("end_micros"))).alias("end_micros"),
            F.count_if(is_in_run).alias("segments"),
            F.count_if(is_in_run & F.col("is_full")).alias("full_segments"),
            F.min(
                F.when(
                    (position > F.col("run.anchor"))
                    & is_within_radius(point_from_prefix("start_"), "out."),
                    position,
                )
            ).alias("hopeful"),
        )
        .select("*", "run.*")
    )


def _search_groups(sessions_df: DataFrame, group_key: str, rule: StopRule) -> DataFrame:
    """Find the stops in each group's sessions. A run that reaches the last row before its session ends is marked open."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("stretch", "ascending"), ("place", "ascending")])
        track = {name: group[name].to_numpy() for name in group.column_names}
        runs = list(_iter_runs(track, rule))
        anchors, exits, end_micros, is_open = np.ascontiguousarray(
            np.array(runs, np.int64).reshape(-1, 4).T
        )
        full_prefix_sums = np.append(0, track["is_full"].cumsum())
        anchor_rows = group.take(anchors).select(
            ["segment_id", "taxi_id", "start_micros", "start_lat", "start_lon"]
        )
        metric_cols = [
            end_micros,
            exits - anchors,
            full_prefix_sums[exits] - full_prefix_sums[anchors],
        ]
        state_cols = [track["stretch"][anchors], track["place"][anchors], is_open == 1]
        return pa.table(
            [*anchor_rows.columns, *metric_cols, *state_cols],
            [*_STOP_COLUMNS, "stretch", "anchor", "is_open"],
        )

    return sessions_df.groupBy(group_key).applyInArrow(search_group, _RUN_SCHEMA)


def _iter_runs(
    track: dict[str, np.ndarray], rule: StopRule
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield the anchor index, exclusive end index, end time and open flag of each stop or open run. Runs on executors."""
    lats, lons = (
        np.stack([track[f"start_{axis}"], track[f"end_{axis}"]])
        for axis in ("lat", "lon")
    )
    session_ends, anchor = np.arange(lats.shape[1]) + track["size"] - track["place"], 0

    def is_within_radius(anchors: slice, rows: slice) -> np.ndarray:
        east = np.cos(np.radians((lats[0, anchors] + lats[:, rows]) / 2)) * np.radians(
            lons[:, rows] - lons[0, anchors]
        )
        north = np.radians(lats[:, rows] - lats[0, anchors])
        return (EARTH_RADIUS_KM * np.sqrt(north**2 + east**2) <= rule.km).all(axis=0)

    while anchor < lats.shape[1]:
        scan_end = min(session_ends[anchor], lats.shape[1])
        run_end = _find_first_index(
            lambda rows: ~is_within_radius(slice(anchor, anchor + 1), rows),
            anchor,
            scan_end,
        )
        end_micros = track["end_micros"][anchor:run_end].max(
            initial=track["start_micros"][anchor]
        )
        if scan_end < session_ends[anchor] and max(run_end, anchor + 1) == scan_end:
            yield anchor, run_end, end_micros, True
            return
        if (
            end_micros - track["start_micros"][anchor]
            >= rule.min_seconds * MICROS_PER_SECOND
            and run_end > anchor
        ):
            yield anchor, run_end, end_micros, False
        elif run_end < scan_end:
            # A later anchor in this run can only last longer if the row that ended the run is within its radius.
            run_end = _find_first_index(
                lambda anchors: is_within_radius(anchors, slice(run_end, run_end + 1)),
                anchor + 1,
                run_end,
            )
        anchor = max(run_end, anchor + 1)


def _find_first_index(
    predicate: Callable[[slice], np.ndarray], low: int, high: int
) -> int:
    """Return the first index from ``low`` that satisfies ``predicate``, or ``high``. The scan size doubles each step."""
    scan_size = _INITIAL_SCAN_SIZE
    while low < high:
        if (matches := predicate(slice(low, min(low + scan_size, high)))).any():
            return low + int(matches.argmax())
        low, scan_size = low + scan_size, 2 * scan_size
    return high
