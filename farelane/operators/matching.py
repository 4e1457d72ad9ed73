"""Greedy one-to-one matching of unlinked ends to starts, for ids of any size. Candidate pairs are never materialized.

1. If an id's endpoints fit in one task, they are matched in that task.
2. A skewed id is matched in passes of increasing time gap. Each pass uses a spatio-temporal grid to split it into
   independent connected components (the ``knot`` column). Dense endpoints are matched while the cells are still small.
3. In a component that is still too large, every row finds its best candidate, tile by tile, and mutual best candidates
   are matched (Preis, "Linear time 1/2-approximation algorithm for maximum weighted matching", 1999). These are rare
   when many rows prefer the same candidates, so one task also matches the top-ranked rows. The components are then
   recomputed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geometry import EARTH_RADIUS_KM
from farelane.functions.times import HOUR, MICROS_PER_SECOND
from farelane.operators.components import connected_components
from farelane.operators.partners import Reach, find_best_candidates, greedy_match
from farelane.operators.skew import (
    skew_sample_fraction,
    join_aggregates,
    split_skewed_groups,
)
from farelane.session import get_max_group_rows
from farelane.storage.scratch import (
    materialize,
    materialize_all,
    storing_result,
    materialize_and_release,
)

# A skewed id is matched in one pass for each of these fractions of the maximum time gap.
_GAP_FRACTIONS = (1 / 120, 1 / 24, 1 / 5, 1)
# Small components and cells are hashed into shared buckets of about this fraction of the task row limit.
_BUCKET_FRACTION = 1 / 16

_ENDPOINT_COLUMNS = ["graph", "node", "starts", "micros", "lat", "lon"]


def match_endpoints_greedily(loose: DataFrame, reach: Reach) -> DataFrame:
    """Match the endpoints in a materialized table, and return materialized ``graph``, end ``a`` and start ``b`` rows.

    Each input row has a ``graph``, a ``node``, a ``starts`` flag (false for an end) and a GPS fix: ``micros``, ``lat``
    and ``lon``. End-start pairs in the same graph and within ``reach`` are considered in order of time gap, distance
    rounded to the millimetre and node ids. A pair is matched if both endpoints are still unmatched.
    """
    return materialize_all(
        loose.sparkSession,
        _match_by_increasing_gap(loose.select(*_ENDPOINT_COLUMNS), reach),
    )


def _match_by_increasing_gap(loose: DataFrame, reach: Reach) -> Iterator[DataFrame]:
    small_groups, skewed = split_skewed_groups(loose, ["graph"])
    yield _match_groups(small_groups, reach)
    if skewed is None:
        return
    skewed = materialize(skewed)
    for fraction in _GAP_FRACTIONS:
        scaled_reach = reach._replace(
            seconds=round(fraction * reach.seconds) or reach.seconds
        )
        matches = materialize_all(
            loose.sparkSession, _match_components(skewed, scaled_reach)
        )
        yield matches
        skewed = materialize_and_release(
            _filter_unmatched(skewed, matches), skewed, matches
        )


def _match_components(loose: DataFrame, reach: Reach) -> Iterator[DataFrame]:
    limit = get_max_group_rows(loose.sparkSession)
    size = F.col("size")
    while True:
        components = _with_candidate_components(loose, reach)
        total_rows, max_size = components.agg(
            F.count("*"), F.zeroifnull(F.max(size))
        ).first()
        small_components = components.filter(size <= limit).withColumn(
            "task", _bucket_key("knot", total_rows, limit)
        )
        yield _match_groups(small_components, reach, "task")
        if max_size <= limit:
            return
        candidates = _with_best_candidates(
            components.filter(size > limit).drop("size"), reach
        )
        top_matches = _match_groups(_select_top_candidates(candidates), reach, "knot")
        matches = materialize(
            _find_mutual_matches(candidates).union(top_matches).distinct()
        )
        yield matches
        loose = materialize_and_release(
            _filter_unmatched(candidates, matches), components, candidates, matches
        )


def _match_groups(loose: DataFrame, reach: Reach, *keys: str) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        cutoffs = (
            group["fences"][0].as_py()
            if "fences" in group.column_names
            else [None, None]
        )
        a, b = greedy_match(
            group, reach, [cutoff and tuple(cutoff.values()) for cutoff in cutoffs]
        ).T.copy()
        return pa.table({"graph": pa.repeat(group["graph"][0], len(a)), "a": a, "b": b})

    return loose.groupBy("graph", *keys).applyInArrow(
        match_group, "graph bigint, a bigint, b bigint"
    )


def _filter_unmatched(loose: DataFrame, matches: DataFrame) -> DataFrame:
    matched_endpoints = matches.selectExpr(
        "stack(2, a, false, b, true) AS (node, starts)"
    )
    return loose.join(matched_endpoints, ["node", "starts"], "left_anti").select(
        *_ENDPOINT_COLUMNS
    )


def _bucket_key(key: str, total_rows: int, limit: int) -> Column:
    """Return the key itself for a component or cell with a large ``size``, and a shared hash bucket otherwise."""
    bucket = F.pmod(
        F.xxhash64(key),
        F.lit(max(math.ceil(total_rows / (_BUCKET_FRACTION * limit)), 1)),
    )
    return F.when(F.col("size") > _BUCKET_FRACTION * limit, F.col(key)).otherwise(
        bucket
    )


def _assign_grid_cells(loose: DataFrame, reach: Reach) -> DataFrame:
    """Assign each start to the ``cell`` that contains it, and replicate each end to every cell within reach."""
    # The margin prevents rounding errors from dropping a pair exactly at the speed limit.
    radius = math.degrees(reach.kmh * reach.seconds / HOUR / EARTH_RADIUS_KM) + 1e-6
    cell_size = 2 * radius
    is_end = (~F.col("starts")).cast("int")
    # Scale longitude using the most poleward latitude that a pair in this grid row can have.
    scaled_lon = F.col("lon") * F.cos(
        F.radians(F.least((F.abs(F.col("row") + 0.5) + 1) * cell_size, F.lit(90.0)))
    )
    time_slot = F.floor(F.col("micros") / (reach.seconds * MICROS_PER_SECOND))

    def explode_cell_range(degrees: Column) -> Column:
        return F.explode(
            F.sequence(
                *(
                    F.floor((degrees + sign * radius * is_end) / cell_size)
                    for sign in (-1, 1)
                )
            )
        )

    gridded = (
        loose.withColumn("slot", F.explode(F.sequence(time_slot, time_slot + is_end)))
        .withColumn("row", explode_cell_range(F.col("lat")))
        .withColumn("column", explode_cell_range(scaled_lon))
    )
    return gridded.select(
        *loose.columns, F.xxhash64("graph", "slot", "row", "column").alias("cell")
    )


@storing_result
def _with_candidate_components(loose: DataFrame, reach: Reach) -> DataFrame:
    """Keep rows that share a cell with an opposite endpoint, and add their component id (``knot``) and its ``size``."""
    gridded = _assign_grid_cells(loose, reach)
    starts = gridded.filter("starts")
    colocated_ends = join_aggregates(
        gridded.filter("NOT starts"), starts.select("cell").distinct(), ["cell"]
    )
    ends = materialize(
        colocated_ends.groupBy(*_ENDPOINT_COLUMNS).agg(
            F.min("cell").alias("cell"), F.collect_list("cell").alias("cells")
        )
    )
    edges = materialize(
        ends.select(
            "graph", F.col("cell").alias("a"), F.explode("cells").alias("b")
        ).distinct()
    )
    components = connected_components(edges).toDF("cell", "knot")
    labelled = join_aggregates(
        ends.drop("cells").unionByName(starts), components, ["cell"]
    ).drop("cell")
    return join_aggregates(
        labelled, labelled.groupBy("knot").agg(F.count("*").alias("size")), ["knot"]
    )


@storing_result
def _with_best_candidates(loose: DataFrame, reach: Reach) -> DataFrame:
    """Keep rows with a candidate within reach, and add the best one as ``choice``. Skewed cells are split into tiles."""

    def search_tile(tile: pa.Table) -> pa.Table:
        node, starts, *candidate = np.ascontiguousarray(
            find_best_candidates(tile, reach).T
        )
        return pa.table(
            [node, starts == 1, *candidate],
            ["node", "starts", "pause", "way", "partner"],
        )

    limit = get_max_group_rows(loose.sparkSession)
    gridded = _assign_grid_cells(loose, reach)
    is_start = F.col("starts")
    tile_counts = {
        name: F.ceil(2 * F.count_if(side) / limit)
        for name, side in {"down": ~is_start, "across": is_start}.items()
    }
    cell_stats = gridded.groupBy("cell").agg(
        F.count("*").alias("size"),
        *(count.alias(n) for n, count in tile_counts.items())
    )
    tiles = join_aggregates(
        gridded, cell_stats.filter("down > 0 AND across > 0"), ["cell"]
    )
    for name, is_salted_side in {"down": ~is_start, "across": is_start}.items():
        salt = F.when(is_salted_side, F.array(F.pmod(F.xxhash64("node"), name)))
        tiles = tiles.withColumn(
            name, F.explode(salt.otherwise(F.sequence(F.lit(0), F.col(name) - 1)))
        )
    grouped = tiles.withColumn(
        "task", _bucket_key("cell", gridded.count(), limit)
    ).groupBy("graph", "task", *tile_counts)
    candidates = grouped.applyInArrow(
        search_tile,
        "node bigint, starts boolean, pause bigint, way bigint, partner bigint",
    )
    best = candidates.groupBy("node", "starts").agg(
        F.min(F.struct("pause", "way", "partner")).alias("choice")
    )
    return loose.join(best, ["node", "starts"])


def _find_mutual_matches(candidates: DataFrame) -> DataFrame:
    best_for_ends = candidates.filter("NOT starts").selectExpr(
        "graph", "node AS a", "choice.partner AS b"
    )
    best_for_starts = candidates.filter("starts").selectExpr(
        "graph", "choice.partner AS a", "node AS b"
    )
    return best_for_ends.intersect(best_for_starts)


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select about one task's worth of rows per component: the top-ranked ends and starts, up to each side's cutoff.

    A row's best candidate gives a lower bound on the cost of any match with that row. Sampling is used only to
    choose the cutoffs (``fences``).
    """
    limit = get_max_group_rows(candidates.sparkSession)
    rank = F.struct("choice.pause", "choice.way", "node")
    fraction = skew_sample_fraction(limit)
    row_number = F.row_number().over(
        Window.partitionBy("knot", "starts").orderBy("rank")
    )
    sampled = (
        candidates.sample(fraction, seed=0)
        .withColumn("rank", rank)
        .withColumn("place", row_number)
    )
    is_cutoff = F.col("place") == math.ceil(fraction * limit / 2)
    cutoffs = F.array(
        *(
            F.max(F.when(is_cutoff & (F.col("starts") == side), F.col("rank")))
            for side in (False, True)
        )
    )
    with_cutoffs = join_aggregates(
        candidates, sampled.groupBy("knot").agg(cutoffs.alias("fences")), ["knot"]
    )
    return with_cutoffs.filter(
        ~(rank > F.get("fences", F.col("starts").cast("int"))).eqNullSafe(True)
    )
