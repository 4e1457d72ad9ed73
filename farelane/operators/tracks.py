"""Split segments into tracks: sequences of moves that one car could have driven, even if many cars share a taxi id.

Nearly every move starts at exactly the time and location where another ends. These exact matches are paired by
row number, without a search. Only the remaining unmatched endpoints need a candidate search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.fields import all_not_null
from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import FINE_CELLS_PER_DEGREE, cell_id
from farelane.operators.components import connected_components
from farelane.operators.matching import match_endpoints_greedily
from farelane.operators.partners import Reach
from farelane.operators.segments import COORDINATES
from farelane.operators.skew import (
    broadcast_if_small,
    join_aggregates,
    join_materialized,
    salted_join,
    disable_broadcast,
)
from farelane.rules import DEFAULT_RULES, Rules
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, materialize_partitioned

MAX_GAP_SECONDS = 600

_MOVE_KEYS = ["taxi_id", "start_ts", "end_ts", *COORDINATES]
_FIX_KEYS = ["graph", "micros", "lat", "lon"]


def assign_track_ids(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add or replace the ``track_id`` column on plausible segments.

    Segments with the same taxi, timestamps and coordinates are deduplicated into one move, identified by their lowest
    ``segment_id``. A move can follow another move of the same taxi if it starts at most ten minutes after that one
    ends, at a point reachable within the speed limit. Candidate pairs are matched greedily by time gap, distance and
    ids, using each endpoint at most once. A track is a maximal chain of linked moves, or a single unlinked move, and
    takes the id of its earliest move.
    """
    segments = segments.drop("track_id")
    moves = segments.groupBy(*_MOVE_KEYS).agg(
        F.min("segment_id").alias("node"), F.count("*").alias("copies")
    )
    moves = materialize_partitioned(
        moves.withColumn("is_repeated", F.col("copies") > 1), "is_repeated"
    )
    endpoint_pairs = materialize_partitioned(
        _pair_moves_at_fixes(moves).withColumn("is_closed", all_not_null("a", "b")),
        "is_closed",
    )
    is_matched = F.col("is_closed")
    unmatched = endpoint_pairs.filter(~is_matched).withColumns(
        {"node": F.coalesce("a", "b"), "starts": F.isnull("a")}
    )
    gap_edges = match_endpoints_greedily(
        unmatched, Reach(MAX_GAP_SECONDS, rules.max_kmh)
    )
    components = connected_components(
        endpoint_pairs.filter(is_matched).select(*gap_edges.columns).union(gap_edges)
    )

    # A move whose start is still unmatched begins a track. Partition on that flag to find these without a full scan.
    start_counts = materialize(
        unmatched.filter("starts")
        .join(gap_edges, "b", "left_anti")
        .groupBy("node")
        .count()
    )
    components = components.join(
        broadcast_if_small(start_counts), "node", "left"
    ).withColumn("opens", all_not_null("count"))
    components = materialize_partitioned(components, "opens")
    # Moves that share an id each begin their own track.
    track_ids = F.explode(F.array_repeat("node", F.col("count").cast("int")))
    track_starts = components.filter("opens").select(
        "component", track_ids.alias("track_id")
    )
    return _with_track_ids(
        segments,
        moves.filter("is_repeated"),
        join_aggregates(components, track_starts, ["component"]),
    )


def _with_track_ids(
    segments: DataFrame, duplicate_moves: DataFrame, linked_moves: DataFrame
) -> DataFrame:
    """Add each segment's ``track_id``, falling back to its move id if the move is not in ``linked_moves``.

    The move id equals the ``segment_id`` except for the few ``duplicate_moves``, so only those need a lookup by
    timestamps and coordinates.
    """
    duplicate_count, max_copies = duplicate_moves.agg(
        F.count("*"), F.zeroifnull(F.max("copies"))
    ).first()
    move_ids = duplicate_moves.select(*_MOVE_KEYS, F.col("node").alias("_node"))
    with_move_ids = join_materialized(
        segments.filter(all_not_null(*_MOVE_KEYS)),
        move_ids,
        _MOVE_KEYS,
        "left",
        size=duplicate_count,
    )
    with_move_ids = with_move_ids.withColumn("_node", F.coalesce("_node", "segment_id"))

    tracks = linked_moves.select(F.col("node").alias("_node"), "track_id")
    max_group_rows = get_max_group_rows(segments.sparkSession)
    if max_copies <= max_group_rows:
        joined = with_move_ids.join(disable_broadcast(tracks), "_node", "left")
    else:
        salt = F.spark_partition_id()
        joined = salted_join(
            materialize(with_move_ids),
            tracks,
            ["_node"],
            "left",
            max_group_rows,
            salt,
            may_broadcast=False,
        )
    return joined.select(
        *segments.columns, F.coalesce("track_id", "_node").alias("track_id")
    )


def _pair_moves_at_fixes(moves: DataFrame) -> DataFrame:
    """Pair the move ``a`` that ends at each GPS fix with the move ``b`` that starts there; either is null if unmatched.

    If several moves share a fix, the n-th move ending there is paired with the n-th move starting there.
    """

    def build_endpoint(side: str) -> Column:
        return F.struct(
            F.unix_micros(f"{side}_ts").alias("micros"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lon").alias("lon"),
            F.lit(side == "start").alias("starts"),
        )

    endpoints = moves.select(
        F.col("taxi_id").alias("graph"),
        "node",
        F.inline(F.array(build_endpoint("start"), build_endpoint("end"))),
    )
    # The window and the aggregation both reuse this partitioning, so only one shuffle is needed.
    partitioned = endpoints.withColumn(
        "cell", cell_id(point_from_prefix(), FINE_CELLS_PER_DEGREE)
    ).repartition("graph", "micros", "cell")
    row_number = F.row_number().over(
        Window.partitionBy(*_FIX_KEYS, "cell", "starts").orderBy("node")
    )
    is_start, node = F.col("starts"), F.col("node")
    return (
        partitioned.withColumn("turn", row_number)
        .groupBy(*_FIX_KEYS, "cell", "turn")
        .agg(
            F.min(F.when(~is_start, node)).alias("a"),
            F.min(F.when(is_start, node)).alias("b"),
        )
        .drop("cell", "turn")
    )
