"""Tests that tables above the row limit are never broadcast through the driver, regardless of file size."""

import re

import pytest
from pyspark.sql import functions as F

from farelane.jobs.segment_archive import SegmentArchive
from farelane.operators.linking import link_trips
from farelane.operators.paths import shortest_path_costs
from farelane.operators.segments import feed_to_segments
from farelane.operators.skew import join_materialized
from farelane.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from farelane.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.odd_tables import at, make_moves, make_feed_df, make_df


@pytest.fixture
def largest_broadcast(spark):
    """Return a function that reports the row count of the largest broadcast since the test started."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    def get_broadcast_row_counts(execution_id):
        plan = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        return re.findall(
            r"<b>BroadcastExchange</b>.*?number of output rows: ([\d,]+)", plan
        )

    def get_max_broadcast_rows():
        execution_ids = range(baseline_execution_id + 1, get_latest_execution_id() + 1)
        return max(
            (
                int(row_count.replace(",", ""))
                for execution_id in execution_ids
                for row_count in get_broadcast_row_counts(execution_id)
            ),
            default=0,
        )

    baseline_execution_id = get_latest_execution_id()
    return get_max_broadcast_rows


@pytest.mark.parametrize("hot_rows", [0, 300])
@pytest.mark.parametrize("keys", [50, 51])
def test_materialized_table_is_broadcast_only_within_row_limit(
    spark, limit_groups, largest_broadcast, keys, hot_rows
):
    limit_groups(50)
    left_df = materialize(
        spark.range(-hot_rows, keys).select(F.greatest("id", F.lit(0)).alias("id"))
    )
    lookup_df = materialize(spark.range(keys).withColumn("twice", F.col("id") * 2))
    assert_same_rows(
        join_materialized(left_df, lookup_df, ["id"]),
        [(0, 0)] * hot_rows + [(key, 2 * key) for key in range(keys)],
    )
    hot_keys = 1 if hot_rows else 0
    assert largest_broadcast() == (keys if keys <= 50 else hot_keys)


def test_linking_skewed_taxi_segments_respects_broadcast_limit(
    spark, use_settings, largest_broadcast
):
    moves = make_moves(0, *((37.6 + step / 1000, -122.4) for step in range(61)))
    for lat in map(float, range(15)):
        moves += make_moves(0, (lat, 1.0), (lat, 2.0), begins=7200) + make_moves(
            0, (lat, 2.0), (lat, 3.0), begins=14_400
        )
    use_settings({MAX_GROUP_ROWS: "50", MAX_BROADCAST_ROWS: "20"})
    assert_same_rows(
        link_trips(feed_to_segments(make_feed_df(spark, moves))).select("segments"),
        [(60,)] + [(2,)] * 15,
    )
    assert largest_broadcast() <= 20


def test_large_archive_upsert_respects_broadcast_limit(
    spark, tmp_path, use_settings, largest_broadcast
):
    moves = [
        move
        for taxi_id in range(40)
        for move in make_moves(taxi_id, (37.6, -122.4), (37.7, -122.4))
    ]
    # Synthetic depot lines whose end points differ from those in the feed.
    corrected_fields = f"'{at(0)}',37.6,-122.4,'M','{at(60)}',37.8,-122.4,'M'"
    lines = [
        (taxi_id, at(900_000), f"{taxi_id},{corrected_fields}") for taxi_id in range(30)
    ]
    use_settings({MAX_BROADCAST_ROWS: "20"})
    archive = SegmentArchive(spark, str(tmp_path))
    archive.merge_feed(feed_to_segments(make_feed_df(spark, moves)))
    archive.merge_lines(
        make_df(spark, lines, "line_id bigint, received_at timestamp, raw_line string")
    )
    expected = [(taxi_id, 37.8 if taxi_id < 30 else 37.7) for taxi_id in range(40)]
    assert_same_rows(archive.read().select("taxi_id", "end_lat"), expected)
    assert largest_broadcast() <= 20


def test_shortest_path_search_broadcasts_only_block_ids(spark, largest_broadcast):
    edges = [(node, node // 10, 1.0) for node in range(1, 1000)]
    costs_df = shortest_path_costs(
        make_df(spark, edges, "source long, target long, cost double"),
        make_df(spark, [(0,)], "node long"),
        max_cost=3,
    )
    assert_same_rows(
        costs_df,
        [(0, 0.0), *((node, float(len(str(node)))) for node in range(1, 1000))],
    )
    assert 0 < largest_broadcast() <= spark.sparkContext.defaultParallelism
