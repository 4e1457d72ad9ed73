"""Test that operators return the same results when lowered size limits force them to split skewed groups."""

from random import Random

import pytest
from pyspark.sql import functions as F

from farelane.operators.ordered import SLICE, with_slices, track_order
from farelane.operators.proximity import (
    BLOCK_KEYS,
    Reach,
    with_block_keys,
    isolate_hot_ids,
)
from farelane.operators.segments import feed_to_segments
from farelane.operators.skew import (
    fits_broadcast,
    estimate_input_bytes,
    join_materialized,
)
from farelane.plans.catalog import get_query_registry
from farelane.storage.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.odd_tables import (
    AIRPORT,
    Move,
    at,
    make_feed_df,
    make_feed_rows,
    make_df,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("time_ordered_trips", 20),
        ("trip_route_export", 20),
        ("track_breaks", 20),
        ("feed_arrival_delay", 20),
        ("endpoint_components", 100),
        ("nearest_empty_taxi", 4),
        ("trip_open_data_release", 2),
        ("zone_driving_totals", 20),
    ],
)
def test_query_matches_sql_with_oversized_groups(
    spark, odd_dir, limit_groups, name, limit
):
    limit_groups(limit)
    assert_matches_sql(get_query_registry()[name](spark, odd_dir), name, odd_dir)


def test_nearest_taxi_is_found_inside_and_far_from_dense_cluster(spark, tmp_path):
    rng = Random(6)

    def make_random_move(statuses, spread):
        point = tuple(
            round(degrees + rng.uniform(-spread, spread), 4) for degrees in AIRPORT
        )
        return Move(
            rng.choice([0, 0, 1, 2]),
            -60,
            AIRPORT,
            rng.choice([0, 60, 120, 121]),
            point,
            *statuses,
        )

    moves = [make_random_move("EE", spread) for spread in (0, 0.001, 0.001, 0.02) * 400]
    moves += [make_random_move("EM", spread) for spread in (0, 0.001, 0.08) * 50]
    name = "nearest_empty_taxi"
    data_dir = write_tables(tmp_path, gps_segments=make_feed_rows(moves))
    assert_matches_sql(get_query_registry()[name](spark, data_dir), name, data_dir)


def test_hot_ids_do_not_join_with_themselves(spark):
    rows = [
        (taxi_id, at(step / 10), *AIRPORT)
        for taxi_id, count in enumerate((300, 200, 3))
        for step in range(count)
    ]
    events = make_df(
        spark, rows, "taxi_id bigint, ts timestamp, lat double, lon double"
    )
    reach = Reach(3.0, 120, 0)
    targets = with_block_keys(events, reach).select(
        *BLOCK_KEYS, F.struct(*events.columns).alias("other")
    )
    probes, targets = isolate_hot_ids(with_block_keys(events, reach), targets)
    pair_counts = (
        probes.join(targets, [*BLOCK_KEYS, "_crowd"])
        .groupBy("taxi_id", "other.taxi_id")
        .count()
    )
    expected = [
        (0, 1, 60_000),
        (0, 2, 900),
        (1, 0, 60_000),
        (1, 2, 600),
        (2, 0, 900),
        (2, 1, 600),
        (2, 2, 9),
    ]
    assert sorted(map(tuple, pair_counts.collect())) == expected


def test_shareable_trip_counts_are_exact_in_skewed_blocks(
    spark, tmp_path, limit_groups
):
    rng = Random(8)

    def make_random_line(spread):
        lat, lon = (
            round(rng.gauss(degrees, spread), 3) for degrees in (37.78, -122.41)
        )
        taxi_id = max(0, rng.randrange(-30, 15))
        start_time = at(rng.randrange(0, 2700, rng.choice([1, 300])))
        return f"{taxi_id},0.3,{AIRPORT[0]},{AIRPORT[1]},{lat},{lon},true,false,true,{start_time}"

    lines = [
        (line_id, "file", make_random_line(spread))
        for line_id, spread in enumerate((0, 0.008, 0.008, 0.03) * 900)
    ]
    name = "shareable_airport_trips"
    data_dir = write_tables(tmp_path, trip_lines=lines)
    limit_groups(1200)
    assert_matches_sql(get_query_registry()[name](spark, data_dir), name, data_dir)


def test_slices_are_bounded_and_ordered_with_hot_key_and_duplicates(
    spark, limit_groups
):
    hot_key_moves = [
        Move(0, second, AIRPORT, second + 60, AIRPORT) for second in range(0, 7200, 6)
    ]
    duplicates = [Move(0, 100, AIRPORT, 160, AIRPORT)] * 600
    limit_groups(100)
    sliced_df = with_slices(
        feed_to_segments(make_feed_df(spark, hot_key_moves + duplicates)), track_order()
    )
    slices = [
        row[SLICE]
        for row in sliced_df.orderBy(*track_order().by).select(SLICE).collect()
    ]
    assert len(slices) == len(hot_key_moves) + len(duplicates)
    assert slices == sorted(slices)
    assert max(map(slices.count, set(slices))) <= 100


def test_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, limit_groups, use_settings
):
    limit_groups(50)
    use_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(-900, 100, numPartitions=20).select(
        F.greatest("id", F.lit(0)).alias("id")
    )
    lookup_df = spark.range(51).withColumn("twice", F.col("id") * 2)
    joined = (
        join_materialized(skewed_df, lookup_df, ["id"], "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [(0, 0)] * 900 + [
        (key, 2 * key if key <= 50 else None) for key in range(100)
    ]
    assert sorted(row[:2] for row in joined) == expected
    assert len({row.task for row in joined if row.id == 0}) == 3


def test_highly_compressed_large_table_is_not_broadcast(spark):
    df = materialize(spark.range(5_000_000).select(F.lit(7).alias("id")))
    assert estimate_input_bytes(df) < 100_000 and not fits_broadcast(df)
