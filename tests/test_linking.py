"""Test endpoint linking against hand-computed tracks and a brute-force queue implementation."""

from collections import defaultdict
from random import Random

import pytest

from farelane.operators.linking import link_trips
from farelane.operators.segments import COORDINATES, feed_to_segments
from farelane.operators.trips import chain_trips
from farelane.plans.revenue.reports import airport_revenue_report
from farelane.plans.trips.building import (
    endpoint_linked_trips,
    linking_rule_comparison,
    trip_reconstruction_job,
)
from farelane.rules import Rules
from tests import brute_force
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.odd_tables import (
    Move,
    at,
    make_moves,
    make_feed_df,
    make_feed_rows,
    write_tables,
)

A = (37.70, -122.40)
B = (37.71, -122.41)
C = (37.72, -122.39)
D = (38.9, -121.5)
LEGS_SQL_PREFIX = "SELECT taxi_id, is_full, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon FROM "


def assert_linking_matches_brute_force(spark, data_dir):
    expected = [
        (
            *(trip.taxi_id, trip.is_full, trip.legs[0].start_ts, *trip.legs[0].start),
            *(trip.legs[-1].end_ts, *trip.legs[-1].end, len(trip.legs), trip.hours()),
            *(
                sum(brute_force.km(leg.start, leg.end) for leg in trip.legs),
                trip.km(),
                *trip.flags(),
            ),
        )
        for trip in brute_force.linked_trips(
            run_duckdb_query(data_dir, LEGS_SQL_PREFIX + "segments")
        )
    ]
    assert_same_rows(endpoint_linked_trips(spark, data_dir), expected)


def test_linking_and_chaining_on_small_tracks(spark):
    tracks = [
        *make_moves(1, A, B, C),
        *make_moves(2, A, B, A, C),
        *make_moves(3, A, B) * 2,
        *make_moves(3, B, C, begins=60),
        *make_moves(4, B, C),
        *make_moves(4, A, B, begins=90_000),
        *make_moves(5, A, B),
        Move(5, 60, B, 120, B, end_status="E"),
        *make_moves(5, B, C, begins=120),
    ]
    segments = feed_to_segments(make_feed_df(spark, tracks)).filter("is_full")
    columns = ["taxi_id", "start_ts", *COORDINATES, "segments"]
    common = [
        (1, at(0), *A, *C, 2),
        (3, at(0), *A, *B, 1),
        (3, at(0), *A, *C, 2),
        (5, at(0), *A, *C, 2),
    ]
    linked_only = [
        (2, at(60), *B, *B, 2),
        (2, at(120), *A, *C, 1),
        (4, at(90_000), *A, *C, 2),
    ]
    chained_only = [
        (2, at(0), *A, *C, 3),
        (4, at(0), *B, *C, 1),
        (4, at(90_000), *A, *B, 1),
    ]
    assert_same_rows(link_trips(segments).select(*columns), common + linked_only)
    assert_same_rows(chain_trips(segments).select(*columns), common + chained_only)


@pytest.mark.parametrize("make_trips", [link_trips, chain_trips])
@pytest.mark.parametrize(
    ("fast_rule", "mixed_is_too_fast"), [("all", False), ("any", True)]
)
def test_too_fast_rule(spark, make_trips, fast_rule, mixed_is_too_fast):
    segments = feed_to_segments(
        make_feed_df(
            spark,
            [*make_moves(1, A, B), *make_moves(2, A, B, D), *make_moves(3, A, D, B)],
        )
    )
    trips = make_trips(segments, Rules(fast_rule=fast_rule)).select(
        "taxi_id", "too_fast"
    )
    assert_same_rows(trips, [(1, False), (2, mixed_is_too_fast), (3, True)])


def test_linking_matches_chaining_on_shuffled_tracks_without_repeated_points(spark):
    rng = Random(7)
    tracks = [
        make_moves(taxi_id, *((37.6 + rng.random(), -122.4) for _ in range(200)))
        for taxi_id in range(5)
    ]
    moves = [
        move._replace(end_status=rng.choice("EMMM"))
        for track in tracks
        for move in track
    ]
    segments = feed_to_segments(
        make_feed_df(spark, rng.sample(moves, 950))
    ).repartition(7)
    columns = [
        "taxi_id",
        "is_full",
        "start_ts",
        "end_ts",
        *COORDINATES,
        "segments",
        "hours",
        "path_km",
        "too_fast",
    ]
    assert_same_rows(
        link_trips(segments).select(*columns), chain_trips(segments).select(*columns)
    )


def test_linking_matches_brute_force_on_edge_case_feed(spark, odd_dir):
    assert_linking_matches_brute_force(spark, odd_dir)


def test_linking_handles_skewed_queues_and_oversized_components(
    spark, tmp_path, limit_groups
):
    rng = Random(3)

    def generate_random_moves(taxi_id, lon, num_points, num_moves):
        for _ in range(num_moves):
            start_secs = rng.randrange(0, 9000, 300)
            start, end = (
                (37.6 + rng.randrange(num_points) / 1000, lon) for _ in range(2)
            )
            yield Move(taxi_id, start_secs, start, start_secs + 60, end)

    graph_specs = [
        (0, -122.1, 25, 110),
        (0, -122.2, 3, 50),
        (0, -122.3, 90, 60),
        (1, -122.1, 9, 30),
    ]
    moves = [move for spec in graph_specs for move in generate_random_moves(*spec)]
    limit_groups(40)
    assert_linking_matches_brute_force(
        spark, write_tables(tmp_path, gps_segments=make_feed_rows(moves))
    )


def test_linking_handles_stationary_taxis_and_duplicate_rows(
    spark, tmp_path, limit_groups
):
    def make_stationary_moves(taxi_id, point, start_secs, num_moves):
        return [
            Move(taxi_id, start_secs + step, point, start_secs + 2 * step + 1, point)
            for step in range(num_moves)
        ]

    moves = (
        make_stationary_moves(0, A, 0, 130)
        + make_moves(1, A, A) * 130
        + make_moves(2, A, B) * 130
        + make_moves(2, B, A, C, A, begins=60)
    )
    for taxi_id, num_arrivals, num_departures in (
        (3, 1, 0),
        (4, 3, 0),
        (5, 0, 2),
        (6, 3, 1),
    ):
        moves += [
            Move(taxi_id, -offset, B, 50, A) for offset in range(num_arrivals)
        ] + make_moves(taxi_id, A, C) * num_departures
        moves += (
            make_stationary_moves(taxi_id, A, 100, 70)
            + make_stationary_moves(taxi_id, B, 140, 1)
            + make_moves(taxi_id, A, A, begins=200) * 41
        )
        moves += make_moves(taxi_id, A, D, begins=900)
    limit_groups(50)
    assert_linking_matches_brute_force(
        spark, write_tables(tmp_path, gps_segments=make_feed_rows(moves))
    )


def test_linking_handles_open_pieces_exceeding_block_size(
    spark, tmp_path, limit_groups
):
    moves = [Move(0, step, A, step + 60, B) for step in range(45)]
    moves += [Move(0, 99, B, 200 + step, C) for step in range(15)]
    limit_groups(30)
    assert_linking_matches_brute_force(
        spark, write_tables(tmp_path, gps_segments=make_feed_rows(moves))
    )


def test_job_count_does_not_grow_with_stationary_or_duplicate_rows(
    spark, limit_groups, jobs_of
):
    def run_linking(num_rows):
        moves = [
            *make_moves(0, B, *[A] * num_rows, C),
            *make_moves(1, A, B) * num_rows,
            *make_moves(1, B, C, begins=60),
        ]
        assert (
            link_trips(feed_to_segments(make_feed_df(spark, moves))).count()
            == 1 + num_rows
        )

    limit_groups(300)
    # Allow some slack: adaptive query execution alone changes the job count by a few.
    assert (
        len(jobs_of(lambda: run_linking(4800)))
        <= len(jobs_of(lambda: run_linking(600))) + 8
    )


def test_trip_reconstruction_job(spark, odd_dir):
    trips = brute_force.linked_trips(
        run_duckdb_query(odd_dir, LEGS_SQL_PREFIX + "filed_segments WHERE is_full")
    )
    expected = [
        (trip.taxi_id, trip.legs[0].start_ts, trip.hours(), *trip.ends(), *trip.flags())
        for trip in trips
    ]
    assert_same_rows(trip_reconstruction_job(spark, odd_dir), expected)


def test_airport_revenue_report(spark, sample_dir):
    trips = brute_force.linked_trips(
        run_duckdb_query(sample_dir, LEGS_SQL_PREFIX + "filed_segments WHERE is_full")
    )
    airport_trips = [trip for trip in trips if trip.airport_fare()]
    dated_rows = [
        ("dated", trip.legs[0].start_ts.date(), trip.airport_fare(), 1)
        for trip in airport_trips
        if trip.km() > 0
    ]
    total_row = (
        "total",
        None,
        sum(trip.airport_fare() for trip in airport_trips),
        len(airport_trips),
    )
    assert len(dated_rows) < len(airport_trips)
    assert_same_rows(
        airport_revenue_report(spark, sample_dir), [total_row, *dated_rows]
    )


def test_linking_rule_comparison(spark, odd_dir):
    fares = defaultdict(list)
    for trip in brute_force.linked_trips(
        run_duckdb_query(odd_dir, LEGS_SQL_PREFIX + "segments")
    ):
        fares[trip.taxi_id, trip.is_full].append(trip.airport_fare())
    chained_totals_sql = "SELECT taxi_id, is_full, sum(segments), count(*), sum(if(airport_trip, fare, 0)) FROM trips GROUP BY ALL"
    expected = [
        (
            taxi_id,
            is_full,
            segment_count,
            trip_count,
            len(fares[taxi_id, is_full]),
            revenue,
            sum(fares[taxi_id, is_full]),
        )
        for taxi_id, is_full, segment_count, trip_count, revenue in run_duckdb_query(
            odd_dir, chained_totals_sql
        )
    ]
    assert_same_rows(linking_rule_comparison(spark, odd_dir), expected)
