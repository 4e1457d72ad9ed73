"""Test route simplification, route similarity and anomaly scoring."""

import math
from collections import defaultdict
from random import Random

from farelane.operators.similarity import candidate_pairs, similar_routes
from farelane.operators.simplification import simplify_routes
from farelane.plans.trips.routes import (
    anomalous_trip_scores,
    similar_airport_routes,
    trip_route_simplification,
)
from tests import brute_force
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.odd_tables import Move, make_moves, make_feed_rows, make_df, write_tables


def load_routes(data_dir, condition):
    points_sql = f"""
        SELECT trip_id, 0, start_lat, start_lon FROM trips WHERE {condition}
        UNION ALL
        SELECT trip_id, place, end_lat, end_lon FROM trip_members
        WHERE trip_id IN (SELECT trip_id FROM trips WHERE {condition})
    """
    routes = defaultdict(list)
    for trip_id, _, lat, lon in sorted(run_duckdb_query(data_dir, points_sql)):
        routes[trip_id].append((lat, lon))
    return routes


def simplify_routes_brute_force(routes, tolerance):
    return [
        (trip_id, point_no, *route[point_no])
        for trip_id, route in routes.items()
        for point_no in brute_force.douglas_peucker(route, tolerance, 0, len(route) - 1)
    ]


def assert_finds_all_similar_routes(result_df, cells_by_trip, taxi_by_trip):
    def jaccard_similarity(a, b):
        return (
            len(cells_by_trip[a] & cells_by_trip[b])
            / len(cells_by_trip[a] | cells_by_trip[b])
            if taxi_by_trip[a] != taxi_by_trip[b]
            else 0
        )

    matches = result_df.collect()
    expected_ids = [
        a
        for a in cells_by_trip
        if any(jaccard_similarity(a, b) >= 0.6 for b in cells_by_trip)
    ]
    assert 0 < len(expected_ids) < len(cells_by_trip)
    assert sorted(row.trip_id for row in matches) == sorted(expected_ids)
    assert all(
        row.similarity == jaccard_similarity(row.trip_id, row.similar_trip_id) >= 0.6
        for row in matches
    )


def test_simplification_matches_brute_force_on_edge_case_feed(spark, odd_dir):
    assert_same_rows(
        trip_route_simplification(spark, odd_dir),
        simplify_routes_brute_force(load_routes(odd_dir, "is_full"), 0.05 / 111),
    )


def test_simplification_matches_brute_force_on_oversized_routes(spark, limit_groups):
    rng = Random(2)
    routes = {
        1: [
            (math.sin(step / 20) * 20 + rng.random(), float(step)) for step in range(60)
        ],
        2: [(5.0, 5.0)] * 50,
        3: [(0.0, 0.0), (1.0, 1.0), (1.0, 2.0), (0.0, 3.0)],
    }
    rows = [
        (trip_id, point_no, *point)
        for trip_id, route in routes.items()
        for point_no, point in enumerate(route)
    ]
    limit_groups(25)
    points = make_df(
        spark, rows, "trip_id bigint, point_no bigint, lat double, lon double"
    )
    assert_same_rows(
        simplify_routes(points, 0.5), simplify_routes_brute_force(routes, 0.5)
    )


def test_similar_airport_routes(spark, sample_dir):
    routes = load_routes(sample_dir, "airport_trip")
    cells_by_trip = {
        trip_id: {(math.floor(100 * lat), math.floor(100 * lon)) for lat, lon in route}
        for trip_id, route in routes.items()
    }
    eligible_routes = {
        trip_id: cells for trip_id, cells in cells_by_trip.items() if len(cells) >= 5
    }
    taxi_by_trip = dict(
        run_duckdb_query(sample_dir, "SELECT trip_id, taxi_id FROM trips")
    )
    assert_finds_all_similar_routes(
        similar_airport_routes(spark, sample_dir), eligible_routes, taxi_by_trip
    )


def test_similar_routes_are_found_despite_many_duplicates_from_one_taxi(spark):
    rng = Random(5)
    cell_sets = (
        [{1, 2, 3, 4}] * 100
        + [{2, 3, 4, 5}]
        + [set(rng.sample(range(10, 26), 6)) for _ in range(80)]
    )
    cells_by_trip = dict(enumerate(cell_sets))
    taxi_by_trip = {
        trip_id: 0 if trip_id < 100 else rng.randrange(1, 4)
        for trip_id in cells_by_trip
    }
    rows = [
        (trip_id, taxi_by_trip[trip_id], list(cells))
        for trip_id, cells in cells_by_trip.items()
    ]
    routes = make_df(spark, rows, "trip_id bigint, taxi_id bigint, cells array<bigint>")
    assert_finds_all_similar_routes(
        similar_routes(routes, 0.6), cells_by_trip, taxi_by_trip
    )


def random_routes(count, seed):
    """Generate random walks that start on a 60 by 60 grid of cells and are rarely similar."""
    rng, routes = Random(seed), []
    for _ in range(count):
        cell = rng.randrange(60) * 1000 + rng.randrange(60)
        cells = set()
        while len(cells) < 12:
            cells.add(cell := cell + rng.randint(-2, 2) * 1000 + rng.randint(-2, 2))
        routes.append(sorted(cells))
    return routes


def test_recall_is_high_for_pairs_at_similarity_threshold(spark):
    # Each near-duplicate shares 9 of 15 distinct cells with its original (Jaccard similarity 0.6).
    originals = random_routes(1000, seed=1)
    near_duplicates = [
        cells[:9] + [-cell - index * 10**6 for cell in cells[9:]]
        for index, cells in enumerate(originals, 1)
    ]
    rows = [
        (trip_id, trip_id, cells)
        for trip_id, cells in enumerate(originals + near_duplicates)
    ]
    matches = similar_routes(
        make_df(spark, rows, "trip_id bigint, taxi_id bigint, cells array<bigint>"), 0.6
    ).collect()
    assert len(matches) >= 0.97 * len(rows) and all(
        row.similarity >= 0.6 for row in matches
    )


def test_candidate_pairs_scale_near_linearly_with_route_count(spark):
    def count_candidate_pairs(num_routes):
        rows = [
            (trip_id, cells, True)
            for trip_id, cells in enumerate(random_routes(num_routes, seed=2))
        ]
        return candidate_pairs(
            make_df(spark, rows, "trip_id bigint, cells array<bigint>, seeks boolean"),
            0.6,
        ).count()

    assert count_candidate_pairs(40_000) < 6 * count_candidate_pairs(10_000)


def test_injected_anomalies_are_flagged_with_expected_reasons(spark, tmp_path):
    def make_straight_route(taxi_id, step=0.005):
        return [
            (37.7 + index * (step + taxi_id / 100_000), -122.4) for index in range(5)
        ]

    normal_moves = [
        move
        for taxi_id in range(10, 70)
        for move in make_moves(taxi_id, *make_straight_route(taxi_id))
    ]
    start, second, *rest = make_straight_route(0)
    detour = [(37.7, -122.4 + step / 150) for step in range(9)]
    anomalous_moves = [
        *make_moves(1, *detour, *reversed(detour[:-1]), second, *rest),
        *make_moves(2, *[start] * 30, second, *rest),
        *make_moves(3, start, (0.0, 0.0), second, *rest),
        *(
            move._replace(start_status="E")
            for move in make_moves(4, *make_straight_route(0))
        ),
        *(
            Move(5, move.begins, move.start, move.begins - 1, move.end)
            for move in make_moves(5, *make_straight_route(0))
        ),
    ]
    scores = anomalous_trip_scores(
        spark,
        write_tables(
            tmp_path, gps_segments=make_feed_rows(normal_moves + anomalous_moves)
        ),
    ).collect()
    assert len(scores) == 65
    assert {
        row.taxi_id: (row.reason, row.suspicion) for row in scores if row.suspicion
    } == {
        1: ("detour", "fraud"),
        2: ("idling", "fraud"),
        3: ("position_jumps", "faulty_unit"),
        4: ("meter_restarts", "fraud"),
        5: ("clock_faults", "faulty_unit"),
    }
