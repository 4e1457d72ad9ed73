"""Test that the minimum fleet plan is feasible and uses as few cars as a reference bipartite matching."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from farelane.operators.successors import GpsFixes, match_successors
from farelane.plans.fleet.dispatch import minimum_fleet_plan
from tests.brute_force import km
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.odd_tables import write_tables

TRIPS_SQL = """
    SELECT line_id, trip_date, epoch(start_ts), (start_lat, start_lon),
        epoch(start_ts) + floor(hours * 3600 + 0.5), (end_lat, end_lon)
    FROM filed_trips WHERE paid AND hours > 0 ORDER BY start_ts
"""


def make_trip_lines(*trips):
    """Build trip lines from (seconds after midnight, duration in hours, pickup, dropoff) tuples."""
    start_times = [datetime(2022, 5, 2) + timedelta(seconds=trip[0]) for trip in trips]
    records = [
        (7, hours, *pickup, *dropoff, "true", "false", "false", start)
        for (_, hours, pickup, dropoff), start in zip(trips, start_times)
    ]
    return [
        (line_id, "file", ",".join(map(str, record)))
        for line_id, record in enumerate(records, start=1)
    ]


def can_follow(earlier, later):
    return (
        earlier[1] == later[1]
        and later[2] - earlier[4] > km(earlier[5], later[3]) / 25 * 3600
    )


def min_fleet_size(trips):
    def try_augment(trip_id, visited):
        for successor in candidates[trip_id]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or try_augment(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = trip_id
                    return True
        return False

    candidates = {a[0]: [b[0] for b in trips if can_follow(a, b)] for a in trips}
    predecessors = {}
    return sum(not try_augment(trip_id, set()) for trip_id in candidates)


def validate_plan_and_count_cars(spark, data_dir):
    plan = minimum_fleet_plan(spark, data_dir).collect()
    trips = run_duckdb_query(data_dir, TRIPS_SQL)
    assert len(plan) == len(trips)
    plan_by_line_id = {row.line_id: row for row in plan}
    trips_by_car = defaultdict(list)
    for trip in trips:
        row = plan_by_line_id[trip[0]]
        previous_trips = trips_by_car[row.car_id]
        assert row.trip_date == trip[1]
        assert (
            can_follow(previous_trips[-1], trip)
            if previous_trips
            else row.car_id == trip[0]
        )
        assert math.isclose(
            row.empty_km, km(previous_trips[-1][5], trip[3]) if previous_trips else 0
        )
        previous_trips.append(trip)
    return len(trips_by_car)


def test_plan_matches_hand_computed_example(spark, tmp_path):
    point_a, point_b = (37.7, -122.4), (37.8, -122.4)
    lines = make_trip_lines(
        # Only trip 2's car can reach trip 4 in time, so trip 3 must be assigned to trip 1's car.
        (0, 0.1, (37.6, -122.4), (37.61, -122.4)),
        (100, 0.1, point_a, point_a),
        (2000, 1, point_a, point_a),
        (2100, 1, point_b, point_b),
        # On the next date, a 4.5-second duration rounds up to 5, and a zero gap is too short to reuse the car.
        (86_400, 0.00125, point_a, point_a),
        (86_405, 30, point_a, point_a),
        (86_406, 1e-9, point_a, point_a),
        (90_000, 0, point_a, point_a),
    )
    plan = minimum_fleet_plan(spark, write_tables(tmp_path, trip_lines=lines)).drop(
        "trip_date"
    )
    expected = [
        (1, 1, 0.0),
        (2, 2, 0.0),
        (3, 1, km((37.61, -122.4), point_a)),
        (4, 2, km(point_a, point_b)),
    ]
    assert_same_rows(plan, [*expected, (5, 5, 0.0), (6, 6, 0.0), (7, 5, 0.0)])


def test_fleet_size_is_optimal_for_edge_case_and_empty_tables(spark, odd_dir, tmp_path):
    assert validate_plan_and_count_cars(spark, odd_dir) == min_fleet_size(
        run_duckdb_query(odd_dir, TRIPS_SQL)
    )
    assert validate_plan_and_count_cars(spark, write_tables(tmp_path)) == 0


def test_fleet_size_is_within_one_percent_of_optimal_for_skewed_date(
    spark, tmp_path, limit_groups
):
    def random_point():
        return round(rng.gauss(37.75, 0.03), 5), round(rng.gauss(-122.42, 0.03), 5)

    rng = Random(1)
    starts = [int(rng.triangular(0, 86_399, 60_000)) for _ in range(6000)]
    lines = make_trip_lines(
        *(
            (start, rng.uniform(0.05, 0.6), random_point(), random_point())
            for start in [*starts, -5000, -100]
        )
    )
    data_dir = write_tables(tmp_path, trip_lines=lines)
    quiet_day_trips, busy_day_trips = (trips := run_duckdb_query(data_dir, TRIPS_SQL))[
        :2
    ], trips[2:]
    ends, starts = (
        GpsFixes(
            *np.array(
                [(trip[time_index], *trip[time_index + 1]) for trip in busy_day_trips]
            ).T
        )
        for time_index in (4, 2)
    )
    optimal_size = (
        min_fleet_size(quiet_day_trips) + (match_successors(ends, starts, 25) < 0).sum()
    )
    limit_groups(2000)
    assert (
        optimal_size
        <= validate_plan_and_count_cars(spark, data_dir)
        <= 1.01 * optimal_size
    )
