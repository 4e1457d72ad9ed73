from datetime import date

from farelane.plans.fleet import activity, dispatch
from tests.comparing import assert_same_rows
from tests.odd_tables import AIRPORT, Move, at
from tests.worked.town import (
    FAR_FROM_AIRPORT,
    STEP_KM,
    feed,
    create_trip_lines_table,
    north,
    offset_from_airport,
    format_trip_line,
)


def make_stationary_move(taxi_id, end_seconds, position, statuses="MM"):
    """Return a one-minute stationary move that ends at the given time."""
    return Move(taxi_id, end_seconds - 60, position, end_seconds, position, *statuses)


def test_taxi_daily_utilisation(spark):
    spans_midnight = Move(1, 5310, north(0), 5670, north(4))
    ends_at_midnight = Move(2, 5220, north(0), 5400, north(1), "E", "E")
    too_long = Move(3, 0, north(0), 601, north(1))
    tables = feed(
        spark,
        spans_midnight,
        ends_at_midnight._replace(taxi_id=1),
        ends_at_midnight,
        too_long,
    )
    assert_same_rows(
        activity.taxi_daily_utilisation(spark, tables),
        [
            (1, date(2023, 3, 11), 0.025, 0.05, STEP_KM, STEP_KM, 1 / 3),
            (1, date(2023, 3, 12), 0.075, 0.0, 3 * STEP_KM, 0.0, 1.0),
            (2, date(2023, 3, 11), 0.0, 0.05, 0.0, STEP_KM, 0.0),
        ],
    )


def test_taxi_shifts(spark):
    moves = [
        Move(1, 0, north(0), 600, north(1), "E", "M"),
        Move(1, 10, north(1), 70, north(3), "E", "E"),
        Move(1, 7800, north(3), 7860, north(4)),
        Move(1, 9000, north(4), 9060, FAR_FROM_AIRPORT),
        Move(1, 15_061, north(4), 15_121, north(5), "E", "E"),
    ]
    assert_same_rows(
        activity.taxi_shifts(spark, feed(spark, *moves)),
        [
            (1, at(0), at(7860), 3, 1, 4 * STEP_KM, 2 * STEP_KM),
            (1, at(15_061), at(15_121), 1, 0, STEP_KM, 0.0),
        ],
    )


def test_airport_visits(spark):
    moves = [
        Move(1, 0, offset_from_airport(2), 60, AIRPORT, "M", "E"),
        make_stationary_move(1, 1920, AIRPORT, "EE"),
        make_stationary_move(1, 3781, AIRPORT, "EM"),
        Move(1, 3781, AIRPORT, 3841, offset_from_airport(1)),
        Move(1, 3841, offset_from_airport(1), 3901, AIRPORT),
    ]
    assert_same_rows(
        activity.airport_visits(spark, feed(spark, *moves)),
        [
            (1, 1, at(60), at(1920), 2, True, False),
            (3, 1, at(3781), at(3781), 1, False, True),
            (5, 1, at(3901), at(3901), 1, True, True),
        ],
    )


def test_fleet_position_snapshots(spark):
    moves = [
        Move(1, 0, north(0), 600, north(4)),
        Move(1, 270, north(8), 390, north(12), "E", "E"),
        make_stationary_move(2, 300, FAR_FROM_AIRPORT),
    ]
    assert_same_rows(
        activity.fleet_position_snapshots(spark, feed(spark, *moves)),
        [(1, at(0), 1, *north(0), True), (1, at(300), 2, *north(9), False)],
    )


def test_fleet_peak_occupancy(spark):
    # The hour boundary is at 1800 s. Taxi 1 is occupied from 1200 to 2160; taxi 3's interval starts as taxi 2's ends, at 1500.
    intervals = [
        (1, 1200, 1700),
        (1, 1200, 1700),
        (1, 1600, 2160),
        (2, 1380, 1500),
        (3, 1500, 1680),
    ]
    moves = [
        Move(taxi_id, start_seconds, north(0), end_seconds, north(1))
        for taxi_id, start_seconds, end_seconds in intervals
    ]
    assert_same_rows(
        activity.fleet_peak_occupancy(
            spark,
            feed(spark, *moves, make_stationary_move(4, 1450, FAR_FROM_AIRPORT, "EE")),
        ),
        [(at(-1800), 2, at(1380), 0.25), (at(1800), 1, at(1800), 0.1)],
    )


def test_time_to_next_fare(spark):
    dropoffs = [
        make_stationary_move(taxi_id, 0, north(0), "ME") for taxi_id in (1, 2, 3)
    ] + [make_stationary_move(4, 0, north(1), "ME")]
    pickups = [(1, 0, 9), (1, 300, 5), (1, 400, 1), (2, 14_400, 2), (3, 14_401, 1)]
    tables = feed(
        spark,
        *dropoffs,
        *(
            make_stationary_move(taxi_id, end_seconds, north(steps), "EM")
            for taxi_id, end_seconds, steps in pickups
        ),
    )
    assert_same_rows(
        dispatch.time_to_next_fare(spark, tables),
        [("3770:-12241", 3, 2, 300.0, 2 * STEP_KM), ("3771:-12241", 1, 0, None, None)],
    )


def test_nearest_empty_taxi(spark):
    pickups = [
        make_stationary_move(1, 0, north(0), "EM"),
        make_stationary_move(2, 0, north(5), "EM"),
    ]
    same_taxi_or_outside_window = [
        make_stationary_move(taxi_id, end_seconds, north(0), "EE")
        for taxi_id, end_seconds in ((1, 0), (3, -121), (4, 1))
    ]
    tied_candidates = [
        make_stationary_move(6, -120, north(2), "EE"),
        make_stationary_move(5, 0, north(-2), "EE"),
    ]
    assert_same_rows(
        dispatch.nearest_empty_taxi(
            spark, feed(spark, *pickups, *same_taxi_or_outside_window, *tied_candidates)
        ),
        [(1, 1, 6, 6, 2 * STEP_KM), (2, 2, None, None, None)],
    )


def test_shareable_airport_trips(spark):
    trips = [
        (1, "00:00", 0),
        (2, "15:00", 1),
        (1, "30:00", 2),
        (1, "00:01", 0),
        (3, "45:01", 2),
        (4, "00:00", -2),
    ]
    lines = [
        format_trip_line(
            f"2022-03-13 08:{minute_second}", steps, taxi_id, start=AIRPORT
        )
        for taxi_id, minute_second, steps in trips
    ]
    assert_same_rows(
        dispatch.shareable_airport_trips(
            spark,
            create_trip_lines_table(
                spark, *lines, format_trip_line("2022-03-13 08:00:00", 0, 5)
            ),
        ),
        [
            (1, 1, 2, 900),
            (2, 3, 4, 899),
            (3, 1, 2, 900),
            (4, 1, 2, 899),
            (5, 0, None, None),
            (6, 0, None, None),
        ],
    )
