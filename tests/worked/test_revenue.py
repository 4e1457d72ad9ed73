from datetime import date, timedelta

from farelane.plans.revenue import fares as fare_queries
from farelane.plans.revenue import over_time, what_if
from tests.brute_force import km
from tests.comparing import assert_same_rows
from tests.odd_tables import AIRPORT, Move, at, make_moves
from tests.worked.town import (
    FAR_FROM_AIRPORT,
    AIRPORT_RAMP,
    STEP_KM,
    calculate_expected_revenue,
    feed,
    create_trip_lines_table,
    make_airport_trip,
    north,
    offset_from_airport,
    table,
    format_trip_line,
)

NON_AIRPORT_FLAGS = "true,false,false"
# A route far east of the airport whose first move heads directly towards it.
ROUTE_ALIGNED_WITH_AIRPORT = (
    offset_from_airport(0, 30),
    offset_from_airport(0, 29),
    offset_from_airport(1, 30),
)


def calculate_route_fare(*points):
    return 3.25 + 1.79 * sum(map(km, points, points[1:]))


def test_airport_daily_revenue(spark):
    qualifying_moves = [
        *make_airport_trip(1, 2),
        *make_airport_trip(2, 3, begins=5370),
        *make_airport_trip(3, 1, begins=5400),
    ]
    round_trip = make_airport_trip(4, 0)
    due_north = make_moves(5, AIRPORT, offset_from_airport(1))
    too_fast = make_moves(6, AIRPORT, FAR_FROM_AIRPORT)
    tables = feed(
        spark,
        *qualifying_moves,
        *round_trip,
        *due_north,
        *too_fast,
        Move(7, 0, AIRPORT, 60, AIRPORT_RAMP, end_status="E"),
    )
    expected = [
        (date(2023, 3, 11), 2, 16.45195999331513),
        (date(2023, 3, 12), 1, 5.240391998663026),
    ]
    assert_same_rows(fare_queries.airport_daily_revenue(spark, tables), expected)


def test_airport_trip_fares(spark):
    moves = [
        *make_airport_trip(1, 2),
        *make_moves(2, offset_from_airport(3), AIRPORT_RAMP, AIRPORT),
        *make_airport_trip(3, 0),
        *make_moves(4, *ROUTE_ALIGNED_WITH_AIRPORT),
    ]
    assert_same_rows(
        fare_queries.airport_trip_fares(
            spark, feed(spark, *moves, *make_moves(5, north(0), north(1)))
        ),
        [
            (1, 1, at(0), 2 * STEP_KM, calculate_expected_revenue(2), "from"),
            (3, 2, at(0), 3 * STEP_KM, calculate_expected_revenue(3), "to"),
            (5, 3, at(0), 0.0, 3.25, "within"),
            (7, 4, at(0), STEP_KM, calculate_expected_revenue(1), "passing"),
        ],
    )


def test_airport_filter_funnel(spark):
    dropped_lines = [
        "noise",
        *(
            format_trip_line(flags=flags)
            for flags in ("yes,false,true", "true,TRUE,true", NON_AIRPORT_FLAGS)
        ),
    ]
    tables = create_trip_lines_table(
        spark,
        *dropped_lines,
        format_trip_line(steps=0),
        *[format_trip_line(steps=2)] * 2,
    )
    assert_same_rows(
        fare_queries.airport_filter_funnel(spark, tables),
        [
            (1, "read", 7, 0, None),
            (2, "valid", 6, 1, calculate_expected_revenue(1, 1, 1, 0, 2, 2)),
            (3, "full", 5, 1, calculate_expected_revenue(1, 1, 0, 2, 2)),
            (4, "not_too_fast", 4, 1, calculate_expected_revenue(1, 0, 2, 2)),
            (5, "near_airport", 3, 1, calculate_expected_revenue(0, 2, 2)),
            (6, "moved", 2, 1, calculate_expected_revenue(2, 2)),
        ],
    )


def test_airport_share_by_week_hour(spark):
    sunday_lines = [
        format_trip_line("2022-03-13 23:59:59", 0),
        format_trip_line("2022-03-20 23:00:00", 2, flags=NON_AIRPORT_FLAGS),
    ]
    monday_lines = [
        format_trip_line("2022-03-14 00:00:00", flags=flags)
        for flags in (NON_AIRPORT_FLAGS, "true,true,true")
    ]
    assert_same_rows(
        fare_queries.airport_share_by_week_hour(
            spark, create_trip_lines_table(spark, *sunday_lines, *monday_lines)
        ),
        [
            (
                7,
                23,
                2,
                calculate_expected_revenue(0, 2),
                1,
                3.25,
                3.25 / calculate_expected_revenue(0, 2),
            ),
            (1, 0, 1, calculate_expected_revenue(1), 0, 0.0, 0.0),
        ],
    )


def test_top_airport_taxis(spark):
    march_lines = [format_trip_line(taxi_id=taxi_id) for taxi_id in (*range(1, 13), 12)]
    expected = [
        ("2022-03", 1, 12, 2, calculate_expected_revenue(1, 1), 2 / 13),
        ("2022-04", 1, 1, 1, calculate_expected_revenue(1), 1.0),
    ]
    expected += [
        ("2022-03", taxi_id + 1, taxi_id, 1, calculate_expected_revenue(1), 1 / 13)
        for taxi_id in range(1, 10)
    ]
    tables = create_trip_lines_table(
        spark,
        *march_lines,
        format_trip_line(steps=0),
        format_trip_line("2022-04-01 00:00:00"),
    )
    assert_same_rows(fare_queries.top_airport_taxis(spark, tables), expected)


def test_airport_revenue_rollup(spark):
    trips = [
        ("2022-12-30", 1, 1),
        ("2022-12-31", 2, 1),
        ("2023-01-01", 3, 2),
        ("2023-01-02", 0, 3),
    ]
    tables = create_trip_lines_table(
        spark,
        *(
            format_trip_line(f"{day} 12:00:00", steps, taxi_id)
            for day, steps, taxi_id in trips
        ),
    )
    assert_same_rows(
        over_time.airport_revenue_rollup(spark, tables),
        [
            ("day", "2022-12-30", 1, 1, calculate_expected_revenue(1)),
            ("day", "2022-12-31", 1, 1, calculate_expected_revenue(2)),
            ("day", "2023-01-01", 1, 1, calculate_expected_revenue(3)),
            ("month", "2022-12", 2, 1, calculate_expected_revenue(1, 2)),
            ("month", "2023-01", 1, 1, calculate_expected_revenue(3)),
            ("year", "2022", 2, 1, calculate_expected_revenue(1, 2)),
            ("year", "2023", 1, 1, calculate_expected_revenue(3)),
            ("all", "all", 3, 2, calculate_expected_revenue(1, 2, 3)),
        ],
    )


def test_airport_revenue_trend(spark):
    first_day_revenue = calculate_expected_revenue(1)
    last_day_revenue = calculate_expected_revenue(2, 2)
    tables = create_trip_lines_table(
        spark,
        format_trip_line("2022-01-30 12:00:00"),
        *[format_trip_line("2022-02-06 12:00:00", 2)] * 2,
    )
    assert_same_rows(
        over_time.airport_revenue_trend(spark, tables),
        [
            (
                date(2022, 1, 30),
                1,
                first_day_revenue,
                first_day_revenue,
                first_day_revenue,
                None,
            ),
            (date(2022, 1, 31), 0, 0.0, first_day_revenue / 2, first_day_revenue, None),
            *(
                (date(2022, 2, day), 0, 0.0, first_day_revenue / (day + 2), 0.0, None)
                for day in range(1, 6)
            ),
            (
                date(2022, 2, 6),
                2,
                last_day_revenue,
                last_day_revenue / 7,
                last_day_revenue,
                first_day_revenue,
            ),
        ],
    )


def test_unusual_revenue_days(spark):
    # For each of the last three Mondays, the baseline (fourth smallest of the previous eight Mondays) is 3 trips.
    monday_trip_counts = [3, 3, 3, 3, 3, 3, 3, 20, 7, 1, 5]
    week_offsets = [
        week
        for week, trip_count in enumerate(monday_trip_counts)
        for _ in range(trip_count)
    ]
    trip_dates = [date(2022, 1, 3) + timedelta(weeks=week) for week in week_offsets]
    tables = create_trip_lines_table(
        spark,
        *(
            format_trip_line(f"{day} 12:00:00")
            for day in [*trip_dates, date(2022, 3, 8)]
        ),
    )
    assert_same_rows(
        over_time.unusual_revenue_days(spark, tables),
        [
            (
                date(2022, 2, 28),
                7 * calculate_expected_revenue(1),
                3 * calculate_expected_revenue(1),
                "high",
            ),
            (
                date(2022, 3, 7),
                calculate_expected_revenue(1),
                3 * calculate_expected_revenue(1),
                "low",
            ),
        ],
    )


def test_airport_rule_sensitivity(spark):
    valid_route, partly_speeding_route = (
        (AIRPORT, AIRPORT_RAMP, offset_from_airport(steps)) for steps in (2, 10)
    )
    tables = feed(
        spark,
        *make_moves(1, *valid_route),
        *make_moves(2, *partly_speeding_route),
        *make_moves(3, *ROUTE_ALIGNED_WITH_AIRPORT),
    )
    assert_same_rows(
        what_if.airport_rule_sensitivity(spark, tables),
        [
            ("all", "line", "straight", 3, calculate_expected_revenue(2, 10, 1)),
            (
                "all",
                "line",
                "path",
                3,
                calculate_route_fare(*valid_route)
                + calculate_route_fare(*partly_speeding_route)
                + calculate_route_fare(*ROUTE_ALIGNED_WITH_AIRPORT),
            ),
            ("all", "stretch", "straight", 2, calculate_expected_revenue(2, 10)),
            (
                "all",
                "stretch",
                "path",
                2,
                calculate_route_fare(*valid_route)
                + calculate_route_fare(*partly_speeding_route),
            ),
            ("any", "line", "straight", 2, calculate_expected_revenue(2, 1)),
            (
                "any",
                "line",
                "path",
                2,
                calculate_route_fare(*valid_route)
                + calculate_route_fare(*ROUTE_ALIGNED_WITH_AIRPORT),
            ),
            ("any", "stretch", "straight", 1, calculate_expected_revenue(2)),
            ("any", "stretch", "path", 1, calculate_route_fare(*valid_route)),
        ],
    )


def test_airport_threshold_sweep(spark):
    # Eastward moves that pass 333, 1332 and 3330 metres from the airport at 106, 264 and 53 km/h.
    trips = {
        name: (offset_from_airport(y), offset_from_airport(y, x))
        for name, y, x in (("a", 0.3, 2), ("b", 1.2, 5), ("c", 3, 1))
    }
    expected_trips_by_radius = {
        500: ["", "a", "a", "a"],
        1000: ["", "a", "a", "a"],
        2000: ["", "a", "a", "ab"],
        4000: ["c", "ac", "ac", "abc"],
    }
    expected = [
        (
            radius,
            max_kmh,
            len(trip_names),
            sum((calculate_route_fare(*trips[name]) for name in trip_names), 0.0),
        )
        for radius, trips_per_speed_limit in expected_trips_by_radius.items()
        for max_kmh, trip_names in zip((80, 120, 200, 300), trips_per_speed_limit)
    ]
    tables = feed(
        spark,
        *(
            make_moves(taxi_id, *points)[0]
            for taxi_id, points in enumerate(trips.values())
        ),
    )
    assert_same_rows(what_if.airport_threshold_sweep(spark, tables), expected)


def test_status_rule_revenue(spark):
    a, b, c, d = (offset_from_airport(0, steps_east) for steps_east in (0, 1, 3, 6))
    moves = [
        Move(1, 0, a, 60, b, "E", None),
        Move(1, 60, b, 120, c, None, "M"),
        Move(1, 120, c, 180, d, "M", "E"),
    ]
    assert_same_rows(
        what_if.status_rule_revenue(spark, feed(spark, *moves)),
        [
            ("end", 2, 1, 1, calculate_route_fare(a, c)),
            ("start", 2, 1, 1, calculate_route_fare(b, d)),
            ("either", 3, 1, 1, calculate_route_fare(a, d)),
            ("both", 1, 1, 1, calculate_route_fare(b, c)),
        ],
    )


def test_tariff_repricing(spark):
    tariffs = [
        (1, "flat", date(2022, 3, 10), 99.0, 0.0),
        (2, "flat", date(2022, 3, 10), 20.0, 0.0),
        (3, "flat", date(2022, 3, 20), 0.0, 1.0),
        (4, "flat", date(2022, 3, 11), None, 1.0),
        (5, "Flat", date(2023, 1, 1), 1.0, 1.0),
        (6, "draft", None, 1.0, 1.0),
    ]
    lines = [
        format_trip_line(f"2022-03-{day} 00:00:00", steps)
        for day, steps in (("09", 1), (10, 0), (19, 1), (20, 2))
    ]
    assert_same_rows(
        what_if.tariff_repricing(
            spark,
            create_trip_lines_table(spark, *lines) | table(spark, "tariffs", tariffs),
        ),
        [
            (
                "flat",
                "2022-03",
                3,
                1,
                20 + 20 + 2 * STEP_KM,
                calculate_expected_revenue(0, 1, 2),
            ),
            ("Flat", "2022-03", 0, 4, 0.0, 0.0),
        ],
    )
