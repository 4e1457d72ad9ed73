from farelane.plans.areas import demand, traffic
from farelane.plans.trips.routes import airport_corridors, trip_detours
from tests.comparing import assert_same_rows
from tests.odd_tables import AIRPORT, Move, make_moves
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


def test_pickup_hotspots(spark):
    def make_status_change(steps, statuses, end_seconds=0):
        return Move(1, end_seconds - 60, north(0), end_seconds, north(steps), *statuses)

    pickups = [make_status_change(steps, "EM") for steps in range(11)] + [
        make_status_change(10, "EM", 86_400),
        make_status_change(0, "EM", 1800),
    ]
    expected = [(22, 1, "3780:-12241", 2, 1, 2 / 12), (23, 1, "3770:-12241", 1, 0, 1.0)]
    expected += [
        (22, steps + 2, f"377{steps}:-12241", 1, 0, 1 / 12) for steps in range(9)
    ]
    assert_same_rows(
        demand.pickup_hotspots(
            spark,
            feed(
                spark,
                *pickups,
                make_status_change(10, "ME"),
                make_status_change(20, "ME"),
            ),
        ),
        expected,
    )


def test_pickup_density_clusters(spark):
    # Three diagonally adjacent dense cells, then a cell below the density threshold, then an isolated dense cell.
    cell_offsets = [0] * 3 + [1] * 4 + [2] * 3 + [3] * 2 + [4] * 5
    start_points = [
        (37.7005 + offset / 1000, -122.4005 - offset / 1000) for offset in cell_offsets
    ]
    assert_same_rows(
        demand.pickup_density_clusters(
            spark,
            create_trip_lines_table(
                spark, *(format_trip_line(start=start) for start in start_points)
            ),
        ),
        [
            ("37700:-122401", 3, "37700:-122401", 3, 10),
            ("37701:-122402", 4, "37700:-122401", 3, 10),
            ("37702:-122403", 3, "37700:-122401", 3, 10),
            ("37704:-122405", 5, "37704:-122405", 1, 5),
        ],
    )


def test_place_revenue(spark):
    places = [
        (1, "beside both", None, north(0.5)[0], north(0)[1] + 0.009, None),
        (2, "too narrow", None, north(0.5)[0], north(0)[1] + 0.009, 0.008),
        (3, "at the far end", None, *north(2), 0.0),
        (4, "further along the line", None, *north(4), 0.01),
        (5, "nowhere", None, None, 0.0, 999.0),
        (6, "negative", None, *north(1), -1.0),
    ]
    moves = [
        *make_moves(1, north(0), north(1), north(2)),
        *make_moves(1, north(0), north(1), north(0), begins=900),
    ]
    tables = feed(spark, *moves, Move(2, 0, north(0), 60, north(2), "E", "E")) | table(
        spark, "places", places
    )
    expected = [
        (1, "beside both", 2, 1, calculate_expected_revenue(2, 0)),
        (3, "at the far end", 1, 1, calculate_expected_revenue(2)),
    ]
    expected += [(*places[place_id - 1][:2], 0, 0, 0.0) for place_id in (2, 4, 5, 6)]
    assert_same_rows(demand.place_revenue(spark, tables), expected)


def test_zone_flow_revenue(spark):
    def make_polygon(*vertices):
        return [
            {"lat": north(steps_north)[0], "lon": north(0)[1] + steps_east / 100}
            for steps_north, steps_east in vertices
        ]

    # Zone 7 is C-shaped: it contains steps 0 and 2 but not step 1. Zone 3 contains steps 2 and 3.
    c_shape = make_polygon(
        (-0.5, 1),
        (-0.5, -2),
        (2.5, -2),
        (2.5, 1),
        (1.5, 1),
        (1.5, -1),
        (0.5, -1),
        (0.5, 1),
    )
    triangle = make_polygon((1.8, -1), (1.8, 1), (4, 0))
    degenerate_polygon = make_polygon((-9, 0), (9, 0))
    zones = [
        (7, "C", c_shape),
        (3, None, triangle),
        (1, "line", degenerate_polygon),
        (2, "", None),
    ]
    lines = [
        format_trip_line(steps=1),
        format_trip_line(steps=2),
        format_trip_line(steps=3, flags="true,false,false"),
    ]
    lines += [
        format_trip_line(steps=9, start=north(1)),
        format_trip_line(flags="false,false,true"),
    ]
    assert_same_rows(
        demand.zone_flow_revenue(
            spark,
            create_trip_lines_table(spark, *lines) | table(spark, "city_zones", zones),
        ),
        [
            (
                7,
                None,
                1,
                calculate_expected_revenue(1),
                1,
                calculate_expected_revenue(1),
            ),
            (
                7,
                3,
                2,
                calculate_expected_revenue(2, 3),
                1,
                calculate_expected_revenue(2),
            ),
            (
                None,
                None,
                1,
                calculate_expected_revenue(8),
                1,
                calculate_expected_revenue(8),
            ),
        ],
    )


def test_speed_map(spark):
    # Speeds are 0, 10, 20 and 60 steps per hour before 23:00, and 30 steps per hour after.
    move_specs = [
        (0, 360, 0),
        (0, 360, 1),
        (0, 360, 2),
        (0, 120, 2),
        (1800, 120, 1),
        (0, 601, 1),
    ]
    tables = feed(
        spark,
        *(
            Move(1, start_seconds, north(0), start_seconds + duration, north(steps))
            for start_seconds, duration, steps in move_specs
        ),
    )
    assert_same_rows(
        traffic.speed_map(spark, tables),
        [
            ("3770:-12241", 22, 4, 15 * STEP_KM, 10 * STEP_KM, 60 * STEP_KM),
            ("3770:-12241", 23, 1, 30 * STEP_KM, 30 * STEP_KM, 60 * STEP_KM),
        ],
    )


def test_airport_corridors(spark):
    route = [
        AIRPORT,
        AIRPORT_RAMP,
        offset_from_airport(1),
        offset_from_airport(2),
        offset_from_airport(3),
    ]
    short_trips = [
        move for taxi_id in range(2, 200) for move in make_airport_trip(taxi_id, 0)
    ]
    tables = feed(
        spark,
        *make_moves(1, *route),
        *make_moves(1, *route[:-1], begins=900),
        *short_trips,
    )
    expected = [
        (
            "3762:-12238",
            "3763:-12238",
            "3764:-12238",
            2,
            1,
            calculate_expected_revenue(3, 2),
        )
    ]
    assert_same_rows(airport_corridors(spark, tables), expected)


def test_trip_detours(spark):
    routes = [(0, 2), (0, 2.2, 2), (0, 2.4, 2), (0, 2.6, 2), (0, 2.5, 1), (0, 0.8)]
    moves = [
        move
        for taxi_id, route in enumerate(routes)
        for move in make_moves(taxi_id, *map(north, route))
    ]
    assert_same_rows(
        trip_detours(
            spark,
            feed(
                spark,
                *moves,
                *make_moves(9, north(0), north(1), FAR_FROM_AIRPORT, north(2)),
            ),
        ),
        [
            (1, 0, 2 * STEP_KM, 2.0 * STEP_KM, 4, 2.4 * STEP_KM, False),
            (2, 1, 2 * STEP_KM, 2.4 * STEP_KM, 4, 2.4 * STEP_KM, False),
            (4, 2, 2 * STEP_KM, 2.8 * STEP_KM, 4, 2.4 * STEP_KM, False),
            (6, 3, 2 * STEP_KM, 3.2 * STEP_KM, 4, 2.4 * STEP_KM, True),
            (8, 4, STEP_KM, 4 * STEP_KM, 1, 4 * STEP_KM, False),
        ],
    )


def test_zone_driving_totals(spark):
    def make_polygon(*vertices):
        return [
            (north(steps_north)[0], north(0)[1] + steps_east / 100)
            for steps_north, steps_east in vertices
        ]

    # The route crosses both arms of the U-shaped zone 2, and zone 1 overlaps half of the northern arm.
    u_shape = make_polygon(
        (1, -1), (1, 2), (5, 2), (5, -1), (3, -1), (3, 1), (2, 1), (2, -1)
    )
    polygons = {
        1: make_polygon((4, -1), (6, -1), (6, 1), (4, 1)),
        2: u_shape,
        3: make_polygon((0, 5), (1, 5), (1, 6)),
        4: None,
    }
    zones = table(
        spark,
        "city_zones",
        [(zone_id, None, vertices) for zone_id, vertices in polygons.items()],
    )
    moves = [
        Move(1, 0, north(0), 480, north(8)),
        *[Move(2, 0, north(5.5), 120, north(3.5), "M", "E")] * 2,
        Move(3, 0, north(1.5), 180, north(1.5), "E", "E"),
        Move(4, 0, north(0), 60, north(8)),
    ]
    assert_same_rows(
        traffic.zone_driving_totals(spark, feed(spark, *moves) | zones),
        [
            (1, 2 * STEP_KM, 3 * STEP_KM, 2 / 60, 3 / 60),
            (2, 2 * STEP_KM, STEP_KM, 2 / 60, 4 / 60),
            (3, 0.0, 0.0, 0.0, 0.0),
            (4, 0.0, 0.0, 0.0, 0.0),
            (None, 4 * STEP_KM, 0.0, 4 / 60, 0.0),
        ],
    )
