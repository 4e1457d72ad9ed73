import math
from datetime import date

from farelane.plans.feed import quality
from farelane.plans.ingest.loads import segment_deduplication
from farelane.plans.trips.building import endpoint_components
from tests.comparing import assert_same_rows
from tests.odd_tables import Move, at, make_moves
from tests.worked.town import STEP_KM, feed, north

SAMPLE_MOVE = Move(1, 0, north(0), 60, north(1))


def test_feed_quality_by_taxi(spark):
    moves = [
        SAMPLE_MOVE._replace(ends=0),
        SAMPLE_MOVE._replace(ends=-5, end_status="e"),
        SAMPLE_MOVE._replace(end=north(0), end_status=None),
        SAMPLE_MOVE._replace(end=(91.0, 0.0), end_status="odd"),
        SAMPLE_MOVE._replace(taxi_id=None),
    ]
    expected = [(1, 4, 1, 1, 1, 1, 1, 2), (None, 1, 1, 0, 0, 0, 0, 0)]
    assert_same_rows(quality.feed_quality_by_taxi(spark, feed(spark, *moves)), expected)


def test_feed_arrival_delay(spark):
    # The fourth segment ends on the next date but arrives before the third; the first two arrive at the same time.
    moves = [
        SAMPLE_MOVE._replace(ends=end_seconds, delay=delay)
        for end_seconds, delay in ((60, 60.5), (120, 0.5), (180, 9000), (5400, -1))
    ]
    assert_same_rows(
        quality.feed_arrival_delay(
            spark, feed(spark, *moves, SAMPLE_MOVE._replace(taxi_id=2, delay=700))
        ),
        [
            (date(2023, 3, 11), 4, 60.5, 9000.0, 9000.0, 1),
            (date(2023, 3, 12), 1, -1.0, -1.0, -1.0, 0),
        ],
    )


def test_track_breaks(spark):
    moves = [
        *[SAMPLE_MOVE] * 2,
        Move(1, 60, north(1), 120, north(2), "E", "E"),
        Move(1, 120, north(4), 180, north(5)),
        Move(1, 200, north(5), 260, north(6)),
        Move(2, 999, north(0), 1059, north(1)),
    ]
    assert_same_rows(
        quality.track_breaks(spark, feed(spark, *moves)),
        [
            (2, 1, 1, "overlap", -60.0, STEP_KM),
            (4, 3, 1, "jump", 0.0, 2 * STEP_KM),
            (5, 4, 1, "gap", 20.0, 0.0),
        ],
    )


def test_shared_taxi_ids(spark):
    # Three steps are 3.336 km, just over the maximum plausible distance for one minute of driving.
    positions = [
        (1, 0, 0),
        (1, 59, 3),
        (1, 60, 9),
        (1, 130, 0),
        (1, 140, 5),
        (2, 0, 0),
        (2, 30, 2.99),
    ]
    moves = [
        Move(taxi_id, start_seconds, north(steps), start_seconds + 60, north(steps))
        for taxi_id, start_seconds, steps in positions
    ]
    assert_same_rows(
        quality.shared_taxi_ids(spark, feed(spark, *moves)), [(1, 3, 2, at(0), at(120))]
    )


def test_gps_spike_repair(spark):
    spike_out, spike_return, second_spike_out = make_moves(
        1, north(0), north(50), north(1), north(51)
    )
    one_way_moves = make_moves(2, north(0), north(50), north(100))
    assert_same_rows(
        quality.gps_spike_repair(
            spark,
            feed(
                spark,
                spike_out,
                spike_return._replace(end_status="E"),
                second_spike_out,
                *one_way_moves
            ),
        ),
        [
            (1, 1, at(0), at(120), STEP_KM, False, True),
            (3, 1, at(120), at(180), 50 * STEP_KM, True, False),
            (4, 2, at(0), at(60), 50 * STEP_KM, True, False),
            (5, 2, at(60), at(120), 50 * STEP_KM, True, False),
        ],
    )


def test_segment_deduplication(spark):
    nan_lat_move = SAMPLE_MOVE._replace(end=(math.nan, 0.0))
    null_lat_move = SAMPLE_MOVE._replace(end=(None, 0.0))
    moves = [
        SAMPLE_MOVE._replace(delay=9),
        SAMPLE_MOVE,
        SAMPLE_MOVE,
        SAMPLE_MOVE._replace(end_status="M "),
        nan_lat_move,
        nan_lat_move,
        null_lat_move,
    ]
    assert_same_rows(
        segment_deduplication(spark, feed(spark, *moves)),
        [
            (2, 1, at(62), 3, at(69)),
            (4, 1, at(62), 1, at(62)),
            (5, 1, at(62), 2, at(62)),
            (7, 1, at(62), 1, at(62)),
        ],
    )


def test_endpoint_components(spark):
    connected_move = Move(1, -999, north(1), -939, north(2))
    same_start_move = SAMPLE_MOVE._replace(end=north(-1))
    moves = [
        same_start_move,
        connected_move,
        SAMPLE_MOVE,
        SAMPLE_MOVE,
        connected_move._replace(end_status="E"),
        connected_move._replace(taxi_id=2),
    ]
    assert_same_rows(
        endpoint_components(spark, feed(spark, *moves)),
        [
            (1, 1, 1, 1),
            (2, 1, 2, 3),
            (3, 1, 2, 3),
            (4, 1, 2, 3),
            (5, 1, 5, 1),
            (6, 2, 6, 1),
        ],
    )
