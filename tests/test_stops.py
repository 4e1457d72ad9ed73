"""Test stop detection against hand-computed examples and, for long tracks, against the reference SQL."""

from random import Random

import pytest

from farelane.plans.fleet.activity import taxi_stops
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import Move, at, make_moves, make_feed_rows, write_tables
from tests.worked.town import feed


def metres(north):
    return 37.7 + north / 111_195, -122.4


def test_stops_match_hand_computed_example(spark):
    moves = [
        # The first anchor's run is too short, but the second anchor's run includes the GPS fix that ended the first.
        *make_moves(1, *map(metres, [0, 60, 90, 150, 100, 20, 60, 170, 170])),
        # A 600-second gap continues a stop and a 601-second gap ends it. Exactly 300 seconds qualifies as a stop.
        Move(2, 0, metres(0), 10, metres(0)),
        Move(2, 610, metres(0), 620, metres(0), end_status="E"),
        Move(2, 1221, metres(0), 1521, metres(99)),
        # An anchor segment longer than 100 metres starts no run, and duplicate segments are counted.
        Move(3, 0, metres(0), 400, metres(101)),
        *[Move(3, 400, metres(500), 800, metres(500))] * 2,
        Move(3, 410, metres(500), 420, metres(500)),
        Move(4, 0, metres(0), 299.5, metres(0)),
    ]
    expected = [
        (2, 1, at(60), *metres(60), at(360), 5, 5),
        (9, 2, at(0), *metres(0), at(620), 2, 1),
        (11, 2, at(1221), *metres(0), at(1521), 1, 1),
        (13, 3, at(400), *metres(500), at(800), 3, 3),
    ]
    assert_same_rows(taxi_stops(spark, feed(spark, *moves)), expected)


@pytest.mark.parametrize("limit", [40, 10_000])
def test_stops_match_sql_for_slow_moving_and_stationary_taxis(
    spark, tmp_path, limit_groups, limit
):
    rng, moves = Random(1), []
    for taxi_id in range(30):
        jitter = rng.choice([10, 40, 70])
        moves += make_moves(
            taxi_id,
            *(
                metres(step * taxi_id % 900 + rng.uniform(0, jitter))
                for step in range(110)
            ),
        )
    moves += [
        Move(31, 0, metres(north), 60, metres(north)) for north in [0] * 60 + [90] * 60
    ]
    moves += [Move(31, 60, metres(150), 400, metres(150))]
    moves += make_moves(32, (90.0, 0.0), *[(89.9996, 179.0), (89.9996, -179.0)] * 4)
    data_dir = write_tables(tmp_path, gps_segments=make_feed_rows(moves))
    limit_groups(limit)
    assert_matches_sql(taxi_stops(spark, data_dir), "taxi_stops", data_dir)
