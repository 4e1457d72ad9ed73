"""Compare the consolidated trip history with a pure-Python reference that ranks all candidates. All data is synthetic."""

from collections import defaultdict
from datetime import datetime, timedelta

from farelane.jobs.trip_history import consolidate_trips
from farelane.plans.statements import load_query_sql
from farelane.plans.trips.building import trip_history_consolidation
from farelane.sources.ride_files import parse_timed_rides
from farelane.sources.tables import load_archived_trips, load_segments, load_table
from tests.brute_force import Leg, km, linked_trips
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.odd_tables import (
    VALID_RIDE_LINE,
    at,
    make_moves,
    make_feed_rows,
    make_edge_case_tables,
    replace_field,
    write_tables,
)

OCCUPIED_RECORDS_SQL = "SELECT taxi_id, is_full, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon FROM ({}) WHERE is_full"
ARCHIVED_TRIPS_SQL = """
    SELECT taxi_id, start_ts, start_lat, start_lon, end_lat, end_lon, hours, line_id, too_fast, near_airport
    FROM filed_trips WHERE is_full
"""
RIDES_SQL = """
    SELECT * FROM (
        SELECT id, fields[2], fields[5], numbers[3], numbers[4], numbers[6], numbers[7] FROM line_fields
        WHERE kind = 'ride' AND regexp_full_match(fields[2] || ' ' || fields[5], '[0-9]{1,10} [0-9]{1,10}')
    )
    WHERE COLUMNS(*) IS NOT NULL
"""
EPOCH = datetime(1970, 1, 1)


def reference_trip_history(data_dir):
    candidates_by_key = defaultdict(list)
    for trip in linked_trips(
        run_duckdb_query(
            data_dir,
            OCCUPIED_RECORDS_SQL.format(load_query_sql("segment_archive_upsert")),
        )
    ):
        candidates_by_key[(trip.taxi_id, trip.legs[0].start_ts, *trip.ends())].append(
            (2, trip.hours(), 0, *trip.flags())
        )
    for row in run_duckdb_query(data_dir, ARCHIVED_TRIPS_SQL):
        candidates_by_key[row[:6]].append((1, *row[6:]))
    for taxi_id, start_epoch, end_epoch, *coords in run_duckdb_query(
        data_dir, RIDES_SQL
    ):
        leg = Leg(
            *(
                EPOCH + timedelta(seconds=int(epoch_seconds))
                for epoch_seconds in (start_epoch, end_epoch)
            ),
            coords[:2],
            coords[2:],
        )
        candidates_by_key[(taxi_id, leg.start_ts, *coords)].append(
            (0, leg.hours(), 0, leg.too_fast(), leg.near_airport())
        )
    for key, candidates in candidates_by_key.items():
        (source_priority, hours, _, too_fast, near_airport), distance_km = max(
            candidates
        ), km(key[2:4], key[4:])
        origin = ["rides", "filed", "tracks"][source_priority]
        fare = None if too_fast else 3.25 + 1.79 * distance_km
        yield *key, origin, hours, too_fast, near_airport, distance_km, fare, len(
            candidates
        )


def test_deduplicates_trips_keeping_highest_ranked_candidate(spark, tmp_path):
    tables = make_edge_case_tables()
    start_epoch = int((at(0) - EPOCH).total_seconds())
    # Taxi 70 appears in all three sources, 71 in two, and 72 only in the ride files.
    feed_rows = make_feed_rows(make_moves(70, (0.0, 0.0), (0.01, 0.0), (0.02, 0.0)))
    tables["gps_segments"] += [
        (20_000 + segment_id, *row) for segment_id, *row in feed_rows
    ]
    archived_trips = [
        (70, 9, "false"),
        (71, 2, "true"),
        (71, 2, "false"),
        (71, 1, "true"),
    ]
    tables["trip_lines"] += [
        (
            line_id,
            "file",
            f"{taxi_id},{hours},-0.0,0,2e-2,0,true,{too_fast},true,{at(0)}",
        )
        for line_id, (taxi_id, hours, too_fast) in enumerate(
            archived_trips, start=20_000
        )
    ]
    ride_durations = [(70, 99_999), (71, 99_999), (72, 1), (72, 1800)]
    ride_lines = [
        f"+{taxi_id} {start_epoch} 0 -0 {start_epoch + duration} .02 0"
        for taxi_id, duration in ride_durations
    ]
    edge_case_timestamps = [
        "",
        "NULL",
        "-1",
        "+1",
        "1.0",
        "0",
        "9999999999",
        "00000000001",
        "٧",
    ]
    ride_lines += [
        replace_field(VALID_RIDE_LINE, field_index, value, " ")
        for field_index in (1, 4)
        for value in edge_case_timestamps
    ]
    tables["trip_end_lines"] += [("file", line) for line in ride_lines]

    data_dir = write_tables(tmp_path, **tables)
    history_df = trip_history_consolidation(spark, data_dir)
    assert_same_rows(history_df, reference_trip_history(data_dir))
    seeded_trips_df = history_df.filter("taxi_id BETWEEN 70 AND 72").select(
        "taxi_id", "origin", "hours", "too_fast", "copies"
    )
    expected = [
        (70, "tracks", 1 / 30, False, 3),
        (71, "filed", 2.0, False, 4),
        (72, "rides", 0.5, False, 2),
    ]
    assert_same_rows(seeded_trips_df, expected)


def test_rerun_overwrites_previous_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, trip_end_lines=[("file", VALID_RIDE_LINE)])
    output_path = str(tmp_path / "history")
    rides_df = parse_timed_rides(load_table(spark, data_dir, "trip_end_lines"))
    for row_count in (1, 0):
        consolidate_trips(
            load_segments(spark, data_dir),
            load_archived_trips(spark, data_dir),
            rides_df.limit(row_count),
            output_path,
        )
        assert spark.read.parquet(output_path).count() == row_count
