"""Test that streaming jobs emit results incrementally and keep their state across restarts. All data is synthetic."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelane.cli import main
from farelane.sources.tables import SCHEMAS
from farelane.storage.versioned import VersionedTable
from farelane.streaming.feed import MAX_TIMESTAMP, send_heartbeat
from farelane.streaming.files import DailyRevenue, DistanceHistogram, SegmentIngest
from farelane.streaming.monitors import AirportTraffic, LatestState, SpeedAlerts
from farelane.streaming.sequences import AirportTurnarounds, LiveTrips
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    AIRPORT,
    VALID_RIDE_LINE,
    VALID_SEGMENT_LINE,
    Move,
    make_arrow_table,
    at,
    make_moves,
    make_feed_rows,
    replace_field,
    write_file,
)
from tests.worked.town import calculate_expected_revenue, format_trip_line

A, B, C, D = [(37.7 + step / 100, -122.4) for step in range(4)]
DISTANT_POINT = (38.9, -121.5)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def make_job(spark, landing, tmp_path):
    return lambda job_class: job_class(spark, str(landing), str(tmp_path / "output"))


@pytest.fixture
def deliver(landing):
    """Return a function that writes moves as one feed file. Segment IDs start at 1 and increment across calls."""
    segment_ids = count(1)

    def write_feed_file(*moves):
        rows = [(next(segment_ids), *row[1:]) for row in make_feed_rows(moves)]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["gps_segments"]), landing / "_incoming"
        )
        (landing / "_incoming").rename(landing / f"{rows[0][0]}.parquet")

    return write_feed_file


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that runs a job and fails it after the table write but before the checkpoint commit."""
    original_replace = VersionedTable.replace

    def replace_then_raise(*args):
        original_replace(*args)
        raise RuntimeError("power cut")

    def run_until_failure(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionedTable, "replace", replace_then_raise)
            job.catch_up()

    return run_until_failure


def test_ingest_deduplicates_across_batches(landing, make_job):
    job = make_job(SegmentIngest)
    reformatted_line = replace_field(VALID_SEGMENT_LINE, 2, "3.77e1")
    corrected_line = replace_field(VALID_SEGMENT_LINE, 6, "37.8")
    for file_name, lines in {
        "first": [VALID_SEGMENT_LINE, VALID_SEGMENT_LINE, ""],
        "second": [reformatted_line, corrected_line, "x"],
    }.items():
        write_file(landing / file_name, lines)
        main(["stream", "segment-ingest", job.landing, job.output])
    assert_same_rows(job.read().select("end_lat"), [(37.71,), (37.8,)])
    assert_same_rows(
        job.quarantine(), [("first", "", "blank"), ("second", "x", "too_few_fields")]
    )


def test_replayed_batch_is_not_double_counted(landing, make_job, crash_after_write):
    job = make_job(DistanceHistogram)
    write_file(landing / "july", [VALID_RIDE_LINE, "noise"])
    crash_after_write(job)
    write_file(landing / "august", [VALID_RIDE_LINE])
    job.catch_up()
    assert_same_rows(job.read(), [(90, 2)])
    assert_same_rows(job.quarantine(), [("july", "noise")])


def test_daily_revenue_recovers_from_crash_and_applies_late_trips(
    landing, make_job, crash_after_write
):
    job = make_job(DailyRevenue)
    write_file(
        landing / "march",
        [
            format_trip_line("2022-03-31 23:59:59", 1),
            format_trip_line(steps=0),
            "noise",
        ],
    )
    crash_after_write(job)
    write_file(
        landing / "april",
        [
            format_trip_line("2022-03-31 08:00:00", 2),
            *[format_trip_line("2022-04-01 00:00:00", 3)] * 2,
        ],
    )
    job.catch_up()
    assert_same_rows(
        job.read(),
        [
            (date(2022, 3, 31), 2, calculate_expected_revenue(1, 2)),
            (date(2022, 4, 1), 2, calculate_expected_revenue(3, 3)),
        ],
    )


def test_airport_traffic_recovers_from_missing_checkpoint_commit(
    spark, make_job, deliver
):
    def make_airport_arrival(taxi_id, end_seconds, statuses, delay=2):
        return Move(
            taxi_id, end_seconds - 60, A, end_seconds, AIRPORT, *statuses, delay
        )

    job = make_job(AirportTraffic)
    deliver(
        make_airport_arrival(1, 0, "ME"),
        make_airport_arrival(1, 899, "EM"),
        Move(3, 4440, A, 4500, B, delay=0),
    )
    job.catch_up()
    # Delete the last commit to simulate a crash between writing a batch and committing it to the checkpoint.
    commits_dir = Path(job.output, "checkpoints", "windows", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.glob(f"*{last_commit.name}*"):
        path.unlink()
    deliver(
        make_airport_arrival(2, 900, "EE", delay=3600),
        make_airport_arrival(4, 899, "EM", delay=3601),
    )
    send_heartbeat(spark, job.landing, MAX_TIMESTAMP)
    job.catch_up()
    windows_with_all_arrivals = [(at(start), 3, 2, 1, 1) for start in (-1800, -900, 0)]
    assert_same_rows(
        job.read(),
        [(at(-2700), 2, 1, 1, 1), *windows_with_all_arrivals, (at(900), 1, 1, 0, 0)],
    )


def test_backlog_is_processed_in_size_limited_batches(spark, landing, tmp_path):
    for file_name in "abc":
        write_file(landing / file_name, [format_trip_line()])
    job = DailyRevenue(spark, str(landing), str(tmp_path / "output"), batch_bytes=100)
    job.catch_up()
    assert (
        len(list(Path(job.output, "checkpoints", "days", "commits").glob("[0-9]*")))
        == 3
    )
    assert_same_rows(
        job.read(), [(date(2022, 3, 13), 3, calculate_expected_revenue(1, 1, 1))]
    )


def test_running_job_processes_each_file_and_keeps_latest_position(make_job, deliver):
    job = make_job(LatestState)
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        for segment_count, move in enumerate(
            [Move(1, 60, B, 120, C), Move(1, 0, A, 60, B, delay=500)], start=1
        ):
            deliver(move)
            query.processAllAvailable()
            assert_same_rows(
                job.read(), [(1, 1, at(120), *C, True, False, segment_count)]
            )
    finally:
        query.stop()


def test_live_trips_emits_completed_trips_and_restores_open_trips(
    make_job, deliver, crash_after_write
):
    job = make_job(LiveTrips)
    first, second, third = make_moves(1, A, B, C, D, begins=9000)
    deliver(
        *make_moves(1, A, B),
        *make_moves(1, D, A, begins=600),
        second,
        Move(2, 0, A, 60, B, delay=3541),
    )
    crash_after_write(job)
    assert_same_rows(job.table.read(["2023-03-11"]).select("trip_id"), [(1,)])

    deliver(first._replace(delay=3540), third._replace(begins=50_000, ends=50_060))
    job.catch_up()
    assert_same_rows(
        job.read().select("trip_id", "end_ts", "segments"),
        [(1, at(60), 1), (2, at(50_060), 4)],
    )
    assert_same_rows(job.late_segments().select("segment_id"), [(4,)])


def test_pending_dropoff_matches_earlier_pickup_arriving_out_of_order(
    make_job, deliver
):
    def make_status_change(end_seconds, statuses, delay=2):
        return Move(
            1, end_seconds - 60, AIRPORT, end_seconds, AIRPORT, *statuses, delay
        )

    job = make_job(AirportTurnarounds)
    deliver(
        make_status_change(0, "ME"),
        make_status_change(0, "EM"),
        make_status_change(900, "EM"),
    )
    job.catch_up()
    deliver(
        make_status_change(600, "EM", delay=3600),
        make_status_change(1000, "ME"),
        make_status_change(8201, "EM"),
    )
    job.catch_up()
    assert_same_rows(
        job.read().select("dropoff_id", "pickup_id", "wait_seconds"),
        [(1, 4, 600.0), (5, None, None)],
    )


def test_alerts_are_written_once_and_future_timestamps_do_not_make_events_late(
    spark, make_job, deliver
):
    def make_speeding_move(taxi_id, end_seconds, delay=2):
        return Move(
            taxi_id, end_seconds - 60, A, end_seconds, DISTANT_POINT, delay=delay
        )

    job = make_job(SpeedAlerts)
    year_seconds = 365 * 86_400
    deliver(
        make_speeding_move(1, 0),
        make_speeding_move(1, 600),
        make_speeding_move(1, 1201),
        make_speeding_move(2, 9000),
        *[make_speeding_move(3, year_seconds, delay=-year_seconds)] * 2,
    )
    job.catch_up()
    assert_same_rows(job.read().drop("max_km"), [(1, at(0), at(600), 2)])

    deliver(
        make_speeding_move(2, 8400, delay=3600), make_speeding_move(2, 8500, delay=3601)
    )
    send_heartbeat(spark, job.landing, MAX_TIMESTAMP)
    job.catch_up()
    assert_same_rows(
        job.read().drop("max_km"),
        [
            (1, at(0), at(600), 2),
            (2, at(8400), at(9000), 2),
            (3, at(year_seconds), at(year_seconds), 2),
        ],
    )
