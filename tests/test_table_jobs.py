"""Test that table maintenance jobs are idempotent, resumable and independent of input order. All data is synthetic."""

from datetime import date

import pytest

from farelane.jobs.backfill import backfill_revenue
from farelane.jobs.loads import quarantine_segment_lines
from farelane.jobs.restatement import publish_daily_revenue, get_published_revenue_table
from farelane.jobs.segment_archive import SegmentArchive
from farelane.jobs.trip_table import TripTable
from farelane.operators.revenue import DAILY_SCHEMA
from farelane.operators.segments import feed_to_segments
from farelane.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    VALID_SEGMENT_LINE,
    VALID_TRIP_LINE,
    Move,
    at,
    make_moves,
    make_feed_df,
    make_df,
    segment_line,
    unreadable,
    replace_field,
)

A, B, C, D = [(37.7 + step / 100, -122.4) for step in range(4)]
SECONDS_PER_DAY = 86_400


def test_late_segments_merge_and_split_existing_trips(spark, tmp_path, monkeypatch):
    moves = [
        *make_moves(1, A, B),
        *make_moves(1, C, D, begins=2 * SECONDS_PER_DAY),
        *make_moves(2, A, B, begins=-5 * SECONDS_PER_DAY),
        *make_moves(3, A, B, C),
        *make_moves(1, B, C, begins=SECONDS_PER_DAY),
        *make_moves(3, D, D, begins=30),
    ]
    segments_df = feed_to_segments(make_feed_df(spark, moves))
    table = TripTable(spark, str(tmp_path))
    early_df = segments_df.filter("segment_id <= 5")
    late_df = segments_df.filter("segment_id > 5")
    table.update(early_df, "early")
    unaffected_files = table.trips.read(["2023-03-06"]).inputFiles()

    # Fail the update after it writes the segments but before it modifies the trips.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("farelane.jobs.trip_table.chain_pieces", None)
        table.update(late_df, "late")
    assert_same_rows(
        table.read().select("trip_id", "segments"), [(1, 1), (2, 1), (3, 1), (4, 2)]
    )

    table.update(late_df, "late")
    table.update(early_df, "early")
    assert_same_rows(
        table.read().select("trip_id", "segments"),
        [(1, 3), (3, 1), (4, 1), (5, 1), (7, 1)],
    )
    assert table.trips.read(["2023-03-06"]).inputFiles() == unaffected_files != []


def test_update_reads_only_affected_partitions(spark, tmp_path):
    historical_moves = [
        move
        for day in range(4)
        for move in make_moves(1, A, B, begins=day * SECONDS_PER_DAY)
    ] + make_moves(2, A, B)
    four_day_trip = [
        Move(3, day * SECONDS_PER_DAY, A, day * SECONDS_PER_DAY + 60, A)
        for day in range(4, 8)
    ]
    segments_df = feed_to_segments(
        make_feed_df(
            spark,
            [
                *historical_moves,
                *four_day_trip,
                *make_moves(1, B, C, begins=9 * SECONDS_PER_DAY),
            ],
        )
    )
    table = TripTable(spark, str(tmp_path))
    table.update(segments_df.filter("segment_id <= 8"), "history")

    old_dates = ["2023-03-11", "2023-03-12", "2023-03-13"]
    with unreadable(
        *table.trips.read(old_dates).inputFiles(),
        *table.segments.read(old_dates).inputFiles(),
    ):
        table.update(segments_df.filter("segment_id > 8"), "today")
    assert_same_rows(
        table.read().select("trip_id", "segments"),
        [(1, 1), (2, 1), (3, 1), (4, 2), (5, 1), (6, 4)],
    )


def test_archive_keeps_latest_received_version_regardless_of_merge_order(
    spark, tmp_path
):
    first, second = make_moves(1, A, B, C)
    corrections = [
        (1, at(62), first._replace(end=C)),
        (2, at(62), first._replace(end=D)),
        (3, at(100), second._replace(end=D)),
    ]
    rows = [
        (line_id, "file", received_ts, segment_line(move))
        for line_id, received_ts, move in corrections
    ]
    archive = SegmentArchive(spark, str(tmp_path))
    archive.merge_lines(make_df(spark, rows, SCHEMAS["segment_lines"]))
    archive.merge_feed(
        feed_to_segments(
            make_feed_df(
                spark,
                [first, second, Move(2, SECONDS_PER_DAY, A, SECONDS_PER_DAY + 60, B)],
            )
        )
    )
    archive.merge_lines(make_df(spark, rows[:1], SCHEMAS["segment_lines"]))
    assert_same_rows(
        archive.read().select("taxi_id", "start_ts", "end_lat", "origin"),
        [
            (1, at(0), D[0], "file"),
            (1, at(60), C[0], "feed"),
            (2, at(SECONDS_PER_DAY), B[0], "feed"),
        ],
    )


def test_merge_scans_input_once_and_deduplicates(spark, tmp_path, rows_read_by):
    # Synthetic depot lines: one updates an existing date partition, and the rest go to a new partition, each duplicated.
    existing_move = Move(1, 0, A, 60, B)
    moves = [
        existing_move._replace(end=D),
        *(
            Move(taxi_id, SECONDS_PER_DAY, A, SECONDS_PER_DAY + 60, B)
            for taxi_id in [*range(500)] * 2
        ),
    ]
    rows = [
        (line_id, "file", at(2 * SECONDS_PER_DAY), segment_line(move))
        for line_id, move in enumerate(moves)
    ]
    rows += [
        (2000, "file", at(2 * SECONDS_PER_DAY), None),
        (2001, "file", at(2 * SECONDS_PER_DAY), ""),
    ]
    make_df(spark, rows, SCHEMAS["segment_lines"]).write.parquet(
        lines_path := str(tmp_path / "lines")
    )
    archive = SegmentArchive(spark, str(tmp_path / "archive"))
    archive.merge_feed(feed_to_segments(make_feed_df(spark, [existing_move])))
    assert (
        1000
        < rows_read_by(lambda: archive.merge_lines(spark.read.parquet(lines_path)))
        < 1100
    )
    expected = [
        (1, at(0), D[0]),
        *((taxi_id, at(SECONDS_PER_DAY), B[0]) for taxi_id in range(500)),
    ]
    assert_same_rows(archive.read().select("taxi_id", "start_ts", "end_lat"), expected)


def test_staged_rows_are_visible_only_after_commit(spark, tmp_path):
    table = SegmentArchive(spark, str(tmp_path)).table
    row = (1, at(0), *A, at(60), *B, True, at(60), False, 1, at(0).date())
    update = table.stage(make_df(spark, [row], table.schema))
    assert table.read().isEmpty()
    update.append(make_df(spark, [], table.schema))
    assert_same_rows(table.read(), [row])


def test_only_restated_dates_are_replaced_added_or_removed(spark, tmp_path):
    unchanged, changed, removed, added = (date(2023, 3, day) for day in range(1, 5))
    table = get_published_revenue_table(spark, str(tmp_path))
    publish_daily_revenue(
        make_df(
            spark,
            [(day, 1, 10.0) for day in (unchanged, changed, removed)],
            DAILY_SCHEMA,
        ),
        table.path,
    )
    unaffected_files = table.read([str(unchanged)]).inputFiles()

    final_df = make_df(
        spark,
        [(unchanged, 1, 10.004), (changed, 1, 9.0), (added, 2, 7.0)],
        DAILY_SCHEMA,
    )
    restated_df = (
        publish_daily_revenue(final_df, table.path)
        .filter("restated")
        .select("trip_date")
    )
    assert_same_rows(restated_df, [(changed,), (removed,), (added,)])
    assert_same_rows(
        table.read(), [(unchanged, 1, 10.0), (changed, 1, 9.0), (added, 2, 7.0)]
    )
    assert table.read([str(unchanged)]).inputFiles() == unaffected_files


def test_backfill_skips_processed_files(spark, tmp_path):
    def make_archive_df(lines_per_file):
        return make_df(
            spark,
            [(0, file_name, VALID_TRIP_LINE) for file_name in "abc" * lines_per_file],
            SCHEMAS["trip_lines"],
        )

    backfill_revenue(
        make_archive_df(1), str(tmp_path / "results"), files_per_step=1, max_steps=1
    )
    results_df = backfill_revenue(make_archive_df(2), str(tmp_path / "results"))
    assert_same_rows(
        results_df.select("file_name", "line_count"), [("a", 1), ("b", 2), ("c", 2)]
    )


def test_quarantine_counts_lines_by_first_validation_error(spark, tmp_path):
    invalid_fields = [
        (0, " 7"),
        (5, "'2023-02-30 00:00:00'"),
        (3, "NULL"),
        (7, ""),
        (8, "E"),
    ]
    lines = [
        VALID_SEGMENT_LINE + ",,",
        " \t",
        "x,y",
        *(
            replace_field(VALID_SEGMENT_LINE, *invalid_field)
            for invalid_field in invalid_fields
        ),
    ]
    lines_df = make_df(
        spark, [("file", line) for line in lines], "file_name string, raw_line string"
    )
    quarantine_segment_lines(
        lines_df, str(tmp_path / "lines"), str(tmp_path / "counts")
    )
    counts = {
        row.reason: row.lines
        for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    }
    assert counts == {
        "blank": 1,
        "too_few_fields": 1,
        "bad_id": 1,
        "bad_time": 1,
        "bad_number": 2,
        "bad_status": 1,
    }
