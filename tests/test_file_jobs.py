"""End-to-end tests of the file-based jobs, run through the CLI. All input lines are synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farelane.cli import main
from farelane.jobs.loads import read_loaded_segments
from farelane.jobs.route_export import export_routes
from farelane.operators.segments import feed_to_segments
from farelane.sources.tables import load_archived_trips
from farelane.sources.trip_files import TRIP_LAYOUT, read_trips, write_trips
from tests import brute_force
from tests.comparing import collect_rows
from tests.odd_tables import (
    AIRPORT,
    VALID_RIDE_LINE,
    VALID_SEGMENT_LINE,
    VALID_TRIP_LINE,
    Move,
    make_moves,
    make_feed_df,
    segment_line,
    replace_field,
    write_file,
)

pytestmark = pytest.mark.usefixtures("spark")

RAMP = (37.63, -122.39)
TOWN = (37.65, -122.39)
FAR = (38.9, -121.5)


def run_cli(*args):
    main([str(arg) for arg in args])


def read_part_files(output_dir: Path) -> list[list[str]]:
    return [
        path.read_text().splitlines() for path in sorted(output_dir.rglob("part-*"))
    ]


def read_output_lines(output_dir: Path) -> list[str]:
    return [line for lines in read_part_files(output_dir) for line in lines]


@pytest.fixture
def segment_file(tmp_path):
    moves = [
        *make_moves(1, AIRPORT, RAMP, TOWN),
        *make_moves(2, AIRPORT, RAMP, AIRPORT),
        *make_moves(3, AIRPORT, FAR),
        Move(4, 0, AIRPORT, 60, RAMP, end_status="E"),
    ]
    return write_file(
        tmp_path / "march.segments", [*map(segment_line, reversed(moves)), "", "noise"]
    )


def test_revenue_report_overwrites_all_three_outputs(tmp_path, segment_file):
    output_dirs = trips_dir, total_dir, dated_dir = [
        tmp_path / name for name in ("trips", "total", "dated")
    ]
    for output_dir in output_dirs:
        write_file(output_dir / "part-00000", ["left by an earlier run"])
        write_file(
            output_dir / "_temporary" / "part-00001", ["left by a run that was stopped"]
        )
    run_cli("airport-revenue", segment_file, *output_dirs)

    fare = 3.25 + 1.79 * brute_force.km(AIRPORT, TOWN)
    assert sorted(read_output_lines(trips_dir)) == [
        f"1,{2 / 60},37.62131,-122.37896,37.65,-122.39,true,false,true,2023-03-11 22:30:00",
        f"2,{2 / 60},37.63,-122.39,37.63,-122.39,true,false,true,2023-03-11 22:31:00",
        f"3,{1 / 60},37.62131,-122.37896,38.9,-121.5,true,true,true,2023-03-11 22:30:00",
    ]
    assert [float(line) for line in read_output_lines(total_dir)] == pytest.approx(
        [fare + 3.25, 2]
    )
    ((day, amount),) = (line.split("\t") for line in read_output_lines(dated_dir))
    assert (day, float(amount)) == ("2023-03-11", pytest.approx(fare))


def test_revenue_report_applies_custom_rules_to_parquet_trips(tmp_path, segment_file):
    options = [
        "--trip-format",
        "parquet",
        "--measure",
        "path",
        "--flag-drop",
        0,
        "--per-km",
        1,
        "--split-dates",
    ]
    run_cli(
        "airport-revenue",
        segment_file,
        tmp_path / "trips",
        tmp_path / "total",
        tmp_path / "dated",
        *options,
    )
    path_km = 3 * brute_force.km(AIRPORT, RAMP) + brute_force.km(RAMP, TOWN)
    assert [
        float(line) for line in read_output_lines(tmp_path / "total")
    ] == pytest.approx([path_km, 2])


def test_path_pricing_requires_parquet_trips(tmp_path):
    with pytest.raises(ValueError, match="parquet"):
        run_cli(
            "total-revenue", tmp_path / "trips", tmp_path / "total", "--measure", "path"
        )


def test_failed_stage_aborts_report(tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        run_cli(
            "airport-revenue",
            tmp_path / "missing",
            tmp_path / "trips",
            tmp_path / "total",
            tmp_path / "dated",
        )
    assert list(tmp_path.iterdir()) == []


def test_total_output_is_empty_without_airport_trips(tmp_path):
    run_cli(
        "total-revenue",
        write_file(
            tmp_path / "trips.txt", [replace_field(VALID_TRIP_LINE, 8, "false")]
        ),
        tmp_path / "total",
    )
    assert read_output_lines(tmp_path / "total") == []


def test_each_date_is_written_to_one_sorted_file(tmp_path, use_settings):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        replace_field(VALID_TRIP_LINE, 9, f"2022-03-{day * 7 % 30 + 1:02} 23:00:00")
        for day in range(60)
    ]
    for name in "ab":
        write_file(tmp_path / "trips" / name, lines)
    run_cli("dated-fares", tmp_path / "trips", tmp_path / "dated")
    dates_per_file = [
        [line[:10] for line in file_lines]
        for file_lines in read_part_files(tmp_path / "dated")
    ]
    assert len(dates_per_file) > 1 and all(
        dates == sorted(dates) for dates in dates_per_file
    )
    assert (
        sum(map(len, dates_per_file)),
        sum(len(set(dates)) for dates in dates_per_file),
    ) == (120, 30)


def test_report_splits_skewed_date_across_sorted_files(tmp_path, use_settings, caplog):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    moves = [
        make_moves(taxi_id, AIRPORT, RAMP, begins=86_400 * (taxi_id % 10 == 0))[0]
        for taxi_id in range(100)
    ]
    output_dirs = [tmp_path / name for name in ("trips", "total", "dated")]
    run_cli(
        "airport-revenue",
        write_file(tmp_path / "segments", list(map(segment_line, moves))),
        *output_dirs,
    )
    dates_per_file = [
        [line[:10] for line in file_lines]
        for file_lines in read_part_files(tmp_path / "dated")
    ]
    assert sum("2023-03-11" in dates for dates in dates_per_file) > 1 and all(
        dates == sorted(dates) for dates in dates_per_file
    )
    assert sum(map(len, dates_per_file)) == 100
    assert [message.split()[-1] for message in caplog.messages] == list(
        map(str, output_dirs)
    )


def test_trip_lines_round_trip_exactly(spark, odd_dir, tmp_path):
    trips_df = load_archived_trips(spark, odd_dir).select(*TRIP_LAYOUT)
    write_trips(trips_df, str(tmp_path))
    assert sorted(
        collect_rows(read_trips(spark, str(tmp_path)).select(*TRIP_LAYOUT))
    ) == sorted(collect_rows(trips_df))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_invalid_ride_fails_distance_job_and_preserves_previous_histogram(
    tmp_path, use_settings, adaptive
):
    use_settings({"spark.sql.adaptive.enabled": adaptive})
    rides_dir = tmp_path / "rides"
    histogram_dir = tmp_path / "histogram"
    write_file(rides_dir / "july.trips", [VALID_RIDE_LINE, "NULL  1 2 x 1 2 keyed in"])
    (rides_dir / "august.trips.gz").write_bytes(
        gzip.compress(b"7 0 37.62 -122.38 0 37.7 -122.4\r\n")
    )
    run_cli("distance-distribution", rides_dir, histogram_dir)
    histogram_lines = sorted(read_output_lines(histogram_dir))
    assert [
        float(field) for line in histogram_lines for field in line.split(" ")
    ] == pytest.approx([0, 1, brute_force.km((37.7, -122.4), (37.62, -122.38)), 2])

    write_file(rides_dir / "september.trips", [VALID_RIDE_LINE, ""])
    for output_dir in (histogram_dir, tmp_path / "new"):
        with pytest.raises(
            PySparkException, match="invalid ride line in september.trips"
        ):
            run_cli("distance-distribution", rides_dir, output_dir)
    assert (
        sorted(read_output_lines(histogram_dir)) == histogram_lines
        and not (tmp_path / "new").exists()
    )


def test_malformed_files_are_reported_by_name(spark, tmp_path, segment_file):
    run_cli(
        "check-rides",
        write_file(tmp_path / "july.trips", [VALID_RIDE_LINE, VALID_RIDE_LINE, ""]),
        tmp_path / "findings",
    )
    run_cli(
        "quarantine-segments", segment_file, tmp_path / "lines", tmp_path / "counts"
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "findings"))) == [
        ("july.trips", 3, 1, 1, 0, 0, 0, False)
    ]
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "lines")))) == [
        ("march.segments", "", "blank"),
        ("march.segments", "noise", "too_few_fields"),
    ]


def test_output_never_overwrites_input_or_unrelated_files(tmp_path):
    rides_file = write_file(tmp_path / "rides" / "part-00000", [VALID_RIDE_LINE])
    notes_file = write_file(tmp_path / "home" / "notes.txt", ["keep me"])
    with pytest.raises(ValueError, match="overlap"):
        run_cli("distance-distribution", rides_file, rides_file.parent)
    with pytest.raises(FileExistsError, match="notes.txt"):
        run_cli("distance-distribution", rides_file, notes_file.parent)
    assert rides_file.exists() and notes_file.exists()


@pytest.mark.parametrize(
    ("job", "foreign"),
    [
        ("check-rides", "year=2020/part-00000"),
        ("load-trips", "year=2020/part-00000"),
        ("load-trips", "trip_month=2020-01/notes.txt"),
    ],
)
def test_rejects_output_dir_with_unrelated_partitions(tmp_path, job, foreign):
    existing_file = write_file(tmp_path / "table" / foreign, ["keep me"])
    with pytest.raises(FileExistsError):
        run_cli(
            job, write_file(tmp_path / "lines", [VALID_TRIP_LINE]), tmp_path / "table"
        )
    assert existing_file.exists()


def test_load_writes_one_file_for_small_date_partition(tmp_path):
    for name in "abcd":
        write_file(tmp_path / "landing" / name, [VALID_SEGMENT_LINE])
    run_cli(
        "load-segments", tmp_path / "landing", tmp_path / "table", tmp_path / "ledger"
    )
    assert len(list((tmp_path / "table").rglob("part-*"))) == 1


def test_segment_files_are_loaded_exactly_once_after_failure(spark, tmp_path):
    paths = landing_dir, table_dir, ledger_dir = [
        tmp_path / name for name in ("landing", "table", "ledger")
    ]
    write_file(
        landing_dir / "monday 1+1%.segments",
        [VALID_SEGMENT_LINE, VALID_SEGMENT_LINE, "noise"],
    )
    run_cli("load-segments", *paths)

    # The second file has a .gz extension but is not valid gzip yet, so the run fails.
    gzip_file = write_file(landing_dir / "tuesday.segments.gz", ["cut off"])
    backdated_file = write_file(
        landing_dir / "wednesday.segments",
        [replace_field(VALID_SEGMENT_LINE, 1, "2023-03-15 00:00:00")],
    )
    os.utime(backdated_file, (1e9, 1e9))
    with pytest.raises(PySparkException):
        run_cli("load-segments", *paths)
    assert read_loaded_segments(spark, str(table_dir)).count() == 2

    gzip_file.write_bytes(gzip.compress(VALID_SEGMENT_LINE.encode()))
    run_cli("load-segments", *paths)
    loaded_rows = read_loaded_segments(spark, str(table_dir)).collect()
    assert sorted((row.file_name, str(row.start_date)) for row in loaded_rows) == [
        *[("monday 1+1%.segments", "2023-03-12")] * 2,
        ("tuesday.segments.gz", "2023-03-12"),
        ("wednesday.segments", "2023-03-15"),
    ]


def test_trips_are_partitioned_by_trip_month(tmp_path):
    write_file(
        tmp_path / "table" / "trip_month=1999-01" / "part-00000",
        ["left by an earlier run"],
    )
    run_cli(
        "load-trips",
        write_file(tmp_path / "trips_2022_08.txt", [VALID_TRIP_LINE]),
        tmp_path / "table",
    )
    assert [path.name for path in (tmp_path / "table").glob("trip_month=*")] == [
        "trip_month=2022-03"
    ]


def test_routes_are_exported_as_geojson(spark, tmp_path):
    export_routes(
        feed_to_segments(make_feed_df(spark, make_moves(1, AIRPORT, RAMP, AIRPORT))),
        str(tmp_path),
    )
    assert [
        json.loads(line)
        for line in read_output_lines(tmp_path / "trip_date=2023-03-11")
    ] == [
        {
            "type": "Feature",
            "geometry": {
                "type": "LineString",
                "coordinates": [[lon, lat] for lat, lon in (AIRPORT, RAMP, AIRPORT)],
            },
            "properties": {
                "trip_id": 1,
                "taxi_id": 1,
                "trip_date": "2023-03-11",
                "fare": 3.25,
            },
        }
    ]


def test_named_query_is_written_as_parquet(spark, odd_dir, tmp_path):
    run_cli("query", "airport_filter_funnel", odd_dir, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 6
