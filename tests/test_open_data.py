"""Test that trips are released at the finest grain with enough distinct taxis, and suppressed otherwise."""

import pytest

from farelane.cli import main
from tests.comparing import assert_same_rows
from tests.odd_tables import replace_field, write_file
from tests.worked.town import calculate_expected_revenue, format_trip_line


def make_trip_lines_for_date(date, *taxi_ids, **trip_kwargs):
    return [
        format_trip_line(f"{date} 23:30:00", taxi_id=taxi_id, **trip_kwargs)
        for taxi_id in taxi_ids
    ]


@pytest.fixture
def publish(spark, tmp_path):
    def run(lines, *options):
        output_paths = [str(tmp_path / name) for name in ("release", "counts")]
        main(
            [
                "release-trips",
                str(write_file(tmp_path / "trips.txt", lines)),
                *output_paths,
                *options,
            ]
        )
        return [spark.read.parquet(path) for path in output_paths]

    return run


def test_groups_below_threshold_roll_up_to_month_then_year(publish):
    daily = make_trip_lines_for_date("2022-03-01", 1, 1, 2, 3, 4, 5)
    monthly = make_trip_lines_for_date(
        "2022-03-02", 1, 2, 3, 4
    ) + make_trip_lines_for_date("2022-03-31", 4, 5)
    # April also has five taxis, but only when counting a day already released at daily grain.
    yearly = (
        make_trip_lines_for_date("2022-04-01", 1, 2, 3, 4, 5)
        + make_trip_lines_for_date("2022-04-02", 1, 2)
        + make_trip_lines_for_date("2022-12-31", 3, 4, 5)
    )
    withheld = make_trip_lines_for_date(
        "2023-01-01", 1, 2, 3, 4
    ) + make_trip_lines_for_date("2022-03-01", 6, steps=2)
    withheld.append(replace_field(withheld[0], 0, "+01"))
    unpaid = make_trip_lines_for_date(
        "2023-01-01", 5, flags="false,false,true"
    ) + make_trip_lines_for_date("2023-01-01", 6, flags="true,true,true")

    release, counts = publish([*daily, *monthly, *yearly, *withheld, *unpaid, "noise"])
    cells = "3770:-12241", "3771:-12241"
    assert release.columns == [
        "grain",
        "period",
        "from_cell",
        "to_cell",
        "trips",
        "taxis",
        "revenue",
    ]
    assert_same_rows(
        release,
        [
            ("day", "2022-03-01", *cells, 6, 5, 6 * calculate_expected_revenue(1)),
            ("day", "2022-04-01", *cells, 5, 5, 5 * calculate_expected_revenue(1)),
            ("month", "2022-03", *cells, 6, 5, 6 * calculate_expected_revenue(1)),
            ("year", "2022", *cells, 5, 5, 5 * calculate_expected_revenue(1)),
        ],
    )
    assert counts.first().asDict() == {"released_trips": 22, "withheld_trips": 6}


def test_stricter_release_overwrites_previous_output(publish):
    lines = make_trip_lines_for_date("2022-03-01", 1, 2, steps=0)
    release, _ = publish(lines, "--min-taxis", "2")
    assert_same_rows(
        release, [("day", "2022-03-01", "3770:-12241", "3770:-12241", 2, 2, 6.5)]
    )
    release, counts = publish(lines)
    assert_same_rows(release, [])
    assert_same_rows(counts, [(0, 2)])
