"""Tests of column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelane.functions import fields, flags, geometry, grid, times
from farelane.functions.geometry import point_from_prefix
from farelane.rules import Rules
from tests.comparing import assert_same_rows
from tests.odd_tables import AIRPORT, make_df

MOVE_SCHEMA = "start_lat double, start_lon double, end_lat double, end_lon double"
KM_PER_DEGREE = 6371.009 * math.pi / 180


def assert_evaluates_to(spark, schema, cases, *expressions):
    """Check the expressions against cases that list the input values followed by each expression's expected value."""
    input_df = make_df(spark, [case[: -len(expressions)] for case in cases], schema)
    result_columns = [
        expression.alias(f"result_{index}")
        for index, expression in enumerate(expressions)
    ]
    assert_same_rows(input_df.select("*", *result_columns), cases)


def test_distances(spark):
    cases = [
        (10.0, 5.0, 11.0, 5.0, KM_PER_DEGREE, KM_PER_DEGREE),
        (60.0, 0.0, 60.0, 180.0, 90 * KM_PER_DEGREE, 60 * KM_PER_DEGREE),
        (0.0, -179.0, 0.0, 179.0, 358 * KM_PER_DEGREE, 2 * KM_PER_DEGREE),
        (*AIRPORT, *AIRPORT, 0.0, 0.0),
    ]
    assert_evaluates_to(
        spark,
        MOVE_SCHEMA,
        cases,
        geometry.straight_line_km(),
        geometry.haversine_km(point_from_prefix("start_"), point_from_prefix("end_")),
    )


def test_airport_proximity_to_infinite_line_and_line_segment(spark):
    lat, lon = AIRPORT
    cases = [
        (lat + 0.009, lon - 1, lat + 0.009, lon + 1, True, True),
        (lat + 0.0091, lon - 1, lat + 0.0091, lon + 1, False, False),
        (lat + 1, lon + 1, lat + 2, lon + 2, True, False),
        (lat - 1, lon, lat + 1, lon, False, True),
        (lat, lon, lat, lon, False, True),
        (math.nan, lon, lat, lon + 1, False, False),
    ]
    rules = [Rules(near_rule=rule) for rule in ("line", "stretch")]
    assert_evaluates_to(
        spark,
        MOVE_SCHEMA,
        cases,
        *(
            flags.passes_airport(
                point_from_prefix("start_"), point_from_prefix("end_"), rule
            )
            for rule in rules
        ),
    )


def test_is_too_fast(spark):
    cases = [
        (200.0, 1.0, False),
        (200.001, 1.0, True),
        (0.001, 0.0, True),
        (0.0, 0.0, False),
        (500.0, -1.0, False),
        (math.nan, 1.0, False),
    ]
    assert_evaluates_to(
        spark,
        "km double, hours double",
        cases,
        flags.is_too_fast(F.col("km"), F.col("hours")),
    )


def test_only_status_starting_with_uppercase_e_is_vacant(spark):
    cases = [
        ("E", False),
        ("E ", False),
        ("M", True),
        ("e", True),
        (" E", True),
        ("", True),
        (None, True),
    ]
    assert_evaluates_to(spark, "status string", cases, flags.status_is_full("status"))


def test_calculate_fare(spark):
    path_rules = Rules(measure="path", flag_drop=1, per_km=2)
    cases = [(10.0, 12.0, 21.15, 25.0)]
    assert_evaluates_to(
        spark,
        "straight_km double, path_km double",
        cases,
        flags.calculate_fare(),
        flags.calculate_fare(path_rules),
    )


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="fast_rule"):
        Rules(fast_rule="most")


def test_grid_cells_floor_negative_coordinates(spark):
    cases = [
        (*AIRPORT, "3762:-12238", "37621:-122379"),
        (-0.0, -0.0001, "0:-1", "0:-1"),
    ]
    assert_evaluates_to(
        spark,
        "lat double, lon double",
        cases,
        grid.cell_name_for_point(point_from_prefix()),
        grid.cell_name_for_point(point_from_prefix(), grid.FINE_CELLS_PER_DEGREE),
    )


def test_datetime_functions_use_utc(spark):
    cases = [
        (
            datetime(2023, 3, 12, 2, 30),
            date(2023, 3, 12),
            2,
            7,
            "2023-03",
            "2023-03-12 02:30:00",
        ),
        (
            datetime(2023, 1, 1),
            date(2023, 1, 1),
            0,
            7,
            "2023-01",
            "2023-01-01 00:00:00",
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500),
            date(1969, 12, 31),
            23,
            3,
            "1969-12",
            "1969-12-31 23:59:59",
        ),
    ]
    time_funcs = [
        times.utc_date,
        times.utc_hour,
        times.utc_week_day,
        times.utc_month,
        times.format_time,
    ]
    assert_evaluates_to(
        spark, "ts timestamp", cases, *(func("ts") for func in time_funcs)
    )


# The malformed field values are synthetic.
@pytest.mark.parametrize(
    ("field", "readable", "unreadable"),
    [
        (
            fields.ID,
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            [" 5", "5\t", "5.0", "", "+", "2147483648", "٧", "5\x00"],
        ),
        (
            fields.NUMBER,
            {" 1.5\t": 1.5, "-.5e1": -5.0, "7.": 7.0, "+1E-400": 0.0},
            [
                "NULL",
                "NaN",
                "-Infinity",
                "inf",
                "1e999",
                "1.5d",
                "2f",
                "0x1p3",
                ".",
                "1e",
                "1 2",
                "",
                "1\x0b",
            ],
        ),
        (
            fields.TIMESTAMP,
            {
                text: datetime.fromisoformat(text)
                for text in ("2024-02-29 23:59:59", "2023-03-12 02:30:00")
            },
            [
                "2023-02-29 00:00:00",
                "2023-3-1 08:15:00",
                "2023-03-01 24:00:00",
                "2023-03-01 08:15:00Z",
                "2023-03-01",
            ],
        ),
        (
            fields.FLAG,
            {"TRUE": True, "tRue": True, " true": False, "yes": False, "": False},
            [],
        ),
        (
            fields.QUOTED_STATUS,
            {"'E'": False, "'M'": True, "NULL": True, "''": True},
            ["E", ""],
        ),
    ],
)
def test_field_parsing(spark, field, readable, unreadable):
    cases = [*readable.items(), *((text, None) for text in unreadable)]
    assert_evaluates_to(spark, "text string", cases, field.parse(F.col("text")))
