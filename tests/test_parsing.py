"""Fuzz the line parsers with randomly corrupted lines and compare them with pure Python reference parsers."""

import math
import re
from datetime import datetime
from random import Random

from farelane.sources.ride_files import RIDE_LAYOUT, parse_rides
from farelane.sources.segment_files import (
    SEGMENT_LAYOUT,
    parse_segments,
    get_rejected_segments,
)
from farelane.sources.trip_files import TRIP_LAYOUT, parse_trips
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    VALID_RIDE_LINE,
    VALID_SEGMENT_LINE,
    VALID_TRIP_LINE,
    make_df,
)

CORRUPTION_TOKENS = [
    *"0123456789" * 2,
    *"+-.,:' \tEeTdfx_\x0b\x00 ٣🚕",
    "e400",
    "''",
    *[""] * 10,
]


def make_corrupted_lines(spark, line):
    rng, lines = Random(line), []
    for _ in range(8000):
        characters = list(line)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                CORRUPTION_TOKENS
            )
        lines.append("".join(characters))
    return lines, make_df(
        spark, list(enumerate(lines)), "line_id bigint, raw_line string"
    )


def as_id(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def as_number(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" \t")
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def as_time(text):
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def as_quoted_time(text):
    return as_time(text.replace("'", ""))


def as_flag(text):
    return text.lower() == "true"


def as_status(text):
    return text[1] != "E" if len(text) >= 2 else None


def parse_valid_rows(lines, separator, parsers):
    rows = []
    for line_id, line in enumerate(lines):
        fields = line.split(separator)
        values = [parse(field) for parse, field in zip(parsers, fields) if parse]
        if len(fields) >= len(parsers) and None not in values:
            rows.append((line_id, *values))
    assert 500 < len(rows) < len(lines) - 500
    return rows


def test_every_segment_line_is_either_parsed_or_rejected(spark):
    lines, lines_df = make_corrupted_lines(spark, VALID_SEGMENT_LINE)
    gps_fix_parsers = [as_quoted_time, as_number, as_number]
    valid_rows = parse_valid_rows(
        lines, ",", [as_id, *gps_fix_parsers, None, *gps_fix_parsers, as_status]
    )
    assert_same_rows(
        parse_segments(lines_df).select("line_id", *SEGMENT_LAYOUT), valid_rows
    )
    rejected_ids = [row.line_id for row in get_rejected_segments(lines_df).collect()]
    assert sorted(rejected_ids + [row[0] for row in valid_rows]) == list(
        range(len(lines))
    )


def test_parse_trips_matches_reference_parser(spark):
    lines, lines_df = make_corrupted_lines(spark, VALID_TRIP_LINE)
    valid_rows = parse_valid_rows(
        lines, ",", [as_id, *[as_number] * 5, *[as_flag] * 3, as_time]
    )
    assert_same_rows(parse_trips(lines_df).select("line_id", *TRIP_LAYOUT), valid_rows)


def test_parse_rides_matches_reference_parser(spark):
    lines, lines_df = make_corrupted_lines(spark, VALID_RIDE_LINE)
    valid_rows = parse_valid_rows(
        lines, " ", [None, None, as_number, as_number, None, as_number, as_number]
    )
    assert_same_rows(parse_rides(lines_df).select("line_id", *RIDE_LAYOUT), valid_rows)
