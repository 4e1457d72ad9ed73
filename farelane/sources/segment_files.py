"""Segment files: one segment between two GPS fixes per line, in nine comma-separated fields.

12,'2023-03-04 08:15:00',37.77493,-122.41942,'E','2023-03-04 08:16:00',37.7701,-122.418,'M'
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.fields import (
    ID,
    NUMBER,
    QUOTED_STATUS,
    QUOTED_TIMESTAMP,
    FieldParser,
    all_not_null,
)
from farelane.sources.text import Layout, is_valid, read_lines, split_fields

# The start status (position 4) is ignored: a segment's occupancy is determined by its end status.
SEGMENT_LAYOUT: Layout = {
    "taxi_id": (0, ID),
    "start_ts": (1, QUOTED_TIMESTAMP),
    "start_lat": (2, NUMBER),
    "start_lon": (3, NUMBER),
    "end_ts": (5, QUOTED_TIMESTAMP),
    "end_lat": (6, NUMBER),
    "end_lon": (7, NUMBER),
    "is_full": (8, QUOTED_STATUS),
}

SEGMENT_SCHEMA = (
    "taxi_id bigint, start_ts timestamp, start_lat double, start_lon double, "
    "end_ts timestamp, end_lat double, end_lon double, is_full boolean"
)


def parse_segments(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed segment columns, dropping invalid lines."""
    parsed_df = split_fields(lines, ",", SEGMENT_LAYOUT)
    return parsed_df.filter(is_valid(SEGMENT_LAYOUT)).drop("raw_line")


def get_rejected_segments(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_segments`` drops, each with the first rejection ``reason`` that applies."""
    raw_fields = F.split("raw_line", ",", 9)

    def has_invalid_field(field_type: FieldParser) -> Column:
        return ~all_not_null(
            *(
                parser.parse(raw_fields[position])
                for position, parser in SEGMENT_LAYOUT.values()
                if parser is field_type
            )
        )

    reason = (
        F.when(F.btrim("raw_line", F.lit(" \t")) == "", "blank")
        .when(F.size(raw_fields) < 9, "too_few_fields")
        .when(has_invalid_field(ID), "bad_id")
        .when(has_invalid_field(QUOTED_TIMESTAMP), "bad_time")
        .when(has_invalid_field(NUMBER), "bad_number")
        .otherwise("bad_status")
    )
    invalid_df = split_fields(lines, ",", SEGMENT_LAYOUT).filter(
        ~is_valid(SEGMENT_LAYOUT)
    )
    return invalid_df.select(*lines.columns, reason.alias("reason"))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid segments from a file or folder."""
    return parse_segments(read_lines(spark, path))
