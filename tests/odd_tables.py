"""Small fleet tables for tests. All rows, including the malformed lines, are synthetic."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.sources.tables import SCHEMAS

LatLon = tuple[float, float]

AIRPORT = (37.62131, -122.37896)
STANDS = [
    AIRPORT,
    (37.619, -122.381),
    (37.622, -122.377),
    (37.64, -122.40),
    (37.65, -122.39),
]
GPS_OUTLIERS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (38.9, -121.5),
    (90.0, 180.0),
    (-122.4, 37.6),
    (math.nan, -122.4),
]

# Chosen so that tracks span midnight and the North American spring-forward DST gap.
BASE_TIME = datetime(2023, 3, 11, 22, 30)

VALID_SEGMENT_LINE = (
    "7,'2023-03-12 02:15:00',37.7,-122.4,'E','2023-03-12 02:16:00',37.71,-122.41,'M'"
)
VALID_TRIP_LINE = "7,0.25,37.7,-122.4,37.62,-122.38,true,false,true,2022-03-13 02:15:00"
VALID_RIDE_LINE = "7 1625100970 37.7 -122.4 1625101631 37.62 -122.38"


class Move(NamedTuple):
    """A GPS segment whose start and end times are offsets in seconds from ``BASE_TIME``."""

    taxi_id: int | None
    begins: float
    start: LatLon
    ends: float
    end: LatLon
    start_status: str | None = "M"
    end_status: str | None = "M"
    delay: float = 2

    def received(self) -> datetime:
        return at(self.ends + self.delay)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_moves(taxi_id: int, *points: LatLon, begins: float = 0) -> list[Move]:
    """Build one-minute moves of an occupied taxi between consecutive points."""
    point_pairs = enumerate(zip(points, points[1:]))
    return [
        Move(taxi_id, begins + 60 * step, start, begins + 60 * step + 60, end)
        for step, (start, end) in point_pairs
    ]


def make_feed_rows(moves: Sequence[Move]) -> list[tuple]:
    """Convert moves to GPS feed rows with sequential IDs starting at 1."""
    return [
        (
            row_id,
            m.taxi_id,
            at(m.begins),
            *m.start,
            m.start_status,
            at(m.ends),
            *m.end,
            m.end_status,
            m.received(),
        )
        for row_id, m in enumerate(moves, start=1)
    ]


def segment_line(m: Move) -> str:
    endpoints = [(m.begins, m.start, m.start_status), (m.ends, m.end, m.end_status)]
    gps_fixes = [
        f"'{at(int(time))}',{lat},{lon},'{status}'"
        for time, (lat, lon), status in endpoints
    ]
    return ",".join([str(m.taxi_id), *gps_fixes]).replace("'None'", "NULL")


def replace_field(line: str, position: int, text: str, separator: str = ",") -> str:
    fields = line.split(separator)
    fields[position] = text
    return separator.join(fields)


def make_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_feed_df(spark: SparkSession, moves: Sequence[Move]) -> DataFrame:
    return make_df(spark, make_feed_rows(moves), SCHEMAS["gps_segments"])


def write_file(path: Path, lines: Sequence[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


@contextmanager
def unreadable(*uris: str) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job that reads them fails."""
    contents = {
        path: path.read_bytes() for path in (Path(urlparse(uri).path) for uri in uris)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def write_tables(data_dir: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    moves = make_edge_case_moves(rng)
    rows_with_nulls = [
        (10_000 + column, *row[1:column], None, *row[column + 1 :])
        for column, row in enumerate(make_feed_rows(moves[:9]), start=1)
    ]
    return {
        "gps_segments": make_feed_rows(moves) + rows_with_nulls,
        "segment_lines": _make_segment_lines(rng, moves),
        "trip_lines": _make_trip_lines(rng),
        "trip_end_lines": _make_ride_lines(rng),
        "places": _make_places(),
        "city_zones": _make_zones(),
        "tariffs": _make_tariffs(),
    }


def make_edge_case_moves(rng: Random) -> list[Move]:
    """Generate GPS tracks in shuffled order. Four taxis share ID 0, and one move is heavily duplicated."""
    moves = [
        move
        for taxi_id in (0, 0, 0, 0, 1, 2, 3, 4, -5, 2**40)
        for move in _generate_track(rng, taxi_id)
    ]
    moves += [Move(0, 600, STANDS[3], 660, STANDS[3])] * 40
    moves += make_moves(8, *[AIRPORT, GPS_OUTLIERS[2]] * 3)
    moves += [Move(9, 0, (89.99, 10.0), 60, (89.995, 20.0), "E")]
    moves += [Move(10, 0, (89.99, 0.0), 30, (89.999, -170.0), "E", "E")]
    moves += [Move(11, -1.7e9, STANDS[1], -1.7e9 + 400, STANDS[2], delay=1.7e9)]
    rng.shuffle(moves)
    return moves


def _generate_track(rng: Random, taxi_id: int) -> Iterator[Move]:
    time, status = rng.randrange(0, 900, 30), "E"
    true_position = gps_fix = rng.choice(STANDS)
    for _ in range(130):
        true_position = rng.choices(
            [
                _random_nearby_point(rng, true_position, 0.009),
                true_position,
                rng.choice(STANDS),
            ],
            [6, 2, 2],
        )[0]
        next_gps_fix = (
            rng.choice(GPS_OUTLIERS) if rng.random() < 0.04 else true_position
        )
        next_status = rng.choices(
            [status, "E", "M", "e", "E ", "", None], [50, 16, 18, 1, 1, 1, 1]
        )[0]
        seconds = rng.choices(
            [60, 120, 0, -60, 600, 601, 29.75], [40, 10, 2, 1, 2, 1, 0.2]
        )[0]
        delay = rng.choices(
            [2, 2.5, 3540, 3600, 3600.001, 90_000, -40_000], [30, 10, 2, 2, 1, 1, 1]
        )[0]
        move = Move(
            taxi_id,
            time,
            gps_fix,
            time + seconds,
            next_gps_fix,
            status,
            next_status,
            delay,
        )
        corrected = move._replace(
            end=_random_nearby_point(rng, true_position, 0.002), delay=delay + 60
        )
        yield from rng.choices(
            [[move], [], [move, move], [move, corrected]], [50, 1, 2, 1]
        )[0]
        time += seconds + rng.choices([0, 1800, 1801, 7200, 7201], [200, 1, 1, 1, 1])[0]
        gps_fix, status = next_gps_fix, next_status


def _random_nearby_point(rng: Random, center: LatLon, degrees: float) -> LatLon:
    lat, lon = (round(value + rng.uniform(-degrees, degrees), 3) for value in center)
    return lat, lon


EDGE_CASE_IDS = ["+7", "-0", "007", " 7", "7.0", "", "2147483647", "2147483648", "٧"]
EDGE_CASE_NUMBERS = [
    *(" 37.5\t", "3.75E1", "+.5", "37.", "-0.0", "500"),
    *("NULL", "NaN", "Infinity", "1e999", "37.5d", "0x1p3", ".", "1.2.3", "--1", ""),
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29 00:00:00",
    "2023-02-29 00:00:00",
    "2023-03-32 08:15:00",
    "2023-3-1 08:15:00",
    "2023-03-01 24:00:00",
    "2023-03-01 23:59:60",
    "2023-03-01T08:15:00",
    "2023-03-01 08:15:00 ",
    "2023-03-01 08:15:00\u2028",
    "0000-01-01 00:00:00",
]


def _make_segment_lines(rng: Random, moves: Sequence[Move]) -> list[tuple]:
    lines = [segment_line(move) for move in moves[::9]]
    lines += [
        segment_line(move)
        for taxi_id in (0, 0, 0, 1, 2)
        for move in _generate_track(rng, taxi_id)
    ]
    lines += ["", " \t", "taxi,start,lat,long,status,end,lat,long,status"]
    lines += [VALID_SEGMENT_LINE[:50], VALID_SEGMENT_LINE + ",,x" * 900]
    lines += [replace_field(VALID_SEGMENT_LINE, 0, text) for text in EDGE_CASE_IDS]
    lines += [replace_field(VALID_SEGMENT_LINE, 6, text) for text in EDGE_CASE_NUMBERS]
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        "'2023-03-01' '08:15:00'",
        "''0'000-01-01 00:00:00",
        "1500-01-01 00:00:00",
    ]
    lines += [replace_field(VALID_SEGMENT_LINE, 1, text) for text in timestamps]
    lines += [
        replace_field(VALID_SEGMENT_LINE, 8, text)
        for text in ["'E'", "E", "", "''", "NULL", "'e'", "🚕", "🚕E"]
    ]
    file_names = ["a.segments", "depot 2+3%.segments", "007", "_b=c"]
    file_indexes = [rng.randrange(len(file_names)) for _ in lines]
    return [
        (
            line_id,
            file_names[file_index],
            at(7200 * (file_index // 2) + 2),
            lines[line_id],
        )
        for line_id, file_index in enumerate(file_indexes)
    ]


def _make_trip_lines(rng: Random) -> list[tuple]:
    def make_line(start_time: datetime, start: LatLon) -> str:
        city_point = _random_nearby_point(rng, (37.7, -122.4), 0.03)
        end = rng.choices(
            [city_point, start, *STANDS, GPS_OUTLIERS[0]], [30, 2, *[2] * 5, 1]
        )[0]
        flags = [
            str(rng.random() < probability).lower() for probability in (0.9, 0.1, 0.7)
        ]
        hours = rng.choice([0, -0.1, 0.2, 0.35, 3, 3.5])
        return ",".join(
            map(
                str,
                [
                    max(0, rng.randrange(-6, 14)),
                    hours,
                    *start,
                    *end,
                    *flags,
                    start_time,
                ],
            )
        )

    min_start_time = datetime(2022, 9, 20)
    start_points = [
        *STANDS,
        *(_random_nearby_point(rng, (37.7, -122.4), 0.004) for _ in range(25)),
        GPS_OUTLIERS[4],
    ]
    lines = [
        make_line(
            min_start_time + timedelta(hours=rng.randrange(24 * 140)),
            rng.choice(start_points),
        )
        for _ in range(600)
    ]
    lines += [
        make_line(min_start_time + timedelta(minutes=rng.randrange(0, 90, 5)), AIRPORT)
        for _ in range(200)
    ]
    lines += rng.sample(lines, 40) + [
        "",
        VALID_TRIP_LINE[:40],
        VALID_TRIP_LINE + ",extra",
    ]
    lines += [replace_field(VALID_TRIP_LINE, 0, text) for text in EDGE_CASE_IDS]
    lines += [replace_field(VALID_TRIP_LINE, 2, text) for text in EDGE_CASE_NUMBERS]
    lines += [
        replace_field(VALID_TRIP_LINE, 8, text)
        for text in ["TRUE", "tRuE", " true", "yes", ""]
    ]
    lines += [
        replace_field(VALID_TRIP_LINE, 9, text)
        for text in [*EDGE_CASE_TIMESTAMPS, "'2022-03-01 08:15:00'"]
    ]
    rows = [
        (line_id, f"trips_{rng.randrange(6)}.txt", text)
        for line_id, text in enumerate(lines)
    ]
    return [*rows, (-1, "unreadable.txt", "noise")]


def _make_ride_lines(rng: Random) -> list[tuple]:
    def make_line() -> str:
        start = rng.choice(STANDS)
        max_offset = rng.choice([0, 0.005, 0.03, 0.03, 0.2, 2])
        end = (
            rng.choice(GPS_OUTLIERS[:5])
            if rng.random() < 0.03
            else _random_nearby_point(rng, start, max_offset)
        )
        return " ".join(map(str, [rng.choice([3, "NULL", ""]), 1, *start, 2, *end]))

    lines = (
        [make_line() for _ in range(500)]
        + [VALID_RIDE_LINE] * 200
        + ["", VALID_RIDE_LINE[:30], VALID_RIDE_LINE + " keyed in"]
    )
    lines += [
        replace_field(VALID_RIDE_LINE, 5, text, " ") for text in EDGE_CASE_NUMBERS
    ]
    return [(f"2021_{rng.choice('789')}.trips", text) for text in lines] + [
        ("2021_8b.trips", "noise")
    ]


def _make_places() -> list[tuple]:
    circles = [
        (*AIRPORT, 1 / 111),
        (*AIRPORT, None),
        (37.64, -122.40, 0.0),
        (37.6437, -122.3962, 0.00071),
        (37.9, -122.1, 0.3),
        (20.0, -65.0, 1.5),
        (0.0, 0.0, math.inf),
        (95.0, 180.0, 6.0),
        (-40.0, 100.0, 0.01),
        (*AIRPORT, -1.0),
        (*AIRPORT, math.nan),
        (None, -122.4, 1.0),
        (math.nan, -122.4, 1.0),
    ]
    return [
        (place_id, f"Plaza Nº{place_id % 9}", None, *circle)
        for place_id, circle in enumerate(circles)
    ]


def _make_zones() -> list[tuple]:
    star = [
        (
            37.7 + radius * math.sin(step * math.pi / 20),
            -122.4 + radius * math.cos(step * math.pi / 20),
        )
        for step, radius in enumerate([0.0253, 0.0071] * 20)
    ]
    square = [(37.62, -122.41), (37.62, -122.39), (37.70, -122.39), (37.70, -122.41)]
    rings = [
        None,
        [],
        square[:2],
        [*square, None],
        [*square, (None, -122.4)],
        [*square, (37.0, math.inf)],
        star,
        [*square, square[0]],
        [(37.61, -122.37), (37.63, -122.3713), (37.6207, -122.39)],
        [(-10.0, -10.0), (10.0, -9.0), (1.0, 30.0)],
    ]
    return [(zone_id, "Zone", ring) for zone_id, ring in enumerate(rings)]


def _make_tariffs() -> list[tuple]:
    versions = [
        ("standard", date(1990, 1, 1), 3.25, 1.79),
        ("Standard", date(2022, 10, 15), 4.0, 2.0),
        ("Standard", date(2022, 10, 15), 4.5, 2.0),
        ("Standard", date(2022, 10, 20), 5.0, 1.0),
        ("Standard", date(2022, 12, 1), -1.0, 3.0),
        ("Standard", date(2022, 12, 24), math.nan, 3.0),
        ("future", date(2030, 1, 1), 9.0, 9.0),
        ("draft", None, 1.0, 1.0),
        ("draft", date(2022, 1, 1), 1.0, None),
    ]
    return [(tariff_id, *version) for tariff_id, version in enumerate(versions)]
