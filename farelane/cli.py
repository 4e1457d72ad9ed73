"""Command-line interface. Run ``python -m farelane --help``, or pass ``farelane/__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from farelane.jobs import airport_revenue
from farelane.jobs.distance_report import validate_ride_files, report_distances
from farelane.jobs.loads import (
    load_segment_files,
    load_trip_files,
    quarantine_segment_lines,
)
from farelane.jobs.open_data import MIN_TAXIS, publish_trips
from farelane.jobs.track_table import store_tracks
from farelane.plans.catalog import get_query_registry
from farelane.rules import RULE_CHOICES, Rules
from farelane.session import build_session
from farelane.sources.text import MAX_BATCH_BYTES, read_lines
from farelane.sources.trip_files import read_trips
from farelane.storage.outputs import require_disjoint_paths, write_table
from farelane.streaming.files import DailyRevenue, DistanceHistogram, SegmentIngest
from farelane.streaming.monitors import AirportTraffic, LatestState, SpeedAlerts
from farelane.streaming.sequences import AirportTurnarounds, LiveTrips

STREAMING_JOBS = {
    "segment-ingest": SegmentIngest,
    "daily-revenue": DailyRevenue,
    "distance-histogram": DistanceHistogram,
    "live-trips": LiveTrips,
    "latest-state": LatestState,
    "airport-traffic": AirportTraffic,
    "airport-turnarounds": AirportTurnarounds,
    "speed-alerts": SpeedAlerts,
}


def check_rides(spark: SparkSession, rides_path: str, findings_path: str) -> None:
    """Write a table of data quality issues per ride file, and whether the distance job would accept the file."""
    require_disjoint_paths(spark, rides_path, findings_path)
    write_table(validate_ride_files(read_lines(spark, rides_path)), findings_path)


def quarantine_segments(
    spark: SparkSession, segments_path: str, lines_path: str, counts_path: str
) -> None:
    """Write the invalid lines of segment files, and their counts per file and reason."""
    require_disjoint_paths(spark, segments_path, lines_path, counts_path)
    quarantine_segment_lines(read_lines(spark, segments_path), lines_path, counts_path)


def untangle_feed(
    spark: SparkSession, feed_path: str, tracks_path: str, rules: Rules
) -> None:
    """Write the plausible segments of a Parquet feed, assigned to tracks that separate vehicles sharing a taxi id."""
    require_disjoint_paths(spark, feed_path, tracks_path)
    store_tracks(spark.read.parquet(feed_path), tracks_path, rules)


def release_trips(
    spark: SparkSession,
    trips_path: str,
    release_path: str,
    counts_path: str,
    min_taxis: int,
) -> None:
    """Publish trip files as aggregated open data, and write the counts of released and withheld trips."""
    require_disjoint_paths(spark, trips_path, release_path, counts_path)
    publish_trips(read_trips(spark, trips_path), release_path, counts_path, min_taxis)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a named query on a directory of tables, and show the first rows or write the full result as Parquet."""
    query = get_query_registry()[name]
    if output is None:
        query(spark, data_dir).show(truncate=False)
    else:
        require_disjoint_paths(spark, data_dir, output)
        write_table(query(spark, data_dir), output)


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    every: str | None,
    batch_bytes: int,
    rules: Rules,
) -> None:
    """Run a streaming job on a landing directory, until available data is processed or at a fixed trigger interval."""
    require_disjoint_paths(spark, landing, output)
    job = STREAMING_JOBS[name](spark, landing, output, rules, batch_bytes=batch_bytes)
    if every is None:
        job.catch_up()
    else:
        job.start(processingTime=every)
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job function's parameters."""
    parser = argparse.ArgumentParser(
        prog="farelane", description="Taxi-fleet analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], *path_args: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    report_path_args = ("segments_path", "trips_path", "total_path", "dated_path")
    report_cmd = add_command(
        "airport-revenue", airport_revenue.report_airport_revenue, *report_path_args
    )
    trips_cmd = add_command(
        "reconstruct-trips",
        airport_revenue.reconstruct_trips,
        "segments_path",
        "trips_path",
    )
    total_cmd = add_command(
        "total-revenue", airport_revenue.report_total, "trips_path", "total_path"
    )
    dated_cmd = add_command(
        "dated-fares", airport_revenue.report_dated_fares, "trips_path", "dated_path"
    )
    for cmd in (report_cmd, trips_cmd, total_cmd, dated_cmd):
        cmd.add_argument(
            "--trip-format", choices=airport_revenue.TRIP_FORMATS, default="text"
        )
        _add_rule_arguments(cmd)
    for cmd in (report_cmd, dated_cmd):
        cmd.add_argument(
            "--split-dates",
            action=argparse.BooleanOptionalAction,
            default=cmd is report_cmd,
            help="let a date span several files (default: %(default)s)",
        )

    add_command(
        "distance-distribution", report_distances, "rides_path", "histogram_path"
    )
    add_command("check-rides", check_rides, "rides_path", "findings_path")
    add_command(
        "quarantine-segments",
        quarantine_segments,
        "segments_path",
        "lines_path",
        "counts_path",
    )
    load_cmd = add_command(
        "load-segments", load_segment_files, "folder", "table_path", "ledger_path"
    )
    add_command("load-trips", load_trip_files, "folder", "table_path")
    _add_rule_arguments(
        add_command("separate-tracks", untangle_feed, "feed_path", "tracks_path")
    )
    release_cmd = add_command(
        "release-trips", release_trips, "trips_path", "release_path", "counts_path"
    )
    release_cmd.add_argument(
        "--min-taxis",
        type=int,
        default=MIN_TAXIS,
        help="fewest in a group (default: %(default)s)",
    )

    query_cmd = add_command("query", run_query)
    query_cmd.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument("--output")

    stream_cmd = add_command("stream", run_stream)
    stream_cmd.add_argument("name", choices=STREAMING_JOBS)
    stream_cmd.add_argument("landing")
    stream_cmd.add_argument("output")
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as every "1 minute"'
    )
    _add_rule_arguments(stream_cmd)
    for cmd in (load_cmd, stream_cmd):
        cmd.add_argument(
            "--batch-bytes",
            type=int,
            default=MAX_BATCH_BYTES,
            help="most bytes of text files in a batch",
        )
    return parser


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    for rule in fields(Rules):
        option = f"--{rule.name.replace('_', '-')}"
        choices = RULE_CHOICES.get(rule.name)
        group.add_argument(
            option,
            type=rule.type,
            default=rule.default,
            choices=choices,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, so the process exits with a non-zero status on failure."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    job = arguments.pop("job")
    if rule_kwargs := {
        rule.name: arguments.pop(rule.name)
        for rule in fields(Rules)
        if rule.name in arguments
    }:
        arguments["rules"] = Rules(**rule_kwargs)
    job(SparkSession.getActiveSession() or build_session(), **arguments)
