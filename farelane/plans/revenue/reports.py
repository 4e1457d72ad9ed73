"""Queries that run the revenue jobs over the archived files and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import sum_if
from farelane.functions.flags import calculate_fare, is_airport_trip, is_on_time
from farelane.jobs.airport_revenue import (
    report_airport_revenue,
    report_dated_fares,
    report_total,
)
from farelane.jobs.backfill import backfill_revenue
from farelane.jobs.restatement import publish_daily_revenue
from farelane.operators.revenue import daily_revenue
from farelane.operators.sampling import stratified_sample
from farelane.operators.trips import build_occupied_trips
from farelane.sources.replay import restored_files
from farelane.sources.report_files import read_dated_fares, read_total
from farelane.sources.tables import Tables, load_segments, load_table
from farelane.sources.trip_files import is_valid_trip, parse_trip_fields
from farelane.storage.outputs import write_table
from farelane.storage.scratch import create_scratch_folder

SAMPLE_FRACTION = 0.1


def airport_revenue_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the full report from raw segment files: one ``total`` row and a ``dated`` row per trip that moved."""
    output_dir = create_scratch_folder(spark, "report")
    with restored_files(spark, tables, "segment_lines") as input_dir:
        report_airport_revenue(
            spark,
            input_dir,
            f"{output_dir}/trips",
            f"{output_dir}/total",
            f"{output_dir}/dated",
        )
    dated_fares = read_dated_fares(spark, f"{output_dir}/dated").select(
        F.lit("dated").alias("report"),
        "trip_date",
        "revenue",
        F.lit(1).cast("bigint").alias("trip_count"),
    )
    total = read_total(spark, f"{output_dir}/total").select(
        F.lit("total").alias("report"),
        F.col("total_revenue").alias("revenue"),
        "trip_count",
    )
    return dated_fares.unionByName(total, allowMissingColumns=True)


def airport_total_revenue_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the total revenue and count of airport trips in the trip files, or no rows if there are none."""
    output_dir = create_scratch_folder(spark, "total")
    with restored_files(spark, tables, "trip_lines") as input_dir:
        report_total(spark, input_dir, output_dir)
    return read_total(spark, output_dir)


def airport_revenue_over_time_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the date and fare of each airport trip in the trip files, excluding trips that did not move."""
    output_dir = create_scratch_folder(spark, "dated")
    with restored_files(spark, tables, "trip_lines") as input_dir:
        report_dated_fares(spark, input_dir, output_dir)
    return read_dated_fares(spark, output_dir)


def airport_revenue_backfill(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backfill airport revenue per trip file with a partial run over a few files, then resume to completion."""
    lines = load_table(spark, tables, "trip_lines")
    output_dir = create_scratch_folder(spark, "backfill")
    backfill_revenue(lines, output_dir, max_steps=1)
    return backfill_revenue(lines, output_dir)


def daily_revenue_restatement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare daily revenue first published from on-time segments with its restatement including late data."""

    def compute_daily_revenue(segments: DataFrame) -> DataFrame:
        return daily_revenue(build_occupied_trips(segments, where=is_airport_trip()))

    segments = load_segments(spark, tables)
    output_dir = create_scratch_folder(spark, "published")
    publish_daily_revenue(
        compute_daily_revenue(segments.filter(is_on_time("end_ts"))), output_dir
    )
    return publish_daily_revenue(compute_daily_revenue(segments), output_dir)


def sampled_airport_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each trip file's airport revenue from a stored 10% stratified sample of valid lines."""

    def parse_valid_trips(lines: DataFrame) -> DataFrame:
        return parse_trip_fields(lines).filter(is_valid_trip())

    sample = stratified_sample(
        load_table(spark, tables, "trip_lines"),
        ["file_name"],
        "line_id",
        SAMPLE_FRACTION,
        parse_valid_trips,
    )
    stored_sample = write_table(sample, create_scratch_folder(spark, "sample"))
    population_size = F.max("stratum_rows")
    sample_size = F.count("*")
    return stored_sample.groupBy("file_name").agg(
        population_size.alias("trips"),
        sample_size.alias("sampled"),
        (
            population_size / sample_size * sum_if(is_airport_trip(), calculate_fare())
        ).alias("estimated_revenue"),
    )
