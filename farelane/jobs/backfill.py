"""Resumable backfill of airport revenue for each file in the trip archive."""

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import sum_if
from farelane.functions.flags import calculate_fare, is_airport_trip
from farelane.rules import DEFAULT_RULES, Rules
from farelane.sources.trip_files import is_valid_trip, parse_trip_fields
from farelane.storage.scratch import materialize, scratch_scope
from farelane.storage.versioned import VersionedTable

RESULT_SCHEMA = "file_name string, line_count bigint, dropped bigint, trip_count bigint, revenue double"


def revenue_per_file(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the line count, invalid line count, airport trip count and airport revenue for each file."""
    is_valid_airport_trip = is_valid_trip() & is_airport_trip()
    return (
        parse_trip_fields(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_valid_trip()).alias("dropped"),
            F.count_if(is_valid_airport_trip).alias("trip_count"),
            sum_if(is_valid_airport_trip, calculate_fare(rules)).alias("revenue"),
        )
    )


@scratch_scope()
def backfill_revenue(
    lines: DataFrame,
    results_path: str,
    files_per_step: int = 4,
    max_steps: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process the files that have no stored result yet, and return all stored results.

    A file's result row is also its completion marker, so the two stay consistent. An interruption loses at
    most the current step. ``max_steps`` ends the run early, for example to fit a nightly batch window.
    """
    results_table = VersionedTable(lines.sparkSession, results_path, RESULT_SCHEMA)
    file_names_df = materialize(lines.select("file_name").distinct())
    for _ in islice(count(), max_steps):
        pending_df = file_names_df.join(
            results_table.read(), "file_name", "left_anti"
        ).orderBy("file_name")
        batch_files = [row.file_name for row in pending_df.take(files_per_step)]
        if batch_files:
            results_table.append(
                revenue_per_file(
                    lines.filter(F.col("file_name").isin(batch_files)), rules
                )
            )
        if len(batch_files) < files_per_step:
            break
    return results_table.read()
