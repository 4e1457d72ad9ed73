"""Distance report: build a histogram of ride distances from ride files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.geometry import (
    Point,
    has_valid_coordinates,
    point_from_prefix,
    is_same_point,
)
from farelane.operators.distance import distance_distribution
from farelane.sources.report_files import write_histogram
from farelane.sources.ride_files import is_valid_ride, read_rides, parse_ride_fields
from farelane.storage.outputs import require_disjoint_paths
from farelane.storage.scratch import materialize, scratch_scope


@scratch_scope()
def report_distances(spark: SparkSession, rides_path: str, histogram_path: str) -> None:
    """Count the rides in a file or directory by exact distance.

    An invalid line fails the job. The histogram is materialized before writing, so a failed
    run leaves the previous output intact and does not create a new directory.
    """
    require_disjoint_paths(spark, rides_path, histogram_path)
    write_histogram(
        materialize(distance_distribution(read_rides(spark, rides_path))),
        histogram_path,
    )


def validate_ride_files(lines_df: DataFrame) -> DataFrame:
    """Return data quality issue counts for each file, and whether ``report_distances`` would accept the file."""
    start = point_from_prefix("start_")
    end = point_from_prefix("end_")
    origin = Point(F.lit(0.0), F.lit(0.0))
    is_valid = is_valid_ride()
    occurrences = F.col("count")
    checks = {
        "invalid": ~is_valid,
        "off_globe": is_valid
        & ~(has_valid_coordinates(start) & has_valid_coordinates(end)),
        "zero_point": is_valid
        & (is_same_point(start, origin) | is_same_point(end, origin)),
        "no_move": is_valid & is_same_point(start, end),
    }
    file_stats_df = (
        parse_ride_fields(lines_df.groupBy("file_name", "raw_line").count())
        .groupBy("file_name")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(occurrences - 1).alias("repeats"),
            *(
                F.sum(F.when(condition, occurrences).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
        )
    )
    count_cols = [
        "line_count",
        "invalid",
        "repeats",
        "off_globe",
        "zero_point",
        "no_move",
    ]
    return file_stats_df.select(
        "file_name", *count_cols, (F.col("invalid") == 0).alias("passes")
    )
