"""Readers and writers for the text reports of the revenue and distance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.storage.outputs import write_lines


def write_total(total: DataFrame, path: str) -> None:
    """Write the revenue and then the trip count on separate lines, or no lines if ``total`` is empty."""
    _write_delimited(total.select("total_revenue", "trip_count"), "\n", path)


def read_total(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``total_revenue`` and ``trip_count`` written by ``write_total``."""
    lines = F.split("value", "\n")
    report = spark.read.text(path, wholetext=True).filter(F.col("value") != "")
    return report.select(
        lines[0].cast("double").alias("total_revenue"),
        lines[1].cast("bigint").alias("trip_count"),
    )


def write_dated_fares(fares: DataFrame, path: str, split_dates: bool = False) -> None:
    """Write ``date<TAB>fare`` lines, sorted by date within each file.

    By default rows are repartitioned by date, so a single task writes all of a date's lines to one file.
    With ``split_dates`` the shuffle is skipped, and a date may span the files of several tasks.
    """
    fares = fares.select("trip_date", "revenue")
    partitioned_fares = fares if split_dates else fares.repartition("trip_date")
    _write_delimited(partitioned_fares.sortWithinPartitions("trip_date"), "\t", path)


def read_dated_fares(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``trip_date`` and ``revenue`` rows written by ``write_dated_fares``."""
    return spark.read.csv(
        path, "trip_date date, revenue double", sep="\t", mode="FAILFAST"
    )


def write_histogram(histogram: DataFrame, path: str) -> None:
    """Write one ``distance count`` line per distance, in no particular order."""
    _write_delimited(histogram.select("distance_km", "n"), " ", path)


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``distance_km`` and ``n`` rows written by ``write_histogram``."""
    return spark.read.csv(
        path, "distance_km double, n bigint", sep=" ", mode="FAILFAST"
    )


def _write_delimited(df: DataFrame, separator: str, path: str) -> None:
    fields = [F.col(name).cast("string") for name in df.columns]
    write_lines(df, F.concat_ws(separator, *fields), path)
