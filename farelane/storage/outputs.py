"""Job output helpers. A write overwrites the output of a previous run, but never unrelated files."""

import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from farelane.storage import files

# Entries that Spark creates in an output folder: part files, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS(\.crc)?|_temporary|spark-staging-.*)"
)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any of a job's paths are equal or nested, since an output would overwrite another path."""
    folders = [files.qualify_path(spark, path).rstrip("/") + "/" for path in paths]
    for outer, inner in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(
                f"the paths of a job must not overlap: {outer} and {inner}"
            )


def _require_only_spark_output(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> None:
    """Raise if a folder or its ``partition_by`` partitions contain anything other than Spark output files."""
    for name in files.list_names(spark, path):
        if partition_by and name.startswith(f"{partition_by}="):
            _require_only_spark_output(spark, f"{path}/{name}")
        elif not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name!r}, which is not the output of an earlier run"
            )


def _overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None
) -> DataFrameWriter:
    _require_only_spark_output(df.sparkSession, path, partition_by)
    # Rebalancing avoids small files while still splitting large partitions across several tasks.
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _overwrite_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that a job appends to, returning an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def write_lines(
    df: DataFrame, line: Column, path: str, partition_by: str | None = None
) -> None:
    """Write one line of text for each row."""
    lines = df.select(line.alias("value"), *([partition_by] if partition_by else []))
    _overwrite_writer(lines, path, partition_by).text(path)
