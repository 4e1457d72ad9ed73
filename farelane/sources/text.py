"""Read text files as DataFrames of ``raw_line`` and ``file_name``, and parse delimited lines."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from farelane.functions.fields import FieldParser

# A line format: maps each column name to its zero-based field position and its parser.
Layout = Mapping[str, tuple[int, FieldParser]]

# About 2,000 input splits: enough to saturate a large cluster, with little to reprocess after a restart.
MAX_BATCH_BYTES = 256 << 30


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, a glob pattern or, recursively, a folder."""
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from new files under a folder. Each micro-batch reads at least one whole file."""
    return _with_file_name(
        file_stream_reader(spark)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .text(folder)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader. Raises ``maxFileAge``, as by default Spark skips files over a week old."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def split_fields(lines: DataFrame, separator: str, layout: Layout) -> DataFrame:
    """Split and parse each line into the layout's columns. Values are meaningful only where ``is_valid`` is true.

    The split and parse steps each end in a single-row generator, which blocks pushdown of predicates that
    reference its output. Otherwise Catalyst would repeat the split and parse for every filter.
    Filters on cheap fields are pushed down to between the two steps, so most lines skip the expensive parse.
    """
    raw_fields = F.split("raw_line", separator, _field_count(layout) + 1)
    split_df = lines.withColumn("_fields", F.explode_outer(F.array(raw_fields)))
    cheap_columns, expensive_columns = [], []
    for name, (position, parser) in layout.items():
        (cheap_columns if parser.is_cheap else expensive_columns).append(
            parser.convert(F.get("_fields", position)).alias(name)
        )
    record = F.when(
        F.col("raw_line").rlike(_build_line_regex(separator, layout)),
        F.array(F.struct(*expensive_columns)),
    )
    parsed_df = split_df.select(*lines.columns, *cheap_columns, F.inline_outer(record))
    return parsed_df.select(*lines.columns, *layout)


def is_valid(layout: Layout) -> Column:
    """Return a predicate that is true when every field of a split line was parsed successfully. Never null."""
    return reduce(
        and_,
        (
            parser.accepts(F.col(name))
            for name, (_, parser) in layout.items()
            if not parser.is_cheap
        ),
    )


def _field_count(layout: Layout) -> int:
    return max(position for position, _ in layout.values()) + 1


def _build_line_regex(separator: str, layout: Layout) -> str:
    """Build one regex for the whole line, which is much cheaper than matching each field separately."""
    field_patterns = [f"[^{separator}]*"] * _field_count(layout)
    for position, parser in layout.values():
        field_patterns[position] = parser.shape
    return rf"\A{separator.join(field_patterns)}(?:{separator}|\z)"


def _with_file_name(df: DataFrame) -> DataFrame:
    """Add the source file name. A large file may arrive as part files inside a ``file_name=<name>`` folder."""
    prefix = "file_name="
    parent_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    file_name = (
        F.when(
            ~parent_folder.startswith(prefix),
            _percent_decode(F.col("_metadata.file_name")),
        )
        .when(parent_folder == f"{prefix}__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(
            _percent_decode(F.substr(parent_folder, F.lit(len(prefix) + 1)), times=2)
        )
    )
    return df.select(file_name.alias("file_name"), F.col("value").alias("raw_line"))


def _percent_decode(encoded: Column, times: int = 1) -> Column:
    """Decode percent-encoding, which Spark applies once to paths and a second time to partition values."""
    decoded = encoded
    for _ in range(times):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
