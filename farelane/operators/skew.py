"""Skew detection and skew-aware joins that keep a hot key from overloading a single task.

Many vehicles report under the factory-default taxi id, and a single cell, file or duplicated row can be
just as skewed. Operators check group sizes first and fall back to a slower, fully distributed path for
the few skewed groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.session import get_max_broadcast_rows, get_max_group_rows
from farelane.storage.scratch import materialize, release

# Sampling this many rows from a group at the limit estimates its size to within about two percent.
_SAMPLE_ROWS_AT_LIMIT = 2000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's files and other sources from plan statistics, without executing it."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def skew_sample_fraction(max_rows: int) -> float:
    """Return the sampling fraction needed to detect groups larger than ``max_rows``.

    These estimates only affect how work is partitioned, never the results.
    """
    return min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, fraction: float = 1.0
) -> DataFrame | None:
    """Return the keys and ``group_rows`` of groups above ``max_rows``, or None. ``df`` is a ``fraction`` of all rows."""
    group_sizes_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / fraction).alias("group_rows")
    )
    skewed_keys_df = materialize(group_sizes_df.filter(F.col("group_rows") > max_rows))
    if skewed_keys_df.isEmpty():
        release(skewed_keys_df)
        return None
    return broadcast_if_small(skewed_keys_df)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups (None if there are none). Keys must be non-null."""
    skewed_keys_df = find_skewed_groups(df, keys, get_max_group_rows(df.sparkSession))
    if skewed_keys_df is None:
        return df, None
    return df.join(skewed_keys_df, list(keys), "left_anti"), df.join(
        skewed_keys_df, list(keys), "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check a materialized table against the broadcast row limit. Byte size is unreliable, as duplicates compress away."""
    return df.count() <= get_max_broadcast_rows(df.sparkSession)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the table's next join broadcasts neither side.

    Spark sizes materialized tables by their compressed bytes, and would otherwise send millions of rows through the driver.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table fits, and a shuffle join otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else disable_broadcast(df)


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize per-key aggregates and join them using ``join_materialized``."""
    return join_materialized(df, materialize(aggregates_df), keys, how)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Inner, left or anti join a possibly skewed DataFrame to a materialized table with few rows per key.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled and hot keys are salted. Pass
    ``size`` as the table's row count if it is already known, or as its element count if the rows hold arrays.
    """
    can_broadcast = (
        fits_broadcast(lookup_df)
        if size is None
        else size <= get_max_broadcast_rows(df.sparkSession)
    )
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    # Unlike a random salt, the partition id is stable across task retries; unlike a hash, it spreads duplicate rows.
    salt = F.spark_partition_id()
    return salted_join(
        df,
        lookup_df,
        keys,
        how,
        get_max_group_rows(df.sparkSession),
        salt,
        may_broadcast=False,
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    chunk_rows: int,
    salt: Column,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join by splitting each hot key's left rows into chunks by ``salt`` and replicating its right rows to each chunk."""

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(right if may_broadcast else disable_broadcast(right), on, how)

    keys = list(keys)
    fraction = skew_sample_fraction(chunk_rows)
    skewed_keys_df = find_skewed_groups(
        left_df.sample(fraction, seed=0), keys, chunk_rows, fraction
    )
    if skewed_keys_df is None:
        return join(left_df, right_df, keys)
    num_chunks = F.coalesce(F.ceil(F.col("group_rows") / chunk_rows), F.lit(1))
    salted_df = (
        left_df.withColumn("_chunk", salt)
        .join(skewed_keys_df, keys, "left")
        .withColumn("_chunk", F.pmod("_chunk", num_chunks))
    )
    replicated_df = right_df.join(skewed_keys_df, keys, "left").withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    return join(
        salted_df.drop("group_rows"),
        replicated_df.drop("group_rows"),
        [*keys, "_chunk"],
    ).drop("_chunk")
