"""Lag and cumulative window functions for keys that are too large for ``Window.partitionBy(key)``.

Each key's rows are split into ordered slices of bounded size. Windows run within each slice, and
only one or two rows per slice are brought together per key to carry results across slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.times import epoch_hours
from farelane.operators.skew import (
    skew_sample_fraction,
    find_skewed_groups,
    estimate_input_bytes,
)
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize

SLICE = "_slice"

# With the default group limit this comes to 128 MB, the size of one input split.
_FALLBACK_BYTES_PER_ROW = 256


class Ordering(NamedTuple):
    """Specifies how rows are partitioned and sorted.

    Attributes:
        keys: non-null partition columns.
        by: columns that sort each partition in ascending order, without ties.
        position: a numeric expression that is non-decreasing in that order. Its floor defines the slice.
    """

    keys: Sequence[str]
    by: Sequence[str]
    position: Column

    def within_slice(self) -> WindowSpec:
        """Return an ordered window over the rows of one slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.by)


def time_order(keys: Sequence[str], time_column: str, *tiebreakers: str) -> Ordering:
    """Return an ascending ordering by timestamp, with one-hour slices."""
    return Ordering(keys, (time_column, *tiebreakers), epoch_hours(time_column))


def track_order() -> Ordering:
    """Return the chronological ordering of each taxi's segments."""
    return time_order(["taxi_id"], "start_ts", "end_ts", "segment_id")


def with_slices(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``SLICE`` like ``with_bounded_slices``, but skip skew detection if one task could sort the whole input."""
    if (
        estimate_input_bytes(df)
        <= get_max_group_rows(df.sparkSession) * _FALLBACK_BYTES_PER_ROW
    ):
        return df.withColumn(SLICE, F.floor(ordering.position))
    return with_bounded_slices(df, ordering)


def with_bounded_slices(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add a ``SLICE`` column that is non-decreasing in sort order and splits each key into groups of bounded size.

    A skewed slice is first split into equal-width position bins, which does not shuffle the rows. Only
    slices that remain skewed, such as those with many duplicates of one segment, are range partitioned.
    """
    group_keys = [*ordering.keys, SLICE]
    limit = get_max_group_rows(df.sparkSession)
    df = df.withColumns(
        {"_position": ordering.position, SLICE: F.floor(ordering.position)}
    )
    fraction = skew_sample_fraction(limit)
    sample = materialize(df.sample(fraction, seed=0).select(*group_keys, "_position"))

    if (
        skewed_groups := find_skewed_groups(sample, group_keys, limit, fraction)
    ) is not None:
        df, sample = (
            _split_evenly(frame, group_keys, skewed_groups, limit)
            for frame in (df, sample)
        )
        if (
            skewed_groups := find_skewed_groups(sample, group_keys, limit, fraction)
        ) is not None:
            df = _split_by_range(df, ordering, skewed_groups, limit)
    return df.drop("_position")


def _split_evenly(
    df: DataFrame, group_keys: list[str], skewed_groups: DataFrame, limit: int
) -> DataFrame:
    # Target a quarter of the limit per bin to leave headroom for bursts.
    num_bins = F.ceil(4 * F.col("group_rows") / limit)
    bin_index = F.zeroifnull(F.floor((F.col("_position") - F.col(SLICE)) * num_bins))
    with_sizes = df.join(skewed_groups, group_keys, "left")
    return with_sizes.withColumn(
        SLICE, record(whole=F.col(SLICE), part=bin_index)
    ).drop("group_rows")


def _split_by_range(
    df: DataFrame, ordering: Ordering, skewed_groups: DataFrame, limit: int
) -> DataFrame:
    group_keys = [*ordering.keys, SLICE]
    num_partitions = math.ceil(
        2 * skewed_groups.agg(F.sum("group_rows")).first()[0] / limit
    )
    repartitioned = df.join(skewed_groups, group_keys, "left_semi").repartitionByRange(
        num_partitions, *ordering.keys, *ordering.by
    )
    # Range bounds are sampled, so materialize the result to give all readers the same partition ids.
    skewed_rows = materialize(repartitioned.withColumn("_part", F.spark_partition_id()))
    other_rows = df.join(skewed_groups, group_keys, "left_anti").withColumn(
        "_part", F.lit(0)
    )
    subslice = record(whole=F.col(SLICE), part=F.col("_part"))
    return other_rows.unionByName(skewed_rows).withColumn(SLICE, subslice).drop("_part")


def is_slice_boundary(ordering: Ordering) -> Column:
    """Return whether the row is the first or last of its slice."""
    window = ordering.within_slice()
    return (F.row_number().over(window) == 1) | F.lead(SLICE).over(window).isNull()


def boundary_partition_key(is_boundary: Column) -> Column:
    """Return a partition key that groups the boundary rows of all slices and keeps other rows in their own slice."""
    return F.when(~is_boundary, F.col(SLICE))


def with_previous(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add the given columns of the previous row as a ``previous`` struct, which is null for a key's first row.

    ``where`` filters the result and may reference ``previous``. It is applied as early as possible, so a
    selective filter makes the second shuffle almost free.
    """
    predicate = F.lit(True) if where is None else where
    lagged = F.lag(F.struct(*columns))
    sliced = with_slices(df, ordering).withColumns(
        {
            "previous": lagged.over(ordering.within_slice()),
            "_lane": boundary_partition_key(is_slice_boundary(ordering)),
        }
    )
    boundary_window = Window.partitionBy(*ordering.keys, "_lane").orderBy(*ordering.by)
    return (
        sliced.filter(F.isnull("_lane") | predicate)
        .withColumn("previous", F.coalesce("previous", lagged.over(boundary_window)))
        .filter(predicate)
        .drop(SLICE, "_lane")
    )


class CumulativeAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def cumulative_max(value: Column) -> CumulativeAggregate:
    """Define a running maximum, which is null over an empty window."""
    return CumulativeAggregate(value, F.max, F.greatest)


def cumulative_min(value: Column) -> CumulativeAggregate:
    """Define a running minimum, which is null over an empty window."""
    return CumulativeAggregate(value, F.min, F.least)


def cumulative_sum(value: Column) -> CumulativeAggregate:
    """Define a running sum, which is 0 over an empty window."""
    return CumulativeAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def with_preceding_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: CumulativeAggregate
) -> DataFrame:
    """Add a column for each aggregate, computed over all preceding rows of the same key. Scans ``df`` twice."""
    df = with_slices(df, ordering)
    group_keys = [*ordering.keys, SLICE]
    preceding_rows = ordering.within_slice().rowsBetween(Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*ordering.keys).orderBy(SLICE)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_aggs = []
    carry_columns = {}
    result_columns = {}
    for name, (value, aggregate, combine) in aggregates.items():
        carry_name = f"_{name}"
        slice_aggs.append(aggregate(value).alias(carry_name))
        carry_columns[carry_name] = aggregate(F.col(carry_name)).over(preceding_slices)
        result_columns[name] = combine(
            F.col(carry_name), aggregate(value).over(preceding_rows)
        )
    carry_df = df.groupBy(*group_keys).agg(*slice_aggs).withColumns(carry_columns)
    return (
        df.join(carry_df, group_keys)
        .withColumns(result_columns)
        .drop(SLICE, *carry_columns)
    )
