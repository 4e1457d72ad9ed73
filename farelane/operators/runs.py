"""Merge consecutive rows into runs (gaps and islands), for groups of any size.

Runs are first detected within each slice of the ordering. Only a slice's first and last runs can
cross into another slice, so only those two are collected per key and merged across slices.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.operators.ordered import (
    SLICE,
    Ordering,
    with_bounded_slices,
    is_slice_boundary,
    boundary_partition_key,
    with_slices,
)

# Returns whether a row continues the previous row's run, given an accessor for the previous row's columns.
ContinuationPredicate = Callable[[Callable[[str], Column]], Column]

# Maps each column to its aggregate function. Re-aggregating partial results must give the same result.
MergeFunctions = Mapping[str, Callable[[str], Column]]


class RunSpec(NamedTuple):
    """Specification of how runs are detected, aggregated and filtered.

    Attributes:
        continues: May reference only the current row's ``first`` columns and the previous row's ``last`` columns.
        where: Optional filter on the merged columns. Most rejected runs are dropped before the second shuffle.
    """

    ordering: Ordering
    continues: ContinuationPredicate
    merges: MergeFunctions
    where: Column | None = None

    def is_wanted(self) -> Column:
        """Return the ``where`` filter, or a true literal if there is none."""
        return F.lit(True) if self.where is None else self.where


def first(name: str) -> Column:
    """Merge by taking the first row's value."""
    return F.min_by(name, "_place")


def last(name: str) -> Column:
    """Merge by taking the last row's value."""
    return F.max_by(name, "_place")


def concatenated(name: str) -> Column:
    """Merge arrays by concatenating them in row order."""
    return F.flatten(F.sort_array(F.collect_list(F.struct("_place", name)))[name])


def merge_runs(df: DataFrame, spec: RunSpec) -> DataFrame:
    """Return one row per run, with its keys and merged columns."""
    merge_exprs = _merge_expressions(spec)
    fragments = _build_run_fragments(with_slices(df, spec.ordering), spec, merge_exprs)
    merged_runs = fragments.groupBy(*spec.ordering.keys, "_lane", "_run").agg(
        *merge_exprs
    )
    return merged_runs.drop("_lane", "_run").filter(spec.is_wanted())


def explode_run_members(df: DataFrame, spec: RunSpec, member: Column) -> DataFrame:
    """Return one row per input row, with its ``member`` value, 0-based ``member_no`` and its run's columns.

    Members are collected into one array per fragment, so array size is bounded by the slice size, not the run length.
    """
    keys = spec.ordering.keys
    members = F.collect_list(record(place=F.col("_place"), member=member))
    sliced = with_bounded_slices(df, spec.ordering)
    fragments = _build_run_fragments(
        sliced, spec, [*_merge_expressions(spec), members.alias("_members")]
    )

    run_window = Window.partitionBy(*keys, "_lane", "_run").orderBy("_place")
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.zeroifnull(
        F.sum(F.size("_members")).over(
            run_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    with_run_columns = fragments.select(
        *keys,
        *(
            agg_func(name).over(full_window).alias(name)
            for name, agg_func in spec.merges.items()
        ),
        (preceding_count - F.array_min("_members.place")).alias("_shift"),
        "_members",
    )
    return (
        with_run_columns.filter(spec.is_wanted())
        .select("*", F.inline("_members"))
        .select(
            *keys,
            *spec.merges,
            "member",
            (F.col("place") + F.col("_shift")).alias("member_no"),
        )
    )


def _merge_expressions(spec: RunSpec) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in spec.merges.items()]


def _build_run_fragments(
    sliced: DataFrame, spec: RunSpec, aggregates: list[Column]
) -> DataFrame:
    """Return one fragment per run and slice. Fragments with the same keys, ``_lane`` and ``_run`` form one run."""

    def continues_across_slices(previous: Callable[[str], Column]) -> Column:
        return (previous(SLICE) != F.col(SLICE)) & spec.continues(previous)

    keys = spec.ordering.keys
    flagged = sliced.withColumn("_edge", is_slice_boundary(spec.ordering))
    fragments = (
        _assign_run_ids(flagged, spec.ordering.within_slice(), spec.continues)
        .groupBy(*keys, SLICE, F.col("_run").alias("_fragment"))
        .agg(boundary_partition_key(F.bool_or("_edge")).alias("_lane"), *aggregates)
        .filter(F.isnull("_lane") | spec.is_wanted())
    )
    cross_slice_window = Window.partitionBy(*keys, "_lane").orderBy(SLICE, "_fragment")
    return _assign_run_ids(fragments, cross_slice_window, continues_across_slices)


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, continues: ContinuationPredicate
) -> DataFrame:
    is_continuation = continues(lambda name: F.lag(name).over(window))
    flagged = df.withColumns(
        {
            "_place": F.row_number().over(window),
            "_opens": ~is_continuation.eqNullSafe(True),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        "_run", F.sum(F.col("_opens").cast("int")).over(cumulative_window)
    )
