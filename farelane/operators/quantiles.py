"""Per-group quantiles, computed without sorting or collecting an entire group."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    cumulative_sum,
)
from farelane.operators.skew import join_materialized
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize

MEDIAN = 0.5

_SKETCH_POINTS = 1000
_SKETCH_PARTITIONS = 256


def log_scale(value: Column) -> Column:
    """Map values to a log scale with buckets about 1.5% wide. All doubles fit in fewer than 100,000 buckets."""
    return F.nanvl(F.signum(value) * F.log1p(F.abs(value)) * 64, F.lit(float("inf")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    also: Mapping[str, Callable[[str], Column]] | None = None,
    scale: Callable[[Column], Column] = log_scale,
) -> DataFrame:
    """Return each group's count ``n`` and, for each named probability p, the value at ascending rank ceil(p * n).

    The first pass builds a fine-grained histogram per group to locate the bucket containing each
    target rank. The second pass shuffles only the distinct values in those buckets.

    Args:
        df: Input, which is scanned twice. Rows with a null value are ignored.
        keys: Grouping columns, which must be non-null. Wrap a nullable key in a struct.
        also: Additional columns to aggregate, each mapped to ``F.sum``, ``F.min`` or ``F.max``.
        scale: A non-decreasing function whose floor gives a value's bucket.
    """
    also = also or {}
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.filter(F.isnotnull(value)).withColumn(
        "_bucket", F.floor(scale(F.col(value)))
    )
    rank_conditions = {
        name: _contains_rank(probability) for name, probability in probabilities.items()
    }

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*bucket_keys).agg(
        F.count("*").alias("count"),
        *(agg_func(name).alias(f"_{name}") for name, agg_func in also.items()),
    )
    cumulative_histogram = histogram.withColumns(
        {
            "_below": F.sum("count").over(group_window.orderBy("_bucket"))
            - F.col("count"),
            "n": F.sum("count").over(group_window),
            **{
                f"_{name}": agg_func(f"_{name}").over(group_window)
                for name, agg_func in also.items()
            },
        }
    )
    target_buckets = materialize(
        cumulative_histogram.filter(reduce(or_, rank_conditions.values()))
    )
    num_buckets, max_bucket_rows = target_buckets.agg(
        F.count("*"), F.zeroifnull(F.max("count"))
    ).first()

    target_buckets = target_buckets.drop("count")
    candidates = join_materialized(
        bucketed.select(*bucket_keys, value),
        target_buckets,
        bucket_keys,
        size=num_buckets,
    )
    value_counts = candidates.groupBy(*target_buckets.columns, value).count()
    if max_bucket_rows <= get_max_group_rows(df.sparkSession):
        running_count = F.sum("count").over(
            Window.partitionBy(*bucket_keys).orderBy(value)
        )
        ranked = value_counts.withColumn("_inside", running_count - F.col("count"))
    else:
        ordering = Ordering(bucket_keys, [value], scale(F.col(value)))
        ranked = with_preceding_aggregates(
            materialize(value_counts), ordering, _inside=cumulative_sum(F.col("count"))
        )
    return (
        ranked.withColumn("_below", F.col("_below") + F.col("_inside"))
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            *(
                F.max(F.when(condition, F.col(value))).alias(name)
                for name, condition in rank_conditions.items()
            ),
            *(F.max(f"_{name}").alias(name) for name in also),
        )
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's count ``n`` and ``quantiles`` array, computed in one pass with a rank error within 0.2%.

    With a single sketch per group, one task would merge results from every input split. Instead, each group
    gets several partial sketches, whose evenly spaced quantiles are then combined, weighted by row count.
    """
    probability_grid = _array_literal(
        (step + 0.5) / _SKETCH_POINTS for step in range(_SKETCH_POINTS)
    )
    partial_sketches = (
        df.withColumn("_portion", F.spark_partition_id() % _SKETCH_PARTITIONS)
        .groupBy(*keys, "_portion")
        .agg(
            F.count(value).alias("size"),
            F.percentile_approx(value, probability_grid, _SKETCH_POINTS).alias(
                "points"
            ),
        )
    )
    return (
        partial_sketches.select(
            *keys, "size", F.posexplode("points").alias("step", "point")
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("step") == 0, F.col("size"))).alias("n"),
            F.sort_array(
                F.percentile("point", _array_literal(probabilities), F.col("size"))
            ).alias("quantiles"),
        )
    )


def _array_literal(numbers: Iterable[float]) -> Column:
    """Build an array literal in a single JVM call instead of one call per element."""
    return F.expr(f"array({', '.join(f'{number}D' for number in numbers)})")


def _contains_rank(probability: float) -> Column:
    """Check, using integer arithmetic, whether the quantile's rank is in (``_below``, ``_below`` + ``count``]."""
    fraction = Fraction(str(probability))
    scaled_rank = F.col("n") * fraction.numerator
    lower = F.col("_below")
    upper = F.col("_below") + F.col("count")
    return (lower * fraction.denominator < scaled_rank) & (
        scaled_rank <= upper * fraction.denominator
    )
