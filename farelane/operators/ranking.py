"""Top-N rows per group and approximate frequent items.

Spark also applies a small rank limit on the map side, so even a skewed group shuffles only a few rows
from each task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.storage.scratch import materialize

# A sketch tracking this many items has a count error below 0.03% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_SKETCH_MERGE_GROUPS = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``."""
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= n)


def top_n_with_share(
    df: DataFrame, key: str, amount_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return ``top_n_per_group`` with each row's ``share`` of the group total of ``amount_col``."""
    df = materialize(df)
    totals = df.groupBy(key).agg(F.sum(amount_col).alias("_total"))
    top_rows = top_n_per_group(df, [key], order_by, n).join(totals, key)
    return top_rows.withColumn("share", F.col(amount_col) / F.col("_total")).drop(
        "_total"
    )


def first_two_distinct_taxis(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each group's lowest ``id_col`` and the lowest from a different taxi, each with its ``taxi_id``.

    The group's lowest id excluding any one taxi is always one of these two, so they can replace any
    number of duplicate rows in such a lookup.
    """
    per_taxi = df.groupBy(*keys, "taxi_id").agg(F.min(id_col).alias(id_col))
    return top_n_per_group(per_taxi, keys, [id_col], 2)


def frequent_items(df: DataFrame, item: Column, min_support: float) -> DataFrame:
    """Return each ``item`` whose estimated ``count`` is at least ``min_support * all_rows``, using one pass of bounded sketches."""
    max_tracked = F.lit(_MAX_TRACKED_ITEMS)
    # Merge in two stages so that no single task receives a sketch from every input split.
    partial_sketches = (
        df.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(
            F.call_function("approx_top_k_accumulate", item, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global sketch aggregate would fail on it.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("rows").alias("all_rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_support))
    )
    return merged.select(F.inline(top_items), "all_rows").filter(
        F.col("count") >= min_support * F.col("all_rows")
    )
