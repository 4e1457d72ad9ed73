"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.quantiles import exact_quantiles
from farelane.operators.skew import join_aggregates
from farelane.storage.scratch import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    fraction: float,
    filter_eligible: Callable[[DataFrame], DataFrame] = lambda df: df,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(fraction * n) of each stratum's n rows that pass ``filter_eligible``, adding n as ``stratum_rows``.

    Each row's unique bigint id is hashed, and the rows with the lowest hashes are selected. Distinct ids
    never collide, so the cutoff is simply a quantile and no stratum needs to be sorted.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), id_col))
    eligible_hashes = materialize(filter_eligible(hashed).select(*strata, "_draw"))
    cutoffs = exact_quantiles(
        eligible_hashes,
        strata,
        "_draw",
        {"_cutoff": fraction},
        scale=lambda hash_value: hash_value / 2.0**52,
    )
    joined = join_aggregates(
        hashed, cutoffs.withColumnRenamed("n", "stratum_rows"), strata
    )
    return filter_eligible(
        joined.filter(F.col("_draw") <= F.col("_cutoff")).drop("_draw", "_cutoff")
    )
