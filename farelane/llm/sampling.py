"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import hash_to_unit_interval


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows, ordered by a hash of their content.

    An approximate distinct count sets the sampling fraction first, so only about twice ``max_rows`` rows are
    shuffled, regardless of the number of partitions.
    """
    row_hash = hash_to_unit_interval(*df.columns)
    fraction = (2 * max_rows + 20) / max(
        df.agg(F.approx_count_distinct(row_hash)).first()[0], 1
    )
    return (
        df.filter(row_hash < fraction)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
