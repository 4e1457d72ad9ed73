"""Persist an index as two Parquet tables so that other applications can load it.

    <folder>/files/tier=<number>/     the inverted files
    <folder>/pivots/                  each pivot's direction and the sizes of its files

The pivots are written last, so an interrupted save cannot be loaded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from farelane.llm.neighbours.index import IndexTier
from farelane.llm.vectors import to_list_array, to_matrix

_PIVOT_SCHEMA = pa.schema(
    {
        "tier": pa.int64(),
        "pivot": pa.int64(),
        "postings": pa.int64(),
        "direction": pa.list_(pa.float64()),
        "sizes": pa.list_(pa.int64()),
    }
)


def save_index(spark: SparkSession, index: Sequence[IndexTier], folder: str) -> None:
    """Write a possibly empty index to a folder on shared storage. Spark raises an error if one already exists there."""
    pivot_tables = [_PIVOT_SCHEMA.empty_table()]
    for tier_id, tier in enumerate(index):
        tier.files.write.parquet(f"{folder}/files/tier={tier_id}")
        num_pivots = len(tier.directions)
        metadata = (
            np.full(num_pivots, tier_id),
            np.arange(num_pivots),
            np.full(num_pivots, tier.postings),
        )
        pivot_tables.append(
            pa.table(
                [
                    *metadata,
                    to_list_array(tier.directions),
                    to_list_array(tier.sizes.T),
                ],
                schema=_PIVOT_SCHEMA,
            )
        )
    spark.createDataFrame(pa.concat_tables(pivot_tables).combine_chunks()).coalesce(
        1
    ).write.parquet(f"{folder}/pivots")


def load_index(spark: SparkSession, folder: str) -> list[IndexTier]:
    """Load an index written by ``save_index``. Only the pivots are collected, and ``build_index`` bounds their size."""
    pivots = spark.read.parquet(f"{folder}/pivots").toArrow().sort_by("pivot")
    index = []
    for tier_id in sorted(pivots["tier"].unique().to_pylist()):
        tier_pivots = pivots.filter(pc.field("tier") == tier_id)
        directions, sizes = (
            to_matrix(tier_pivots[name], len(tier_pivots[name][0]))
            for name in ("direction", "sizes")
        )
        files_df = spark.read.parquet(f"{folder}/files/tier={tier_id}")
        index.append(
            IndexTier(directions, tier_pivots["postings"][0].as_py(), sizes.T, files_df)
        )
    return index
