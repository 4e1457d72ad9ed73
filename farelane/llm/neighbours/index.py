"""Build the inverted file (IVF) index.

A table of n vectors gets 2√n pivots, so both the number of files and their length grow with the square root of n.
Each posting stores its vector. This replicates vectors a few times, but avoids a per-candidate vector shuffle at search time.

A vector with a large norm can score highest even at a wide angle. Each pivot therefore has one file per norm *band*,
so a query can probe many high-norm files and only a few of the others.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, share
from farelane.llm.columns import with_struct_fields
from farelane.llm.neighbours.files import InvertedFile, find_nearest_pivots
from farelane.llm.sampling import bounded_sample
from farelane.llm.vectors import (
    to_list_array,
    to_matrix,
    is_finite_vector,
    matrix_udf,
    iter_batch_slices,
)
from farelane.storage.scratch import materialize, release, materialize_and_release

# Pivots are collected and broadcast. Their ids must fit in 16 bits, and their total component count is capped.
MAX_PIVOTS = (1 << 16) - 1
MAX_PIVOT_CELLS = 1 << 23

# A file with more than this many vector components in total is hash-partitioned into parts.
PART_CELLS = 1 << 18

# Vectors with up to this many dimensions go in the first tier. Each subsequent tier doubles the limit.
_NARROW_VECTOR_WIDTH = 64
# Vectors with roughly the median norm or less go in the first band. Each subsequent band doubles the norm limit.
_NUM_BANDS = 7


class IndexTier(NamedTuple):
    """An index over vectors of similar dimensionality.

    Attributes:
        directions: the pivots, as unit vectors relative to the data centroid.
        postings: the number of files each vector is stored in.
        sizes: posting counts by band and pivot. File ids follow this order.
        files: a materialized DataFrame with the ``packed`` postings of each ``file`` and ``part``.
    """

    directions: np.ndarray
    postings: int
    sizes: np.ndarray
    files: DataFrame

    @property
    def width(self) -> int:
        """The maximum vector dimensionality in this tier."""
        return self.directions.shape[1]


def build_index(
    vectors: DataFrame, prefix: int = 32, postings: int = 4
) -> list[IndexTier]:
    """Index rows of ``vec_id`` and ``embedding`` by their ``prefix`` nearest pivots, posting to the first ``postings``.

    Pivots are sampled, subject to ``MAX_PIVOTS`` and ``MAX_PIVOT_CELLS``. Rows with a null id are dropped, as are
    vectors that are null, all zero, or contain a null or non-finite value. Rows are deduplicated on id and vector,
    and other columns are ignored. Shorter vectors are treated as zero-padded. Very wide vectors get their own tier,
    so the others are not padded to their width. Empty input produces an index that returns no matches.
    """
    if not 1 <= postings <= prefix <= 128:
        raise ValueError(
            "a vector needs a posting, and as many pivots as postings but at most 128"
        )
    valid_df = materialize(select_valid_vectors(vectors))
    df = downcast_vectors(valid_df)
    tier_col = F.greatest(
        F.ceil(F.log2(F.size("vector") / _NARROW_VECTOR_WIDTH)), F.lit(0)
    )
    tiers = [
        _build_tier(df.filter(tier_col == tier_id), count, width, prefix, postings)
        for tier_id, count, width in sorted(
            df.groupBy(tier_col).agg(F.count("*"), F.max(F.size("vector"))).collect()
        )
    ]
    release(valid_df)
    return tiers


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct ``vec_id`` and ``vector`` pairs with a non-null id and a finite, non-zero vector."""
    df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return df.filter(
        F.isnotnull("vec_id") & is_finite_vector("vector") & is_nonzero
    ).distinct()


def downcast_vectors(df: DataFrame) -> DataFrame:
    """Cast a materialized DataFrame's vectors to single precision if that is lossless, halving the shuffle size."""
    float_vector = F.col("vector").cast("array<float>")
    return (
        df.withColumn("vector", float_vector)
        if df.filter(float_vector != F.col("vector")).isEmpty()
        else df
    )


def count_partitions_per_file(
    df: DataFrame, cells: Column, target_cells: int
) -> DataFrame:
    """Count each ``file``'s ``rows`` and ``parts`` of about ``target_cells``. ``MAX_PIVOTS`` bounds the broadcast."""
    aggregates = F.least(F.ceil(F.sum(cells) / target_cells), F.count("*")).alias(
        "parts"
    ), F.count("*").alias("rows")
    return F.broadcast(materialize(df.groupBy("file").agg(*aggregates)))


def _build_tier(
    df: DataFrame, count: int, width: int, prefix: int, postings: int
) -> IndexTier:
    num_pivots = min(
        math.ceil(2 * math.sqrt(count)), MAX_PIVOTS, math.ceil(MAX_PIVOT_CELLS / width)
    )
    sample = to_matrix(
        bounded_sample(df.select("vector"), num_pivots).toArrow()["vector"], width
    ).astype(float)
    # Centring the indexed vectors preserves each query's ranking, as long as the queries themselves are not centred.
    centroid = sample.mean(axis=0)
    norms = np.linalg.norm(sample - centroid, axis=1, keepdims=True)
    directions = (sample - centroid) / np.where(norms > 0, norms, 1)
    band_edges = np.median(norms) * 2 ** (np.arange(1, _NUM_BANDS) - 0.5)
    pivots_bc, prefix = share(df.sparkSession, directions), min(
        prefix, max(len(sample) // 2, postings)
    )

    def assign_files(vectors: np.ndarray) -> pa.Array:
        batches = iter_batch_slices(len(vectors), len(pivots_bc.value))
        nearest = np.vstack(
            [
                find_nearest_pivots(vectors[batch] - centroid, pivots_bc.value, prefix)
                for batch in batches
            ]
        )
        packed = Ragged(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        ).to_binaries()
        bands = np.searchsorted(
            band_edges, np.linalg.norm(vectors - centroid, axis=1, keepdims=True)
        )
        file_ids = to_list_array(
            (bands * len(pivots_bc.value) + nearest[:, :postings]).astype(np.int32)
        )
        return pa.StructArray.from_arrays([packed, file_ids], ["nearest", "homes"])

    def pack_postings(group: pa.Table) -> pa.Table:
        return group.select(["file", "part"])[:1].append_column(
            "packed", [[InvertedFile.pack(group, centroid)]]
        )

    assigned_df = materialize(
        with_struct_fields(
            df,
            matrix_udf(assign_files, width, "nearest binary, homes array<int>")(
                "vector"
            ),
        )
    )
    postings_df = assigned_df.withColumn("file", F.explode("homes"))
    file_stats_df = count_partitions_per_file(
        postings_df, F.lit(max(width, _NARROW_VECTOR_WIDTH)), PART_CELLS
    )
    part_col = F.pmod(F.xxhash64("vec_id", "vector"), "parts").alias("part")
    partitioned_df = postings_df.join(file_stats_df, "file").select(
        "file", part_col, "vec_id", "vector", "nearest"
    )
    files_df = partitioned_df.groupBy("file", "part").applyInArrow(
        pack_postings, "file int, part bigint, packed array<binary>"
    )
    counts = file_stats_df.toArrow()
    sizes = (
        np.bincount(counts["file"], counts["rows"], _NUM_BANDS * len(directions))
        .astype(np.int64)
        .reshape(_NUM_BANDS, -1)
    )
    return IndexTier(
        directions,
        min(postings, len(directions)),
        sizes,
        materialize_and_release(files_df, assigned_df),
    )
