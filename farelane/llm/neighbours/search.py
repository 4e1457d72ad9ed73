"""Search the index by joining each distinct query vector to the inverted files of its nearest pivots."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, make_sliced_udf, share
from farelane.llm.columns import with_struct_fields
from farelane.llm.neighbours.effort import SearchParams, tune_search_params
from farelane.llm.neighbours.files import (
    MATCH_ARROW_SCHEMA,
    MATCH_SCHEMA,
    QUERY_PREFIX,
    InvertedFile,
    find_nearest_pivots,
    iter_query_matrices,
)
from farelane.llm.neighbours.in_place import can_broadcast_queries, read_in_place
from farelane.llm.neighbours.index import (
    IndexTier,
    downcast_vectors,
    count_partitions_per_file,
    select_valid_vectors,
)
from farelane.operators.skew import salted_join
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, storing_result

# The queries for one file are split into blocks of about this many values. The file is replicated to each block.
BLOCK_CELLS = 1 << 20


@storing_result
def search(
    index: Sequence[IndexTier],
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    effort: SearchParams | None = None,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

    ``queries`` follows the same schema and validation rules as the input to ``build_index``. A query never matches
    its own id, and returns all other ids if there are fewer than ``k``. Ties are broken by the lower id. Distinct
    query vectors that share an id each get their own result list. Indexed vectors that share an id are deduplicated
    to the best score. If ``effort`` is omitted, the search parameters are tuned to reach ``recall``.
    """
    spark = queries.sparkSession
    queries_df = downcast_vectors(
        materialize(
            select_valid_vectors(queries).withColumn("query", F.xxhash64("vector"))
        )
    )
    distinct_df = queries_df.select("query", "vector").distinct()
    # Duplicate query vectors are searched once. Fetch one extra neighbour so each can exclude its own id afterwards.
    fetch_k = k + 1
    target_recall = 1 - (1 - recall) * k / (k + 1)
    tier_params = (
        effort or tune_search_params(tier, queries_df, fetch_k, target_recall)
        for tier in index
    )
    match_dfs = [
        find_matches(tier, distinct_df, fetch_k, params)
        for tier, params in zip(index, tier_params)
    ]
    matches_df = (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else spark.createDataFrame([], MATCH_SCHEMA)
    )

    top_k_df = _top_k_per_query(
        matches_df, fetch_k, max((tier.postings for tier in index), default=1)
    )
    query_ids_df = queries_df.select("query", F.col("vec_id").alias("query_id"))
    joined_df = salted_join(
        query_ids_df,
        top_k_df,
        ["query"],
        "inner",
        get_max_group_rows(spark),
        F.col("query_id"),
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match["vec_id"] != F.col("query_id")), 1, k
    )
    ranked_df = joined_df.select(
        "query_id", F.posexplode(neighbours).alias("place", "match")
    )
    return ranked_df.select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", "match.score"
    )


def route_queries(
    tier: IndexTier, queries: DataFrame, k: int, files: int | np.ndarray
) -> DataFrame:
    """Materialize each query ``vector`` with its pivot ``order`` and the ``files`` to probe, nearest first.

    A query probes more pivots than ``files`` specifies if that is needed to guarantee ``k`` distinct vectors.
    """
    tier_bc = share(queries.sparkSession, (tier.directions, tier.sizes))
    min_postings = tier.postings * k
    max_probes = max(
        np.max(files),
        QUERY_PREFIX,
        min_postings + np.count_nonzero(tier.sizes.sum(axis=0) == 0),
    )

    def compute_routes(vectors: pa.Array) -> pa.Array:
        directions, sizes = tier_bc.value
        batches = iter_query_matrices(vectors, len(directions))
        nearest = np.vstack(
            [
                find_nearest_pivots(matrix, directions, max_probes)
                for _, matrix in batches
            ]
        )
        pivot_sizes = sizes.sum(axis=0)[nearest]
        num_probes = np.maximum(
            (pivot_sizes.cumsum(axis=1) - pivot_sizes < min_postings).sum(
                axis=1, keepdims=True
            ),
            files,
        )
        is_probed = (np.arange(nearest.shape[1])[:, None] < num_probes[:, None]) & (
            sizes.T > 0
        )[nearest]
        query_indices, pivot_ranks, bands = np.nonzero(is_probed)
        file_ids = (
            bands * len(directions) + nearest[query_indices, pivot_ranks]
        ).astype(np.int32)
        probed_files = Ragged(
            file_ids, np.searchsorted(query_indices, np.arange(len(nearest) + 1))
        )
        prefixes = Ragged.of_rows(list(nearest[:, :QUERY_PREFIX]), np.uint16)
        return pa.StructArray.from_arrays(
            [prefixes.to_binaries(), probed_files.to_lists()], ["order", "files"]
        )

    truncated_df = queries.withColumn("vector", F.slice("vector", 1, tier.width))
    return materialize(
        with_struct_fields(
            truncated_df,
            make_sliced_udf(compute_routes, "order binary, files array<int>")(
                F.col("vector")
            ),
        )
    )


def find_matches(
    tier: IndexTier, queries: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    """Return rows of ``query``, ``vec_id`` and ``score`` that include each query's top ``k`` in the files it probes.

    Queries are broadcast if they fit within ``BROADCAST_CELLS``, and joined to the files otherwise. Both strategies
    produce the same results.
    """
    routes = route_queries(tier, queries, k, effort.files)
    return (read_in_place if can_broadcast_queries(routes, k) else _search_with_join)(
        tier, routes, k, effort
    )


def _search_with_join(
    tier: IndexTier, routes: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    """Find matches for any number of routed queries, using a shuffle join in two passes.

    The first pass probes each query's nearest files and takes the ``k``-th best score as a lower bound (``floor``).
    Lower scores cannot reach the top ``k``, so the second pass prunes them from the remaining files. The number of
    matches therefore grows with the square root of the number of files probed.
    """
    probes_df = routes.select("vector", F.explode("files").alias("file"))
    block_counts_df = count_partitions_per_file(
        probes_df, F.size("vector") + QUERY_PREFIX, BLOCK_CELLS
    )

    # Both passes split the files into the same blocks, so they can reuse one shuffle of the index.
    def probe_files(queries_df: DataFrame, files: Column) -> DataFrame:
        return _search_files(
            tier,
            queries_df.withColumn("file", F.explode(files)),
            block_counts_df,
            k,
            effort,
        )

    first_pass_size = F.floor(F.sqrt(F.size("files")) / 2).cast("int")
    first_pass_df = probe_files(
        routes.withColumn("floor", F.lit(None).cast("double")),
        F.slice("files", 1, first_pass_size),
    )
    top_k_df = _top_k_per_query(first_pass_df, k, tier.postings)
    min_scores_df = top_k_df.select(
        "query", F.get("best", k - 1)["score"].alias("floor")
    )
    second_pass_df = probe_files(
        routes.join(min_scores_df, "query", "left"),
        F.slice("files", first_pass_size + 1, F.size("files")),
    )
    return (
        top_k_df.select("query", F.inline("best"))
        .drop("remoteness")
        .union(second_pass_df)
    )


def _search_files(
    tier: IndexTier,
    probes_df: DataFrame,
    block_counts_df: DataFrame,
    k: int,
    effort: SearchParams,
) -> DataFrame:
    """Return each probe's top ``k`` from every part of its ``file``, dropping scores below its ``floor`` if set."""
    width = tier.width
    num_pivots = len(tier.directions)
    band_shares = np.full(len(tier.sizes), effort.share)

    def search_block(block: pa.Table, file_part: pa.Table) -> pa.Table:
        if not len(block) or not len(file_part):
            return MATCH_ARROW_SCHEMA.empty_table()
        file = InvertedFile.unpack(file_part["packed"][0].as_py(), width)
        band = block["file"][0].as_py() // num_pivots
        results = file.answer(
            block, block["floor"].to_numpy(), num_pivots, k, band_shares[band]
        )
        query_keys = block["query"].to_numpy()
        return pa.Table.from_batches(
            [matches.named(query_keys) for matches in results], MATCH_ARROW_SCHEMA
        )

    last_parts_df = F.broadcast(
        tier.files.groupBy("file").agg(F.max("part").alias("last"))
    )
    blocked_df = probes_df.join(block_counts_df, "file").withColumn(
        "block", F.pmod("query", "parts")
    )
    queries_df = blocked_df.join(last_parts_df, "file").withColumn(
        "part", F.explode(F.sequence(F.lit(0), "last"))
    )
    files_df = tier.files.join(block_counts_df, "file").withColumn(
        "block", F.explode(F.expr("sequence(0, parts - 1)"))
    )

    keys = ["file", "part", "block"]
    queries_df, files_df = queries_df.select(
        *keys, "query", "vector", "order", "floor"
    ), files_df.select(*keys, "packed")
    # Both sides may share lineage with the index files. Re-aliasing their columns avoids ambiguous references.
    queries_df, files_df = (
        df.toDF(*df.columns).groupBy(*keys) for df in (queries_df, files_df)
    )
    return queries_df.cogroup(files_df).applyInArrow(search_block, MATCH_SCHEMA)


def _top_k_per_query(matches_df: DataFrame, k: int, max_duplicates: int) -> DataFrame:
    """Collect each query's top ``k`` distinct matches. Each task shuffles only as many rows as that could require."""
    row_num = F.row_number().over(
        Window.partitionBy("query").orderBy(-F.col("score"), "vec_id")
    )
    candidates_df = matches_df.withColumn("place", row_num).filter(
        F.col("place") <= k * max_duplicates
    )
    deduplicated_df = candidates_df.groupBy("query", "vec_id").agg(
        F.max("score").alias("score")
    )
    match = F.struct((-F.col("score")).alias("remoteness"), "vec_id", "score")
    return deduplicated_df.groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(match)), 1, k).alias("best")
    )
