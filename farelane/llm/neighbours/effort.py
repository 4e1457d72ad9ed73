"""Tune search parameters to a target recall, using brute-force search on a bounded sample of the queries."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import share
from farelane.llm.neighbours.files import (
    QUERY_PREFIX,
    InvertedFile,
    find_nearest_pivots,
    iter_query_matrices,
)
from farelane.llm.neighbours.index import MAX_PIVOT_CELLS, IndexTier
from farelane.llm.sampling import bounded_sample

# Fraction of the allowed misses budgeted for unread files. The rest is for postings ranked too low to be reranked.
_ROUTING_MISS_SHARE = 0.7
# A recomputed score may differ slightly because of floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9
_POSTING_COLUMNS = ["probe", "vec_id", "file", "score", "depth"]


class SearchParams(NamedTuple):
    """The number of nearest pivots whose files a query reads, and the fraction of each file it reranks.

    Each field is either a scalar or an array with one value per band.
    """

    files: int | np.ndarray
    share: float | np.ndarray


_MIN_SEARCH_PARAMS = SearchParams(1, 0.0)


def tune_search_params(
    tier: IndexTier, queries: DataFrame, k: int, recall: float, probes: int = 300
) -> SearchParams:
    """Return parameters that reach ``recall`` at ``k`` on up to ``probes`` sampled rows of ``vec_id`` and ``vector``.

    The sample is broadcast and scored against every file in place, so the index is not shuffled.
    """
    truncated_queries = queries.select(
        "vec_id", F.slice("vector", 1, tier.width).alias("vector")
    )
    sample = bounded_sample(
        truncated_queries, min(probes, math.ceil(MAX_PIVOT_CELLS / tier.width))
    ).toArrow()["vector"]
    if not len(sample):
        return _MIN_SEARCH_PARAMS
    num_pivots = len(tier.directions)
    matrices = [matrix for _, matrix in iter_query_matrices(sample, num_pivots)]
    pivot_orders = np.vstack(
        [
            find_nearest_pivots(matrix, tier.directions, num_pivots)
            for matrix in matrices
        ]
    )
    postings = _find_neighbour_postings(
        tier, np.vstack(matrices), pivot_orders[:, :QUERY_PREFIX], k
    )
    probe_ids, vec_ids, file_ids, _, depths = (
        postings[name].to_numpy() for name in _POSTING_COLUMNS
    )

    pair_ids = np.append(
        0, (probe_ids[1:] != probe_ids[:-1]) | (vec_ids[1:] != vec_ids[:-1])
    ).cumsum()
    file_ranks = np.vstack(
        [order.argsort().astype(np.uint16) for order in pivot_orders]
    )[probe_ids, file_ids % num_pivots]
    band_masks = (file_ids // num_pivots == band for band in range(len(tier.sizes)))
    band_params = [
        _tune_band_params(pair_ids[mask], file_ranks[mask], depths[mask], recall)
        for mask in band_masks
    ]
    return SearchParams(*map(np.array, zip(*band_params)))


def _tune_band_params(
    pair_ids: np.ndarray, file_ranks: np.ndarray, depths: np.ndarray, recall: float
) -> SearchParams:
    """Tune one band from the file ranks (in the probe's pivot order) and depths of its (probe, neighbour) pairs."""
    if not len(pair_ids):
        return _MIN_SEARCH_PARAMS

    def min_cost_quantile(costs: np.ndarray, miss_rate: float) -> float:
        min_costs = np.minimum.reduceat(
            costs, np.unique(pair_ids, return_index=True)[1]
        )
        return np.quantile(min_costs, 1 - miss_rate, method="higher")

    num_files = (
        int(min_cost_quantile(file_ranks, _ROUTING_MISS_SHARE * (1 - recall))) + 1
    )
    return SearchParams(
        num_files,
        min_cost_quantile(np.where(file_ranks < num_files, depths, 1), 1 - recall),
    )


def _find_neighbour_postings(
    tier: IndexTier, probes: np.ndarray, pivot_orders: np.ndarray, k: int
) -> pa.Table:
    """Return the postings of each probe's exact ``k`` nearest neighbours and their depths, sorted by probe and id."""
    broadcast = share(
        tier.files.sparkSession,
        (probes, pivot_orders, _compute_score_thresholds(tier, probes, k)[:, None]),
    )
    width = tier.width
    num_pivots = len(tier.directions)

    def find_top_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probes, pivot_orders, thresholds = broadcast.value
        for file_id, file in _iter_inverted_files(batches, width):
            scores = probes @ file.vectors[:, : probes.shape[1]].T
            active_probes = np.flatnonzero((scores >= thresholds).any(axis=1))
            top_k = np.argsort(-scores[active_probes], axis=1, kind="stable")[:, :k]
            active_indexes, ranks = np.nonzero(
                scores[active_probes[:, None], top_k] >= thresholds[active_probes]
            )
            probe_ids = active_probes[active_indexes]
            rows = top_k[active_indexes, ranks]
            metrics = (
                scores[probe_ids, rows],
                file.depths(pivot_orders[active_probes], num_pivots, k)[
                    active_indexes, rows
                ],
            )
            yield pa.record_batch(
                [probe_ids, file.ids[rows], np.full(len(rows), file_id), *metrics],
                _POSTING_COLUMNS,
            )

    candidates_df = tier.files.mapInArrow(
        find_top_postings,
        "probe long, vec_id long, file long, score double, depth double",
    )
    scored_df = candidates_df.withColumn(
        "score", F.max("score").over(Window.partitionBy("probe", "vec_id"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    )
    nearest_df = scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return nearest_df.toArrow().sort_by(
        [("probe", "ascending"), ("vec_id", "ascending")]
    )


def _compute_score_thresholds(
    tier: IndexTier, probes: np.ndarray, k: int
) -> np.ndarray:
    """Return a threshold just below each probe's ``k``-th best score. Vectors count only in their nearest pivot's file."""
    broadcast = share(tier.files.sparkSession, probes)
    width = tier.width
    num_pivots = len(tier.directions)

    def find_top_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = broadcast.value
        top_scores = np.full((len(probes), k), -np.inf)
        for file_id, file in _iter_inverted_files(batches, width):
            primary_vectors = file.vectors[
                file.nearest[:, 0] == file_id % num_pivots, : probes.shape[1]
            ]
            top_scores = -np.partition(
                -np.hstack([top_scores, probes @ primary_vectors.T]), k - 1
            )[:, :k]
        yield pa.record_batch(
            {"probe": np.arange(len(probes)).repeat(k), "score": top_scores.ravel()}
        )

    scores_df = tier.files.mapInArrow(find_top_scores, "probe long, score double")
    rank = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score")))
    kth_scores = (
        scores_df.withColumn("place", rank)
        .filter(F.col("place") == k)
        .toArrow()
        .sort_by("probe")["score"]
        .to_numpy()
    )
    return kth_scores * (1 - _ROUNDING_TOLERANCE * np.sign(kth_scores))


def _iter_inverted_files(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, InvertedFile]]:
    for batch in batches:
        for file_id, packed in zip(batch["file"].to_pylist(), batch["packed"]):
            yield file_id, InvertedFile.unpack(packed.as_py(), width)
