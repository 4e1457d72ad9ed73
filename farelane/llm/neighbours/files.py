"""Executor-side helpers for ranking pivots and searching a single inverted file."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.batches import joined
from farelane.llm.vectors import to_matrix, iter_batch_slices

# Number of nearest pivots that represent a query. All other pivots are treated as tied at the next rank.
QUERY_PREFIX = 128

MATCH_ARROW_SCHEMA = pa.schema(
    {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# If query were nullable, a join would add a null filter to only its branch of the plan, computing the matches twice.
MATCH_SCHEMA = "query bigint not null, vec_id bigint, score double"

# Minimum number of postings reranked per file, as a multiple of k, regardless of the rerank fraction.
_MIN_RERANKED = 2
# A vector's weight is capped once its norm reaches this multiple of the median norm in its file.
_LONG_VECTOR_FACTOR = 4


class Matches(NamedTuple):
    """Search results as parallel arrays: query indexes (``askers``), matched ``ids`` and exact ``scores``."""

    askers: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        """Return the matches selected by an index array or boolean mask."""
        return Matches(*(column[selection] for column in self))

    def named(self, query_ids: np.ndarray) -> pa.RecordBatch:
        """Convert to a ``MATCH_ARROW_SCHEMA`` record batch, mapping query indexes to ``query_ids``."""
        return pa.record_batch(
            [query_ids[self.askers], self.ids, self.scores], MATCH_ARROW_SCHEMA
        )


class InvertedFile(NamedTuple):
    """Postings sorted by id, each with its ``nearest`` pivots, a norm-based weight of at most 1, and its vector."""

    ids: np.ndarray
    nearest: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def pack(postings: pa.Table, centre: np.ndarray) -> list[bytes]:
        """Serialize rows of ``vec_id``, ``nearest`` and ``vector`` for storage."""
        postings = postings.sort_by("vec_id")
        vectors = to_matrix(postings["vector"], len(centre))
        with np.errstate(all="ignore"):
            norms = np.linalg.norm(vectors - centre, axis=1)
            weights = np.fmin(
                norms / (_LONG_VECTOR_FACTOR * np.median(norms)), 1
            ).astype(np.float32)
        arrays = (
            postings["vec_id"].to_numpy(),
            joined(postings["nearest"], np.uint16),
            weights,
            vectors,
        )
        return [array.tobytes() for array in arrays]

    @staticmethod
    def unpack(packed: list[bytes], width: int) -> "InvertedFile":
        """Deserialize the output of ``pack``, converting the vectors to double precision."""
        ids, nearest, weights = map(
            np.frombuffer, packed, (np.int64, np.uint16, np.float32)
        )
        vectors = np.frombuffer(
            packed[3], f"f{len(packed[3]) // (len(ids) * width)}"
        ).astype(float)
        return InvertedFile(
            ids,
            nearest.reshape(len(ids), -1),
            weights,
            vectors.reshape(len(ids), width),
        )

    def footrules(self, pivot_orders: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return the Spearman footrule distance for each query and posting, summed over the posting's pivots."""
        used_pivots, inverse = np.unique(self.nearest, return_inverse=True)
        pivot_to_row = np.full(num_pivots, len(used_pivots))
        pivot_to_row[used_pivots] = np.arange(len(used_pivots))
        query_ranks = np.full(
            (len(used_pivots) + 1, len(pivot_orders)), pivot_orders.shape[1], np.int16
        )
        query_ranks[
            pivot_to_row[pivot_orders], np.arange(len(pivot_orders))[:, None]
        ] = np.arange(pivot_orders.shape[1])
        return sum(
            np.abs(query_ranks[column] - rank)
            for rank, column in enumerate(inverse.reshape(self.nearest.shape).T)
        ).T

    def ranking(self, pivot_orders: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return posting indexes for each query, best candidate first. Duplicates are ordered by ascending id.

        The footrule distance relative to that of random pivots estimates direction, and is weighted by vector norm.
        """
        posting_prefix = self.nearest.shape[1]
        query_prefix = pivot_orders.shape[1]
        baseline = posting_prefix * (
            query_prefix
            - query_prefix * (query_prefix + 1) / (2 * num_pivots)
            - (posting_prefix - 1) / 2
        )
        distances = (
            self.footrules(pivot_orders, num_pivots) - np.float32(baseline)
        ) * self.weights
        # Quantize to 16-bit integers, which NumPy sorts in linear time.
        return np.argsort(
            (
                distances
                * (32767 // (posting_prefix * max(query_prefix, posting_prefix)))
            ).astype(np.int16),
            axis=1,
            kind="stable",
        )

    def depths(self, pivot_orders: np.ndarray, num_pivots: int, k: int) -> np.ndarray:
        """For each query and posting, return the minimum fraction of the file ``search`` must rerank to reach it."""
        ranks = self.ranking(pivot_orders, num_pivots).argsort(axis=1)
        return np.where(ranks < _MIN_RERANKED * k, 0, (ranks + 1) / len(self.ids))

    def search(
        self,
        queries: np.ndarray,
        pivot_orders: np.ndarray,
        num_pivots: int,
        k: int,
        rerank_fraction: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the best ``rerank_fraction`` of the file and return each query's top ``k`` ids and exact scores."""
        num_reranked = max(
            math.ceil(rerank_fraction * len(self.ids)), _MIN_RERANKED * k
        )
        candidates = np.sort(self.ranking(pivot_orders, num_pivots)[:, :num_reranked])
        vectors = self.vectors[:, : queries.shape[1]]
        scores = np.vstack(
            [
                np.einsum("qrd,qd->qr", vectors[candidates[rows]], queries[rows])
                for rows in iter_batch_slices(
                    len(queries), candidates.shape[1] * queries.shape[1]
                )
            ]
        )
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return self.ids[np.take_along_axis(candidates, top_k, 1)], np.take_along_axis(
            scores, top_k, 1
        )

    def answer(
        self,
        queries: pa.Table,
        min_scores: np.ndarray,
        num_pivots: int,
        k: int,
        rerank_fraction: float,
    ) -> Iterator[Matches]:
        """Run ``search`` on rows of ``vector`` and ``order``, dropping matches below ``min_scores`` (NaN keeps all)."""
        pivot_orders = joined(queries["order"], np.uint16).reshape(len(queries), -1)
        for rows, matrix in iter_query_matrices(queries["vector"], len(self.ids)):
            ids, scores = self.search(
                matrix, pivot_orders[rows], num_pivots, k, rerank_fraction
            )
            keep_indexes = np.nonzero(~(scores < min_scores[rows, None]))
            yield Matches(
                rows.start + keep_indexes[0], ids[keep_indexes], scores[keep_indexes]
            )


def find_nearest_pivots(
    vectors: np.ndarray, directions: np.ndarray, count: int
) -> np.ndarray:
    """Return each vector's ``count`` nearest pivots by angle, nearest first, or all pivots if there are fewer."""
    distances = -vectors @ directions[:, : vectors.shape[1]].T
    count = min(count, len(directions))
    nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
    ).astype(np.uint16)


def iter_query_matrices(
    vectors: pa.Array | pa.ChunkedArray, cells_per_row: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of queries as (row slice, matrix), padded to the longest query rather than the index width."""
    width = pc.max(pc.list_value_length(vectors)).as_py()
    for rows in iter_batch_slices(len(vectors), max(width, cells_per_row)):
        yield rows, to_matrix(vectors[rows], width).astype(float)
