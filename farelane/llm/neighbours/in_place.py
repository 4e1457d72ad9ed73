"""Map-side search of the inverted files, for query sets small enough to broadcast.

This avoids shuffling the index or a copy of each query per file. Each task keeps a running top-k for every query
and emits only its final matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, share
from farelane.llm.neighbours.effort import SearchParams
from farelane.llm.neighbours.files import (
    MATCH_SCHEMA,
    QUERY_PREFIX,
    InvertedFile,
    Matches,
)
from farelane.llm.neighbours.index import IndexTier

# Maximum number of values across the vectors, routes and match lists of broadcast queries: 32 MB as doubles.
BROADCAST_CELLS = 1 << 22

# Up to this many file ids are pushed down as an IN filter, so the scan can skip row groups that contain none of them.
_MAX_FILTER_FILES = 4096


def can_broadcast_queries(routes: DataFrame, k: int) -> bool:
    """Return whether the routed queries, with ``k`` matches each, fit within ``BROADCAST_CELLS``."""
    cells_per_query = (
        F.size("vector").cast("bigint")
        + F.size("files")
        + QUERY_PREFIX
        + len(Matches._fields) * k
    )
    return (
        routes.agg(F.zeroifnull(F.sum(cells_per_query))).first()[0] <= BROADCAST_CELLS
    )


def read_in_place(
    tier: IndexTier, routes: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    """Return each query's top ``k`` matches per index partition. ``routes`` must fit in a task's memory."""
    queries = routes.toArrow().combine_chunks()
    queries_by_file = _group_queries_by_file(queries["files"], tier.sizes.size)
    broadcast = share(
        routes.sparkSession, (queries.drop_columns("files"), queries_by_file)
    )
    width = tier.width
    num_pivots = len(tier.directions)
    rerank_fractions = np.full(len(tier.sizes), effort.share)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, queries_by_file = broadcast.value
        top_k = TopKAccumulator(len(queries), k)
        for batch in batches:
            for file_id, packed in zip(batch["file"].to_pylist(), batch["packed"]):
                if len(query_indexes := queries_by_file.row(file_id)):
                    file = InvertedFile.unpack(packed.as_py(), width)
                    min_scores = top_k.floors[query_indexes]
                    for matches in file.answer(
                        queries.take(query_indexes),
                        min_scores,
                        num_pivots,
                        k,
                        rerank_fractions[file_id // num_pivots],
                    ):
                        top_k.offer(
                            matches._replace(askers=query_indexes[matches.askers])
                        )
        yield top_k.best().named(queries["query"].to_numpy())

    routed_file_ids = np.flatnonzero(np.diff(queries_by_file.bounds))
    files = tier.files.select("file", "packed")
    if len(routed_file_ids) <= _MAX_FILTER_FILES:
        files = files.filter(
            f"file IN ({', '.join(map(str, routed_file_ids)) or 'NULL'})"
        )
    return files.mapInArrow(search_partition, MATCH_SCHEMA)


class TopKAccumulator:
    """Track the top ``k`` ids for each query, using a small multiple of the memory the results require.

    Attributes:
        floors: each query's score threshold, below which matches can be skipped; NaN until it has ``k`` ids.
    """

    def __init__(self, queries: int, k: int) -> None:
        self.floors = np.full(queries, np.nan)
        self._k, self._unsorted = k, 0
        self._held = [
            Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]

    def offer(self, matches: Matches) -> None:
        """Add candidate matches. Repeated (query, id) pairs are deduplicated, keeping the highest score."""
        self._held.append(matches)
        self._unsorted += len(matches.ids)
        if self._unsorted > self._k * len(self.floors):
            self.best()

    def best(self) -> Matches:
        """Compact the buffer and return each query's top ``k`` matches, sorted by query, descending score and id."""
        matches = Matches(*map(np.concatenate, zip(*self._held)))
        matches = matches.take(
            np.lexsort((matches.ids, -matches.scores, matches.askers))
        )
        id_order = np.lexsort((matches.ids, matches.askers))
        duplicates = id_order[1:][
            (np.diff(matches.ids[id_order]) == 0)
            & (np.diff(matches.askers[id_order]) == 0)
        ]
        matches = matches.take(np.delete(np.arange(len(id_order)), duplicates))

        ranks = np.arange(len(matches.askers)) - np.searchsorted(
            matches.askers, matches.askers
        )
        kth_matches = matches.take(ranks == self._k - 1)
        self.floors[kth_matches.askers] = kth_matches.scores
        self._held, self._unsorted = [matches.take(ranks < self._k)], 0
        return self._held[0]


def _group_queries_by_file(routes: pa.ChunkedArray, files: int) -> Ragged:
    """Return the indexes of the queries routed to each file."""
    file_ids = pc.list_flatten(routes).to_numpy()
    query_indexes = pc.list_parent_indices(routes).to_numpy()
    order = np.argsort(file_ids, kind="stable")
    return Ragged(
        query_indexes[order].astype(np.int32),
        np.searchsorted(file_ids[order], np.arange(files + 1)),
    )
