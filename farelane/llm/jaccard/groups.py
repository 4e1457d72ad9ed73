"""The token-group matrix (Li, Yu and Koudas, "LES3", 2021), with shingles as tokens.

Similar texts are partitioned into groups of bounded size, and each group is stored with the union of its
members' shingles. A text's overlap with that union is an upper bound on its overlap with any member. So only the
union is sent to potential matches, and only texts with a high enough bound are shuffled to the group for
verification. The grouping affects performance, never the result.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, joined
from farelane.llm.hashing import sorted_distinct
from farelane.operators.components import min_component_labels
from farelane.operators.skew import join_aggregates, salted_join
from farelane.storage.scratch import materialize

GROUP_TEXTS = 512
GROUP_SHINGLES = 1 << 19

_PAIRS_PER_TASK = 256
_COLUMN_BATCH_SIZE = 1 << 13
_GROUP_SCHEMA = (
    "id bigint, family bigint, side bigint, texts int, fullness double, shingles bigint, smallest bigint, "
    "largest bigint, probes array<bigint>, keys array<bigint>, packed array<binary>"
)
_LINK_COLUMNS = ["node", "root", "links"]


class Group(NamedTuple):
    """A shingle union and its members. ``places`` concatenates their indices into the union, ``held`` per member."""

    union: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    held: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(members: pa.Table) -> "Group":
        """Build a group from rows of ``build_shingle_sets``."""
        union, union_indices = np.unique(
            joined(members["shared"], np.int64), return_inverse=True
        )
        member_columns = (
            members[name].to_numpy() for name in ("node", "n_shingles", "copies")
        )
        shared_counts = np.array(
            [len(shared) // union.itemsize for shared in members["shared"].to_pylist()],
            np.int64,
        )
        return Group(
            union, *member_columns, shared_counts, union_indices.astype(np.int32)
        )

    @staticmethod
    def unpack(packed: list[bytes]) -> "Group":
        """Deserialize a group from the ``packed`` column of ``build_groups``."""
        return Group(*_unpack_arrays(packed, np.int32))

    def columns(self, union_indices: np.ndarray) -> Ragged:
        """Map each member's shingles to their positions in ``union_indices``, or -1 if absent."""
        positions = np.full(len(self.union), -1, np.int32)
        positions[union_indices] = np.arange(len(union_indices))
        return Ragged(positions[self.places], np.append(0, np.cumsum(self.held)))

    def marks(self, union_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the member-by-shingle incidence matrix for ``union_indices``, in batches of columns."""
        columns = self.columns(union_indices)
        row_indices = columns.owners()
        for start in range(0, len(union_indices), _COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(self.nodes), min(_COLUMN_BATCH_SIZE, len(union_indices) - start)),
                bool,
            )
            in_batch = (columns.values >= start) & (
                columns.values < start + _COLUMN_BATCH_SIZE
            )
            incidence[row_indices[in_batch], columns.values[in_batch] - start] = True
            yield incidence


class _Candidates(NamedTuple):
    """Candidate texts for a group: indices into its union (``places``), and a bitmap over those for each text."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    places: np.ndarray
    bits: np.ndarray


def build_groups(members: DataFrame) -> DataFrame:
    """Return one row per group, from ``build_shingle_sets`` rows with a ``family``, a ``scope`` and a ``side``.

    A large family is hash-partitioned into several groups. Texts are only compared within their scope. Texts with the
    same non-null side are never compared with each other. All texts in a group have the same side, which may be null.
    """
    oversized = (
        members.groupBy("family").agg(required_group_count()).filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    with_group_id = join_aggregates(members, oversized, ["family"], "left").withColumn(
        "id", F.xxhash64("family", "side", salt)
    )
    return with_group_id.groupBy("id").applyInArrow(_pack_group, _GROUP_SCHEMA)


def required_group_count() -> Column:
    """Return an aggregate expression, ``parts``, for the number of groups that a family must be split into."""
    return F.ceil(
        F.greatest(F.count("*") / GROUP_TEXTS, F.sum("n_shingles") / GROUP_SHINGLES)
    ).alias("parts")


def find_links(groups: DataFrame, percent: int) -> DataFrame:
    """Summarize the links in materialized groups as ``node``, ``root`` and ``links``, without listing every pair.

    Each group comparison emits one row per linked text, with the lowest node reachable within that comparison
    and the number of documents that the text is linked to in it.
    """
    pairs = materialize(candidate_pairs(groups, percent))
    within_links = find_links_within_groups(groups, percent)
    return (
        within_links
        if pairs.isEmpty()
        else within_links.union(
            find_links_between_groups(pairs, groups, groups, percent)
        )
    )


def candidate_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the group pairs where a probe of one matches a key of the other and their sides and sizes allow a link.

    ``b_id`` is the group with the smaller union.
    """

    def explode_shingles(shingle_col: str, alias: str) -> DataFrame:
        group = F.struct("shingles", "id", "smallest", "largest").alias(alias)
        return groups.select(
            F.explode(shingle_col).alias("probe"),
            F.coalesce("side", "id").alias(f"{alias}_side"),
            group,
        )

    a = explode_shingles("probes", "a")
    b = explode_shingles("keys", "b")
    # Join on distinct sides first, so that pairs of groups with the same side are never generated.
    sides = b.select("probe", "b_side").distinct()
    side_matches = salted_join(
        a, sides, ["probe"], "inner", _PAIRS_PER_TASK, F.col("a.id")
    ).filter("a_side != b_side")
    pairs = salted_join(
        b, side_matches, ["probe", "b_side"], "inner", _PAIRS_PER_TASK, F.col("b.id")
    )
    size_filters = [
        100 * F.col(f"{left}.largest") >= percent * F.col(f"{right}.smallest")
        for left, right in ("ab", "ba")
    ]
    id_columns = F.greatest("a", "b")["id"].alias("a_id"), F.least("a", "b")[
        "id"
    ].alias("b_id")
    return (
        pairs.filter(size_filters[0] & size_filters[1]).select(*id_columns).distinct()
    )


def find_links_within_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Return ``find_links`` rows for the links within each group whose side is null."""

    def compute_links(packed: list[bytes]) -> np.ndarray:
        group = Group.unpack(packed)
        return _links(
            _select_candidates(group, group.union, group.sizes.min(), percent),
            group,
            percent,
        )

    return _map_group_links(
        groups.filter((F.col("texts") > 1) & F.isnull("side")).select("packed"),
        compute_links,
    )


def find_links_between_groups(
    pairs: DataFrame, askers: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return ``find_links`` rows for each pair of a query group ``a_id`` in ``askers`` and ``b_id`` in ``groups``."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for b_id, packed, union, smallest in _iter_rows(batches):
            if candidates := _select_candidates(
                Group.unpack(packed), np.frombuffer(union, np.int64), smallest, percent
            ):
                yield pa.record_batch(
                    {
                        "b_id": [b_id],
                        "visitors": [[part.tobytes() for part in candidates]],
                    }
                )

    def compute_links(visitors: list[bytes], packed: list[bytes]) -> np.ndarray:
        return _links(
            _Candidates(*_unpack_arrays(visitors, np.uint8)),
            Group.unpack(packed),
            percent,
        )

    def join_group_columns(
        df: DataFrame, key: str, group_df: DataFrame, *columns: Column | str
    ) -> DataFrame:
        # A merge join shuffles a group once for many rows. A broadcast would leave all work to the few tasks reading df.
        group_data = group_df.select(F.col("id").alias(key), *columns).hint("merge")
        return salted_join(
            df.hint("merge"),
            group_data,
            [key],
            "inner",
            _PAIRS_PER_TASK,
            F.xxhash64(*df.columns),
        )

    with_unions = join_group_columns(
        pairs, "b_id", groups, F.col("packed")[0].alias("union"), "smallest"
    )
    queries = join_group_columns(with_unions, "a_id", askers, "packed").select(
        "b_id", "packed", "union", "smallest"
    )
    candidate_rows = materialize(
        queries.mapInArrow(filter_candidates, "b_id bigint, visitors array<binary>")
    )
    return _map_group_links(
        join_group_columns(candidate_rows, "b_id", groups, "packed").select(
            "visitors", "packed"
        ),
        compute_links,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _map_group_links(
    df: DataFrame, compute_links: Callable[..., np.ndarray]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_arrays = [compute_links(*row) for row in _iter_rows([batch])]
            yield pa.record_batch(
                list(np.hstack([np.empty((3, 0), np.int64), *link_arrays])),
                _LINK_COLUMNS,
            )

    return df.mapInArrow(
        process_batches, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    )


def _unpack_arrays(packed: list[bytes], last_dtype: type) -> list[np.ndarray]:
    return [
        *(np.frombuffer(part, np.int64) for part in packed[:-1]),
        np.frombuffer(packed[-1], last_dtype),
    ]


def _pack_group(members: pa.Table) -> pa.Table:
    group = Group.of(members)
    scope = members["scope"][0].as_py()
    return pa.table(
        {
            **{name: members[name][:1] for name in ("id", "family", "side")},
            "texts": pa.array([len(members)], pa.int32()),
            "fullness": [
                max(len(members) / GROUP_TEXTS, group.sizes.sum() / GROUP_SHINGLES)
            ],
            "shingles": [len(group.union)],
            "smallest": [group.sizes.min()],
            "largest": [group.sizes.max()],
            # XOR with the scope gives each scope its own join keys in the token-group matrix.
            **{
                name: [sorted_distinct(joined(members[name], np.int64)) ^ scope]
                for name in ("probes", "keys")
            },
            "packed": [[part.tobytes() for part in group]],
        }
    )


def _select_candidates(
    askers: Group, union: np.ndarray, smallest: int, percent: int
) -> _Candidates | None:
    """Return the query texts whose overlap with a group's union allows a link to a member, or None if there are none."""
    query_indices = np.searchsorted(askers.union, union).clip(max=len(askers.union) - 1)
    common_indices = np.flatnonzero(askers.union[query_indices] == union)
    if 100 * len(common_indices) < percent * max(askers.sizes.min(), smallest):
        return None
    query_columns = askers.columns(query_indices[common_indices])
    overlap_bounds = np.add.reduceat(
        query_columns.values >= 0, query_columns.bounds[:-1], dtype=np.int64
    )
    selected = np.flatnonzero(
        100 * overlap_bounds
        >= percent * (askers.sizes + np.maximum(smallest - overlap_bounds, 0))
    )
    if not len(selected):
        return None
    bits = np.hstack(
        [
            np.packbits(incidence[selected], axis=1)
            for incidence in askers.marks(query_indices[common_indices])
        ]
    )
    return _Candidates(
        askers.nodes[selected],
        askers.sizes[selected],
        askers.copies[selected],
        common_indices,
        bits,
    )


def _links(visitors: _Candidates | None, group: Group, percent: int) -> np.ndarray:
    """Verify candidates against one group and return the ``find_links`` columns. They may be its own members."""
    if visitors is None:
        return np.empty((3, 0), np.int64)
    bits = visitors.bits.reshape(len(visitors.nodes), -1)
    overlaps = 0
    for member_matrix in group.marks(visitors.places):
        candidate_matrix = np.unpackbits(bits, axis=1, count=member_matrix.shape[1])
        bits = bits[:, _COLUMN_BATCH_SIZE // 8 :]
        overlaps += (
            candidate_matrix.astype(np.float32) @ member_matrix.astype(np.float32).T
        ).astype(np.int64)
    is_linked = (100 + percent) * overlaps >= percent * visitors.sizes[
        :, None
    ] + percent * group.sizes
    rows, columns = np.nonzero(is_linked & (visitors.nodes[:, None] != group.nodes))

    nodes, node_indices = np.unique(
        np.concatenate([visitors.nodes, group.nodes]), return_inverse=True
    )
    candidate_indices, member_indices = np.split(node_indices, [len(visitors.nodes)])
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[member_indices] = np.bincount(
        columns, visitors.copies[rows], len(group.nodes)
    )
    link_counts[candidate_indices] = np.bincount(
        rows, group.copies[columns], len(visitors.nodes)
    )
    roots = nodes[
        min_component_labels(
            len(nodes), candidate_indices[rows], member_indices[columns]
        )
    ]
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]
