"""Connected components of many independent graphs, any of which may be very large.

A graph that fits in one task is labelled locally. Larger graphs are repeatedly halved by randomised
contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020) until they
fit, so the number of passes is logarithmic in the graph size, even for a long chain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.skew import (
    join_aggregates,
    join_materialized,
    split_skewed_groups,
)
from farelane.storage.scratch import materialize


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge.

    ``edges`` has bigint node IDs ``a`` and ``b``, and a ``graph`` key shared by all edges of a node.
    It is read more than once. Each component is labelled with the ID of one of its nodes.
    """
    small_graphs, oversized_graphs = split_skewed_groups(edges, ["graph"])
    labels = small_graphs.groupBy("graph").applyInArrow(
        _label_components, "node bigint, component bigint"
    )
    if oversized_graphs is None:
        return labels
    leaders = materialize(_choose_leaders(oversized_graphs, seed))
    leader_labels = connected_components(
        materialize(_contract_edges(oversized_graphs, leaders)), seed + 1
    )
    propagated_labels = join_aggregates(
        leaders, leader_labels.withColumnRenamed("node", "leader"), ["leader"], "left"
    )
    return labels.union(
        propagated_labels.select("node", F.coalesce("component", "leader"))
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest rank among itself and its neighbours.

    The rank is a seeded hash of the node ID. The first round uses the ID itself, so a star centred on
    its lowest node is contracted in one pass.
    """
    ranks = {
        endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed else F.col(endpoint)
        for endpoint in "ab"
    }
    a, b = (
        F.struct(rank.alias("draw"), F.col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.draw").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_with_leader = join_materialized(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges_with_leader.withColumn(endpoint, F.col("leader")).drop("leader")
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        "graph", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _label_components(edges: pa.Table) -> pa.Table:
    node_ids, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    labels = min_component_labels(len(node_ids), *np.split(endpoint_indices, 2))
    return pa.table({"node": node_ids, "component": node_ids[labels]})


def min_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the lowest node in their component. Runs on an executor."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        parents = find_roots(parents)
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of every node in a forest where roots are their own parents. Runs on an executor."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
