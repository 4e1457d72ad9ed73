"""Connected components of linked texts by graph contraction. No step collects a component into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.skew import salted_join
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, release, materialize_and_release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node of the ``node``-``root`` edges with its ``component``, the lowest reachable node.

    Each node is contracted into its lowest neighbour, and the contracted graph is solved recursively.
    Node ids are assigned by hash, so even a long chain shrinks by a large fraction in each round.
    """
    edges = edges.select("node", "root").filter(F.col("node") != F.col("root"))
    candidate_labels = edges.select(
        F.explode(F.array("node", "root")).alias("node"),
        F.least("node", "root").alias("offer"),
    )
    parents = materialize(
        candidate_labels.groupBy("node").agg(F.min("offer").alias("component"))
    )
    # Only root is skewed: it can represent a whole family, while a node has one row per group it is compared with.
    with_root_parent = join_spread(edges, parents.toDF("root", "leader"), "root")
    edges = (
        with_root_parent.join(parents, "node")
        .select("component", "leader")
        .toDF("node", "root")
    )
    contracted_edges = materialize(
        edges.filter(F.col("node") != F.col("root")).distinct()
    )
    if contracted_edges.isEmpty():
        release(contracted_edges)
        return parents
    parent_labels = find_connected_components(contracted_edges)
    propagated = join_spread(
        parents, parent_labels.toDF("component", "lowest"), "component", "left"
    )
    labels = propagated.select(
        "node", F.coalesce("lowest", "component").alias("component")
    )
    return materialize_and_release(labels, parents, contracted_edges, parent_labels)


def join_spread(
    members: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized members to their group's single row, salting skewed keys across many tasks."""
    return salted_join(
        members,
        groups,
        [key],
        how,
        get_max_group_rows(members.sparkSession),
        F.spark_partition_id(),
    )
