"""Star clustering for very large near-duplicate families, when only clusters are needed and not link counts.

Links are first found within each group of a family. The text with the most links becomes the family's centre and
gets its own group, which every other group is compared against. A connected component containing a centre is a
*star*. Its texts are already known to share a cluster, so they only need comparing with texts outside the star.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.jaccard.components import find_connected_components
from farelane.llm.jaccard.groups import (
    build_groups,
    candidate_pairs,
    required_group_count,
    find_links_between_groups,
    find_links_within_groups,
)
from farelane.operators.skew import join_aggregates, join_materialized
from farelane.storage.scratch import materialize, storing_result

# Up to this many groups, an all-pairs comparison is cheaper than star clustering.
_LARGE_FAMILY_GROUP_THRESHOLD = 3


def find_star_clusters(members: DataFrame, percent: int) -> DataFrame | None:
    """Return each ``node`` in a star, with the star's lowest node as ``side``, or None if no family is large."""
    group_counts = members.groupBy("family").agg(required_group_count())
    large_families = materialize(
        group_counts.filter(F.col("parts") > _LARGE_FAMILY_GROUP_THRESHOLD).select(
            "family"
        )
    )
    return (
        None
        if large_families.isEmpty()
        else _build_star_clusters(
            join_materialized(members, large_families, ["family"]), percent
        )
    )


@storing_result
def _build_star_clusters(members: DataFrame, percent: int) -> DataFrame:
    members = members.withColumn("copies", F.lit(1).cast("bigint"))
    groups = materialize(build_groups(members))
    intra_group_links = materialize(find_links_within_groups(groups, percent))
    link_counts = members.join(
        intra_group_links.groupBy("node").agg(F.max("links").alias("links")),
        "node",
        "left",
    )
    centre_node = F.max_by("node", F.struct("links", "typicality", "node")).alias(
        "node"
    )
    centres = materialize(link_counts.groupBy("family").agg(centre_node))

    centre_groups = materialize(
        build_groups(
            members.join(centres, ["family", "node"]).withColumn("side", F.col("node"))
        )
    )
    centre_pairs = join_materialized(
        groups.selectExpr("family", "id AS a_id"),
        centre_groups.selectExpr("family", "id AS b_id"),
        ["family"],
    )
    pairs = materialize(
        centre_pairs.drop("family").union(candidate_pairs(centre_groups, percent))
    )
    components = find_connected_components(
        intra_group_links.union(
            materialize(
                find_links_between_groups(
                    pairs, groups.union(centre_groups), centre_groups, percent
                )
            )
        )
    )
    star_components = components.join(centres, "node").select("component").distinct()
    return join_aggregates(components, star_components, ["component"]).select(
        "node", F.col("component").alias("side")
    )
