"""Split hot-key clusters of texts generated from the same template, such as form letters or listings.

Such a cluster (a ``crowd``) has no rare shingles, so every pair of groups would be compared. The template's fields
are inferred from a bounded sample, and each text is assigned one new family per section of fields, shared by the
texts with the same choices in that section. For texts assembled from reusable passages, a family is a combination of
passages instead. Either way, linked texts are guaranteed to share a family. The sample only affects performance:
a text that does not match the template keeps its family and is compared with the cluster as before.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import hash_to_unit_interval
from farelane.llm.jaccard.components import find_connected_components
from farelane.llm.jaccard.fields import (
    Form,
    Split,
    compute_field_keys,
    generate_field_splits,
    find_field_choices,
)
from farelane.llm.jaccard.groups import Group
from farelane.llm.jaccard.passages import compute_passage_keys, generate_passage_splits
from farelane.operators.skew import join_aggregates, join_materialized
from farelane.storage.scratch import materialize

SAMPLE_TEXTS = 2048
SAMPLE_SHINGLES = 1 << 21

# A key is hot if the groups containing it add up to more than this many full groups.
_HOT_KEY_MIN_GROUPS = 8
# New families are bucketed so that each bucket fills about this fraction of a group.
_FULLNESS_THRESHOLD = 0.7
_SPLIT_PARAM_COLUMNS = ["gap", "sections", "depth"]
_TEMPLATE_SCHEMA = "crowd bigint, form array<binary>, gap bigint, sections bigint, depth bigint, bundles bigint"


def split_by_template(
    members: DataFrame, groups: DataFrame, percent: int
) -> DataFrame | None:
    """Return ``family``, ``node``, a template id as ``side``, and the new ``families`` of texts matching a template.

    Texts that already have a side are excluded. Returns None if no hot-key cluster is worth splitting.
    """
    members = members.filter(F.isnull("side"))
    groups = groups.filter(F.isnull("side"))
    if (clusters := _find_hot_key_clusters(groups)) is None:
        return None
    templates = materialize(
        _learn_templates(join_materialized(members, clusters, ["family"]), percent)
    )
    (num_shingles,) = templates.agg(F.sum(F.length(F.col("form")[0]) / 8)).first()
    if num_shingles is None:
        return None

    def compute_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            packed, template, gap, num_sections, depth = (
                row[name][0].as_py()
                for name in ("packed", "form", *_SPLIT_PARAM_COLUMNS)
            )
            template, group = Form(
                *(np.frombuffer(part, np.int64) for part in template)
            ), Group.unpack(packed)
            if depth:
                keys = compute_passage_keys(template, group, depth, percent)
            else:
                keys = compute_field_keys(template, group, gap, num_sections, percent)
            matched_indices = np.flatnonzero(np.diff(keys.bounds))
            key_columns = {
                "node": group.nodes[matched_indices],
                "keys": keys.to_lists().take(matched_indices),
            }
            yield pa.record_batch(
                {
                    name: pa.repeat(row[name][0], len(matched_indices))
                    for name in passthrough_cols
                }
                | key_columns
            )

    passthrough_cols = ["family", "crowd", "bundles"]
    clustered_groups = join_materialized(
        groups.select("family", "packed"),
        clusters.select("family", "crowd"),
        ["family"],
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in [*passthrough_cols, "node"]),
            "keys array<bigint>",
        ]
    )
    matches = join_materialized(
        clustered_groups, templates, ["crowd"], size=int(num_shingles)
    ).mapInArrow(compute_blocking_keys, schema)
    families = F.transform(
        "keys", lambda key: F.xxhash64("crowd", F.pmod(key, "bundles"))
    )
    side = F.xxhash64("crowd").alias("side")
    return materialize(
        matches.select(
            "family", "node", side, F.array_distinct(families).alias("families")
        )
    )


def _find_hot_key_clusters(groups: DataFrame) -> DataFrame | None:
    """Map each ``family`` connected by hot keys to its cluster (``crowd``) and its estimated ``groups`` and ``pairs``."""
    by_key = groups.select(
        "family", "fullness", F.explode("keys").alias("probe")
    ).groupBy("probe")
    key_loads = by_key.agg(
        F.sum("fullness").alias("load"), F.min("family").alias("root")
    )
    hot_keys = materialize(key_loads.filter(F.col("load") > _HOT_KEY_MIN_GROUPS))
    if hot_keys.isEmpty():
        return None
    hot_probes = join_materialized(
        groups.select("id", "family", F.explode("probes").alias("probe")),
        hot_keys,
        ["probe"],
    )
    components = find_connected_components(
        materialize(hot_probes.select(F.col("family").alias("node"), "root").distinct())
    )

    group_loads = groups.join(
        hot_probes.groupBy("id").agg(F.max("load").alias("load")), "id", "left"
    )
    aggregates = F.sum("fullness").alias("groups"), F.sum(
        F.col("fullness") * F.col("load") / 2
    ).alias("pairs")
    families = (
        group_loads.groupBy("family")
        .agg(*aggregates)
        .dropna()
        .join(components.toDF("family", "crowd"), "family", "left")
    )
    families = materialize(families.withColumn("crowd", F.coalesce("crowd", "family")))
    totals = families.groupBy("crowd").agg(
        *(F.sum(name).alias(name) for name in ("groups", "pairs"))
    )
    return materialize(
        join_aggregates(families.select("family", "crowd"), totals, ["crowd"])
    )


def _learn_templates(members: DataFrame, percent: int) -> DataFrame:
    """Select each cluster's split with the fewest estimated group comparisons, provided it at least halves them."""

    def select_best_split(sample: pa.Table) -> pa.Table:
        cluster_id, num_groups, num_pairs = (
            sample[name][0].as_py() for name in ("crowd", "groups", "pairs")
        )

        def count_buckets(split: Split) -> int:
            return math.ceil(split.keys * num_groups / _FULLNESS_THRESHOLD)

        def estimate_cost(split: Split) -> float:
            return (
                count_buckets(split)
                + split.pairs_left * num_groups**2 / 2
                + 2 * split.misfits * num_pairs
            )

        sample, midpoint = sample.sort_by("draw"), len(sample) // 2
        choices = find_field_choices(Group.of(sample[midpoint:]))
        held_out = Group.of(sample[:midpoint])
        splits = [
            *generate_field_splits(choices, held_out, percent),
            *generate_passage_splits(choices, held_out, percent),
        ]
        best = sorted(
            (split for split in splits if estimate_cost(split) <= num_pairs / 2),
            key=estimate_cost,
        )[:1]
        return pa.table(
            {
                "crowd": pa.array([cluster_id for _ in best], pa.int64()),
                "form": pa.array(
                    [[part.tobytes() for part in split.form] for split in best],
                    pa.list_(pa.binary()),
                ),
                **{
                    name: pa.array([getattr(split, name) for split in best], pa.int64())
                    for name in _SPLIT_PARAM_COLUMNS
                },
                "bundles": pa.array(map(count_buckets, best), pa.int64()),
            }
        )

    sample_fraction = F.least(
        SAMPLE_TEXTS / F.count("*"), SAMPLE_SHINGLES / F.sum("n_shingles")
    ).alias("share")
    with_fraction = join_aggregates(
        members, members.groupBy("crowd").agg(sample_fraction), ["crowd"]
    )
    sample = with_fraction.withColumn(
        "draw", hash_to_unit_interval("crowd", "node")
    ).filter(F.col("draw") < F.col("share"))
    return sample.groupBy("crowd").applyInArrow(select_best_split, _TEMPLATE_SCHEMA)
