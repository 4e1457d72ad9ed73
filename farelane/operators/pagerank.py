"""Weighted PageRank by Jacobi iteration, implemented as joins and aggregations that run until convergence.

Self-loops, which slow plain power iteration the most, are solved in closed form. Several iterations run
between materializations, after which the teleport term is rescaled to the current scores.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize, materialize_and_release

_STEPS_PER_PASS = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``node``, ``weight_out``, ``weight_in`` and ``score`` for every node. Scores sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. A dangling node
    (one without outgoing edges) distributes its score uniformly over all nodes.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_stats(edges, damping))
    links = materialize_and_release(_links(edges, nodes, damping), edges)

    scores = materialize(
        nodes.withColumns({"score": F.col("gain"), "before": F.lit(math.inf)})
    )
    residual_expr = F.sum(F.abs(F.col("score") - F.col("before"))) / F.sum("score")
    teleport_expr = F.avg(
        F.col("score") * F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    while True:
        residual, teleport, total = scores.agg(
            F.zeroifnull(residual_expr), teleport_expr, F.sum("score")
        ).first()
        if residual <= tolerance:
            normalized = scores.select(
                "node",
                "weight_out",
                "weight_in",
                (F.col("score") / F.lit(total)).alias("score"),
            )
            return materialize_and_release(normalized, scores, links, nodes)
        teleport_scores = nodes.select("node", F.col("gain") * teleport)
        current = scores
        for _ in range(_STEPS_PER_PASS):
            scored_links = links.join(
                current.select(F.col("node").alias("source"), "score"), "source"
            )
            contributions = (
                scored_links.select("target", F.col("score") * F.col("share"))
                .union(teleport_scores)
                .toDF("node", "flow")
            )
            current = contributions.groupBy("node").agg(F.sum("flow").alias("score"))
        scores = materialize_and_release(
            scores.withColumn("before", F.col("score"))
            .drop("score")
            .join(current, "node"),
            scores,
        )


def _compute_node_stats(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each node's total in and out weights, and the ``gain`` its self-loop applies to incoming score."""
    zero = F.lit(0).cast(edges.schema["weight"].dataType)
    self_loop_weight = F.when(F.col("source") == F.col("target"), F.col("weight"))
    endpoints = edges.select("source", "weight", zero, self_loop_weight).union(
        edges.select("target", zero, "weight", zero)
    )
    gain = 1 / (1 - damping * F.zeroifnull(F.try_divide(F.sum("loop"), F.sum("out"))))
    by_node = endpoints.toDF("node", "out", "in", "loop").groupBy("node")
    return by_node.agg(
        F.sum("out").alias("weight_out"),
        F.sum("in").alias("weight_in"),
        gain.alias("gain"),
    )


def _links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the edges without self-loops, with the ``share`` of the source's score that each adds to its target."""
    links = edges.filter(F.col("source") != F.col("target"))
    for join_key, stat_column in (("source", "weight_out"), ("target", "gain")):
        links = join_materialized(
            links, nodes.select(F.col("node").alias(join_key), stat_column), [join_key]
        )
    share = damping * F.col("weight") / F.col("weight_out") * F.col("gain")
    return links.select("source", "target", share.alias("share"))
