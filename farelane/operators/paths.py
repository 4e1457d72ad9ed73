"""Shortest-path costs from every node of a directed graph to the nearest of several destinations.

Edges are range partitioned into blocks by target, which for grid cells yields geographic strips. There is at least
one block per core, and no block exceeds the group limit. Each pass relaxes the edges in blocks with updated costs,
until no cost changes. The number of passes therefore depends on the blocks a path crosses, not on its edge count.
Only the ids of the active blocks are broadcast; edges and costs are never collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.skew import disable_broadcast
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, release, materialize_and_release


def shortest_path_costs(
    edges: DataFrame, destinations: DataFrame, max_cost: float
) -> DataFrame:
    """Return the ``node`` and minimum ``cost`` for every node that can reach a destination within ``max_cost``.

    ``edges`` has ``source``, ``target`` and a non-negative ``cost``. ``destinations`` has ``node``.
    """
    edges = materialize(
        edges.filter(F.col("cost") <= max_cost).select("source", "target", "cost")
    )
    spark = edges.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / get_max_group_rows(spark)),
    )
    partitioned = edges.repartitionByRange(num_blocks, "target", "source")
    edge_blocks = materialize_and_release(
        partitioned.withColumn("block", F.spark_partition_id()), edges
    )
    block_targets = materialize(
        edge_blocks.select("block", "target").distinct().toDF("block", "node")
    )

    def relax(seeds: pa.Table, block_edges: pa.Table) -> pa.Table:
        return _relax_block(seeds, block_edges, max_cost)

    null_cost = F.lit(None).cast("double")
    costs = materialize(
        destinations.select(
            "node", F.lit(0.0).alias("cost"), null_cost.alias("before")
        ).distinct()
    )
    while not (
        frontier := costs.filter(~F.col("cost").eqNullSafe(F.col("before"))).drop(
            "before"
        )
    ).isEmpty():
        seeds = frontier.join(disable_broadcast(block_targets), "node")
        active_edges = edge_blocks.join(
            F.broadcast(seeds.select("block").distinct()), "block", "left_semi"
        )
        candidate_costs = (
            seeds.groupBy("block")
            .cogroup(active_edges.groupBy("block"))
            .applyInArrow(relax, frontier.schema)
        )
        combined = costs.withColumn("before", F.col("cost")).union(
            candidate_costs.withColumn("before", null_cost)
        )
        costs = materialize_and_release(
            combined.groupBy("node").agg(
                F.min("cost").alias("cost"), F.min("before").alias("before")
            ),
            costs,
        )
    release(edge_blocks, block_targets)
    return costs.drop("before")


def _relax_block(seeds: pa.Table, edges: pa.Table, max_cost: float) -> pa.Table:
    """Propagate the seed costs backwards along one block's edges until no cost improves (Bellman-Ford)."""
    nodes = pa.chunked_array(edges["source"].chunks + edges["target"].chunks).unique()
    sources, targets = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("source", "target")
    )
    edge_costs = edges["cost"].to_numpy()
    costs = np.full(len(nodes), np.inf)
    costs[pc.index_in(seeds["node"], nodes).to_numpy()] = seeds["cost"].to_numpy()
    while True:
        candidate_costs = costs[targets] + edge_costs
        is_improved = (candidate_costs < costs[sources]) & (candidate_costs <= max_cost)
        if not is_improved.any():
            return pa.table({"node": nodes, "cost": costs}).filter(np.isfinite(costs))
        np.minimum.at(costs, sources[is_improved], candidate_costs[is_improved])
