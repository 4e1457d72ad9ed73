"""Taxi stand placement using k-means clustering.

Centroids are initialised from the busiest cells, so the result is never worse than that baseline. MLlib's
DataFrame k-means does not accept initial centroids, so Lloyd's algorithm is implemented here. Each
iteration is a single aggregation that returns one row per stand.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.storage.scratch import materialize

Stand = tuple[float, float]


def place_stands(
    points: DataFrame, num_stands: int, tolerance: float = 0.005
) -> DataFrame:
    """Cluster points (``x``, ``y``, ``cell``) into stands (``stand_no``, ``x``, ``y``, assigned ``trips``).

    Stands are numbered from south to north. Iteration stops when moving every stand to its cluster's
    centroid would reduce the sum of squared distances by a fraction of at most ``tolerance``.
    """
    points = materialize(
        points.groupBy("cell", "y", "x").agg(F.count("*").alias("trips"))
    )
    stands = [
        tuple(row) for row in points.select("y", "x").distinct().take(num_stands + 1)
    ]
    if len(stands) > num_stands:
        busiest_cells = (
            points.groupBy("cell")
            .agg(*_centroid_aggregates())
            .orderBy(F.desc("trips"), "cell")
            .take(num_stands)
        )
        stands = _run_kmeans(
            points, [(row.y, row.x) for row in busiest_cells], num_stands, tolerance
        )
    stand_coordinates = F.inline(F.slice(_stands_to_array(stands), "stand_no", 1))
    trips_per_stand = (
        _assign_nearest_stand(points, stands)
        .groupBy("stand_no")
        .agg(F.sum("trips").alias("trips"))
    )
    return trips_per_stand.select("stand_no", stand_coordinates, "trips")


def _run_kmeans(
    points: DataFrame, stands: list[Stand], num_stands: int, tolerance: float
) -> list[Stand]:
    while True:
        clusters = _compute_cluster_stats(points, stands)
        cost_reduction = sum(
            c.trips * ((c.y - y) ** 2 + (c.x - x) ** 2)
            for c, (y, x) in zip(clusters, sorted(stands))
        )
        if len(clusters) == num_stands and cost_reduction <= tolerance * sum(
            c.cost for c in clusters
        ):
            return stands
        # Reseed empty or missing clusters at the points farthest from their assigned stand.
        farthest_points = sorted(
            ((c.worst, c.worst_y, c.worst_x) for c in clusters if c.worst > 0),
            reverse=True,
        )
        stands = [(c.y, c.x) for c in clusters] + [
            (y, x) for _, y, x in farthest_points[: num_stands - len(clusters)]
        ]


def _compute_cluster_stats(points: DataFrame, stands: list[Stand]) -> list[Row]:
    clusters = _assign_nearest_stand(points, stands).groupBy("stand_no")
    cost = F.sum(F.col("trips") * F.col("distance")).alias("cost")
    max_distance = F.max("distance").alias("worst")
    farthest_point = [
        F.max_by(axis, "distance").alias(f"worst_{axis}") for axis in "yx"
    ]
    return sorted(
        clusters.agg(
            *_centroid_aggregates(), cost, max_distance, *farthest_point
        ).collect()
    )


def _assign_nearest_stand(points: DataFrame, stands: list[Stand]) -> DataFrame:
    """Add each point's nearest ``stand_no`` and its squared ``distance``; ties go to the lower number."""
    squared_distances_sql = ", ".join(
        f"pow(y - {y!r}D, 2) + pow(x - {x!r}D, 2)" for y, x in sorted(stands)
    )
    min_distance = F.array_min("distances")
    return points.withColumn(
        "distances", F.expr(f"array({squared_distances_sql})").cast("array<double>")
    ).withColumns(
        {
            "distance": min_distance,
            "stand_no": F.array_position("distances", min_distance).cast("int"),
        }
    )


def _stands_to_array(stands: list[Stand]) -> Column:
    return F.array(*(record(x=x, y=y) for y, x in sorted(stands))).cast(
        "array<struct<x: double, y: double>>"
    )


def _centroid_aggregates() -> list[Column]:
    trips = F.col("trips")
    weighted_means = [
        (F.sum(trips * F.col(axis)) / F.sum(trips)).alias(axis) for axis in "yx"
    ]
    return [F.sum(trips).alias("trips"), *weighted_means]
