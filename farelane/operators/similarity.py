"""Route similarity search with MinHash LSH: for each trip, find one near-identical trip by another taxi.

Popular routes have many near-duplicates, and one match is enough, so the first pass compares each trip with
only two representatives from each of a few MinHash buckets. The second pass uses many more bands and compares
unmatched trips with every route in their buckets. Band length grows with the number of routes, which keeps the
candidates per trip roughly constant without truncating any bucket. There are always enough bands to reach
99% recall for pairs exactly at the threshold.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.ranking import first_two_distinct_taxis
from farelane.operators.skew import join_aggregates, join_materialized, salted_join
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, storing_result

MISS_PROBABILITY = 0.01
PAIRS_PER_ROUTE = 16

# MinHash values per band in the first pass. Long bands find near-duplicates, short ones looser matches.
_INITIAL_BAND_LENGTHS = (6, 4, 4, 3, 3)
# Band lengths considered for the second pass, and the number of trial bands used to evaluate each.
_CANDIDATE_BAND_LENGTHS = (2, 3, 4, 5, 6, 7, 8, 10, 12)
_TRIAL_BANDS = 4
# Longer bands require more bands. Cap the band count at this multiple of the minimum cost (rows plus pairs).
_MAX_EXTRA_WORK = 4


@storing_result
def similar_routes(routes: DataFrame, threshold: float) -> DataFrame:
    """Return ``trip_id``, ``similar_trip_id`` and their exact Jaccard ``similarity``, at or above the threshold.

    ``routes`` has ``trip_id``, ``taxi_id`` and ``cells``, a non-empty array of distinct bigints.
    """
    routes_df = materialize(
        routes.select("trip_id", "taxi_id", F.sort_array("cells").alias("cells"))
    )
    buckets = F.array_append(
        _minhash_buckets(_INITIAL_BAND_LENGTHS, seed=0), F.xxhash64("cells")
    )
    bucketed_df = routes_df.withColumn("bucket", F.explode(buckets))
    bucket_reps_df = materialize(
        first_two_distinct_taxis(bucketed_df, ["bucket"], "trip_id").join(
            routes_df.drop("taxi_id"), "trip_id"
        )
    )
    first_pass_df = materialize(
        _select_lowest_match(
            _join_routes(bucketed_df, _with_other_prefix(bucket_reps_df), "bucket"),
            threshold,
        )
    )

    # No other taxi has exactly the cells of an unmatched trip, so one representative can query for all its duplicates.
    unmatched_df = routes_df.join(first_pass_df, "trip_id", "left_anti")
    dedup_keys = ["cells", "taxi_id"]
    queries_df = unmatched_df.select(*dedup_keys, F.lit(True).alias("seeks")).distinct()
    route_reps_df = materialize(
        first_two_distinct_taxis(routes_df, ["cells"], "trip_id").join(
            queries_df, dedup_keys, "left"
        )
    )
    pairs_df = _join_routes(
        candidate_pairs(route_reps_df, threshold).filter("may_match"),
        route_reps_df,
        "trip_id",
    )
    second_pass_df = _select_lowest_match(
        _join_routes(pairs_df, _with_other_prefix(route_reps_df), "other_trip_id"),
        threshold,
    )
    route_matches_df = second_pass_df.join(
        route_reps_df.select("trip_id", *dedup_keys), "trip_id"
    ).drop("trip_id")
    return first_pass_df.union(
        join_aggregates(unmatched_df, route_matches_df, dedup_keys).select(
            *first_pass_df.columns
        )
    )


def candidate_pairs(routes_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``trip_id`` and ``other_trip_id`` for every bucket collision of a query route (``seeks`` is true).

    ``may_match`` is false where the routes' 64-bit bitmaps already rule out a match.
    """
    # Each cell flips one of 64 bits, so the bitmaps' Hamming distance is a lower bound on the number of differing cells.
    bitmap = F.expr(
        "aggregate(cells, 0L, (bits, cell) -> bits ^ shiftleft(1L, hash(cell)))"
    )
    buckets = _minhash_buckets(_choose_band_lengths(routes_df, threshold), seed=1)
    hashed_df = routes_df.withColumns(
        {"size": F.size("cells"), "bitmap": bitmap, "bucket": buckets}
    )
    sketches_df = materialize(
        hashed_df.select("trip_id", "seeks", "size", "bitmap", "bucket")
    )
    bucketed_df = sketches_df.withColumn("bucket", F.explode("bucket"))

    # Join cost is the product of a bucket's two sides, so chunks are far smaller than the usual group limit.
    chunk_rows = 4 * math.isqrt(get_max_group_rows(routes_df.sparkSession))
    queries_df = bucketed_df.filter("seeks")
    candidates_df = _with_other_prefix(bucketed_df)
    collisions_df = salted_join(
        queries_df,
        candidates_df,
        ["bucket"],
        "inner",
        chunk_rows,
        F.xxhash64("trip_id"),
    )
    total_size = F.col("size") + F.col("other_size")
    hamming_distance = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("other_bitmap")))
    may_match = (
        (total_size - hamming_distance) / (total_size + hamming_distance) >= threshold
    ).alias("may_match")
    return collisions_df.filter(F.col("trip_id") != F.col("other_trip_id")).select(
        "trip_id", "other_trip_id", may_match
    )


def _choose_band_lengths(routes_df: DataFrame, threshold: float) -> list[int]:
    """Return the length of each band, mixing two adjacent lengths to target ``PAIRS_PER_ROUTE`` in total."""
    trials_df = routes_df.select(
        "seeks",
        F.posexplode(_minhash_buckets(_CANDIDATE_BAND_LENGTHS * _TRIAL_BANDS, seed=2)),
    )
    bucket_counts_df = trials_df.groupBy("pos", "col").agg(
        F.count("*").alias("rows"), F.count_if("seeks").alias("seekers")
    )
    avg_collisions = F.sum(
        F.col("seekers").cast("double") * (F.col("rows") - 1)
    ) / F.sum("rows")
    collisions_per_band = dict(
        bucket_counts_df.groupBy(
            F.lit(list(_CANDIDATE_BAND_LENGTHS))[
                F.col("pos") % len(_CANDIDATE_BAND_LENGTHS)
            ]
        )
        .agg(avg_collisions)
        .collect()
    )

    band_counts = {
        length: -math.log(MISS_PROBABILITY) / threshold**length
        for length in _CANDIDATE_BAND_LENGTHS
    }
    pair_counts = {
        length: band_counts[length] * collisions_per_band.get(length, 0)
        for length in _CANDIDATE_BAND_LENGTHS
    }
    max_cost = _MAX_EXTRA_WORK * min(
        band_counts[length] + pair_counts[length] for length in _CANDIDATE_BAND_LENGTHS
    )
    usable_lengths = [
        length for length in _CANDIDATE_BAND_LENGTHS if band_counts[length] <= max_cost
    ]
    longer = next(
        (length for length in usable_lengths if pair_counts[length] <= PAIRS_PER_ROUTE),
        usable_lengths[-1],
    )
    weights = {longer: 1.0}
    if longer != usable_lengths[0] and pair_counts[longer] < PAIRS_PER_ROUTE:
        shorter = usable_lengths[usable_lengths.index(longer) - 1]
        weight = (PAIRS_PER_ROUTE - pair_counts[longer]) / (
            pair_counts[shorter] - pair_counts[longer]
        )
        weights = {shorter: weight, longer: 1 - weight}
    return [
        length
        for length, weight in weights.items()
        for _ in range(math.ceil(weight * band_counts[length]))
    ]


def _minhash_buckets(band_lengths: Sequence[int], seed: int) -> Column:
    """Return one bucket id per band, each combining that band's number of MinHash values of the route's cells."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(routes: pa.Array) -> pa.Array:
        cells = routes.flatten().to_numpy().view(np.uint64)
        offsets = routes.offsets.to_numpy()
        rng = np.random.default_rng(seed)
        bucket_ids = np.zeros((len(routes), len(band_lengths)), np.uint64)
        for band, length in enumerate(band_lengths):
            for multiplier in rng.integers(
                2**64, size=length, dtype=np.uint64
            ) | np.uint64(1):
                bucket_ids[:, band] += np.minimum.reduceat(
                    cells * multiplier, offsets[:-1] - offsets[0]
                )
        bucket_offsets = np.arange(len(routes) + 1, dtype=np.int32) * len(band_lengths)
        return pa.ListArray.from_arrays(
            bucket_offsets, bucket_ids.view(np.int64).ravel()
        )

    return compute_buckets(F.transform("cells", lambda cell: F.xxhash64(cell)))


def _with_other_prefix(routes: DataFrame) -> DataFrame:
    return routes.toDF(
        *(name if name == "bucket" else f"other_{name}" for name in routes.columns)
    )


def _join_routes(df: DataFrame, routes: DataFrame, join_key: str) -> DataFrame:
    """Join a materialized routes table, using its total cell count to decide whether to broadcast it."""
    cells_col = next(name for name in routes.columns if name.endswith("cells"))
    return join_materialized(
        df,
        routes,
        [join_key],
        size=routes.agg(F.zeroifnull(F.sum(F.size(cells_col)))).first()[0],
    )


def _select_lowest_match(pairs_df: DataFrame, threshold: float) -> DataFrame:
    """For each trip, return the lowest-id candidate from another taxi that meets the similarity threshold."""
    intersection_size = F.size(F.array_intersect("cells", "other_cells"))
    return (
        pairs_df.filter(F.col("taxi_id") != F.col("other_taxi_id"))
        .withColumn(
            "similarity",
            intersection_size
            / (F.size("cells") + F.size("other_cells") - intersection_size),
        )
        .withColumn(
            "match", F.when(F.col("similarity") >= threshold, F.col("other_trip_id"))
        )
        .groupBy("trip_id")
        .agg(
            F.min("match").alias("similar_trip_id"),
            F.min_by("similarity", "match").alias("similarity"),
        )
        .filter(F.isnotnull("similar_trip_id"))
    )
