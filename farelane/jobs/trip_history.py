"""Consolidate three generations of overlapping records into one deduplicated table of occupied trips with fares."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import calculate_fare
from farelane.functions.geometry import straight_line_km
from farelane.operators.linking import link_trips
from farelane.operators.segments import COORDINATES, with_segment_metrics
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.outputs import write_table
from farelane.storage.scratch import scratch_scope

TRIP_KEY = ("taxi_id", "start_ts", *COORDINATES)

# Ordered from lowest to highest priority.
TRIP_SOURCES = ("rides", "filed", "tracks")


@scratch_scope()
def consolidate_trips(
    segments: DataFrame,
    filed: DataFrame,
    rides: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the deduplicated union of linked occupied segments, occupied filed trips and timed rides.

    Records with the same taxi, start time and endpoints are duplicates, counted in ``copies``. Hours and flags come
    from the highest-priority ``origin``, with ties broken by longest duration and then by greatest ``line_id``. Only
    tracks record the route driven, so all fares use the straight-line distance. Trips flagged ``too_fast`` get a null fare.
    """
    sources = {
        "tracks": link_trips(
            with_segment_metrics(segments.filter("is_full"), rules), rules
        ).withColumn("line_id", F.lit(0)),
        "filed": filed.filter("is_full"),
        "rides": with_segment_metrics(rides, rules).withColumn("line_id", F.lit(0)),
    }
    value_cols = ["hours", "line_id", "too_fast", "near_airport"]
    candidates = [
        sources[origin].select(*TRIP_KEY, F.lit(priority).alias("trust"), *value_cols)
        for priority, origin in enumerate(TRIP_SOURCES)
    ]
    best_record = F.max(F.struct("trust", *value_cols)).alias("winner")
    record_count = F.count("*").alias("copies")
    trips = (
        reduce(DataFrame.union, candidates)
        .groupBy(*TRIP_KEY)
        .agg(best_record, record_count)
    )
    priced_trips = trips.select(
        *TRIP_KEY,
        F.get(F.lit(list(TRIP_SOURCES)), "winner.trust").alias("origin"),
        *(f"winner.{name}" for name in ("hours", "too_fast", "near_airport")),
        straight_line_km().alias("straight_km"),
        F.when(
            ~F.col("winner.too_fast"), calculate_fare(rules, straight_line_km())
        ).alias("fare"),
        "copies",
    )
    return write_table(priced_trips, path)
