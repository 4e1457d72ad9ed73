"""What-if analyses of airport revenue under alternative rules and tariffs. Each query scans its input once."""

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.aggregates import record, sum_if
from farelane.functions.flags import (
    airport_center,
    calculate_fare,
    is_airport_trip,
    is_too_fast,
    passes_airport,
    status_is_full,
)
from farelane.functions.geometry import line_distance, point_from_prefix
from farelane.operators.revenue import filter_airport_trips
from farelane.operators.tariffs import reprice_by_month
from farelane.operators.trips import (
    TRIP_KEYS,
    segments_to_pieces,
    chain_pieces,
    build_occupied_trips,
)
from farelane.rules import (
    SPEED_RULES,
    DISTANCE_MEASURES,
    PROXIMITY_RULES,
    DEFAULT_RULES,
)
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_segments,
    load_table,
)

RADII_M = (500, 1000, 2000, 4000)
SPEED_LIMITS_KMH = (80, 120, 200, 300)
METRES_PER_DEGREE = 111_000


def airport_rule_sensitivity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute total airport revenue for every combination of speed rule, proximity rule and distance measure."""
    segment_passes_airport = passes_airport(
        point_from_prefix("start_"),
        point_from_prefix("end_"),
        replace(DEFAULT_RULES, near_rule="stretch"),
    )
    variant_flags = {
        "ever_too_fast": F.col("too_fast"),
        "near_on_stretch": segment_passes_airport,
    }
    segments = load_segments(spark, tables).withColumns(variant_flags)
    trips = build_occupied_trips(segments, also=dict.fromkeys(variant_flags, F.bool_or))

    too_fast_by_rule = {"all": F.col("too_fast"), "any": F.col("ever_too_fast")}
    near_airport_by_rule = {
        "line": F.col("near_airport"),
        "stretch": F.col("near_on_stretch"),
    }
    scenarios = [
        record(
            fast_rule=speed_rule,
            near_rule=proximity_rule,
            measure=measure,
            **_revenue_aggregates(
                ~too_fast_by_rule[speed_rule] & near_airport_by_rule[proximity_rule],
                calculate_fare(replace(DEFAULT_RULES, measure=measure)),
            ),
        )
        for speed_rule, proximity_rule, measure in product(
            SPEED_RULES, PROXIMITY_RULES, DISTANCE_MEASURES
        )
    ]
    return _aggregate_scenarios(trips, scenarios)


def airport_threshold_sweep(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute total airport revenue over a grid of airport radii and speed limits."""
    speeding_flags = {
        f"over_{max_kmh}": is_too_fast(F.col("km"), F.col("hours"), max_kmh)
        for max_kmh in SPEED_LIMITS_KMH
    }
    airport_distance = line_distance(
        airport_center(), point_from_prefix("start_"), point_from_prefix("end_")
    )
    segments = load_segments(spark, tables).withColumns(
        {**speeding_flags, "closest": airport_distance}
    )
    trips = build_occupied_trips(
        segments, also={**dict.fromkeys(speeding_flags, F.bool_and), "closest": F.min}
    )
    scenarios = [
        record(
            radius_m=radius_m,
            max_kmh=max_kmh,
            **_revenue_aggregates(
                ~F.col(f"over_{max_kmh}")
                & (F.col("closest") <= radius_m / METRES_PER_DEGREE),
                calculate_fare(),
            ),
        )
        for radius_m, max_kmh in product(RADII_M, SPEED_LIMITS_KMH)
    ]
    return _aggregate_scenarios(trips, scenarios)


def status_rule_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare trip counts and airport revenue with occupancy taken from the end status, start status, either or both."""
    is_full_at_start = status_is_full("start_status")
    is_full_at_end = status_is_full("end_status")
    is_full_by_rule = {
        "end": is_full_at_end,
        "start": is_full_at_start,
        "either": is_full_at_start | is_full_at_end,
        "both": is_full_at_start & is_full_at_end,
    }
    exploded_flags = F.posexplode(F.array(*is_full_by_rule.values())).alias(
        "rule_no", "is_full"
    )
    segments = load_segments(spark, tables).drop("is_full").select("*", exploded_flags)
    trips = chain_pieces(
        segments_to_pieces(segments.filter("is_full")), keys=[*TRIP_KEYS, "rule_no"]
    )

    def build_scenario(rule_no: int, rule_name: str) -> Column:
        matches_rule = F.col("rule_no") == rule_no
        return record(
            status_rule=rule_name,
            full_segments=F.zeroifnull(F.sum(F.when(matches_rule, F.col("segments")))),
            full_trips=F.count_if(matches_rule),
            airport_trips=F.count_if(matches_rule & is_airport_trip()),
            revenue=sum_if(matches_rule & is_airport_trip(), calculate_fare()),
        )

    return _aggregate_scenarios(
        trips,
        [
            build_scenario(rule_no, rule_name)
            for rule_no, rule_name in enumerate(is_full_by_rule)
        ],
    )


def tariff_repricing(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reprice archived airport trips by month, using each tariff plan's version in effect on the trip date."""
    trips = filter_airport_trips(load_archived_trips(spark, tables))
    return reprice_by_month(trips, load_table(spark, tables, "tariffs"))


def _revenue_aggregates(counts: Column, fare: Column) -> dict[str, Column]:
    return {"trip_count": F.count_if(counts), "revenue": sum_if(counts, fare)}


def _aggregate_scenarios(trips: DataFrame, scenarios: list[Column]) -> DataFrame:
    """Evaluate all scenarios in one global aggregation, so each produces a row even when there are no trips."""
    return trips.agg(F.array(*scenarios).alias("scenarios")).select(
        F.inline("scenarios")
    )
