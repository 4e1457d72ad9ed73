"""Trip anomaly scores and their reasons, used to prioritise trips for manual review.

Each signal is normalised against trips of similar length: its excess over their median is divided by
the gap between their median and 90th percentile. Unlike the mean and standard deviation, these
statistics are robust to the outliers being detected.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.aggregates import record
from farelane.functions.flags import MAX_PLAUSIBLE_SECONDS, is_pickup
from farelane.operators.quantiles import MEDIAN, exact_quantiles
from farelane.operators.skew import join_aggregates
from farelane.operators.trips import build_occupied_trips
from farelane.storage.scratch import materialize

ANOMALY_SCORE_THRESHOLD = 4.0
IDLE_SPEED_KMH = 1.0


class AnomalySignal(NamedTuple):
    """A metric that is high for anomalous trips, with its minimum spread and the suspected cause."""

    value: Column
    least_spread: float
    suggests: str


def score_trips(segments: DataFrame) -> DataFrame:
    """Return each occupied trip with its ``score``, strongest signal (``reason``) and ``suspicion``, if any."""
    signals = _build_signals()
    trips = materialize(
        _aggregate_trip_metrics(segments).select(
            "trip_id",
            "taxi_id",
            "start_ts",
            "straight_km",
            "path_km",
            F.least(F.floor(F.log2(F.col("straight_km") + 1)), F.lit(4)).alias(
                "length_class"
            ),
            F.array(
                *(signal.value.cast("double") for signal in signals.values())
            ).alias("values"),
        )
    )
    signal_values = trips.select(
        "length_class", F.posexplode("values").alias("signal_no", "value")
    )
    quantiles = exact_quantiles(
        signal_values,
        ["length_class", "signal_no"],
        "value",
        {"median": MEDIAN, "high": 0.9},
    )
    baselines = quantiles.groupBy("length_class").agg(
        F.sort_array(F.collect_list(F.struct("signal_no", "median", "high"))).alias(
            "norms"
        )
    )

    signal_scores = []
    for index, (name, signal) in enumerate(signals.items()):
        baseline = F.col("norms")[index]
        spread = F.greatest(
            baseline["high"] - baseline["median"], F.lit(signal.least_spread)
        )
        excess = F.greatest(
            (F.col("values")[index] - baseline["median"]) / spread, F.lit(0.0)
        )
        signal_scores.append(record(excess=excess, name=name, suggests=signal.suggests))
    score = F.sqrt(sum(entry["excess"] ** 2 for entry in signal_scores))
    top_signal = F.greatest(*signal_scores)
    score_columns = {
        "score": score,
        "reason": F.when(score > 0, top_signal["name"]),
        "suspicion": F.when(score >= ANOMALY_SCORE_THRESHOLD, top_signal["suggests"]),
    }
    scored_trips = join_aggregates(trips, baselines, ["length_class"]).withColumns(
        score_columns
    )
    return scored_trips.drop("length_class", "values", "norms")


def _aggregate_trip_metrics(segments: DataFrame) -> DataFrame:
    seconds = F.col("seconds")
    has_clock_fault = (seconds <= 0) | (seconds > MAX_PLAUSIBLE_SECONDS)
    is_valid = ~has_clock_fault & ~F.col("too_fast")
    metrics = {
        "sound_km": F.when(is_valid, F.col("km")).otherwise(0.0),
        "sound_seconds": F.when(is_valid, seconds).otherwise(0.0),
        "standing_seconds": F.when(
            is_valid & (F.col("speed_kmh") < IDLE_SPEED_KMH), seconds
        ).otherwise(0.0),
        "jumped_km": F.when(F.col("too_fast"), F.col("km")).otherwise(0.0),
        "clock_faults": has_clock_fault.cast("int"),
        "meter_starts": is_pickup().cast("int"),
        "odd_statuses": (~F.col("end_status").eqNullSafe("M")).cast("int"),
    }
    return build_occupied_trips(
        segments.withColumns(metrics), also=dict.fromkeys(metrics, F.sum)
    )


def _build_signals() -> Mapping[str, AnomalySignal]:
    driven_km = F.col("sound_km") + 0.5
    minutes = F.col("sound_seconds") / 60 + 1
    return {
        "detour": AnomalySignal(
            F.log(driven_km / (F.col("straight_km") + 0.5)), 0.1, "fraud"
        ),
        "idling": AnomalySignal(F.col("standing_seconds") / 60, 3.0, "fraud"),
        "meter_restarts": AnomalySignal(
            F.greatest(F.col("meter_starts") - 1, F.lit(0)), 0.5, "fraud"
        ),
        "speeding": AnomalySignal(F.log(driven_km / minutes), 0.2, "faulty_unit"),
        "position_jumps": AnomalySignal(F.log1p("jumped_km"), 0.5, "faulty_unit"),
        "clock_faults": AnomalySignal(F.col("clock_faults"), 0.5, "faulty_unit"),
        "odd_statuses": AnomalySignal(F.col("odd_statuses"), 0.5, "faulty_unit"),
    }
