"""Business rule expressions for segments and trips: occupancy, speed, airport proximity and fares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.geometry import (
    Point,
    line_distance,
    euclidean_distance_degrees,
    stretch_distance,
)
from farelane.functions.times import HOUR, MINUTE, seconds_between
from farelane.rules import DEFAULT_RULES, Rules

MAX_PLAUSIBLE_SECONDS = 10 * MINUTE
ALLOWED_DELAY_SECONDS = HOUR


def status_is_full(status: Column | str) -> Column:
    """Check whether a status means occupied: anything that does not start with uppercase ``E``, including null."""
    return ~F.startswith(status, F.lit("E")).eqNullSafe(True)


def is_pickup() -> Column:
    """Check whether the segment's status changes from empty to occupied."""
    return ~status_is_full("start_status") & status_is_full("end_status")


def is_dropoff() -> Column:
    """Check whether the segment's status changes from occupied to empty."""
    return status_is_full("start_status") & ~status_is_full("end_status")


def speed_kmh(km: Column, hours: Column) -> Column:
    """Return the average speed in km/h, or null if the duration is zero."""
    return F.try_divide(km, hours)


def is_too_fast(
    km: Column, hours: Column, max_kmh: float = DEFAULT_RULES.max_kmh
) -> Column:
    """Check for a speed above the limit or a positive distance in zero time. False for negative durations and NaN."""
    return ~F.isnan(km) & F.coalesce(speed_kmh(km, hours) > max_kmh, km > 0)


def is_plausible_segment() -> Column:
    """Check that the segment is within the speed limit and has a positive duration of at most ten minutes."""
    seconds = F.col("seconds")
    return (seconds > 0) & (seconds <= MAX_PLAUSIBLE_SECONDS) & ~F.col("too_fast")


def is_on_time(event_time_col: str) -> Column:
    """Check whether the row was received within the allowed delay after its event time."""
    return seconds_between(event_time_col, "received_at") <= ALLOWED_DELAY_SECONDS


def airport_center(rules: Rules = DEFAULT_RULES) -> Point:
    """Return the airport's center as a point of literal columns."""
    return Point(F.lit(rules.airport_lat), F.lit(rules.airport_lon))


def is_at_airport(point: Point, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the point is within the airport radius."""
    return (
        euclidean_distance_degrees(point, airport_center(rules))
        <= rules.airport_radius_deg
    )


def passes_airport(start: Point, end: Point, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the move from ``start`` to ``end`` passes near the airport according to ``rules.near_rule``."""
    distance_fn = line_distance if rules.near_rule == "line" else stretch_distance
    return F.coalesce(
        distance_fn(airport_center(rules), start, end) <= rules.airport_radius_deg,
        F.lit(False),
    )


def is_paid() -> Column:
    """Check whether the trip is occupied and within the speed limit."""
    return F.col("is_full") & ~F.col("too_fast")


def is_airport_trip() -> Column:
    """Check whether the trip is paid and passes near the airport."""
    return is_paid() & F.col("near_airport")


def has_moved() -> Column:
    """Check whether the trip's straight-line distance is positive, treating NaN as zero."""
    return F.nanvl("straight_km", F.lit(0.0)) > 0


def calculate_fare(rules: Rules = DEFAULT_RULES, km: Column | None = None) -> Column:
    """Calculate the trip fare. ``km`` defaults to the distance column selected by ``rules.measure``."""
    distance = F.col(f"{rules.measure}_km") if km is None else km
    return rules.flag_drop + rules.per_km * distance
