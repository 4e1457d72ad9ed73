"""Distance calculations for latitude/longitude points in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.009


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lon: Column


def point_from_prefix(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>lat`` and ``<prefix>lon`` columns, e.g. ``point_from_prefix("start_")``."""
    return Point(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return F.abs(value) < float("inf")


def has_valid_coordinates(p: Point) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return p.lat.between(-90.0, 90.0) & p.lon.between(-180.0, 180.0)


def is_same_point(a: Point, b: Point) -> Column:
    """Check whether two points have exactly equal coordinates."""
    return (a.lat == b.lat) & (a.lon == b.lon)


def equirectangular_km(a: Point, b: Point) -> Column:
    """Return the distance in km using an equirectangular projection at the two points' mean latitude."""
    dy = F.radians(b.lat - a.lat)
    dx = F.cos(F.radians((a.lat + b.lat) / 2)) * F.radians(b.lon - a.lon)
    return EARTH_RADIUS_KM * F.sqrt(dy**2 + dx**2)


def straight_line_km() -> Column:
    """Return the straight-line distance in km from a row's start point to its end point."""
    return equirectangular_km(point_from_prefix("start_"), point_from_prefix("end_"))


def round_km(km: Column, decimals: int) -> Column:
    """Round a distance half up. Avoids ``F.round``, which converts via a decimal string and is many times slower."""
    return F.when(
        km < 1e9, F.floor(km * 10**decimals + 0.5) / 10**decimals
    ).otherwise(km)


def haversine_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance in km using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b.lat - a.lat) / 2)
    sin_half_dlon = F.sin(F.radians(b.lon - a.lon) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def euclidean_distance_degrees(a: Point, b: Point) -> Column:
    """Return the Euclidean distance in degrees, treating latitude and longitude as planar y and x."""
    return F.sqrt((b.lat - a.lat) ** 2 + (b.lon - a.lon) ** 2)


def interpolate_point(a: Point, b: Point, fraction: Column) -> Point:
    """Linearly interpolate the point at ``fraction`` of the way from ``a`` to ``b``."""
    return Point(a.lat + fraction * (b.lat - a.lat), a.lon + fraction * (b.lon - a.lon))


def line_distance(p: Point, a: Point, b: Point) -> Column:
    """Return the planar distance from ``p`` to the infinite line through ``a`` and ``b``.

    Returns null when the two longitudes are equal, because the fare rules leave the slope of such a line undefined.
    """
    cross_product = (b.lon - a.lon) * (p.lat - a.lat) - (b.lat - a.lat) * (
        p.lon - a.lon
    )
    return F.when(
        a.lon != b.lon, F.abs(cross_product) / F.hypot(b.lat - a.lat, b.lon - a.lon)
    )


def stretch_distance(p: Point, a: Point, b: Point) -> Column:
    """Return the planar distance from ``p`` to the line segment from ``a`` to ``b``, which may have zero length."""
    ab_lat, ab_lon = b.lat - a.lat, b.lon - a.lon
    ap_lat, ap_lon = p.lat - a.lat, p.lon - a.lon
    projection = F.try_divide(ap_lat * ab_lat + ap_lon * ab_lon, ab_lat**2 + ab_lon**2)
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.sqrt((ap_lat - fraction * ab_lat) ** 2 + (ap_lon - fraction * ab_lon) ** 2)
