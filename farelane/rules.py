"""Business rules for filtering and pricing trips."""

from dataclasses import dataclass

SPEED_RULES = ("all", "any")
PROXIMITY_RULES = ("line", "stretch")
DISTANCE_MEASURES = ("straight", "path")
RULE_CHOICES = {
    "fast_rule": SPEED_RULES,
    "near_rule": PROXIMITY_RULES,
    "measure": DISTANCE_MEASURES,
}


@dataclass(frozen=True)
class Rules:
    """Configuration for the airport geofence, the speed threshold and trip pricing.

    Attributes:
        airport_lat, airport_lon: the centre of the airport, in degrees.
        airport_radius_deg: the radius of the airport geofence; 1/111 degree is about a kilometre.
        max_kmh: the maximum plausible speed.
        flag_drop, per_km: the base fare and the rate per kilometre.
        fast_rule: whether a trip is too fast when ``all`` of its segments are, or when ``any`` is.
        near_rule: whether airport proximity is measured to the infinite ``line`` through a segment's
            endpoints, or only to the ``stretch`` between them.
        measure: whether fares use the ``straight`` distance from start to end, or the ``path`` driven.
    """

    airport_lat: float = 37.62131
    airport_lon: float = -122.37896
    airport_radius_deg: float = 1 / 111
    max_kmh: float = 200.0
    flag_drop: float = 3.25
    per_km: float = 1.79
    fast_rule: str = "all"
    near_rule: str = "line"
    measure: str = "straight"

    def __post_init__(self) -> None:
        for name, allowed in RULE_CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )


DEFAULT_RULES = Rules()
