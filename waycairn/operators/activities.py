"""Mappings from activity type to activity family and routing profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from waycairn.functions.text import map_lookup

DEFAULT_ACTIVITY = "hiking"
CYCLING = "cycling"
FOOT = "foot"
RACKET = "racket"
NO_FAMILY = "none"

# Family by activity type. Unlisted activities have no family.
FAMILIES = {
    "cycling_road": CYCLING,
    "cycling_gravel": CYCLING,
    "cycling_mtb": CYCLING,
    "hiking": FOOT,
    "trail_running": FOOT,
    "tennis": RACKET,
    "padel": RACKET,
}

# Default routing profile and per-activity overrides.
DEFAULT_PROFILE = "foot-hiking"
PROFILES = {
    "cycling_road": "cycling-road",
    "cycling_gravel": "cycling-regular",
    "cycling_mtb": "cycling-mountain",
    "cultural": "foot-walking",
}


def family(activity: Column) -> Column:
    """Return the activity's family: ``cycling``, ``foot``, ``racket`` or ``none``."""
    return coalesce(map_lookup(activity, FAMILIES), lit(NO_FAMILY))


def routing_profile(activity: Column) -> Column:
    """Return the profile to use in routing requests for the activity."""
    return coalesce(map_lookup(activity, PROFILES), lit(DEFAULT_PROFILE))
