"""Distance and formatting helpers for coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    cos,
    lit,
    nanvl,
    radians,
    rint,
    sin,
    sqrt,
    struct,
)

from waycairn.functions.numbers import format_fixed_decimals, format_plain_decimal
from waycairn.functions.text import null_if_empty

EARTH_RADIUS_KM = 6371.0
MILLIMETRES_PER_KM = 1e6


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    hav_dlat = sin(radians(lat_b - lat_a) / 2) ** 2
    hav_dlon = sin(radians(lon_b - lon_a) / 2) ** 2
    half_angle = asin(
        sqrt(hav_dlat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_dlon)
    )
    # For antipodal points, rounding can push the sine just above 1, which makes asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two structs with ``lat`` and ``lon`` fields."""
    return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])


def to_millimetres(km: Column) -> Column:
    """Convert to whole millimetres so that floating-point noise does not affect comparisons or ranking."""
    return rint(km * MILLIMETRES_PER_KM).cast("bigint")


def point(lat: Column, lon: Column, label: Column) -> Column:
    """Build the labelled point struct used in requests."""
    return struct(lat.alias("lat"), lon.alias("lon"), label.alias("label"))


def flatten_point(col_name: str, prefix: str) -> list[Column]:
    """Flatten a point struct into ``<prefix>_lat``, ``<prefix>_lon`` and ``<prefix>_label`` columns."""
    return [
        col(col_name)[field].alias(f"{prefix}_{field}")
        for field in ("lat", "lon", "label")
    ]


def is_unresolved(location: Column) -> Column:
    """Check for (0, 0), the sentinel for a place name that could not be geocoded."""
    return (location["lat"] == 0) & (location["lon"] == 0)


def format_coordinates(
    location: Column, decimals: int | None = None, separator: str = ", "
) -> Column:
    """Format a point as ``lat, lon`` with fixed ``decimals``, or in the shortest round-trip form by default."""
    lat, lon = (
        (
            format_plain_decimal(location[axis])
            if decimals is None
            else format_fixed_decimals(location[axis], decimals)
        )
        for axis in ("lat", "lon")
    )
    return concat(lat, lit(separator), lon)


def format_location(location: Column, decimals: int | None = None) -> Column:
    """Format a point for display using its label, falling back to its coordinates."""
    return coalesce(
        null_if_empty(location["label"]), format_coordinates(location, decimals)
    )
