"""Geometry on the unit sphere, as column expressions.

Positions are Cartesian vectors, so the poles and the antimeridian need no special handling. Angles are in
radians. Products are computed on vector differences where possible to preserve precision for short arcs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

# Angles below this tolerance (a few micrometres on Earth) may be rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class Vector:
    """A 3D vector of column expressions. A vector ``v`` is stored in columns ``v_x``, ``v_y`` and ``v_z``."""

    x: Column
    y: Column
    z: Column

    @staticmethod
    def at(lat: Column, lon: Column) -> Vector:
        """Convert latitude and longitude in degrees to a unit vector."""
        lat, lon = radians(lat), radians(lon)
        return Vector(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))

    @staticmethod
    def named(name: str) -> Vector:
        """Build a vector from the component columns prefixed with ``name``."""
        return Vector(*map(col, vector_columns(name)))

    def stored_as(self, name: str) -> dict[str, Column]:
        """Map the column names prefixed with ``name`` to this vector's components."""
        return dict(zip(vector_columns(name), self))

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(*(a + b for a, b in zip(self, other)))

    def __sub__(self, other: Vector) -> Vector:
        return Vector(*(a - b for a, b in zip(self, other)))

    def __mul__(self, factor: Column | float) -> Vector:
        return Vector(*(value * factor for value in self))

    def dot(self, other: Vector) -> Column:
        """Return the dot product."""
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        """Return the cross product."""
        (x, y, z), (u, v, w) = self, other
        return Vector(y * w - z * v, z * u - x * w, x * v - y * u)

    def length(self) -> Column:
        """Return the Euclidean norm."""
        return sqrt(self.dot(self))

    def unit(self) -> Vector:
        """Normalize to unit length. A zero vector stays zero."""
        return self * coalesce(try_divide(lit(1.0), self.length()), lit(0.0))


def vector_columns(*names: str) -> list[str]:
    """Return the component column names for the named vectors."""
    return [f"{name}_{axis}" for name in names for axis in "xyz"]


def chord_to_angle(chord: Column) -> Column:
    """Convert a chord length to its central angle."""
    return 2 * asin(least(chord / 2, lit(1.0)))


@dataclass(frozen=True, eq=False)
class Arc:
    """The minor great-circle arc from ``start`` to ``end``, with unit normal ``axis`` (zero for a point)."""

    start: Vector
    end: Vector
    axis: Vector

    def angle(self) -> Column:
        """Return the arc length in radians."""
        return 2 * atan2(
            (self.end - self.start).length(), (self.end + self.start).length()
        )

    def position_after(self, angle: Column) -> Vector:
        """Return the position ``angle`` radians along the arc. An angle of 0 gives exactly ``start``."""
        return self.start * cos(angle) + self._heading() * sin(angle)

    def angle_to(self, position: Vector) -> Column:
        """Return the angular distance from ``position`` to the nearest point on the arc."""
        from_start = position - self.start
        from_end = position - self.end
        projects_onto_arc = (self._heading().dot(from_start) > 0) & (
            self.axis.cross(self.end).dot(from_end) < 0
        )
        cross_track = asin(least(F.abs(self.axis.dot(from_start)), lit(1.0)))
        return when(projects_onto_arc, cross_track).otherwise(
            chord_to_angle(least(from_start.length(), from_end.length()))
        )

    def gap_to(self, other: Arc) -> Column:
        """Return the minimum angular distance between two short arcs in the same hemisphere, or 0 if they cross."""
        endpoint_distances = (
            a.angle_to(end)
            for a, b in ((self, other), (other, self))
            for end in (b.start, b.end)
        )
        return when(
            self._parts_ends_of(other) & other._parts_ends_of(self), 0.0
        ).otherwise(least(*endpoint_distances))

    def meets_after(
        self, edge_start: Vector, edge_end: Vector, tolerance: float
    ) -> Column:
        """Return the angle along this arc's great circle at which it intersects the given short edge, or null."""
        start_offset, end_offset = (
            self.axis.dot(end - self.start) for end in (edge_start, edge_end)
        )
        intersects = (least(start_offset, end_offset) <= tolerance) & (
            greatest(start_offset, end_offset) >= -tolerance
        )
        fraction = coalesce(
            try_divide(F.abs(start_offset), F.abs(start_offset) + F.abs(end_offset)),
            lit(0.0),
        )

        def project_intersection(direction: Vector) -> Column:
            return (
                direction.dot(edge_start)
                + direction.dot(edge_end - edge_start) * fraction
            )

        return when(
            intersects,
            atan2(
                project_intersection(self._heading()), project_intersection(self.start)
            ),
        )

    def _heading(self) -> Vector:
        return self.axis.cross(self.start)

    def _parts_ends_of(self, other: Arc) -> Column:
        signed_offsets = [
            self.axis.dot(end - self.start) for end in (other.start, other.end)
        ]
        return (least(*signed_offsets) < -_EPSILON) & (
            greatest(*signed_offsets) > _EPSILON
        )
