"""Split shapes into rows of short great-circle arcs and assign them to grid cells.

A *shape* is a row with a ``shape_id`` and ``vertices``, a non-empty array of ``lat, lon``. That array never
passes through a join: every shape is first exploded into arcs, which are assigned to cells like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    explode,
    floor,
    lit,
    sequence,
    size,
    when,
)

from waycairn.functions.geo import EARTH_RADIUS_KM
from waycairn.functions.sphere import Arc, Vector, vector_columns
from waycairn.operators.spatial import grid

ARC_COLUMNS = vector_columns("start", "end", "axis")
# Minimum number of vertices needed to enclose an area.
MIN_RING_VERTICES = 3


def arc_from_columns() -> Arc:
    """Return the arc stored in a row's ``ARC_COLUMNS``."""
    return Arc(*map(Vector.named, ("start", "end", "axis")))


def location_to_vector(location: Column) -> Vector:
    """Convert a ``lat, lon`` struct to a vector."""
    return Vector.at(location["lat"], location["lon"])


def with_arc(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add ``ARC_COLUMNS`` for the great-circle arc between two ``lat, lon`` structs."""
    arc = arc_from_columns()
    return (
        df.withColumns(
            location_to_vector(start).stored_as("start")
            | location_to_vector(end).stored_as("end")
        )
        .withColumns(arc.start.cross(arc.end - arc.start).stored_as("axis"))
        .withColumns(arc.axis.unit().stored_as("axis"))
    )


def explode_arcs(shapes: DataFrame, closed: bool) -> DataFrame:
    """Explode shapes into one row per arc, keeping their other columns. A single vertex yields a zero-length arc.

    If ``closed``, a shape with enough vertices gets a closing arc back to its first vertex.
    """
    vertices = col("vertices")
    count = size("vertices")
    next_vertices = concat(F.slice(vertices, 2, count), F.slice(vertices, 1, 1))
    n_arcs = when(
        (count == 1) | (lit(closed) & (count >= MIN_RING_VERTICES)), count
    ).otherwise(count - 1)
    endpoints = F.slice(
        arrays_zip(vertices.alias("first"), next_vertices.alias("last")), 1, n_arcs
    )
    edges = shapes.withColumn("ends", explode(endpoints)).drop("vertices")
    return with_arc(edges, col("ends.first"), col("ends.last")).drop("ends")


def split_arcs(arcs: DataFrame, max_segment_km: float) -> DataFrame:
    """Split each arc into equal segments of at most ``max_segment_km``, with a 0-based index in ``piece``."""
    arc = arc_from_columns()
    index = col("piece")
    n_segments = col("pieces")
    start, end = (
        arc.position_after(col("angle") * i / n_segments) for i in (index, index + 1)
    )
    end = Vector(
        *(
            when(index + 1 == n_segments, exact).otherwise(computed)
            for exact, computed in zip(arc.end, end)
        )
    )
    return (
        arcs.withColumn("angle", arc.angle())
        .withColumn(
            "pieces", floor(col("angle") * EARTH_RADIUS_KM / max_segment_km) + 1
        )
        .withColumn("piece", explode(sequence(lit(0), n_segments - 1)))
        .withColumns(start.stored_as("start") | end.stored_as("end"))
        .drop("angle", "pieces")
    )


def chord_midpoint(arc: Arc) -> Vector:
    """Return the midpoint of a short arc's chord. Every point on the arc is within half the arc length of it."""
    return (arc.start + arc.end) * 0.5


def with_grid_cell(
    df: DataFrame,
    position: Vector,
    radius_km: Column,
    depth: int = 0,
    name: str = "cell",
) -> DataFrame:
    """Add the cell key of ``position`` in the grid for ``radius_km``, at subdivision level ``depth``."""
    with_coordinates = df.withColumns(dict(zip(grid.AXES, position * EARTH_RADIUS_KM)))
    return with_coordinates.withColumn(
        name, grid.cell_key(radius_km, radius_km, depth)
    ).drop(*grid.AXES)


def explode_neighbor_cells(
    df: DataFrame, position: Vector, radius_km: Column
) -> DataFrame:
    """Explode each row over the cells that cover the area within ``radius_km`` of ``position``."""
    with_coordinates = df.withColumns((position * EARTH_RADIUS_KM).stored_as("at"))
    return grid.with_probed_cells(with_coordinates, radius_km, radius_km).drop(
        *vector_columns("at")
    )
