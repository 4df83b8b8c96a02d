"""Spatial search as equi-joins on grid cells, exact at the poles and across the antimeridian."""

from waycairn.operators.spatial.grid import Crowding
from waycairn.operators.spatial.layers import Layer
from waycairn.operators.spatial.nearest import as_lists, rank_nearby
from waycairn.operators.spatial.radius import Region, summarize_nearby, within_radius
from waycairn.operators.spatial.rings import Rings
from waycairn.operators.spatial.shapes import nearest_shapes

__all__ = [
    "Crowding",
    "Layer",
    "Region",
    "Rings",
    "as_lists",
    "nearest_shapes",
    "rank_nearby",
    "summarize_nearby",
    "within_radius",
]
