"""Layer definitions for proximity searches, and support for searching several layers in one join."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline_outer,
    lit,
    sequence,
    struct,
    when,
)

from waycairn.functions.arrays import coalesce_array
from waycairn.functions.geo import EARTH_RADIUS_KM, to_millimetres
from waycairn.operators.relational import top_distinct_per_group
from waycairn.operators.spatial import grid
from waycairn.operators.spatial.pruning import PruningRules

SEARCH_KEY = [*grid.POINT_KEY, "layer"]


@dataclass(frozen=True, eq=False)
class Layer:
    """Search configuration for one category of item.

    Attributes:
        name: Layer name in the result.
        where: Predicate that selects the layer's rows.
        fields: Output columns for an item. The first is the non-null item key, which also breaks
            ties. Rows with the same key must have the same values in the other fields.
        keep: Maximum number of items to return per point.
        radius_km: Search radius.
        box_deg: Maximum difference per coordinate, used instead of a radius. Does not wrap at the antimeridian.
        priority: A non-null number to rank items by, ascending, instead of their distance.
        outline: Additional vertices of a row. An item's distance is that of its nearest position.
        scattered: Whether an item may span several rows with different positions.
    """

    name: str
    where: Column
    fields: Mapping[str, Column]
    keep: int
    radius_km: float | None = None
    box_deg: float | None = None
    priority: Column | None = None
    outline: Column | None = None
    scattered: bool = False

    def __post_init__(self) -> None:
        if (self.radius_km is None) == (self.box_deg is None):
            raise ValueError("a layer needs either radius_km or box_deg")
        if self.priority is not None and self.many_positions:
            raise ValueError(
                "items that are ranked by priority must have a single position"
            )

    @property
    def item_key(self) -> str:
        """The name of the field that identifies an item."""
        return next(iter(self.fields))

    @property
    def many_positions(self) -> bool:
        """Whether an item can have more than one position."""
        return self.scattered or self.outline is not None

    @property
    def reach_km(self) -> float:
        """The search radius, or the radius of a circle enclosing the search box."""
        if self.box_deg is None:
            return float(self.radius_km)
        return math.radians(self.box_deg) * EARTH_RADIUS_KM * math.sqrt(2)


class LayerSet:
    """Layers that are searched together. The ``layer`` column holds each row's layer index."""

    def __init__(self, layers: Sequence[Layer]):
        self.layers = layers
        self.fields = list(
            dict.fromkeys(name for layer in layers for name in layer.fields)
        )
        self.item_keys = list(dict.fromkeys(layer.item_key for layer in layers))
        # Tie-break order for equidistant items.
        self.precedence = ["priority", *self.item_keys]
        self.rules = [
            PruningRules(
                layer.item_key,
                layer.keep,
                layer.reach_km,
                layer.box_deg,
                layer.priority is not None,
            )
            for layer in layers
        ]
        self.most_kept = max(layer.keep for layer in layers)
        self.keep = self.per_layer(lambda layer: layer.keep)
        self.radius_km = self.per_layer(lambda layer: layer.reach_km)

    def per_layer(self, get_setting: Callable[[Layer], object]) -> Column:
        """Build a CASE expression that resolves a setting for each row's layer."""
        *values, default = map(get_setting, self.layers)
        case_expr = lit(default)
        for index, value in enumerate(values):
            case_expr = when(col("layer") == index, value).otherwise(case_expr)
        return case_expr

    def cell_at(self, depth: int) -> Column:
        """Return a candidate's cell key after ``depth`` subdivisions."""
        return grid.cell_key(self.radius_km, col("layer"), depth)

    def probes(self, points: DataFrame) -> DataFrame:
        """Generate eight probes per point and layer."""
        indexes = explode(sequence(lit(0), lit(len(self.layers) - 1)))
        searches = grid.with_position(points.select(*grid.POINT_KEY), "at_").withColumn(
            "layer", indexes
        )
        return grid.with_probed_cells(searches, self.radius_km, col("layer"))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Explode each row into one candidate per matching layer and position, in a single scan of ``df``."""
        layer_indexes = [
            when(layer.where, index) for index, layer in enumerate(self.layers)
        ]
        layer_rows = (
            df.filter(reduce(operator.or_, (layer.where for layer in self.layers)))
            .withColumn("layer", explode(array(*layer_indexes)))
            .filter(col("layer").isNotNull())
        )
        priority = (
            self.per_layer(lambda layer: layer.priority)
            .cast("double")
            .alias("priority")
        )
        item_cols = ["layer", priority, *map(self._field, self.fields)]
        if any(layer.outline is not None for layer in self.layers):
            outline = coalesce_array(self.per_layer(lambda layer: layer.outline))
            positions = concat(array(struct("lat", "lon")), outline)
            item_positions = layer_rows.select(*item_cols, positions.alias("positions"))
            item_positions = item_positions.select("*", inline_outer("positions")).drop(
                "positions"
            )
        else:
            item_positions = layer_rows.select(*item_cols, "lat", "lon")
        return grid.with_position(item_positions).withColumn("cell", self.cell_at(0))

    def matches(self, pairs: DataFrame) -> DataFrame:
        """Return the search key, item columns and ``distance_km`` of each probe-candidate pair in range."""
        in_range = pairs.filter(self.box_admits() & grid.pair_in_range(self.radius_km))
        return in_range.select(
            *SEARCH_KEY,
            "priority",
            *self.fields,
            grid.pair_distance_km().alias("distance_km"),
        )

    def ranked(self, matches: DataFrame) -> DataFrame:
        """Return the top-k items per search, ranked in ``ord``. Items are deduplicated to their nearest match."""
        if any(layer.many_positions for layer in self.layers):
            by_item = matches.groupBy(*SEARCH_KEY, "priority", *self.fields)
            matches = by_item.agg(F.min("distance_km").alias("distance_km"))
        scored = matches.withColumn(
            "score", coalesce("priority", to_millimetres(col("distance_km")))
        )
        top_k = top_distinct_per_group(
            scored, SEARCH_KEY, ["score", *self.item_keys], self.most_kept
        )
        return top_k.filter(col("ord") <= self.keep).drop("score")

    def box_admits(self, lower_prefix: str = "", upper_prefix: str = "") -> Column:
        """Check that ``<lower_prefix>lat`` is at least the search box's lower bound and ``<upper_prefix>lat``
        at most its upper bound, and likewise for ``lon``. Always true for a layer without a box.
        """
        if all(layer.box_deg is None for layer in self.layers):
            return lit(True)
        box_deg = self.per_layer(lambda layer: layer.box_deg)
        lat_in_bounds, lon_in_bounds = (
            (col(lower_prefix + axis) >= col(f"at_{axis}") - box_deg)
            & (col(upper_prefix + axis) <= col(f"at_{axis}") + box_deg)
            for axis in ("lat", "lon")
        )
        return box_deg.isNull() | (lat_in_bounds & lon_in_bounds)

    def _field(self, name: str) -> Column:
        return self.per_layer(lambda layer: layer.fields.get(name)).alias(name)
