"""Prune the gazetteer to the entries needed by a batch of forms.

Intake uses the gazetteer to geocode place names and reverse geocode track endpoints. A stream runs both
lookups in every micro-batch, so entries are sorted once for each lookup and the batch's key ranges are
pushed down to the scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    shiftright,
    xxhash64,
)

from waycairn.operators import intake, surroundings
from waycairn.operators.spatial import curve
from waycairn.operators.tracks import endpoint
from waycairn.sources.scratch import staged

_SORT_KEY = "sort_key"
# Low bits dropped from the name hash when pruning entries, leaving 65,536 buckets.
_IGNORED_HASH_BITS = 48


class SortedGazetteer:
    """Gazetteer entries from ``features``, staged in two sort orders: by name hash and by location."""

    def __init__(self, features: DataFrame):
        entries = intake.get_gazetteer_entries(features)
        localities = entries.filter(surroundings.locality().where)
        self._by_name = _stage_sorted(entries, _name_hash(col("name")))
        self._by_place = _stage_sorted(
            localities, curve.curve_key(col("lat"), col("lon"))
        )

    def named_in(self, form_fields: DataFrame) -> DataFrame:
        """Return a superset of the entries that exactly match a place name in ``form_fields``."""
        place_names = form_fields.select(
            explode(array(*intake.PLACE_FIELDS)).alias("name")
        )
        (name_buckets,) = place_names.agg(
            collect_set(shiftright(_name_hash(col("name")), _IGNORED_HASH_BITS))
        ).first()
        return self._by_name.filter(
            curve.KeyRanges.of_cells(name_buckets, _IGNORED_HASH_BITS).may_hold(
                _SORT_KEY
            )
        )

    def around(self, track_summaries: DataFrame) -> DataFrame:
        """Return a superset of the entries needed to reverse geocode the start and end of each track."""
        endpoints = inline(array(*map(endpoint, intake.ENDS))).alias("at_lat", "at_lon")
        spatial_ranges = curve.compute_covering_ranges(
            track_summaries.filter("readable").select(endpoints),
            surroundings.locality().reach_km,
        )
        return self._by_place.filter(spatial_ranges.may_hold(_SORT_KEY))


def _name_hash(name: Column) -> Column:
    return xxhash64(intake.name_key(name))


def _stage_sorted(entries: DataFrame, key: Column) -> DataFrame:
    return staged(entries.withColumn(_SORT_KEY, key).orderBy(_SORT_KEY, "feature_id"))
