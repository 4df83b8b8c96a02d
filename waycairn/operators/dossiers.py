"""End-to-end planning: build one nested draft dossier per request.

Each step adds columns with a left join or a column expression, so a lookup miss never drops a plan.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    floor,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from waycairn.functions.text import map_lookup, empty_if_null
from waycairn.operators import access, advice, routes, surroundings, transport, weather
from waycairn.operators.relational import join_lookup
from waycairn.operators.replies import with_latest_replies
from waycairn.operators.spatial import curve
from waycairn.operators.tracks import get_referenced_summaries
from waycairn.operators.transport_texts import with_guidance_text
from waycairn.schemas import INTAKE_FIELDS
from waycairn.sources.scratch import staged

DRAFT = "draft"
ACCESS_SERVICE = "map_access"
INPUT_FIELDS = (*INTAKE_FIELDS, "gpx_path")

# Pruning lookups broadcasts the request key hashes, so it is skipped above this many requests.
MAX_REQUESTS_FOR_PRUNING = 500_000
# Upper bound on the wildlife search radius around a start point, in degrees of latitude.
_WILDLIFE_RADIUS_DEG = 0.2
# The sort column of a prepared lookup table.
_SORT_KEY = "sort_key"
# Low bits dropped from the plan ID hash when pruning replies, leaving 65,536 buckets.
_IGNORED_HASH_BITS = 48


@dataclass(frozen=True)
class LookupTables:
    """Lookup tables used to enrich plan requests.

    ``tracks`` holds GPX files or their stored summaries. Without ``sightings``, no species are listed.
    With ``whole_shapes``, a road passing a start point or a park containing it matches even if no vertex is nearby.
    """

    tracks: DataFrame
    service_replies: DataFrame
    weather_days: DataFrame
    geo_features: DataFrame
    sightings: DataFrame | None = None
    whole_shapes: bool = False

    def prepared(self) -> LookupTables:
        """Sort and stage the lookups for reuse across batches, enabling data skipping for small batches.

        Features and weather are sorted by space-filling curve key, replies by plan ID hash, and sightings by latitude.
        """

        def stage_sorted(table: DataFrame, key: Column, id_column: str) -> DataFrame:
            return staged(
                table.withColumn(_SORT_KEY, key).orderBy(_SORT_KEY, id_column)
            )

        replies = self.service_replies.filter(
            col("service").isin(*routes.SERVICES, *transport.SERVICES)
        )
        usable_sightings = (
            None
            if self.sightings is None
            else surroundings.filter_usable_sightings(self.sightings)
        )
        return replace(
            self,
            service_replies=stage_sorted(replies, xxhash64("plan_id"), "reply_id"),
            weather_days=stage_sorted(
                self.weather_days, curve.curve_key(col("lat"), col("lon")), "reading_id"
            ),
            geo_features=stage_sorted(
                self.geo_features, curve.feature_key(), "feature_id"
            ),
            sightings=(
                None
                if usable_sightings is None
                else staged(usable_sightings.orderBy("lat"))
            ),
        )

    def narrowed_to(self, requests: DataFrame) -> LookupTables:
        """Prefilter the lookups for ``requests`` to reduce parsing, aggregation and shuffling without changing results."""
        lat_bands = collect_set(floor("activity_start.lat"))
        request_count, lat_bands = requests.agg(count("*"), lat_bands).first()
        if request_count > MAX_REQUESTS_FOR_PRUNING:
            return self
        lookups = (
            self._pruned_to(requests)
            if _SORT_KEY in self.geo_features.columns
            else self
        )

        def semi_join(
            table: DataFrame,
            lookup_key: Iterable[Column],
            request_key: Iterable[Column],
        ) -> DataFrame:
            hashes = broadcast(
                requests.select(xxhash64(*request_key).alias("wanted_hash"))
            )
            return table.join(
                hashes, xxhash64(*lookup_key) == col("wanted_hash"), "left_semi"
            )

        return replace(
            lookups,
            service_replies=semi_join(
                lookups.service_replies, [col("plan_id")], [col("plan_id")]
            ),
            weather_days=semi_join(
                lookups.weather_days,
                weather.reading_key().values(),
                weather.request_key().values(),
            ),
            sightings=(
                None
                if self.sightings is None
                else self.sightings.filter(_is_near_latitude_bands(set(lat_bands)))
            ),
        )

    def _pruned_to(self, requests: DataFrame) -> LookupTables:
        """Push down the sort key ranges needed by ``requests`` to the prepared lookup scans."""
        start_points = requests.withColumns(surroundings.at(col("activity_start")))
        spatial_ranges = curve.compute_covering_ranges(
            start_points,
            surroundings.municipality().reach_km + curve.MAX_FEATURE_EXTENT_KM,
        )
        (plan_buckets,) = requests.agg(
            collect_set(shiftright(xxhash64("plan_id"), _IGNORED_HASH_BITS))
        ).first()
        plan_ranges = curve.KeyRanges.of_cells(plan_buckets, _IGNORED_HASH_BITS)
        return replace(
            self,
            service_replies=self.service_replies.filter(
                plan_ranges.may_hold(_SORT_KEY)
            ),
            weather_days=self.weather_days.filter(spatial_ranges.may_hold(_SORT_KEY)),
            geo_features=self.geo_features.filter(spatial_ranges.may_hold(_SORT_KEY)),
        )


def _is_near_latitude_bands(bands: set[int]) -> Column:
    """Build a pushdown-friendly predicate for ``lat`` within the search radius of any whole-degree band."""
    starts = sorted(band for band in bands if band - 1 not in bands)
    ends = sorted(band + 1 for band in bands if band + 1 not in bands)
    predicates = (
        col("lat").between(start - _WILDLIFE_RADIUS_DEG, end + _WILDLIFE_RADIUS_DEG)
        for start, end in zip(starts, ends)
    )
    return reduce(operator.or_, predicates, lit(False))


def enrich(requests: DataFrame, lookups: LookupTables) -> DataFrame:
    """Add the five independent parts of a plan: route, transport, weather, access and culture."""
    lookups = lookups.narrowed_to(requests)
    plans = with_latest_replies(
        requests, lookups.service_replies, *routes.SERVICES, *transport.SERVICES
    )
    plans = routes.with_route(plans, get_referenced_summaries(requests, lookups.tracks))
    plans = weather.with_weather(plans, lookups.weather_days)
    # Add the widest columns last so the earlier joins do not shuffle them.
    start_surroundings = surroundings.get_start_surroundings(
        requests,
        lookups.geo_features,
        lookups.sightings,
        whole_shapes=lookups.whole_shapes,
    )
    return transport.with_transport(
        join_lookup(plans, start_surroundings, surroundings.at(col("activity_start")))
    )


def compose(plans: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Nest ``with_recommendation`` output into dossiers. ``narrative`` is optional; ``carried`` columns pass through."""
    weather_panel = col("weather")
    altitude_m = weather.warning_altitude_m(weather_panel, col("terrain.elevation_m"))
    enriched_weather = struct(
        "weather.*",
        "tier",
        map_lookup(weather_panel["source"], weather.SUMMARIES).alias("summary"),
        altitude_m.alias("altitude_m"),
        weather.weather_warnings(weather_panel, altitude_m).alias("warnings"),
    ).dropFields("note")
    return plans.select(
        "plan_id",
        "lang",
        struct(*INPUT_FIELDS).alias("inputs"),
        "route",
        enriched_weather.alias("weather"),
        "access_notes",
        "place_facts",
        "recommendation",
        transform("transport", with_guidance_text).alias("transport"),
        (
            empty_if_null(col("narrative")) if "narrative" in plans.columns else lit("")
        ).alias("narrative"),
        lit(DRAFT).alias("status"),
        *carried,
    )


def build_draft_dossiers(
    requests: DataFrame,
    lookups: LookupTables,
    catalogue: DataFrame,
    thresholds: advice.Thresholds = advice.DEFAULT_THRESHOLDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build one dossier per request using the phrase ``catalogue``, passing ``carried`` columns through."""
    return compose(
        advice.with_recommendation(enrich(requests, lookups), catalogue, thresholds),
        carried,
    )


def stored_access_notes() -> Column:
    """Derive access notes from the latest ``ACCESS_SERVICE`` reply, which must already be joined to the request."""
    elements = col(f"{ACCESS_SERVICE}_reply.answer")
    codes = transform(
        elements, lambda tags: access.access_codes(tags["access"], tags["barrier"])
    )
    return access.access_notes(codes)


def replay(
    requests: DataFrame,
    service_replies: DataFrame,
    track_summaries: DataFrame,
    thresholds: advice.Thresholds = advice.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild route, weather, access notes and risk flags from each plan's stored service replies.

    This reproduces what the user saw at the time, regardless of the current lookup data.
    """
    weather_services = (weather.NATIONAL, weather.FORECAST, weather.ARCHIVE)
    plans = with_latest_replies(
        requests, service_replies, *weather_services, *routes.SERVICES, ACCESS_SERVICE
    )
    weather_panel = weather.choose_panel(
        col("tier"), *(col(f"{service}_reply.answer") for service in weather_services)
    )
    plans = (
        routes.with_route(plans, track_summaries)
        .withColumn("tier", weather.weather_tier(weather.days_ahead()))
        .withColumns({"weather": weather_panel, "access_notes": stored_access_notes()})
    )
    return advice.with_risk_flags(plans, thresholds)
