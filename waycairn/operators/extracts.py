"""Serve the place pipeline's API calls from bulk extracts instead of over the network.

The public APIs are rate-limited to about one call per second. Running the same queries as spatial
joins against their bulk exports handles all places at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, transform, when

from waycairn.operators import surroundings
from waycairn.operators.curation import ARTICLES, OBSERVATIONS, OCCURRENCES
from waycairn.operators.relational import join_lookup, union_all
from waycairn.operators.spatial import as_lists, rank_nearby
from waycairn.schemas import HTTP_OK
from waycairn.sources.scratch import staged


@dataclass(frozen=True)
class SearchLimits:
    """Search radius and maximum result count for each source."""

    article_km: float = 8
    articles: int = 8
    observation_km: float = 10
    observations: int = 30
    occurrence_deg: float = 0.1
    occurrences: int = 40


REFRESH_LIMITS = SearchLimits()
INITIAL_LOAD_LIMITS = SearchLimits(article_km=5, articles=5)


def answer_from_extracts(
    calls: DataFrame,
    features: DataFrame,
    sightings: DataFrame,
    limits: SearchLimits = REFRESH_LIMITS,
) -> DataFrame:
    """Add a ``status`` and a ``payload`` to each call, matching the response schema of its API."""
    calls = staged(calls)
    position_key = surroundings.at(struct("lat", "lon"))
    query_points = calls.withColumns(position_key).select(*position_key).distinct()
    article_layers = [surroundings.articles(limits.article_km, limits.articles)]
    wildlife_layers = [
        surroundings.observations(limits.observation_km, limits.observations),
        surroundings.occurrences(limits.occurrence_deg, limits.occurrences),
    ]
    matches = union_all(
        [
            rank_nearby(query_points, features, article_layers),
            rank_nearby(query_points, sightings, wildlife_layers),
        ]
    )
    matches_by_point = as_lists(
        query_points,
        matches,
        {layer.name: ["label"] for layer in (*article_layers, *wildlife_layers)},
    )

    def build_payload(layer: str, list_path: str, name_path: str) -> Column:
        return to_json(
            _nest_value(
                list_path,
                transform(f"{layer}.label", lambda name: _nest_value(name_path, name)),
            )
        )

    source = col("source")
    payload = (
        when(source == ARTICLES, build_payload("articles", "query.geosearch", "title"))
        .when(
            source == OBSERVATIONS,
            build_payload("observations", "results", "taxon.name"),
        )
        .when(source == OCCURRENCES, build_payload("occurrences", "results", "species"))
    )
    joined = join_lookup(calls, matches_by_point, position_key)
    return joined.select(
        *calls.columns, lit(HTTP_OK).alias("status"), payload.alias("payload")
    )


def _nest_value(path: str, value: Column) -> Column:
    for field in reversed(path.split(".")):
        value = struct(value.alias(field))
    return value
