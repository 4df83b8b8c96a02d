"""Enrich outing start locations with nearby articles, heritage, nature, access and terrain data.

Start locations are deduplicated across plans before searching. Layers from the same source table share
their scans: one to count its grid cells, one to join them, and for articles one more to fetch the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from waycairn.functions.arrays import distinct_non_empty, coalesce_array, without
from waycairn.functions.text import first_non_empty, null_if_empty, empty_if_null, strip
from waycairn.operators.access import access_codes, access_notes
from waycairn.operators.relational import join_lookup, join_nullable_lookup, union_all
from waycairn.operators.replies import ADMIN_PARTS, derive_place_label
from waycairn.operators.spatial import (
    Crowding,
    Layer,
    as_lists,
    nearest_shapes,
    rank_nearby,
    summarize_nearby,
)
from waycairn.sources.scratch import staged

# The knowledge-base types that count as heritage.
HERITAGE_TYPES = (
    "Q839954",
    "Q747074",
    "Q23442",
    "Q1194038",
    "Q5588651",
    "Q4022",
    "Q179049",
    "Q11292",
    "Q3947",
)

# The fields that ``get_start_surroundings`` reads from each layer's hits, and their types.
_LAYER_FIELDS = {
    "articles": ["label", "extract", "url"],
    "heritage": ["label"],
    "areas": ["label"],
    "access": ["codes"],
    "municipality": ["label"],
    "elevation": ["feature_id", "elevation_m"],
    "occurrences": ["label"],
    "observations": ["label"],
}
_HIT_TYPES = {
    "feature_id": "bigint",
    "label": "string",
    "extract": "string",
    "url": "string",
    "codes": "array<string>",
    "elevation_m": "double",
}

# 2**12 registers per sketch, for a standard error of about 1.6%.
_SKETCH_BITS = 12


def _feature_layer(
    name: str,
    predicate: Column,
    radius_km: float,
    top_k: int,
    outlined: bool = False,
    **fields: Column,
) -> Layer:
    fields = {"feature_id": col("feature_id"), **fields}
    return Layer(
        name,
        predicate,
        fields,
        top_k,
        radius_km,
        outline=col("outline") if outlined else None,
    )


def articles(radius_km: float = 8, top_k: int = 5) -> Layer:
    """Return a layer of the nearest encyclopedia articles, with the title as ``label``."""
    return _feature_layer(
        "articles", col("kind") == "article", radius_km, top_k, label=col("name")
    )


def heritage(radius_km: float = 8, top_k: int = 10) -> Layer:
    """Return a layer of the nearest heritage sites. Sites are deduplicated by name, so they have no id."""
    predicate = (
        (col("kind") == "heritage")
        & (col("name") != "")
        & col("tags.type").isin(*HERITAGE_TYPES)
    )
    return Layer(
        "heritage", predicate, {"label": col("name")}, top_k, radius_km, scattered=True
    )


def protected_areas(radius_km: float = 8, top_k: int = 15) -> Layer:
    """Return a layer of the nearest nature reserves, protected areas and national parks, including unnamed ones."""
    kind, tags = col("kind"), col("tags")
    is_reserve = kind.isin("node", "way") & (tags["leisure"] == "nature_reserve")
    is_park = (kind == "relation") & tags["boundary"].isin(
        "protected_area", "national_park"
    )
    return _feature_layer(
        "areas",
        is_reserve | is_park,
        radius_km,
        top_k,
        outlined=True,
        label=col("name"),
    )


def access_features(radius_km: float = 1.5, top_k: int = 30) -> Layer:
    """Return a layer of the nearest map elements with access or barrier tags, with their ``codes``."""
    kind = col("kind")
    access = col("tags.access")
    barrier = col("tags.barrier")
    predicate = kind.isin("node", "way") & (
        access.isNotNull() | ((kind == "node") & barrier.isNotNull())
    )
    return _feature_layer(
        "access",
        predicate,
        radius_km,
        top_k,
        outlined=True,
        codes=access_codes(access, barrier),
    )


def municipality(radius_km: float = 25) -> Layer:
    """Return a layer of the nearest municipality, with its administrative context as ``label``."""
    admin_text = concat_ws(
        ", ", *(null_if_empty(col("tags")[part]) for part in ADMIN_PARTS)
    )
    return _feature_layer(
        "municipality", col("kind") == "municipality", radius_km, 1, label=admin_text
    )


def locality(radius_km: float = 5) -> Layer:
    """Return a layer of the nearest local gazetteer entry, with its short ``label``."""
    label = derive_place_label(col("name"), col("tags"))
    return _feature_layer(
        "locality", col("kind") == "locality", radius_km, 1, label=label
    )


def elevation(radius_km: float = 5) -> Layer:
    """Return a layer of the nearest feature of any kind with a non-null ``elevation_m``."""
    elevation_m = col("elevation_m")
    return _feature_layer(
        "elevation", elevation_m.isNotNull(), radius_km, 1, elevation_m=elevation_m
    )


def occurrences(box_deg: float = 0.1, top_k: int = 40) -> Layer:
    """Return a layer of the nearest human-observed wildlife occurrences."""
    predicate = (col("source") == "gbif") & (
        col("basis_of_record") == "HUMAN_OBSERVATION"
    )
    label = first_non_empty(col("species"), col("scientific_name"))
    return Layer(
        "occurrences",
        predicate,
        {"sighting_id": col("sighting_id"), "label": label},
        top_k,
        box_deg=box_deg,
    )


def observations(radius_km: float = 10, top_k: int = 30) -> Layer:
    """Return a layer of the most-voted research-grade observations within the radius."""
    predicate = (col("source") == "inaturalist") & (col("quality_grade") == "research")
    fields = {
        "sighting_id": col("sighting_id"),
        "label": first_non_empty(col("common_name"), col("scientific_name")),
        "votes": col("votes"),
    }
    most_votes_first = coalesce(-col("votes").cast("double"), lit(math.inf))
    return Layer(
        "observations", predicate, fields, top_k, radius_km, priority=most_votes_first
    )


def distinct_starts(requests: DataFrame) -> DataFrame:
    """Return the distinct start positions in ``requests``, staged because a search reads them repeatedly."""
    position = at(col("activity_start"))
    return staged(requests.withColumns(position).select(*position).distinct())


def at(location: Column) -> dict[str, Column]:
    """Return the join key for a location's search results."""
    return {"at_lat": location["lat"], "at_lon": location["lon"]}


def collect_nearby_by_layer(
    points: DataFrame, candidates: DataFrame, *layers: Layer
) -> DataFrame:
    """Return one row per search point, with each layer's ranked hits in an array column named after the layer."""
    return as_lists(
        points,
        rank_nearby(points, candidates, layers),
        {layer.name: layer.fields for layer in layers},
    )


def build_feature_shapes(features: DataFrame) -> DataFrame:
    """Build a shape from each feature's point followed by its outline, dropping incomplete vertices and empty shapes."""
    positions = concat(array(struct("lat", "lon")), coalesce_array(col("outline")))
    vertices = F.filter(
        positions, lambda vertex: vertex["lat"].isNotNull() & vertex["lon"].isNotNull()
    )
    shapes = features.select(
        col("feature_id").alias("shape_id"), vertices.alias("vertices")
    )
    return shapes.filter(size("vertices") > 0)


def rank_by_shape(
    points: DataFrame,
    features: DataFrame,
    layer: Layer,
    skew_config: Crowding = Crowding(),
) -> DataFrame:
    """Rank one outline layer like ``rank_nearby``, but treat ways as full lines and areas as filled polygons."""
    layer_features = features.filter(layer.where)
    closed = layer.name == protected_areas().name
    hits = nearest_shapes(
        points,
        build_feature_shapes(layer_features),
        layer.radius_km,
        layer.keep,
        closed,
        skew_config,
    )
    hits = hits.withColumnRenamed("shape_id", "feature_id").withColumn(
        "layer", lit(layer.name)
    )
    attributes = layer_features.select(
        *(value.alias(name) for name, value in layer.fields.items())
    )
    return join_lookup(hits, attributes, {"feature_id": col("feature_id")})


def _search_map_features(
    starts: DataFrame, features: DataFrame, layers: Sequence[Layer], whole_shapes: bool
) -> DataFrame:
    shape_layers = [
        layer for layer in layers if whole_shapes and layer.outline is not None
    ]
    hits = [rank_by_shape(starts, features, layer) for layer in shape_layers]
    if point_layers := [layer for layer in layers if layer not in shape_layers]:
        hits.append(rank_nearby(starts, features, point_layers))
    return union_all(hits)


def deduplicate_areas_by_name(areas: Column) -> Column:
    """Keep the first area for each non-empty name."""

    def is_first_occurrence(area: Column, index: Column) -> Column:
        return (area["label"] != "") & (
            array_position(areas["label"], area["label"]) == index + 1
        )

    return F.filter(areas, is_first_occurrence)


def _with_attribution(names: Column, field: str, source: str) -> Column:
    return transform(
        names, lambda name: struct(name.alias("name"), lit(source).alias(field))
    )


def merge_pois(titles: Column, heritage_names: Column, area_names: Column) -> Column:
    """Concatenate article titles, heritage sites and areas, skipping names found in an earlier source."""
    titles = F.filter(titles, lambda title: title != "")
    new_areas = without(distinct_non_empty(area_names), concat(titles, heritage_names))
    return concat(
        _with_attribution(titles, "origin", "article"),
        _with_attribution(without(heritage_names, titles), "origin", "heritage"),
        _with_attribution(new_areas, "origin", "area"),
    )


def likely_species(
    occurrence_names: Column,
    observation_names: Column,
    occurrence_limit: int = 12,
    observation_limit: int = 10,
    total_limit: int = 15,
) -> Column:
    """Return distinct species names from both wildlife sources, occurrences first."""
    occurrence_species = distinct_non_empty(occurrence_names, occurrence_limit)
    observation_species = array_except(
        distinct_non_empty(observation_names, observation_limit), occurrence_species
    )
    combined = concat(
        _with_attribution(occurrence_species, "source", "gbif"),
        _with_attribution(observation_species, "source", "inaturalist"),
    )
    return F.slice(combined, 1, total_limit)


def place_description_columns(
    nearby_articles: Column, admin_text: Column
) -> list[Column]:
    """Build ``history``, ``landscape`` and ``citations`` from articles with ``extract`` and ``url`` fields."""
    titled_articles = F.filter(nearby_articles, lambda article: article["label"] != "")
    extracts, citations = (
        F.filter(titled_articles[tag], lambda text: text != "")
        for tag in ("extract", "url")
    )
    third_extract = empty_if_null(get(extracts, 2))
    landscape = when(
        admin_text != "", strip(concat(admin_text, lit(". "), third_extract))
    ).otherwise(third_extract)
    return [
        concat_ws(" ", F.slice(extracts, 1, 2)).alias("history"),
        landscape.alias("landscape"),
        citations.alias("citations"),
    ]


def get_start_surroundings(
    requests: DataFrame,
    features: DataFrame,
    sightings: DataFrame | None = None,
    only: Sequence[str] = (),
    whole_shapes: bool = False,
) -> DataFrame:
    """Return ``place_facts``, ``access_notes`` and ``terrain`` for each distinct start in ``requests``.

    Omit ``sightings`` to skip the wildlife layers, and use ``only`` to select which map layers to search.
    Skipped layers are treated as empty. The distance to a way or area is measured to its nearest vertex,
    or with ``whole_shapes`` to the nearest point on or inside it.
    """
    starts = distinct_starts(requests)
    map_layers = [
        articles(),
        heritage(),
        protected_areas(),
        access_features(),
        municipality(),
        elevation(),
    ]
    hits = _search_map_features(
        starts,
        features,
        [layer for layer in map_layers if not only or layer.name in only],
        whole_shapes,
    )
    if not only or "articles" in only:
        # Extracts are large, so join them after ranking instead of carrying them on every candidate pair.
        article_texts = features.filter(articles().where).select(
            "feature_id", "tags.extract", "tags.url"
        )
        article_id = when(col("layer") == "articles", col("feature_id"))
        hits = join_nullable_lookup(
            hits,
            article_texts,
            "feature_id",
            article_id,
            spread_by=struct("at_lat", "at_lon"),
        )
    if sightings is not None:
        hits = union_all(
            [hits, rank_nearby(starts, sightings, [occurrences(), observations()])]
        )
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _HIT_TYPES.items()
        if name not in hits.columns
    }

    admin_text = empty_if_null(get("municipality.label", 0))
    facts = struct(
        admin_text.alias("admin_text"),
        *place_description_columns(col("articles"), admin_text),
        merge_pois(col("articles.label"), col("heritage.label"), col("areas.label"))[
            "name"
        ].alias("pois"),
        likely_species(col("occurrences.label"), col("observations.label"))[
            "name"
        ].alias("species"),
    )
    return as_lists(starts, hits.withColumns(missing_columns), _LAYER_FIELDS).select(
        "at_lat",
        "at_lon",
        facts.alias("place_facts"),
        access_notes(col("access.codes")).alias("access_notes"),
        get("elevation", 0).alias("terrain"),
    )


def filter_usable_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the sightings that match either wildlife layer used in planning."""
    return sightings.filter(occurrences().where | observations().where)


def with_surroundings(
    requests: DataFrame,
    features: DataFrame,
    sightings: DataFrame | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``get_start_surroundings`` to each request."""
    return join_lookup(
        requests,
        get_start_surroundings(requests, features, sightings, only),
        at(col("activity_start")),
    )


def estimate_species_richness(
    places: DataFrame, sightings: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Return the approximate count of distinct ``taxa`` and the latest sighting date within range of each place.

    HyperLogLog sketches are mergeable, so a dense area is aggregated once and reused by all nearby places.
    """
    position = at(struct("lat", "lon"))
    nearby = summarize_nearby(
        places.withColumns(position).select(*position).distinct(),
        sightings.select("lat", "lon", "taxon_id", "observed_on"),
        radius_km,
        summaries=[
            F.max("observed_on").alias("last_seen"),
            hll_sketch_agg("taxon_id", _SKETCH_BITS).alias("sketch"),
        ],
        merges=[
            F.max("last_seen").alias("last_seen"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("taxa"),
        ],
    )
    return join_lookup(places, nearby, position).select(
        "place", "last_seen", zeroifnull("taxa").alias("taxa")
    )
