"""Proximity queries around plan start points and listed places."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from waycairn.functions.arrays import joined
from waycairn.operators import access, map_shapes, seeds, surroundings
from waycairn.operators.relational import join_lookup, explode_with_position
from waycairn.operators.spatial import Layer, within_radius
from waycairn.plans.lookup_store import LookupStore
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Warehouse

LOOKUP_RADIUS_KM = 8.0
# Exclusive cutoff date for sightings in the initial load.
FIRST_HARVEST_END = date(2024, 1, 1)


def _explode_nearby_per_plan(
    spark: SparkSession, data_dir: str, table: str, items: Column, *layers: Layer
) -> DataFrame:
    """Explode ``items``, an array built from the layers near each plan's start, into one row per plan and element."""
    raw = RawTables(spark, data_dir)
    requests = raw.read("plan_requests")
    nearby_by_layer = surroundings.collect_nearby_by_layer(
        surroundings.distinct_starts(requests), raw.read(table), *layers
    )
    items_by_start = nearby_by_layer.select("at_lat", "at_lon", items.alias("items"))
    return explode_with_position(
        join_lookup(requests, items_by_start, surroundings.at(col("activity_start"))),
        ["plan_id"],
        "items",
    )


def _get_layer_hits(
    spark: SparkSession, data_dir: str, table: str, layer: Layer, label_as: str = "name"
) -> DataFrame:
    return _explode_nearby_per_plan(
        spark, data_dir, table, col(layer.name), layer
    ).withColumnRenamed("label", label_as)


def features_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed place to all map features within 8 km."""
    features = RawTables(spark, data_dir).read("geo_features")
    places = seeds.get_listed_places(features).toDF("place", "at_lat", "at_lon")
    pairs = within_radius(
        places, features.select("feature_id", "kind", "lat", "lon"), LOOKUP_RADIUS_KM
    )
    return pairs.select("place", "feature_id", "kind", "distance_km")


def approximate_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxa recorded within 10 km of each listed place."""
    raw = RawTables(spark, data_dir)
    return surroundings.estimate_species_richness(
        seeds.get_listed_places(raw.read("geo_features")), raw.read("sightings")
    )


def nearby_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest encyclopedia articles within 8 km of each plan's start."""
    return _get_layer_hits(
        spark, data_dir, "geo_features", surroundings.articles(), label_as="title"
    )


def heritage_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten distinct heritage sites within 8 km of each plan's start."""
    return _get_layer_hits(spark, data_dir, "geo_features", surroundings.heritage())


def occurrences_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 40 human-observed wildlife occurrences within 0.1 degrees of each plan's start."""
    return _get_layer_hits(
        spark, data_dir, "sightings", surroundings.occurrences()
    ).drop("distance_km")


def top_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most-voted research-grade observations within 10 km of each plan's start."""
    hits = _get_layer_hits(spark, data_dir, "sightings", surroundings.observations())
    return hits.select("plan_id", "ord", "sighting_id", "votes", "name")


def protected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15 nearest protected areas within 8 km of each plan's start, then deduplicate by name."""
    distinct_areas = surroundings.deduplicate_areas_by_name(col("areas"))
    areas = _explode_nearby_per_plan(
        spark, data_dir, "geo_features", distinct_areas, surroundings.protected_areas()
    )
    return areas.select("plan_id", "ord", col("label").alias("name"), "feature_id")


def access_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restrictions and barriers mapped within 1.5 km of each plan's start."""
    notes = access.access_notes(col("access.codes"))
    return _explode_nearby_per_plan(
        spark, data_dir, "geo_features", notes, surroundings.access_features()
    ).drop("note", "source")


def ways_and_areas_in_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plan's 30 nearest restricted ways within 1.5 km and 15 nearest reserves within 8 km, by full geometry."""
    raw = RawTables(spark, data_dir)
    return map_shapes.find_nearest_ways_and_areas(
        raw.read("plan_requests"), raw.read("geo_features")
    )


def likely_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 15 likely species per plan, merged from both wildlife sources."""
    species = surroundings.likely_species(
        col("occurrences.label"), col("observations.label")
    )
    return _explode_nearby_per_plan(
        spark,
        data_dir,
        "sightings",
        species,
        surroundings.occurrences(),
        surroundings.observations(),
    )


def merged_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's points of interest in order: articles, heritage sites, then protected areas."""
    pois = surroundings.merge_pois(
        col("articles.label"), col("heritage.label"), col("areas.label")
    )
    layers = (
        surroundings.articles(),
        surroundings.heritage(),
        surroundings.protected_areas(),
    )
    return _explode_nearby_per_plan(spark, data_dir, "geo_features", pois, *layers)


def plan_place_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's local history, landscape and citations, from nearby articles and its municipality."""
    raw = RawTables(spark, data_dir)
    plans = surroundings.with_surroundings(
        raw.read("plan_requests"),
        raw.read("geo_features"),
        only=("articles", "municipality"),
    )
    facts = plans.select("plan_id", "place_facts.*").drop("pois", "species")
    return facts.withColumn("citations", joined(col("citations")))


def serve_lookups_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a partial extract and then a full one, and count the stored records near each plan's start."""
    raw = RawTables(spark, data_dir)
    store = LookupStore(Warehouse.scratch(spark))
    features = raw.read("geo_features")
    sightings = raw.read("sightings")
    store.load(
        features, sightings.filter(col("observed_on") < FIRST_HARVEST_END), load_no=1
    )
    store.load(features, sightings, load_no=2)
    return store.holdings(raw.read("plan_requests"), new_from_load=2)
