"""Tests for spatial search against brute force, covering the poles, the antimeridian and dense clusters."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import haversine, collect_tuples
from waycairn.operators.spatial import (
    Crowding,
    Layer,
    rank_nearby,
    summarize_nearby,
    within_radius,
)
from waycairn.operators.spatial.pruning import PruningRules, find_candidate_pairs

CENTRES = [(40.7, -4.0), (0.0, 0.0), (12.0, 179.99), (89.98, 30.0), (-90.0, 0.0)]
# Use low thresholds so these small tables exercise the code paths for dense and extremely dense areas.
TILED_CONFIG = Crowding(pairs=50, tile_probes=8, tile_candidates=100, fan_out=100)
SPLIT_TILES_CONFIG = Crowding(pairs=50, tile_probes=2, tile_candidates=16, fan_out=2)
ALL_JOIN_STRATEGIES = pytest.mark.parametrize(
    "crowding",
    [Crowding(), TILED_CONFIG, SPLIT_TILES_CONFIG],
    ids=["joined", "tiled", "cut"],
)
SCHEMA = "id bigint, name string, votes int, lat double, lon double, outline array<struct<lat: double, lon: double>>"


def random_clustered_points(rng, count):
    """Generate dense and sparse clusters of points around each centre, including exact duplicates."""
    points = []
    for lat, lon in CENTRES:
        for _ in range(count):
            lat_jitter = rng.choice([0, 0.0005, 0.01, 0.05, 0.15])
            lon_jitter = 180 if abs(lat) > 89 and lat_jitter else lat_jitter
            point_lat = max(
                -90.0, min(90.0, lat + rng.uniform(-lat_jitter, lat_jitter))
            )
            points.append(
                (
                    point_lat,
                    (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
                )
            )
    return points


@pytest.fixture(scope="module")
def world():
    rng = random.Random(7)
    items = []
    for item_id, (lat, lon) in enumerate(random_clustered_points(rng, 300)):
        outline = [{"lat": lat * 0.9995, "lon": lon}] if item_id % 4 == 0 else None
        items.append(
            (item_id, f"n{rng.randrange(60)}", rng.randrange(4), lat, lon, outline)
        )
    items += items[:40]
    items += [
        (9001, "lost", 9, None, -4.0, None),
        (9002, "rim", 9, None, None, [{"lat": 40.7, "lon": -4.0}]),
    ]
    return sorted(set(random_clustered_points(rng, 25))), items


def km(point, lat, lon):
    return (
        float("inf") if None in (lat, lon) else round(haversine(point, (lat, lon)), 6)
    )


def ranked(points, top_k, score_fn):
    return sorted(
        (*point, rank, item)
        for point in points
        for rank, (_, item) in enumerate(sorted(set(score_fn(point)))[:top_k], start=1)
    )


def search(tables, dataset, layers, crowding):
    points_df = tables.of("at_lat double, at_lon double", dataset[0])
    items_df = tables.of(SCHEMA, dataset[1])
    hits = rank_nearby(points_df, items_df, layers, crowding).collect()
    return lambda layer, field: sorted(
        (h.at_lat, h.at_lon, h.ord, h[field]) for h in hits if h.layer == layer
    )


@ALL_JOIN_STRATEGIES
def test_single_search_ranks_nearest_box_and_priority_layers(tables, world, crowding):
    points, items = world
    match_all = lit(True)
    fields = {"id": col("id")}
    get_results = search(
        tables,
        world,
        [
            Layer("near", col("votes") > 0, fields, 5, radius_km=8),
            Layer("box", match_all, fields, 7, box_deg=0.1),
            Layer("voted", match_all, fields, 6, radius_km=10, priority=-col("votes")),
        ],
        crowding,
    )

    def score_within_radius(point):
        return [
            (km(point, lat, lon), item_id)
            for item_id, _, votes, lat, lon, _ in items
            if votes and km(point, lat, lon) <= 8
        ]

    def score_within_box(point):
        located = [
            (item_id, lat, lon)
            for item_id, _, _, lat, lon, _ in items
            if lat is not None
        ]
        return [
            (km(point, *coords), item_id)
            for item_id, *coords in located
            if all(c - 0.1 <= v <= c + 0.1 for c, v in zip(point, coords))
        ]

    def score_by_votes(point):
        return [
            (-votes, item_id)
            for item_id, _, votes, lat, lon, _ in items
            if km(point, lat, lon) <= 10
        ]

    assert get_results("near", "id") == ranked(points, 5, score_within_radius)
    assert get_results("box", "id") == ranked(points, 7, score_within_box)
    assert get_results("voted", "id") == ranked(points, 6, score_by_votes)


@ALL_JOIN_STRATEGIES
def test_item_with_multiple_positions_is_ranked_by_minimum_distance(
    tables, world, crowding
):
    points, items = world
    layers = [
        Layer(
            "ways",
            lit(True),
            {"id": col("id")},
            4,
            radius_km=1.5,
            outline=col("outline"),
        ),
        Layer(
            "names", lit(True), {"name": col("name")}, 10, radius_km=8, scattered=True
        ),
    ]
    get_results = search(tables, world, layers, crowding)

    def get_min_distances(point, item_positions, radius_km):
        min_distances = {}
        for item, lat, lon in item_positions:
            min_distances[item] = min(
                min_distances.get(item, float("inf")), km(point, lat, lon)
            )
        return [
            (distance, item)
            for item, distance in min_distances.items()
            if distance <= radius_km
        ]

    vertices = [(item_id, lat, lon) for item_id, _, _, lat, lon, _ in items]
    vertices += [
        (item[0], vertex["lat"], vertex["lon"])
        for item in items
        for vertex in item[5] or []
    ]
    named_positions = [(name, lat, lon) for _, name, _, lat, lon, _ in items]
    assert get_results("ways", "id") == ranked(
        points, 4, lambda point: get_min_distances(point, vertices, 1.5)
    )
    assert get_results("names", "name") == ranked(
        points, 10, lambda point: get_min_distances(point, named_positions, 8)
    )


@ALL_JOIN_STRATEGIES
def test_radius_join_returns_each_pair_once(tables, world, crowding):
    points, items = world
    points_df = tables.of("at_lat double, at_lon double", points)
    items_df = tables.of(SCHEMA, items).drop("outline")
    expected = [
        (*point, item_id)
        for point in points
        for item_id, _, _, lat, lon, _ in items
        if km(point, lat, lon) <= 6
    ]
    assert sorted(
        collect_tuples(
            within_radius(points_df, items_df, 6, crowding), "at_lat", "at_lon", "id"
        )
    ) == sorted(expected)


@ALL_JOIN_STRATEGIES
def test_summarize_nearby_aggregates_each_row_in_range_once(tables, world, crowding):
    points, items = world
    points_df = tables.of("at_lat double, at_lon double", points)
    items_df = tables.of(SCHEMA, items).drop("outline")
    totals_df = summarize_nearby(
        points_df,
        items_df,
        10,
        [F.sum("id").alias("total")],
        [F.sum("total")],
        crowding,
    )
    in_range = {
        point: [
            item_id for item_id, _, _, lat, lon, _ in items if km(point, lat, lon) <= 10
        ]
        for point in points
    }
    assert sorted(collect_tuples(totals_df)) == [
        (*point, sum(ids)) for point, ids in in_range.items() if ids
    ]


def positions(rng, count, stddev):
    lat = rng.normal(40.7, stddev, count)
    lon = rng.normal(-4.0, stddev, count)
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    unit = (
        np.cos(lat_rad) * np.cos(lon_rad),
        np.cos(lat_rad) * np.sin(lon_rad),
        np.sin(lat_rad),
    )
    return np.column_stack([*(6371 * axis for axis in unit), lat, lon])


@pytest.mark.parametrize(
    "rules, spots_per_item",
    [
        (PruningRules("id", 5, 8.0, None, False), 1),
        (PruningRules("id", 5, 1.5, None, False), 6),
        (PruningRules("id", 5, 15.8, 0.1, False), 1),
        (PruningRules("id", 5, 10.0, None, True), 1),
    ],
    ids=["nearest", "outlines", "box", "priority"],
)
def test_tile_pruning_keeps_top_k_pairs_with_few_false_positives(rules, spots_per_item):
    rng = np.random.default_rng(3)
    points = positions(rng, 300, 0.15)
    candidates = positions(rng, 1800, 0.04)
    item_ids = np.arange(len(candidates)) // spots_per_item

    top_k_pairs = set()
    for point_idx, point in enumerate(points[:, 3:].tolist()):
        best_by_item = {}
        for candidate_idx, candidate in enumerate(candidates[:, 3:].tolist()):
            distance = haversine(point, candidate)
            in_box = rules.box_deg is None or all(
                abs(a - b) <= rules.box_deg for a, b in zip(point, candidate)
            )
            if distance <= rules.radius_km and in_box:
                entry = (
                    candidate_idx if rules.by_priority else distance,
                    candidate_idx,
                )
                best_by_item[item_ids[candidate_idx]] = min(
                    entry, best_by_item.get(item_ids[candidate_idx], entry)
                )
        top_k_pairs |= {
            (point_idx, candidate_idx)
            for _, candidate_idx in sorted(best_by_item.values())[: rules.keep]
        }

    retained_pairs = set(
        zip(*find_candidate_pairs(points, candidates, item_ids, rules).tolist())
    )
    assert top_k_pairs <= retained_pairs
    assert len(retained_pairs) <= 1.02 * len(top_k_pairs)


def test_radius_is_inclusive_at_millimetre_precision(tables):
    degrees_per_km = 1 / haversine((0, 0), (1, 0))
    items_df = tables.of(
        "lat double, lon double",
        [(distance_km * degrees_per_km, 0.0) for distance_km in (8.0000004, 8.0000006)],
    )
    assert (
        within_radius(
            tables.of("at_lat double, at_lon double", [(0.0, 0.0)]), items_df, 8
        ).count()
        == 1
    )


def test_layer_rejects_conflicting_extents_and_priority_with_multiple_positions(spark):
    with pytest.raises(ValueError, match="either"):
        Layer("both", lit(True), {}, 1, radius_km=1, box_deg=1)
    with pytest.raises(ValueError, match="single position"):
        Layer("voted", lit(True), {}, 1, radius_km=1, priority=lit(1), scattered=True)
