"""Tests for point-to-shape distances and track lengths inside rings against planar geometry in a gnomonic projection."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import assert_same_rows, gpx, haversine, point, collect_tuples
from waycairn.operators import map_shapes, surroundings
from waycairn.operators.spatial import Crowding, Rings, arcs, nearest_shapes
from waycairn.operators.spatial.shapes import outline_distances
from waycairn.operators.tracks import track_points
from waycairn.queries.intake import tracks_through_protected_areas
from waycairn.sources.raw import RawTables

POINTS_SCHEMA = "at_lat double, at_lon double"
SHAPES_SCHEMA = "shape_id long, vertices array<struct<lat: double, lon: double>>"
CENTRES = [(47.0, 8.0), (-16.5, 179.99), (89.98, 30.0), (0.0, 0.0)]
KM_PER_DEGREE = 6371 * math.pi / 180
NATURE_RESERVE = dict(kind="way", tags={"leisure": "nature_reserve"})


def vector(spot):
    lat, lon = map(math.radians, spot)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def enu_basis(centre):
    """Return the east, north and up (ENU) unit vectors at ``centre``."""
    return np.array(
        [
            vector((0, centre[1] + 90)),
            vector((centre[0] + 90, centre[1])),
            vector(centre),
        ]
    )


def project_gnomonic(centre, points):
    """Project points to complex numbers on the tangent plane at ``centre``, where great circles are straight lines."""
    east, north, up = enu_basis(centre) @ np.array(list(map(vector, points))).T
    return ((east + 1j * north) / up).tolist()


def scattered(rng, centre, max_offset_km):
    x, y, z = np.array(
        [
            rng.uniform(-max_offset_km, max_offset_km),
            rng.uniform(-max_offset_km, max_offset_km),
            6371,
        ]
    ) @ enu_basis(centre)
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def axis_crossings(vertices):
    edges = pairwise([*vertices, vertices[0]])
    return sorted(
        (a + (b - a) * a.imag / (a - b).imag).real
        for a, b in edges
        if (a.imag > 0) != (b.imag > 0)
    )


def distance_to(origin, vertices, closed):
    projected = project_gnomonic(origin, vertices)
    if closed and len(projected) > 2:
        if sum(crossing > 0 for crossing in axis_crossings(projected)) % 2:
            return 0.0
        projected.append(projected[0])
    closest_points = [
        a + (b - a) * min(max((a / (a - b)).real, 0), 1)
        for a, b in pairwise(projected)
        if a != b
    ]
    return 6371 * math.atan(min(map(abs, projected + closest_points)))


def brute_force_nearest(origins, shapes, radius_km, top_k, closed):
    ranked = []
    for origin in origins:
        candidates = [
            (distance_to(origin, vertices, closed), shape_id)
            for shape_id, vertices in shapes
            if haversine(origin, vertices[0]) < 999
        ]
        nearest = sorted(
            (round(km, 6), shape_id, km)
            for km, shape_id in candidates
            if round(km, 6) <= radius_km
        )[:top_k]
        ranked += [
            (*origin, rank, shape_id, km)
            for rank, (_, shape_id, km) in enumerate(nearest, 1)
        ]
    return sorted(ranked)


def km_inside(segments, vertices):
    total_km = 0.0
    for start, end in segments:
        if start != end and haversine(start, vertices[0]) < 999:
            projected_end, *projected_ring = project_gnomonic(start, [end, *vertices])
            crossings = axis_crossings(
                [vertex / projected_end for vertex in projected_ring]
            )
            angles = [
                math.atan(min(max(crossing, 0), 1) * abs(projected_end))
                for crossing in crossings
            ]
            total_km += 6371 * (sum(angles[1::2]) - sum(angles[::2]))
    return total_km


def random_shapes(rng, centres, count, sizes_km=(0.3, 3, 12, 80)):
    extents = [
        (scattered(rng, centre, 12), rng.choice(sizes_km))
        for centre in centres
        for _ in range(count)
    ]
    return list(
        enumerate(
            [scattered(rng, *extent) for _ in range(rng.choice([1, 2, 3, 5, 14]))]
            for extent in extents
        )
    )


def feature(vertices, **columns):
    (lat, lon), *outline = vertices
    return dict(
        lat=lat, lon=lon, outline=[dict(lat=a, lon=b) for a, b in outline], **columns
    )


def make_square(lat, lon, half_side):
    return [
        (lat - half_side, lon - half_side),
        (lat - half_side, lon + half_side),
        (lat + half_side, lon + half_side),
        (lat + half_side, lon - half_side),
    ]


def collect_nearest(tables, origins, shapes, *search_args):
    nearest_df = nearest_shapes(
        tables.of(POINTS_SCHEMA, origins),
        tables.of(SHAPES_SCHEMA, shapes),
        *search_args,
    )
    return sorted(
        collect_tuples(nearest_df, "at_lat", "at_lon", "ord", "shape_id", "distance_km")
    )


def test_finds_passing_road_and_enclosing_park_without_nearby_vertex(tables):
    features_df = tables(
        "geo_features",
        feature(
            [(0.0, 179.0), (0.0, -179.0)],
            kind="way",
            name="Road",
            tags={"access": "private"},
        ),
        feature(
            make_square(0, 180, 3),
            kind="relation",
            name="Park",
            tags={"boundary": "national_park"},
        ),
        feature(
            make_square(0, 180, 0.5),
            kind="way",
            name="Loop road",
            tags={"access": "no"},
        ),
        feature([(None, 5.0), (0.003, 180.0)], tags={"barrier": "gate"}),
        feature([(None, None)], **NATURE_RESERVE),
        feature(make_square(0, 0, 3), name="Far side", **NATURE_RESERVE),
    )
    requests_df = tables("plan_requests", dict(activity_start=point(0.001, 180)), {})
    assert_same_rows(
        collect_tuples(
            map_shapes.find_nearest_ways_and_areas(requests_df, features_df)
        ),
        [
            ("p0", "access", 1, 0, "Road", "private", None, 0.001 * KM_PER_DEGREE),
            ("p0", "access", 2, 3, None, None, "gate", 0.002 * KM_PER_DEGREE),
            ("p0", "area", 1, 1, "Park", None, None, 0.0),
        ],
    )


@pytest.mark.parametrize("limits", [(1.5, 4, False), (8, 9, True)])
def test_nearest_shapes_match_brute_force_including_pole_and_antimeridian(
    tables, limits
):
    rng = random.Random(1)
    shapes = random_shapes(rng, CENTRES, 30)
    shapes += [(shape_id, shapes[7][1]) for shape_id in range(200, 260)]
    origins = [scattered(rng, centre, 15) for centre in CENTRES for _ in range(20)] + [
        (90.0, 0.0),
        shapes[7][1][0],
    ]
    assert_same_rows(
        collect_nearest(tables, origins, shapes, *limits),
        brute_force_nearest(origins, shapes, *limits),
    )


def test_pruning_dense_area_reduces_pairs_and_keeps_results_exact(tables):
    rng = random.Random(2)
    crowding = Crowding(pairs=2_000, fan_out=1)
    shapes = random_shapes(rng, CENTRES[:1], 400, sizes_km=[0.2])
    origins = [scattered(rng, CENTRES[0], 2) for _ in range(150)]

    actual = collect_nearest(tables, origins, shapes, 8, 3, False, crowding)
    assert_same_rows(actual, brute_force_nearest(origins, shapes, 8, 3, False))
    join_inputs = tables.of(POINTS_SCHEMA, origins), arcs.explode_arcs(
        tables.of(SHAPES_SCHEMA, shapes), closed=False
    )
    assert (
        outline_distances(*join_inputs, 8, 3, crowding).count()
        < outline_distances(*join_inputs, 8, 3).count() / 5
    )


def test_point_in_polygon_uses_even_odd_rule(tables):
    star = [
        (20 + math.cos(i * 0.8 * math.pi), 20 + math.sin(i * 0.8 * math.pi))
        for i in range(5)
    ]
    diamond = [(0.0, -1.0), (1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)]
    polar_cap = [(-30.0, lon / 10) for lon in range(-1800, 1800)]
    collinear = [(50.0, 10.0), (51.0, 10.0), (53.0, 10.0)]
    rings = Rings(
        tables.of(SHAPES_SCHEMA, list(enumerate([star, diamond, polar_cap, collinear])))
    )

    inside = [(-90.0, 0.0, 2), (-31.0, 77.0, 2), (0.0, 0.0, 1), (20.7, 20.0, 0)]
    outside = [
        (20.0, 20.0),
        (0.0, -1.5),
        (0.0, 1.0001),
        (0.0, 179.0),
        (-29.0, 77.0),
        (90.0, 0.0),
        (49.0, 10.0),
    ]
    assert (
        collect_tuples(
            rings.around(
                tables.of(POINTS_SCHEMA, [row[:2] for row in inside] + outside)
            )
        )
        == inside
    )


def test_protected_area_overlap_for_handcrafted_tracks(tables):
    diamond = [(0.0, -0.01), (0.01, 0.0), (0.0, 0.01), (-0.01, 0.0)]
    features_df = tables(
        "geo_features",
        feature(diamond, name="", **NATURE_RESERVE),
        feature(diamond[::2], **NATURE_RESERVE),
    )
    documents = [
        gpx([(0, -0.03, 0), (0, 0.03, 900), (0, 0.03), (0, -0.03)]),
        gpx([(0, -0.03), (0, -0.02)], [(0, 0.02), (0, 0.03)]),
        gpx([(0, -0.01), (0, 0.002)]),
        gpx([(-0.001, 0.01), (0.001, 0.01)]),
        gpx([(0, 0), (0, 0.000005)]),
        "<gpx>",
    ]
    overlap_df = map_shapes.measure_protected_area_overlap(
        tables("gpx_files", *(dict(gpx_xml=text) for text in documents)), features_df
    )
    expected = [("t0.gpx", 0.04, 0.12), ("t2.gpx", 0.012, 0.012)]
    assert_same_rows(
        collect_tuples(overlap_df),
        [
            (path, 0, "", a * KM_PER_DEGREE, b * KM_PER_DEGREE)
            for path, a, b in expected
        ],
    )


def test_protected_area_overlap_matches_brute_force_when_cells_are_tiled(tables):
    rng = random.Random(3)
    shapes = random_shapes(rng, CENTRES, 12)
    tracks = [
        [scattered(rng, centre, km) for _ in range(8)]
        for centre in CENTRES
        for km in (0.1, 14)
    ]
    features_df = tables(
        "geo_features", *(feature(vertices, **NATURE_RESERVE) for _, vertices in shapes)
    )
    gpx_df = tables("gpx_files", *(dict(gpx_xml=gpx(track)) for track in tracks))

    overlap_df = map_shapes.measure_protected_area_overlap(
        gpx_df, features_df, Crowding(pairs=400)
    )
    segments_by_path = {
        f"t{i}.gpx": list(pairwise(track)) for i, track in enumerate(tracks)
    }
    lengths = [
        (path, shape_id, km_inside(segments, ring))
        for path, segments in segments_by_path.items()
        for shape_id, ring in shapes
    ]
    assert_same_rows(
        collect_tuples(overlap_df, "gpx_path", "feature_id", "inside_km"),
        [row for row in lengths if row[2] >= 0.001],
    )


def test_protected_area_overlap_matches_brute_force_for_stored_tracks(spark, data_dir):
    raw = RawTables(spark, data_dir)
    areas = map_shapes.build_feature_shapes(
        raw.read("geo_features").filter(surroundings.protected_areas().where)
    ).collect()
    points = (
        track_points(raw.read("gpx_files")).orderBy("gpx_path", "position").collect()
    )
    segments = [
        (b.gpx_path, (a.lat, a.lon), (b.lat, b.lon))
        for a, b in pairwise(points)
        if b.pt
    ]
    start_vectors = np.array([vector(a) for _, a, _ in segments])
    lengths = np.array([haversine(a, b) for _, a, b in segments])

    expected = []
    for feature_id, vertices in areas:
        search_radii = (
            max(haversine(vertices[0], vertex) for vertex in vertices) + lengths
        )
        chord_distances = 6371 * np.linalg.norm(
            start_vectors - vector(vertices[0]), axis=1
        )
        candidates = [
            segments[i] for i in np.flatnonzero(chord_distances <= search_radii)
        ]
        for path in {segment[0] for segment in candidates}:
            expected.append(
                (
                    path,
                    feature_id,
                    km_inside(
                        [segment[1:] for segment in candidates if segment[0] == path],
                        vertices,
                    ),
                )
            )
    actual = collect_tuples(
        tracks_through_protected_areas(spark, data_dir),
        "gpx_path",
        "feature_id",
        "inside_km",
    )
    assert actual
    assert_same_rows(actual, sorted(row for row in expected if row[2] >= 0.001))
