"""Tests for matching tracks to the polylines of restricted ways and building dossiers from full geometries."""

import random
from dataclasses import replace
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    collect_dict,
    gpx,
    haversine,
    point,
    collect_tuples,
)
from tests.test_shapes import (
    CENTRES,
    NATURE_RESERVE,
    SHAPES_SCHEMA,
    axis_crossings,
    distance_to,
    feature,
    project_gnomonic,
    scattered,
)
from waycairn.operators import access, map_shapes, tracks
from waycairn.operators.dossiers import build_draft_dossiers
from waycairn.operators.spatial.lines import steps_near_lines
from waycairn.queries.planning import read_lookups
from waycairn.sources.raw import RawTables

STEPS_SCHEMA = "step long, previous struct<lat: double, lon: double>, point struct<lat: double, lon: double>"
PRIVATE_WAY = dict(kind="way", tags={"access": "private"})


def step_to_line_distance_km(step, line):
    if step[0] != step[1]:
        step_end, *vertices = project_gnomonic(step[0], [step[1], *line])
        if any(
            0 <= x <= 1
            for a, b in pairwise(vertices)
            for x in axis_crossings([a / step_end, b / step_end])
        ):
            return 0.0
    return min(
        [distance_to(vertex, line, False) for vertex in step]
        + [distance_to(vertex, step, False) for vertex in line]
    )


@pytest.mark.parametrize("reach_km", [0.0, 0.4])
def test_distances_match_brute_force_including_pole_and_antimeridian(tables, reach_km):
    rng, steps, lines = random.Random(5), [], []
    for centre in CENTRES:
        for _ in range(40):
            start, line_centre = scattered(rng, centre, 3), scattered(rng, centre, 3)
            steps.append(
                (
                    start,
                    rng.choice(
                        [start, scattered(rng, start, 0.05), scattered(rng, start, 4)]
                    ),
                )
            )
            lines.append(
                [
                    scattered(rng, line_centre, rng.choice([0.1, 6]))
                    for _ in range(rng.choice([1, 2, 4]))
                ]
            )
    # Add skew: many duplicates of one step, plus many distinct steps in the same grid cell.
    steps += [steps[0]] * 150 + [
        (steps[0][0], scattered(rng, steps[0][0], 0.01)) for _ in range(150)
    ]
    steps_df = tables.of(
        STEPS_SCHEMA, [(step_id, *step) for step_id, step in enumerate(steps)]
    )

    matches_df = steps_near_lines(
        steps_df, tables.of(SHAPES_SCHEMA, enumerate(lines)), reach_km
    )

    distances = [
        (step_id, shape_id, step_to_line_distance_km(step, line))
        for step_id, step in enumerate(steps)
        for shape_id, line in enumerate(lines)
        if haversine(step[0], line[0]) < 99
    ]
    expected = [row for row in distances if round(row[2], 6) <= reach_km]
    assert len(expected) > 100
    assert_same_rows(
        collect_tuples(matches_df, "step", "shape_id", "distance_km"), expected
    )


def test_detects_road_crossing_between_distant_points_but_not_between_segments(tables):
    west, east = (47.0, 7.99), (47.0, 8.01)
    gpx_docs = [
        gpx([(47.0, 7.98), west, east]),
        gpx([west], [east]),
        gpx([(47.0, 8.0005)]),
        "<gpx",
        gpx([]),
    ]
    # This track is collinear with the road and ends 56 m short of it.
    gpx_docs.append(gpx([(46.8, 8.0), (46.8995, 8.0)]))
    files_df = tables("gpx_files", *({"gpx_xml": gpx_doc} for gpx_doc in gpx_docs))
    features_df = tables(
        "geo_features",
        feature([(46.9, 8.0), (47.1, 8.0)], **PRIVATE_WAY),
        feature(
            [(46.9, 8.001), (47.1, 8.001)],
            kind="way",
            tags={"access": "yes", "barrier": "gate"},
        ),
        dict(lat=None, lon=None, **PRIVATE_WAY),
    )

    assert_same_rows(
        collect_tuples(map_shapes.find_track_restrictions(files_df, features_df)),
        [
            ("t0.gpx", "access=private", 1, 1, 3, 0.0),
            (
                "t2.gpx",
                "access=private",
                1,
                0,
                1,
                distance_to((47.0, 8.0005), [(46.9, 8.0), (47.1, 8.0)], False),
            ),
            (
                "t5.gpx",
                "access=private",
                1,
                0,
                2,
                haversine((46.8995, 8.0), (46.9, 8.0)),
            ),
        ],
    )
    vertex_matches_df = access.summarize_access_along_tracks(
        tracks.track_points(files_df), features_df
    )
    assert collect_tuples(vertex_matches_df, "gpx_path") == [("t5.gpx",)]


def test_full_geometry_dossier_includes_adjacent_road_and_enclosing_park(
    spark, raw_folder
):
    folder = raw_folder(
        plan_requests=[
            dict(activity_start=point(47.0, 8.001)),
            dict(activity_start=point(10.0, 10.0)),
        ],
        geo_features=[
            feature([(46.0, 8.0), (48.0, 8.0)], **PRIVATE_WAY),
            feature(
                [(46.0, 7.0), (46.0, 9.0), (48.0, 9.0), (48.0, 7.0)],
                name="Wide Moor",
                **NATURE_RESERVE
            ),
            dict(kind="article", name="Old Mill", lat=47.0, lon=8.0),
        ],
    )
    raw = RawTables(spark, folder)

    def collect_access_codes_and_pois(lookups):
        drafts_df = build_draft_dossiers(
            raw.read("plan_requests"), lookups, raw.read("phrases")
        )
        codes_and_pois_df = drafts_df.selectExpr(
            "plan_id", "concat(access_notes.code, place_facts.pois) AS said"
        )
        return collect_dict(codes_and_pois_df, "plan_id", "said")

    assert collect_access_codes_and_pois(read_lookups(raw)) == {
        "p0": ["none_found", "Old Mill"],
        "p1": ["none_found"],
    }
    geometry_lookups = replace(read_lookups(raw), whole_shapes=True).prepared()
    assert collect_access_codes_and_pois(geometry_lookups) == {
        "p0": ["access=private", "Old Mill", "Wide Moor"],
        "p1": ["none_found"],
    }
