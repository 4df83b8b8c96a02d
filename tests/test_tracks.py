"""Test GPX parsing. The malformed documents are synthetic."""

import math

import pytest

from tests.support import collect_dict, gpx, haversine, collect_tuples
from waycairn.operators import access, tracks
from waycairn.plans.intake import TRACK_POINTS, import_tracks
from waycairn.sources.gpx import read_gpx_folder

SINGLE_POINT_GPX = gpx([(1, 2)])
VALID_GPX = [
    SINGLE_POINT_GPX,
    f'<?xml version="1.0"?>\n{SINGLE_POINT_GPX}\n<!-- done -->\n',
    SINGLE_POINT_GPX.replace(
        "<gpx>", '<gpx xmlns="urn:x"><wpt lat="x"/><rte><rtept lat="9" lon="9"/></rte>'
    ),
    "<g:gpx xmlns:g=\"urn:x\"><g:trk><g:trkseg><g:trkpt lon='2' lat='1'/></g:trkseg></g:trk></g:gpx>",
    SINGLE_POINT_GPX.replace(
        "<trk>", "<trk><name><![CDATA[<trkpt/></gpx> and more]]></name>"
    ),
    gpx([(1, 2, "high")]),
    gpx([(1, 2, "NaN")]),
    gpx([(1, 2, "12f")]),
    gpx([(1, 2, "1_000")]),
    gpx([(" +1. ", ".2e1")]),
]
INVALID_GPX = [
    gpx([("4_0", 2)]),
    gpx([("٤٠", 2)]),
    "",
    "lat,lon\n1,2",
    "<gpx/>",
    SINGLE_POINT_GPX[:-3],
    SINGLE_POINT_GPX + "more",
    SINGLE_POINT_GPX * 2,
    SINGLE_POINT_GPX.replace("<trk>", "<trk><name>a & b</name>"),
    SINGLE_POINT_GPX.replace("</gpx>", "<trk/></gpx>"),
    SINGLE_POINT_GPX.replace(' lat="1"', ""),
    gpx([(1, 2), ("n/a", 2)]),
    gpx([], [(1, 2)]),
    gpx([(1, 2)], []),
]


def files(tables, *documents):
    return tables("gpx_files", *(dict(gpx_xml=document) for document in documents))


def test_only_well_formed_files_with_valid_coordinates_are_readable(tables):
    readable_by_path = collect_dict(
        tracks.track_summaries(files(tables, *VALID_GPX, *INVALID_GPX)),
        "gpx_path",
        "readable",
    )
    assert readable_by_path == {
        f"t{n}.gpx": n < len(VALID_GPX) for n in range(len(VALID_GPX + INVALID_GPX))
    }
    assert collect_tuples(
        tracks.track_points(files(tables, *VALID_GPX, *INVALID_GPX)),
        "lat",
        "lon",
        "ele",
    ) == [(1.0, 2.0, None)] * len(VALID_GPX)


def test_steps_stay_within_segments_and_use_elevation_when_both_points_have_it(tables):
    document = gpx(
        [(0, 0, 100), (0, 0.001, 130.5), (0, 0.001, 129), (0, 0.002)],
        [],
        [(5, 5, 0), (5, 5, 0)],
    )
    horizontal_m = haversine((0, 0), (0, 0.001)) * 1000
    assert collect_tuples(
        tracks.track_steps(files(tables, document)).drop("gpx_path", "trk")
    ) == [
        (0, 1, pytest.approx(math.hypot(horizontal_m, 30.5)), 30.5, 0),
        (0, 2, 1.5, 0, 1.5),
        (0, 3, pytest.approx(horizontal_m), 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert collect_tuples(
        tracks.track_summaries(files(tables, document, SINGLE_POINT_GPX, ""))
    ) == [
        ("t0.gpx", True, 6, 0.23, 30, 2, 0, 0, 5, 5, False),
        ("t1.gpx", True, 1, 0, 0, 0, 1, 2, 1, 2, True),
        ("t2.gpx", False, *[None] * 9),
    ]


def test_long_track_is_parsed_without_truncation(tables):
    document = gpx([(0, step / 10_000, step % 2) for step in range(150_001)])
    expected_km = round(150 * math.hypot(haversine((0, 0), (0, 0.0001)) * 1000, 1), 2)
    summary_df = tracks.track_summaries(files(tables, document))
    assert collect_tuples(summary_df, "point_count", "distance_km", "ascent_m") == [
        (150_001, expected_km, 75_000)
    ]


def test_imports_folder_and_replaces_reimported_file(
    spark, tables, warehouse, tmp_path
):
    upload_dir = tmp_path / "my uploads"
    (upload_dir / "june").mkdir(parents=True)
    (upload_dir / "june" / "peña 1.GPX").write_text(gpx([(1, 2), (1, 3)]))
    (upload_dir / "broken.gpx").write_bytes(b"\xff\xfe<gpx")
    (upload_dir / "june" / "a+b 100%ñ.gpx").touch()
    (upload_dir / "notes.txt").write_text("not a track")

    summaries_df = import_tracks(warehouse, read_gpx_folder(spark, str(upload_dir)))
    point_counts = collect_dict(summaries_df, "gpx_path", "point_count")
    assert point_counts == {
        "june/peña 1.GPX": 2,
        "broken.gpx": None,
        "june/a+b 100%ñ.gpx": None,
    }
    import_tracks(
        warehouse,
        tables("gpx_files", dict(gpx_path="june/peña 1.GPX", gpx_xml=SINGLE_POINT_GPX)),
    )
    assert warehouse.table(TRACK_POINTS).read().count() == 1


def test_access_summary_counts_barriers_only_on_nodes_and_matches_way_outlines(tables):
    restriction_tags = {"access": "no", "barrier": "gate"}
    features_df = tables(
        "geo_features",
        dict(lat=0.0, lon=0.0108, tags=restriction_tags),
        dict(
            kind="way",
            lat=None,
            lon=None,
            outline=[{"lat": 0.0, "lon": 0.02}] * 2,
            tags=restriction_tags,
        ),
        dict(lat=0.0, lon=0.005, tags={"access": "private"}),
    )
    points_df = tracks.track_points(
        files(tables, gpx([(0, 0), (0, 0.01)], [(0, 0.02)]))
    )
    assert collect_tuples(
        access.summarize_access_along_tracks(points_df, features_df),
        "code",
        "features",
        "first_point",
    ) == [
        ("access=no", 2, 2),
        ("barrier=gate", 1, 2),
    ]
