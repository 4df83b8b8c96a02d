"""Tests for spatial data skipping: the space-filling curve, the lookup store and micro-batch lookups."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, format_string, lit, rand, sequence

from tests.support import (
    collect_dict,
    inject_append_failure,
    get_formatted_plan,
    haversine,
    point,
    measure_scans,
    collect_tuples,
)
from tests.test_shapes import CENTRES, POINTS_SCHEMA, feature, scattered
from waycairn.operators.dossiers import LookupTables
from waycairn.operators.spatial import Crowding, curve
from waycairn.plans.lookup_store import LookupStore
from waycairn.sources import key_filters

OBSERVED = dict(source="inaturalist", quality_grade="research")


def make_scattered_rows(tables, table_name, count, **columns):
    """Replicate a table's default row with sequential IDs, randomizing its coordinates if it has any."""
    template_df = tables(table_name, {})
    random_coords = (
        {"lat": rand(1) * 30 + 35, "lon": rand(2) * 40 - 10}
        if "lat" in template_df.columns
        else {}
    )
    replicated_df = template_df.withColumn(
        template_df.columns[0], explode(sequence(lit(0).cast("long"), lit(count - 1)))
    )
    return replicated_df.withColumns(random_coords | columns)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame the test writes, including staged results."""
    plans = []

    def recording_init(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(get_formatted_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


def test_covering_ranges_include_every_point_within_radius(tables):
    rng = random.Random(1)
    starts = [*CENTRES, (-90.0, 0.0), (89.6, -180.0)]
    starts += [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(60)]
    positions = [
        scattered(rng, start, 300 ** rng.random())
        for start in starts
        for _ in range(150)
    ] + [(90.0, 180.0)]
    ranges = curve.compute_covering_ranges(tables.of(POINTS_SCHEMA, starts), 30)
    keyed_df = tables.of("lat double, lon double", positions).withColumn(
        "key", curve.curve_key(col("lat"), col("lon"))
    )

    for lat, lon, key, is_read in keyed_df.withColumn(
        "is_read", ranges.may_hold("key")
    ).collect():
        distance_km = min(haversine(start, (lat, lon)) for start in starts)
        is_covered = ranges.overlap(key, key)
        assert (
            (is_covered and is_read)
            if distance_km <= 30
            else (distance_km < 120 or not is_covered)
        )


def test_geometry_extending_far_from_its_anchor_is_never_pruned(tables):
    anchor = 1.0, 1.0
    shapes = (
        [anchor, (1.01, 1.0)],
        [anchor, (3.0, 1.0)],
        [(None, None), anchor],
        [(1.0, None)],
        [anchor],
    )
    keys = collect_dict(
        tables("geo_features", *map(feature, shapes)), "feature_id", curve.feature_key()
    )
    assert list(keys.values()) == [
        keys[4],
        curve.EVERYWHERE,
        curve.EVERYWHERE,
        curve.NOWHERE,
        keys[0],
    ]


def test_nearby_counts_match_brute_force_with_skew_and_after_failed_load(
    tables, warehouse
):
    rng = random.Random(2)
    store = LookupStore(warehouse)
    starts = [scattered(rng, centre, 10) for centre in CENTRES for _ in range(12)] + [
        (0.0, 0.0),
        (10.0, 10.0),
    ]
    positions = [
        scattered(rng, centre, 20) for centre in CENTRES for _ in range(250)
    ] + [(0.1, -0.1)]
    sightings = [
        dict(lat=lat, lon=lon, **OBSERVED if i % 2 else {})
        for i, (lat, lon) in enumerate(positions)
    ]
    sightings = tables("sightings", *sightings, dict(lat=None))
    features_df = tables(
        "geo_features",
        *(dict(kind="article", lat=lat, lon=lon) for lat, lon in positions),
    )

    assert (
        store.load(features_df, sightings.filter("sighting_id % 3 = 0"), load_no=1)
        == 1001 + 334
    )
    with inject_append_failure("lookup_sighting_filter"):
        store.sightings.load(sightings, load_no=2)
    assert [
        store.load(features_df, sightings.union(sightings), load_no)
        for load_no in (2, 3)
    ] == [668, 0]

    def compute_expected_counts(start):
        ids_in_radius = [
            i
            for i, position in enumerate(positions)
            if i % 2 and haversine(start, position) <= 10
        ]
        in_bbox = [
            all(a - 0.1 <= b <= a + 0.1 for a, b in zip(start, position))
            for position in positions
        ]
        ids_in_bbox = [i for i in range(0, len(positions), 2) if in_bbox[i]]
        article_count = sum(haversine(start, position) <= 8 for position in positions)
        return (
            article_count,
            0,
            len(ids_in_radius),
            len(ids_in_bbox),
            sum(i % 3 > 0 for i in ids_in_radius + ids_in_bbox),
        )

    requests_df = tables(
        "plan_requests", *(dict(activity_start=point(*start)) for start in starts)
    )
    counts_df = store.holdings(
        requests_df, new_from_load=2, crowding=Crowding(pairs=300)
    )
    assert collect_tuples(counts_df) == sorted(
        (f"p{i}", *compute_expected_counts(start)) for i, start in enumerate(starts)
    )


def test_local_search_scans_few_files_sorted_by_curve_key(tables, warehouse):
    sightings_table = LookupStore(warehouse).sightings
    sightings_table.load(make_scattered_rows(tables, "sightings", 150_000), load_no=1)

    nearby_df = sightings_table.within(
        curve.compute_covering_ranges(
            tables.of(POINTS_SCHEMA, [(47.0, 8.0), (47.02, 8.01)]), 16
        )
    )
    scanned_files, _ = measure_scans(nearby_df)
    assert (
        1
        <= len(scanned_files)
        <= 3
        < len(sightings_table.records.read().inputFiles()) / 8
    )
    assert "LessThanOrEqual(curve_key" in get_formatted_plan(nearby_df)
    assert all(
        np.all(np.diff(pq.read_table(file, columns=["curve_key"])[0]) >= 0)
        for file in scanned_files
    )


def test_large_load_is_staged_once_and_only_small_loads_probe_bloom_filters(
    tables, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(key_filters, "MAX_ASKED_KEYS", 100)
    sightings_table = LookupStore(warehouse).sightings
    sightings_table.load(make_scattered_rows(tables, "sightings", 200), load_no=1)

    written_plans.clear()
    assert (
        sightings_table.load(make_scattered_rows(tables, "sightings", 3000), load_no=2)
        == 2800
    )
    assert len(written_plans) == len(["new records", "extents", "filters", "segments"])
    assert not any("rangepartitioning" in plan for plan in written_plans)
    at_limit_df, over_limit_df = (
        make_scattered_rows(tables, "sightings", count) for count in (100, 101)
    )
    assert len(sightings_table.records.segments_with(at_limit_df, few_copies=True)) == 1
    assert sightings_table.records.segments_with(over_limit_df, few_copies=True) is None


def test_segments_stay_balanced_and_within_key_ranges_with_skew_and_nulls(
    tables, warehouse
):
    sightings_table = LookupStore(warehouse).sightings
    assert sightings_table.load(tables("sightings"), load_no=1) == 0

    records = [
        dict(lat=89.0, lon=179.0) if i % 3 == 0 else dict(lat=i / 100, lon=-i / 50)
        for i in range(6000)
    ]
    records += [
        dict(lat=None),
        dict(lat=90.0, lon=180.0),
        dict(sighting_id=None),
        dict(sighting_id=None),
    ]
    incoming_df = tables("sightings", *records)
    assert sightings_table.load(incoming_df.union(incoming_df), load_no=2) == 6003

    joined_df = sightings_table.records.table.read().join(
        sightings_table.extents.read(), key_filters.SEGMENT_COLUMN
    )
    in_range_df = joined_df.filter("curve_key BETWEEN first_key AND last_key")
    sizes = collect_dict(
        in_range_df.groupBy(key_filters.SEGMENT_COLUMN).count(),
        key_filters.SEGMENT_COLUMN,
        "count",
    ).values()
    assert (sum(sizes), len(sizes)) == (6003, key_filters.get_segment_count(6003))
    assert max(sizes) < 1.25 * sum(sizes) / len(sizes)


def test_nearby_counts_scan_sightings_once_and_exclude_dirty_records(
    tables, warehouse, written_plans
):
    store = LookupStore(warehouse)
    requests_df = tables(
        "plan_requests", {}, dict(activity_start=None), dict(plan_id="p0")
    )
    assert collect_tuples(store.holdings(requests_df, new_from_load=1)) == [
        (plan_id, 0, 0, 0, 0, 0) for plan_id in ("p0", "p0", "p1")
    ]

    dirty_records = (
        dict(source=None),
        dict(basis_of_record=None),
        dict(lat=None),
        dict(sighting_id=0),
    )
    store.sightings.load(
        tables(
            "sightings", {}, dict(quality_grade="research"), OBSERVED, *dirty_records
        ),
        load_no=1,
    )
    written_plans.clear()
    counts_df = store.holdings(requests_df, new_from_load=1)
    (scan_plan,) = [plan for plan in written_plans if "lookup_sighting" in plan]
    assert "Sort" not in scan_plan
    assert collect_tuples(counts_df) == [("p0", 0, 0, 1, 2, 3)] * 2 + [
        ("p1", 0, 0, 0, 0, 0)
    ]


def test_small_batch_skips_most_rows_of_prepared_lookups(tables):
    reply_columns = dict(plan_id=format_string("p%d", "reply_id"), service=lit("route"))
    lookups = LookupTables(
        tables("gpx_files"),
        make_scattered_rows(tables, "service_replies", 300_000, **reply_columns),
        make_scattered_rows(tables, "weather_days", 300_000),
        make_scattered_rows(tables, "geo_features", 300_000),
    )
    pruned = lookups.prepared().narrowed_to(tables("plan_requests", {}, {}))

    for df in (pruned.service_replies, pruned.weather_days, pruned.geo_features):
        assert 0 < measure_scans(df)[1] <= 60_000
    assert collect_tuples(pruned.service_replies, "plan_id") == [("p0",), ("p1",)]
