"""Tests for salted joins, connected components and place deduplication against reference implementations."""

import operator
import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import collect_dict, get_formatted_plan, haversine, collect_tuples
from waycairn.functions.arrays import prefix_scan
from waycairn.operators import relational
from waycairn.operators.components import find_connected_components
from waycairn.operators.duplicate_places import group_duplicate_places
from waycairn.operators.spatial import grid
from waycairn.queries.nearby import nearby_articles


@pytest.fixture
def unadaptive(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def largest_partition_share(df):
    sizes = collect_dict(
        df.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    ).values()
    return max(sizes) / sum(sizes)


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_salted_join_splits_hot_key_automatically_and_preserves_rows(unadaptive):
    skewed_df = unadaptive.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    counts_df = (
        skewed_df.filter("key < 900").groupBy("key").agg(count("*").alias("size"))
    )
    joined_df = relational.salted_join(
        skewed_df, counts_df, ["key"], spread_by="id", how="left"
    )
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(counts_df, "key", "left")
    )
    assert largest_partition_share(joined_df) < 0.15


def test_null_join_keys_do_not_match_or_skew_partitions(unadaptive):
    df = unadaptive.range(3000).selectExpr("id", "if(id < 2, id, NULL) AS key")
    lookup_df = unadaptive.range(2).selectExpr(
        "nullif(id, 0) AS key", "'found' AS entry"
    )
    joined_df = relational.join_nullable_lookup(
        df, lookup_df, "key", col("key"), spread_by=col("id")
    )
    assert collect_tuples(joined_df.dropna(subset="entry"), "id") == [(1,)]
    assert largest_partition_share(joined_df) < 0.15


def test_broadcast_if_small_respects_size_limit(unadaptive, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 10_000)

    def get_join_plan(text_length):
        lookup_df = unadaptive.range(10).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        return get_formatted_plan(
            unadaptive.range(100).join(relational.broadcast_if_small(lookup_df), "id")
        )

    assert "Broadcast" in get_join_plan(1) and "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("broadcast_cells", [0, 1_000_000])
def test_spatial_join_returns_same_rows_without_broadcasting_probes(
    spark, small_data_dir, monkeypatch, broadcast_cells
):
    expected = collect_tuples(nearby_articles(spark, small_data_dir))
    monkeypatch.setattr(grid, "BROADCAST_PROBES", 0)
    monkeypatch.setattr(grid, "BROADCAST_CELLS", broadcast_cells)
    shuffled_df = nearby_articles(spark, small_data_dir)
    assert collect_tuples(shuffled_df) == expected
    assert ("LeftSemi" in get_formatted_plan(shuffled_df)) == bool(broadcast_cells)


def test_prefix_scan_computes_running_totals(tables):
    arrays = [list(range(3, 3 + size)) for size in range(35)]
    totals_df = tables.of("items array<int>", [(items,) for items in arrays]).select(
        prefix_scan(col("items"), operator.add)
    )
    assert sorted(collect_tuples(totals_df)) == [
        (list(accumulate(items)),) for items in arrays
    ]


def test_connected_components_of_chain_star_and_random_graphs(tables):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(300, 700)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    expected = {
        node: min(members)
        for node, members in reference_components(edges).items()
        if node != min(members)
    }
    assert (
        collect_dict(
            find_connected_components(tables.of("a int, b int", edges)),
            "node",
            "component",
        )
        == expected
    )


def test_place_deduplication_matches_brute_force_including_pole_and_antimeridian(
    tables,
):
    rng = random.Random(1)
    name_keys = {"Peña": 0, " PEÑA ": 0, "pena": 1}
    rows = [
        (
            rng.choice(list(name_keys)),
            lat + rng.uniform(-0.3, 0.3),
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
        )
        for lat, lon, lon_jitter in [(40, -4, 0.5), (10, 180, 0.4), (89.7, 0, 180)] * 60
    ]
    rows += [
        ("Peña", 50 + step * 0.075 + rng.uniform(0, 0.004), 8.0)
        for step in (0, 1, 2.02)
        for _ in range(30)
    ]
    pois = {row: ["x"] * rng.randint(1, 3) for row in rows}
    same_name_pairs = [
        (a, b) for a, b in combinations(rows, 2) if name_keys[a[0]] == name_keys[b[0]]
    ]
    groups = reference_components(
        [(a, b) for a, b in same_name_pairs if haversine(a[1:], b[1:]) <= 8]
        + list(zip(rows, rows))
    )
    gold_df = tables.of(
        "place string, lat double, lon double, pois array<string>",
        [(*row, pois[row]) for row in rows],
    )

    actual = collect_tuples(
        group_duplicate_places(gold_df, block_rows=4),
        "place",
        "lat",
        "lon",
        "kept.*",
        "members",
    )

    canonical = {
        row: min(group, key=lambda member: (-len(pois[member]), member))
        for row, group in groups.items()
    }
    assert sorted(actual) == sorted(
        (*row, *canonical[row], len(groups[row])) for row in rows
    )
