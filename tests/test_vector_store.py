"""Test the indexed vector store against exact search, using synthetic vectors."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_dict,
    inject_append_failure,
    minutes_after_noon,
    measure_scans,
    collect_tuples,
)
from waycairn.operators.vectors.coded_search import TileSize
from waycairn.operators.vectors.matrices import normalize_rows
from waycairn.operators.vectors.quantizer import Quantizer
from waycairn.plans.vector_store import VectorStore, serve_calls
from waycairn.plans.vectors import REJECTED_UPSERTS
from waycairn.queries.retrieval import serve_vector_calls
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import Warehouse


def around(centroids, count, rng):
    return normalize_rows(
        centroids[rng.integers(len(centroids), size=count)]
        + 0.5 * normalize_rows(rng.normal(size=(count, 768)))
    )


def make_upsert_calls(vectors, start_id=0, refresh=0):
    return [
        dict(
            call_id=refresh * 10**5 + n,
            kind="upsert",
            point_id=f"v{n}",
            vector=vector,
            refreshed_at=minutes_after_noon(refresh),
        )
        for n, vector in enumerate(vectors.astype(np.float32), start_id)
    ]


def make_search_calls(vectors, refresh=0):
    return [
        call | dict(call_id=~call["call_id"], kind="search")
        for call in make_upsert_calls(vectors, 0, refresh)
    ]


def measure_recall(results_df, calls):
    """Replay the calls with exact search, verify each result's version and score, and return recall@5."""
    results_by_call = defaultdict(list)
    points = {}
    hits = 0
    total = 0
    for row in results_df.orderBy("ord").collect():
        results_by_call[row.call_id].append(row)
    valid_calls = [
        call
        for call in calls
        if np.shape(call["vector"]) == (768,) and any(call["vector"])
    ]
    for call in sorted(
        valid_calls,
        key=lambda call: (
            call["refreshed_at"],
            call["kind"] == "search",
            call["call_id"],
        ),
    ):
        (vector,) = normalize_rows(np.array([call["vector"]], float))
        if call["kind"] == "upsert" and call["point_id"] is not None:
            points[call["point_id"]] = call, vector
        elif call["kind"] == "search":
            scores = {
                key: vector @ point_vector for key, (_, point_vector) in points.items()
            }
            ranked_ids, rows = sorted(
                scores, key=lambda key: (-round(scores[key], 9), key)
            ), results_by_call.pop(call["call_id"], [])
            result_ids = {row.point_id for row in rows}
            assert [(row.ord, row.point_id) for row in rows] == list(
                enumerate(filter(result_ids.__contains__, ranked_ids), 1)
            )
            assert len(rows) == len(ranked_ids[:5])
            for row in rows:
                upsert, _ = points[row.point_id]
                assert row[3:7] == tuple(
                    map(upsert.get, ("call_id", "place", "lat", "lon"))
                )
                assert row.score == pytest.approx(scores[row.point_id], abs=1e-12)
            hits = hits + len(result_ids & set(ranked_ids[:5]))
            total = total + len(rows)
    assert not results_by_call
    return hits / total


def test_reopened_store_prunes_index_files_and_upserts_are_append_only(
    spark, tables, warehouse, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(23, 768)))
    initial_batch = make_upsert_calls(around(centroids[:20], 2600, rng))
    small_batch = make_upsert_calls(around(centroids[:20], 30, rng), 2585, refresh=1)
    drifted_batch = make_upsert_calls(around(centroids[20:], 600, rng), 2300, refresh=2)
    assert (
        VectorStore(warehouse).upsert(staged(tables("vector_calls", *initial_batch)))
        == 2600
    )

    monkeypatch.setattr(Quantizer, "learn", None)
    store = VectorStore(
        Warehouse(spark, f"{warehouse.namespace}_later", warehouse.location)
    )
    initial_files = set(store.index.lists.read().inputFiles())
    scanned_files, _ = measure_scans(
        store.search(
            tables("vector_calls", *make_search_calls(around(centroids[:1], 3, rng)))
        )
    )
    assert 0 < len(scanned_files & initial_files) < len(initial_files) / 3

    assert [
        store.upsert(tables("vector_calls", *calls))
        for calls in (small_batch, small_batch, drifted_batch, small_batch)
    ] == [30, 0, 600, 0]
    assert initial_files < set(store.index.lists.read().inputFiles())
    search_calls = make_search_calls(
        np.vstack([around(centroids[:20], 30, rng), around(centroids[20:], 30, rng)]),
        refresh=2,
    )
    for tile in (TileSize(), TileSize(queries=4, points=100)):
        results_df = store.search(tables("vector_calls", *search_calls), tile=tile)
        assert (
            measure_recall(
                results_df, initial_batch + small_batch + drifted_batch + search_calls
            )
            > 0.95
        )


@pytest.mark.parametrize("free_directions", [6, 768])
def test_recall_on_unclustered_data_with_one_third_duplicates(
    tables, warehouse, free_directions
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2060, free_directions)) @ rng.normal(
        size=(free_directions, 768)
    )
    vectors[1300:2001] = vectors[0]
    calls = make_upsert_calls(vectors[:2000]) + make_search_calls(vectors[2000:])
    assert (
        measure_recall(
            serve_calls(warehouse, staged(tables("vector_calls", *calls))), calls
        )
        > 0.95
    )


def test_handles_small_collections_rejected_upserts_and_restart(tables, warehouse):
    a, b, c = np.eye(3, 768)[:, None]
    calls = (
        make_search_calls(a, 0)
        + make_upsert_calls(np.vstack([a, b]), 0, 1)
        + make_search_calls(np.vstack([a, 0 * a]), 1)
    )
    calls += (
        make_upsert_calls(np.vstack([c, 0 * c]), 0, 2)
        + make_upsert_calls(a[:, :5], 2, 3)
        + make_search_calls(0 * a, 3)
    )
    calls += make_search_calls(a + c, 4) + make_upsert_calls(b, 7, 5)
    calls_df = tables("vector_calls", *calls)
    with inject_append_failure("vector_index", written=False):
        serve_calls(warehouse, calls_df)

    assert (
        measure_recall(serve_calls(warehouse, calls_df), calls)
        == measure_recall(serve_calls(warehouse, calls_df), calls)
        == 1
    )
    assert collect_dict(VectorStore(warehouse).points(), "point_id", "call_id") == dict(
        v0=200_000, v1=100_001, v7=500_007
    )
    assert collect_tuples(warehouse.table(REJECTED_UPSERTS).read(), "problem") == [
        ("wrong length",),
        ("zero vector",),
    ]


def test_stored_calls_return_point_in_time_results(spark, data_dir):
    calls = pq.read_table(f"{data_dir}/vector_calls.parquet").to_pylist()
    assert measure_recall(serve_vector_calls(spark, data_dir), calls) > 0.95


def test_upsert_and_search_each_list_index_files_once(tables, warehouse, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = normalize_rows(rng.normal(size=(4, 768)))
    initial_batch = make_upsert_calls(around(centroids, 600, rng))
    update_batch = make_upsert_calls(around(centroids, 200, rng), refresh=1)
    search_calls = make_search_calls(around(centroids, 10, rng), refresh=1)
    store = VectorStore(warehouse)
    listings = []
    store.upsert(staged(tables("vector_calls", *initial_batch)))
    monkeypatch.setattr(
        store.index.lists,
        "read",
        lambda read=store.index.lists.read: listings.append(1) or read(),
    )

    assert store.upsert(tables("vector_calls", *update_batch)) == 200
    assert (
        measure_recall(
            store.search(tables("vector_calls", *search_calls)),
            initial_batch + update_batch + search_calls,
        )
        > 0.95
    )
    assert len(listings) == 2
