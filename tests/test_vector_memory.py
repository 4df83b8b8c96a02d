"""Test that per-task memory does not grow with the collection size. All vectors and places are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import RUN_1, minutes_after_noon, collect_tuples
from waycairn.operators.vectors import (
    clustering,
    embeddings,
    matrices,
    search,
    text_search,
)


@pytest.fixture
def small_matrices_only(monkeypatch):
    """Makes any task fail that unpacks more than 1,024 vectors at once."""

    def build_matrix_with_limit(vectors, unit_matrix=matrices.unit_matrix):
        if len(vectors) > 1024:
            raise ValueError(f"{len(vectors)} vectors at once")
        return unit_matrix(vectors)

    for module in (search, clustering):
        monkeypatch.setattr(module, "unit_matrix", build_matrix_with_limit)


def embed_places(tables):
    places_df = tables.of(
        "place string, lat double, lon double",
        [("lake", -n / 100, 0.0) for n in range(2500)],
    )
    return embeddings.embed(
        places_df.coalesce(1), col("place"), embeddings.DOCUMENT_PREFIX
    )


def test_tile_multiplication_has_bounded_peak_memory():
    vectors = pa.array(list(np.random.default_rng(1).normal(size=(6000, 16))))
    tracemalloc.start()
    search.tile_matches(
        *(pa.table({key: range(6000), "vector": vectors}) for key in "qp"), ["p"], 5
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20e6


def test_full_tile_allocates_only_one_copy_of_points():
    rng = np.random.default_rng(2)
    queries, points = (
        matrices.normalize_rows(rng.normal(size=(count, 768)))
        for count in (20, search.VECTORS_PER_TILE)
    )
    keys = rng.permutation(len(points))
    query_table = pa.table({"q": range(20), "vector": list(queries)})
    point_table = pa.table({"p": keys, "vector": list(points)})
    tracemalloc.start()
    matches = search.tile_matches(query_table, point_table, ["p"], 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    top_k = keys[np.argsort(-queries @ points.T, axis=1)[:, :5]]
    assert {(row["q"], row["p"]) for row in matches.to_pylist()} == {
        (q, p) for q in range(20) for p in top_k[q]
    }
    assert peak_bytes < 1.5 * points.nbytes


def test_point_in_time_search_batches_versions_and_keeps_ties_from_later_batches(
    tables, small_matrices_only
):
    validity_columns = {
        "refreshed_at": lit(RUN_1),
        "superseded_at": lit(None).cast("string"),
    }
    queries_df = tables.of(
        "query_text string, asked_at timestamp", [("lake", minutes_after_noon(0))]
    )
    versions_df = embed_places(tables).withColumns(validity_columns)
    runs_df = tables.of("run_ts string", [(RUN_1,)])
    matches_df = text_search.search_history(queries_df, versions_df, runs_df)
    assert collect_tuples(matches_df, "ord", "lat") == [
        (n, (n - 2500) / 100) for n in range(1, 6)
    ]


def test_text_search_processes_queries_in_batches(tables, small_matrices_only):
    queries_df = tables.of("query_text string", [(f"lake {n}",) for n in range(1100)])
    matches_df = text_search.search_places(queries_df, embed_places(tables))
    assert collect_tuples(matches_df.groupBy("ord", "lat").count()) == [
        (n, (n - 2500) / 100, 1100) for n in range(1, 6)
    ]


def random_vectors(tables, key, count, dimensions=8):
    matrix = matrices.normalize_rows(
        np.random.default_rng(count).normal(size=(count, dimensions))
    )
    return matrix, tables.of(
        f"{key} int, vector array<double>", enumerate(matrix.tolist())
    ).coalesce(1)


def test_batched_exact_search_matches_brute_force(spark, tables, small_matrices_only):
    (queries, queries_df), (points, points_df) = random_vectors(
        tables, "q", 1100
    ), random_vectors(tables, "p", 2050)
    original_max_records = spark.conf.get(
        "spark.sql.execution.arrow.maxRecordsPerBatch"
    )
    top_k = np.argsort(-(queries @ points.T).round(9), axis=1, kind="stable")[:, :5]
    matches_df = search.exact_search(queries_df, points_df, ["p"])
    assert collect_tuples(matches_df, "q", "ord", "p") == [
        (q, n + 1, top_k[q, n]) for q in range(1100) for n in range(5)
    ]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        == original_max_records
    )


def test_index_is_trained_and_populated_in_batches(tables, small_matrices_only):
    (queries, queries_df), (points, points_df) = random_vectors(
        tables, "q", 50
    ), random_vectors(tables, "p", 2500)
    top_k = np.argsort(-queries @ points.T, axis=1)[:, :5]
    matches = collect_tuples(
        search.indexed_search(queries_df, points_df, ["p"]), "q", "p"
    )
    assert (
        len(matches) == top_k.size
        and sum(p in top_k[q] for q, p in matches) >= 0.9 * top_k.size
    )


def test_exact_search_avoids_query_fan_out_when_no_cluster_is_pruned(
    tables, small_matrices_only, monkeypatch
):
    (queries, queries_df), (points, points_df), probe_counts = (
        random_vectors(tables, "q", 300, 64),
        random_vectors(tables, "p", 2500, 64),
        [],
    )

    def count_probes(probes_df, *args, search_groups=search._search_groups):
        probe_counts.append(probes_df.count())
        return search_groups(probes_df, *args)

    monkeypatch.setattr(search, "_search_groups", count_probes)
    top_k = np.argsort(-(queries @ points.T).round(9), axis=1, kind="stable")[:, :5]
    matches_df = search.exact_search(queries_df, points_df, ["p"], tile_vectors=100)
    assert collect_tuples(matches_df, "q", "ord", "p") == [
        (q, n + 1, top_k[q, n]) for q in range(300) for n in range(5)
    ]
    assert sum(probe_counts) < 300 * 5
