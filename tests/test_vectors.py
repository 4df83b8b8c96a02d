"""Test embeddings, vector storage, search and clustering against NumPy reference results."""

import hashlib
import os
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    articles_payload,
    collect_dict,
    minutes_after_noon,
    run_sql,
    override_spark_conf,
    measure_shuffle_bytes,
    collect_tuples,
)
from waycairn.operators.vectors import clustering, embeddings, search, text_search
from waycairn.plans import vectors
from waycairn.queries import retrieval
from waycairn.queries.sql_forms import load_sql
from waycairn.sources.onnx_model import OnnxEncoder


def unit(matrix):
    matrix = np.asarray(matrix, dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def axis(index, scale=1.0):
    return [scale * (index == position) for position in range(768)]


def make_vectors_df(tables, key, matrix):
    return tables.of(
        f"{key} int, vector array<double>",
        enumerate(np.asarray(matrix, dtype=float).tolist()),
    )


def assert_clusters_converged(matrix, labels, similarities, num_clusters):
    matrix, labels = unit(matrix), np.array(labels)
    assert set(labels) == set(range(num_clusters))
    centroid_scores = (
        matrix
        @ unit(
            [matrix[labels == label].mean(axis=0) for label in range(num_clusters)]
        ).T
    )
    assigned_scores = centroid_scores[np.arange(len(matrix)), labels]
    assert similarities == pytest.approx(assigned_scores, abs=1e-8)
    assert (centroid_scores.max(axis=1) - assigned_scores <= 0.01).mean() >= 0.95


def test_default_encoder_counts_lowercased_tokens(tables):
    text = "ΟΔΟΣ snake_case Cafe\N{COMBINING ACUTE ACCENT}s 4x4 case"
    tokens = ["search", "document", "οδος", "snake", "case", "cafe", "s", "4x4", "case"]
    bucket_counts = Counter(
        int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 768 for token in tokens
    )
    row = embeddings.embed(
        tables.of("text string", [(text,)]), col("text"), embeddings.DOCUMENT_PREFIX
    ).first()
    assert row.vector == pytest.approx(
        unit([bucket_counts[bucket] for bucket in range(768)])
    )


def test_custom_encoder_uses_same_prefixes_and_normalization(tables):
    # Stub encoder that treats "tarn" and "lake" as synonyms.
    def load_encoder():
        term_groups = [
            ("lake", "tarn"),
            ("peak",),
            ("search_query: ",),
            ("search_document: ",),
        ]
        return lambda texts: [
            [7.0 * any(term in text for term in terms) for terms in term_groups]
            + [0] * 764
            for text in texts
        ]

    places_df = tables.of(
        "place string, lat double, lon double", [("tarn", 1.0, 1.0), ("peak", 2.0, 2.0)]
    )
    places_df = embeddings.embed(
        places_df, col("place"), embeddings.DOCUMENT_PREFIX, load_encoder
    )
    assert collect_dict(places_df, "place", "vector")["tarn"][:4] == pytest.approx(
        unit([1, 0, 0, 1])
    )

    queries_df = tables.of(
        "id int, query_text string", [(1, "lake"), (2, "lake"), (3, ""), (4, None)]
    )
    matches_df = text_search.search_places(queries_df, places_df, encoder=load_encoder)
    assert collect_tuples(matches_df, "id", "place", F.round("score", 9)) == [
        (1, "tarn", 0.5),
        (2, "tarn", 0.5),
    ]


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be small integers, strings or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def test_onnx_encoder_embeds_long_texts_without_truncation(tables, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    # Minimal test model: a single ONNX Gather node that looks up each token's embedding.
    token_embeddings = {
        "[UNK]": axis(0, 0),
        "[CLS]": axis(0),
        "lake": axis(1),
        "tarn": axis(1),
        "peak": axis(2),
    }
    vocabulary = {token: token_id for token_id, token in enumerate(token_embeddings)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    weights = np.array(list(token_embeddings.values()), np.float32)
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (
            5,
            encode_protobuf(
                (1, len(weights)),
                (1, 768),
                (2, 1),
                (8, "table"),
                (9, weights.tobytes()),
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, "input_ids"), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, "states"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )

    texts_df = tables.of(
        "id int, text string", [(1, "lake"), (2, "peak " * 8 + "tarn")]
    )
    embedded_df = embeddings.embed(
        texts_df, col("text"), "", OnnxEncoder(str(tmp_path), window_tokens=4)
    )
    actual = collect_dict(embedded_df, "id", F.slice("vector", 1, 3))
    assert actual == {
        1: pytest.approx(unit([1, 1, 0])),
        2: pytest.approx(unit([3, 1, 8])),
    }


def test_rejects_encoder_with_wrong_dimension(tables):
    texts_df = tables.of("text string", [("a",)])
    with pytest.raises(Exception, match="expected 768 numbers"):
        embeddings.embed(
            texts_df, col("text"), "", lambda: lambda texts: np.ones((len(texts), 3))
        ).collect()


def test_tiled_search_is_exact_and_breaks_ties_by_key(tables):
    rng = np.random.default_rng(1)
    unique_points = rng.normal(size=(40, 6))
    points = np.vstack([unique_points, unique_points * 4, unique_points[:7]])
    queries = rng.normal(size=(23, 6))
    matches_df = search.exact_search(
        make_vectors_df(tables, "q", queries),
        make_vectors_df(tables, "p", points),
        ["p"],
        tile_vectors=10,
    )

    scores = (unit(queries) @ unit(points).T).round(9)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert collect_tuples(matches_df, "q", "ord", "p") == [
        (q, n + 1, top_k[q, n]) for q in range(23) for n in range(5)
    ]


@pytest.mark.parametrize("method", [search.exact_search, search.indexed_search])
def test_search_handles_fewer_than_k_points_and_empty_collection(tables, method):
    queries_df = make_vectors_df(tables, "q", [[1, 0]])
    assert collect_tuples(
        method(queries_df, make_vectors_df(tables, "p", [[-1, 0], [2, 0]]), ["p"]),
        "ord",
        "p",
        "score",
    ) == [
        (1, 1, 1.0),
        (2, 0, -1.0),
    ]
    assert method(queries_df, make_vectors_df(tables, "p", []), ["p"]).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approximate_search_recall_is_at_least_90_percent(spark, size):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    exact = {
        (r["call_id"], r["point_id"]): r["score"]
        for r in run_sql(load_sql("cosine_top_k"), dataset_dir).to_pylist()
    }
    approximate = {
        (r.call_id, r.point_id): r.score
        for r in retrieval.approximate_vector_search(spark, dataset_dir).collect()
    }

    assert len(approximate) == len(exact)
    assert len(approximate.keys() & exact.keys()) >= 0.9 * len(exact)
    assert all(
        approximate[pair] == pytest.approx(exact[pair], abs=1e-9)
        for pair in approximate.keys() & exact.keys()
    )


def random_vectors(distribution, count):
    """Generate vectors that are unstructured ("noise"), tightly clustered ("themes") or low-rank ("flat")."""
    structure_rng = np.random.default_rng(4)
    sample_rng = np.random.default_rng(count)
    noise = sample_rng.normal(size=(count, 192))
    if distribution == "themes":
        return (
            structure_rng.normal(size=(25, 192))[sample_rng.integers(0, 25, count)]
            + 0.2 * noise
        )
    return (
        sample_rng.normal(size=(count, 10)) @ structure_rng.normal(size=(10, 192))
        if distribution == "flat"
        else noise
    )


@pytest.fixture
def opened(monkeypatch):
    """Record the total number of cluster probes in each search pass."""
    probe_counts = []

    def count_probes(probes_df, *args, search_groups=search._search_groups):
        probe_counts.append(probes_df.count())
        return search_groups(probes_df, *args)

    monkeypatch.setattr(search, "_search_groups", count_probes)
    return probe_counts


@pytest.mark.parametrize(
    "shape, most_opened", [("noise", 50), ("themes", 8), ("flat", 30)]
)
@pytest.mark.parametrize("query_count", [1, 75, 256, 400])
def test_recall_holds_across_query_counts_and_data_distributions(
    tables, opened, shape, most_opened, query_count
):
    points = random_vectors(shape, 2500)
    queries = random_vectors(shape, query_count)
    top_k = np.argsort(-unit(queries) @ unit(points).T, axis=1)[:, :5]
    matches = collect_tuples(
        search.indexed_search(
            make_vectors_df(tables, "q", queries),
            make_vectors_df(tables, "p", points),
            ["p"],
        ),
        "q",
        "p",
    )
    assert len(set(matches)) == top_k.size
    assert sum(p in top_k[q] for q, p in matches) >= 0.9 * top_k.size
    assert sum(opened) <= most_opened * query_count


def test_exact_search_prunes_most_clusters_and_preserves_ties(tables, opened):
    points = np.tile(random_vectors("themes", 1250), (2, 1))
    queries = random_vectors("themes", 120)
    matches_df = search.exact_search(
        make_vectors_df(tables, "q", queries),
        make_vectors_df(tables, "p", points),
        ["p"],
        tile_vectors=60,
    )

    top_k = np.argsort(
        -(unit(queries) @ unit(points).T).round(9), axis=1, kind="stable"
    )[:, :5]
    assert collect_tuples(matches_df, "q", "ord", "p") == [
        (q, n + 1, top_k[q, n]) for q in range(120) for n in range(5)
    ]
    assert sum(opened) < 0.25 * 120 * 50


def test_point_in_time_search_uses_collection_and_payloads_as_of_query_time(
    spark, raw_folder
):
    responses = [
        ("Hill", "lake", RUN_1),
        ("Hill", "peak", RUN_2),
        ("Dale", "lake", RUN_2),
        ("Hill", "lake", RUN_3),
    ]
    run_times = [
        datetime.fromisoformat(f"{run_ts}Z") for run_ts in (RUN_1, RUN_2, RUN_3)
    ]
    query_times = [
        run_times[0] - timedelta(seconds=1),
        run_times[1] - timedelta(microseconds=1),
        run_times[1],
        minutes_after_noon(0),
    ]
    dataset_dir = raw_folder(
        place_responses=[
            dict(place=place, payload=articles_payload(poi), ingested_at=run_ts)
            for place, poi, run_ts in responses
        ],
        vector_calls=[
            dict(kind="search", query_text="lake", refreshed_at=query_time)
            for query_time in query_times
        ],
    )
    assert collect_tuples(
        retrieval.serve_place_facts(spark, dataset_dir),
        "call_id",
        "ord",
        "doc_text",
        "pois",
        "run_ts",
    ) == [
        (1, 1, "Hill: lake", "lake", RUN_1),
        (2, 1, "Dale: lake", "lake", RUN_2),
        (2, 2, "Hill: lake, peak", "lake; peak", RUN_2),
        (3, 1, "Dale: lake", "lake", RUN_3),
        (3, 2, "Hill: lake, peak", "lake; peak", RUN_3),
    ]


def test_only_matched_payloads_are_shuffled(spark, tables):
    rng = np.random.default_rng(3)
    place_rows = [(f"place{n}", 1.0, 2.0, rng.bytes(2000)) for n in range(500)]
    places_df = tables.of(
        "place string, lat double, lon double, photo binary", place_rows
    )
    places_df = embeddings.embed(places_df, col("place"), embeddings.DOCUMENT_PREFIX)

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = text_search.search_places(
            tables.of("query_text string", [("place7",)]), places_df
        )
        assert 0 < measure_shuffle_bytes(matches_df) < 500 * 2000 / 20
    assert place_rows[7] in collect_tuples(matches_df, "place", "lat", "lon", "photo")


def test_matches_with_null_or_duplicate_keys_keep_their_payloads(tables):
    place_rows = [
        (None, None, None, "lake"),
        ("Hill", -0.0, None, "peak"),
        *[("Dale", 1.0, 2.0, "mill")] * 2,
    ]
    places_df = tables.of(
        "place string, lat double, lon double, text string",
        [*place_rows, ("Moor", 3.0, 4.0, None)],
    )
    places_df = embeddings.embed(places_df, col("text"), embeddings.DOCUMENT_PREFIX)
    queries_df = tables.of(
        "call_id int, query_text string",
        [(0, "lake"), (1, "peak"), (1, "mill"), (2, None), (3, "")],
    )

    matches_df = text_search.search_places(queries_df, places_df, keep=1)
    expected = [
        (0, None, "lake"),
        (1, "Dale", "mill"),
        (1, "Dale", "mill"),
        (1, "Hill", "peak"),
    ]
    assert collect_tuples(matches_df, "call_id", "place", "text") == expected
    assert (
        collect_tuples(text_search.search_places(queries_df, places_df.limit(0))) == []
    )


def test_stored_points_converge_to_sixteen_clusters(spark, data_dir):
    vectors_by_id = {
        row["point_id"]: row["vector"]
        for row in run_sql(load_sql("stored_points"), data_dir).to_pylist()
    }
    ids, labels, similarities = zip(
        *collect_tuples(retrieval.cluster_vectors(spark, data_dir).drop("place"))
    )
    assert sorted(ids) == sorted(vectors_by_id)
    assert_clusters_converged(
        [vectors_by_id[point_id] for point_id in ids], labels, similarities, 16
    )


def test_clusters_do_not_depend_on_partitioning(tables):
    matrix = np.random.default_rng(2).normal(size=(150, 4))
    points_df = make_vectors_df(tables, "p", matrix)
    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            clustering.assign_clusters(df, clustering.fit_clusters(df, 3)),
            "p",
            "cluster_id",
            "similarity",
        )
        for df in (points_df.coalesce(1), points_df.repartition(7))
    )
    assert single_partition_rows == multi_partition_rows
    assert_clusters_converged(matrix, *list(zip(*single_partition_rows))[1:], 3)


def test_cluster_count_is_capped_at_distinct_directions_and_small_clusters_are_found(
    tables,
):
    points_df = make_vectors_df(
        tables,
        "p",
        [[scale, 0, 0] for scale in range(1, 900)] + [[0, 1, 0], [0, 3, 0], [0, 0, 1]],
    )
    assert sorted(clustering.fit_clusters(points_df, 4).sizes) == [1, 2, 899]


def test_upserts_replace_entire_rows_reject_invalid_points_and_ignore_replays(
    tables, warehouse
):
    earlier_df = tables(
        "vector_calls",
        dict(call_id=8, point_id="a", vector=axis(0), place="loses"),
        dict(call_id=9, point_id="a", vector=axis(1), place="wins"),
        dict(call_id=7, point_id="b", vector=axis(2, 30), place="stays"),
    )
    later_df = tables(
        "vector_calls",
        dict(point_id="a", vector=axis(3)),
        dict(point_id="b", vector=[0.0] * 768),
        dict(point_id="b", vector=[1.0]),
        dict(point_id="b"),
        dict(point_id=None, vector=axis(4)),
    ).withColumn("refreshed_at", lit(minutes_after_noon(5)))

    assert collect_dict(
        vectors.apply_upserts(warehouse, earlier_df), "point_id", "place"
    ) == {"a": "wins", "b": "stays"}
    for batch_df in (later_df, later_df, earlier_df):
        stored_points = collect_tuples(
            vectors.apply_upserts(warehouse, batch_df), "point_id", "place", "vector"
        )
        assert stored_points == [("a", None, axis(3)), ("b", "stays", axis(2, 30))]
    rejected_df = warehouse.table(vectors.REJECTED_UPSERTS).read()
    assert collect_dict(rejected_df, "call_id", "problem") == {
        1: "zero vector",
        2: "wrong length",
        3: "no vector",
        4: "no id",
    }


def test_compaction_deduplicates_places_and_is_idempotent(tables, warehouse):
    hill = dict(place="Hill", lat=1.0, lon=2.0)
    without_coords = dict(place="Hill", vector=axis(0))
    calls_df = tables(
        "vector_calls",
        dict(**hill, vector=axis(0)),
        dict(**hill, vector=axis(1)),
        without_coords,
        without_coords,
    )
    vectors.apply_upserts(warehouse, calls_df)

    report = collect_tuples(
        vectors.compact(warehouse), "point_id", "kept_id", "similarity"
    )
    assert report == [
        ("v0", "v1", 0.0),
        ("v1", "v1", 1.0),
        ("v2", "v2", 1.0),
        ("v3", "v3", 1.0),
    ]
    assert collect_dict(vectors.compact(warehouse), "point_id", "kept") == {
        "v1": True,
        "v2": True,
        "v3": True,
    }
