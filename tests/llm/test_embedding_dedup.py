"""Tests comparing the embedding range join with a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_components, run_named_sql
from tests.support import collect_tuples
from waycairn.llm import embedding_dedup, queries
from waycairn.llm.embedding_dedup import RangeJoinConfig, find_embedding_duplicates
from waycairn.llm.tiles import GUEST, LINKED

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("threshold, dimensions", [(0.98, 4), (0.7, 16)])
def test_matches_brute_force_across_many_cells_and_tiles(tables, threshold, dimensions):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(600, dimensions))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.06, size=(250, dimensions))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                random_vectors[:20] * 3,
                np.tile(random_vectors[1], (150, 1)),
            ]
        )
    )
    labels = rng.integers(0, 2, len(vectors))
    embeddings = tables.of(
        EMBEDDINGS_SCHEMA,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
    )

    actual = find_embedding_duplicates(
        embeddings, RangeJoinConfig(threshold, pivot_factor=1.0, block_rows=24)
    )

    assert collect_tuples(actual) == brute_force_duplicates(vectors, labels, threshold)


def test_selects_one_pivot_per_cluster_without_replicating_to_distant_cells():
    rng = np.random.default_rng(2)
    clustered_vectors = np.repeat(np.eye(8), 50, axis=0) + rng.normal(
        scale=0.01, size=(400, 8)
    )
    unit_vectors = embedding_dedup._l2_normalize(rng.permutation(clustered_vectors))

    pivots = embedding_dedup._select_pivots(unit_vectors, 100, radius=0.2)
    _, _, roles = embedding_dedup._compute_placements(unit_vectors, pivots, radius=0.2)

    assert len(pivots) == 8
    assert GUEST not in roles and set(roles) == {LINKED}


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(tables):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    rows += [(None, [1.0, 1.0], 1)]
    embeddings = tables.of(
        f"{EMBEDDINGS_SCHEMA}, vector string, space string, kept string", rows
    )

    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]]
    assert collect_tuples(find_embedding_duplicates(embeddings)) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(tables):
    assert (
        collect_tuples(find_embedding_duplicates(tables.of(EMBEDDINGS_SCHEMA, [])))
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_named_sql("embedding_groups", data_dir, "embeddings")
    assert collect_tuples(queries.embedding_groups(spark, data_dir)) == collect_tuples(
        expected
    )
