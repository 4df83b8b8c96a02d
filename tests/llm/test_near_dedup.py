"""Tests for SetSketch and for near-duplicate detection against an all-pairs reference."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    edited,
    reference_components,
    random_text,
    random_words,
    run_named_sql,
)
from tests.support import collect_tuples
from waycairn.llm import queries
from waycairn.llm.near_dedup import SimilarityConfig, find_near_duplicates
from waycairn.llm.set_sketch import JointEstimate, SetSketch, merge
from waycairn.llm.tiles import LINKED, OPEN, replicate_to_tiles


def brute_force_duplicates(texts, shingle_size):
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            if w
            else set()
        )
        for w in words
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component = reference_components(range(len(shingles)), edges)
    return [
        (i, len(shingles[i]), component[i], component[i] == i)
        for i in range(len(shingles))
    ]


def random_hashes(rng, count):
    return rng.integers(0, 2**64, count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    sketch = SetSketch(64)
    elements = random_hashes(np.random.default_rng(0), 3000)
    parts = sketch.registers_of(elements[:1700]), sketch.registers_of(elements[900:])
    assert np.array_equal(merge(*parts), sketch.registers_of(elements))
    assert not sketch.registers_of(elements[:0]).any()


@pytest.mark.parametrize(
    "shared, own, other, passes",
    [(8, 1, 1, True), (800, 200, 0, True), (500, 250, 250, False)],
)
def test_joint_estimate_is_unbiased_and_rejects_only_dissimilar_pairs(
    shared, own, other, passes
):
    rng = np.random.default_rng(3)
    sketch = SetSketch(252)
    estimates = []
    for _ in range(200):
        elements = random_hashes(rng, own + shared + other)
        left = sketch.registers_of(elements[: own + shared])
        right = sketch.registers_of(elements[own:])
        estimates.append(
            JointEstimate(left, own + shared, right[None], np.array([shared + other]))
        )

    similarities = [estimate.similarity[0] for estimate in estimates]
    assert np.mean(similarities) == pytest.approx(
        shared / (own + shared + other), abs=0.01
    )
    assert np.std(similarities) < 0.04
    assert {bool(estimate.may_reach(0.8, 1e-6)[0]) for estimate in estimates} == {
        passes
    }


def test_groups_match_brute_force_for_large_clusters_chains_and_borderline_pairs(
    tables,
):
    dense_base, sparse_base, chain_words = (random_words(200, seed) for seed in "abc")
    texts = [" ".join(edited(dense_base, 1, seed)) for seed in range(90)] + [
        " ".join(dense_base)
    ] * 80
    # Pairwise similarities straddle the threshold, so comparing with a bucket's first member resolves few of these.
    texts += [" ".join(edited(sparse_base, 3, seed)) for seed in range(100, 190)]
    for seed in range(25):
        chain_words = edited(chain_words, 3, seed)
        texts.append(" ".join(chain_words))
    for seed in range(20):
        words = random_words(104, f"border {seed}")
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    texts = list(np.random.default_rng(4).permutation(texts))

    result_df = find_near_duplicates(
        documents(tables, texts), SimilarityConfig(block_rows=16)
    )

    assert collect_tuples(result_df) == brute_force_duplicates(texts, 5)


def test_edge_case_texts_and_column_name_collisions(tables):
    long_words = random_words(60_000, "long")
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE ",
        "hi",
        "Ñu a b c d",
        "ñu a b c d",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "la " * 9,
        "la " * 50,
        " ".join(long_words),
        " ".join(edited(long_words, 100, 0)),
        " ".join(long_words[:30_000]),
    ]
    result_df = find_near_duplicates(
        documents(tables, texts, "digest", "component", "size")
    )
    assert collect_tuples(result_df) == brute_force_duplicates(texts, 5)


def test_duplicate_and_null_ids(tables):
    text = random_text(30, 0)
    docs_df = tables.of(
        DOCUMENTS_SCHEMA,
        [(-5, text), (-5, text), (7, text), (7, "~ a greater text"), (None, text)],
    )
    assert collect_tuples(find_near_duplicates(docs_df)) == [
        (-5, 26, -5, True),
        (7, 26, -5, False),
    ]


def test_empty_table_returns_no_rows(tables):
    assert collect_tuples(find_near_duplicates(documents(tables, []))) == []


def test_tiling_does_not_replicate_already_linked_rows(spark):
    role_columns = {
        "role": when(col("id") < 3, OPEN).otherwise(LINKED),
        "n_linked": lit(5000),
        "n_open": lit(3),
    }
    tiles_df = replicate_to_tiles(
        spark.range(5003).withColumns({**role_columns, "n_guests": lit(0)}),
        "id",
        block_rows=50,
    )
    assert tiles_df.count() == 5000 + 3 * 101


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_tuples(queries.document_groups(spark, data_dir)) == collect_tuples(
        run_named_sql("document_groups", data_dir, "documents")
    )
