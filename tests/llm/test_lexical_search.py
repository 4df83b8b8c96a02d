"""Tests for BM25 search against a brute-force reference. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_words, run_named_sql
from tests.support import collect_tuples
from waycairn.llm import lexical_index
from waycairn.llm.lexical_index import Bm25, build_index
from waycairn.llm.lexical_search import StratifiedPostings, rank_documents, search
from waycairn.llm.queries import benchmark_neighbours

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(texts, queries, keep=20, k=12, b=25):
    term_freqs = [Counter(tokenize(text)) for text in texts]
    n_docs = sum(map(bool, term_freqs))
    n_terms = sum(tf.total() for tf in term_freqs)
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    ranked = []
    for item_id, query in enumerate(queries):
        scores = []
        for doc_id, tf in enumerate(term_freqs):
            length_norm = 100 - b + b * tf.total() * n_docs // n_terms
            weights = (
                (
                    math.floor(
                        1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1))
                    ),
                    tf[t],
                )
                for t in tokenize(query)
            )
            scores.append(
                (
                    -sum(
                        idf * (10**9 * f // (1000 * f + k * length_norm))
                        for idf, f in weights
                        if f
                    ),
                    doc_id,
                )
            )
        ranked += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(sorted(scores)[:keep], 1)
            if s
        ]
    return ranked


def zipf_texts(count, max_words, seed):
    rng = random.Random(seed)
    vocabulary = random_words(400, "vocabulary")
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def items(tables, texts):
    return tables.of(ITEMS_SCHEMA, list(enumerate(texts)))


TEXTS = zipf_texts(300, 200, 1) + zipf_texts(1, 30, 2) * 150
QUERIES = zipf_texts(25, 12, 3) + zipf_texts(1, 30, 2)


def test_ranking_matches_brute_force_with_duplicate_documents(tables):
    assert collect_tuples(
        rank_documents(documents(tables, TEXTS), items(tables, QUERIES))
    ) == brute_force_top_k(TEXTS, QUERIES)


def test_search_across_multiple_shards_and_query_blocks(tables):
    index = build_index(
        documents(tables, TEXTS),
        Bm25(saturation=20, length_share=75),
        shard_bytes=8_000,
    )
    result_df = search(index, items(tables, QUERIES), keep=3, block_terms=40)
    assert collect_tuples(result_df) == brute_force_top_k(
        TEXTS, QUERIES, keep=3, k=20, b=75
    )
    assert index.postings.select("shard").distinct().count() > 20


def test_ranking_is_unchanged_when_terms_exceed_broadcast_limit(tables, monkeypatch):
    monkeypatch.setattr(lexical_index, "MAX_BROADCAST_BYTES", 0)
    assert collect_tuples(
        rank_documents(documents(tables, TEXTS), items(tables, QUERIES))
    ) == brute_force_top_k(TEXTS, QUERIES)


def test_postings_are_grouped_by_stratum_and_frequency(tables):
    index = build_index(
        documents(tables, ["a b", "a a", "a c", "a a a b c d e f g h"]).coalesce(1)
    )
    (row,) = index.postings.filter("term = 'a'").collect()
    assert (row.df, row.m, row.tf, row.size, row.doc_ids) == (
        4,
        [87, 87, 137],
        [2, 1, 3],
        [1, 2, 1],
        [1, 0, 2, 3],
    )


def test_prunes_strata_that_cannot_reach_top_k(tables):
    index = build_index(
        documents(
            tables, ["needle " + "hay " * 20 * length for length in range(40)]
        ).coalesce(1)
    )
    strata = StratifiedPostings(
        index.postings.filter("term = 'needle'").toArrow(), index.scoring
    )
    doc_ids, _ = strata.best(np.array([0]), np.array([1000]), keep=3)
    assert (list(doc_ids), strata.visited) == ([0, 1, 2], 5)


def test_min_score_prunes_strata_and_keeps_ties(tables):
    index = build_index(
        documents(
            tables, ["needle " + "hay " * 20 * length for length in range(40)]
        ).coalesce(1)
    )
    postings = index.postings.filter("term = 'needle'").toArrow()
    query = (np.array([0]), np.array([1000]), 20)
    _, scores = StratifiedPostings(postings, index.scoring).best(*query)
    for min_score, expected in ((scores[1], [0, 1]), (scores[0] + 1, [])):
        strata = StratifiedPostings(postings, index.scoring)
        assert (list(strata.best(*query, min_score)[0]), strata.visited) == (
            expected,
            len(expected),
        )


def test_tokenizer_splits_on_ascii_punctuation_and_lowercases_only_ascii(tables):
    texts = [
        "Émile_ZOLA's 2nd\x00café",
        "émile zola",
        "ÉMILE—zola",
        "x" * 100_000,
        "x " * 300_000,
        "…",
        None,
        "",
        "?!",
    ]
    queries = [
        "Émile",
        "émile",
        "ZOLA zola 2ND",
        "x",
        "…",
        "x" * 100_000,
        "unheard",
        "",
        None,
    ]
    result_df = rank_documents(
        documents(tables, texts, "term", "m", "shard"), items(tables, queries)
    )
    assert collect_tuples(result_df) == brute_force_top_k(texts, queries)


def test_duplicate_and_null_ids(tables):
    docs_df = tables.of(
        DOCUMENTS_SCHEMA, [(0, "b"), (0, "a"), (0, "a"), (1, "b c"), (None, "a")]
    )
    queries_df = tables.of(
        f"{ITEMS_SCHEMA}, count string", [(0, "a", ""), (0, "c", ""), (None, "b", "")]
    )
    assert collect_tuples(rank_documents(docs_df, queries_df)) == brute_force_top_k(
        ["a", "b c"], ["a"]
    )


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), (["a", "b"], []), ([None, "."], ["a"])]
)
def test_empty_corpus_or_queries_return_no_rows(tables, texts, queries):
    assert (
        rank_documents(documents(tables, texts), items(tables, queries)).collect() == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_named_sql("benchmark_neighbours", data_dir, "documents", "benchmark")
    assert collect_tuples(benchmark_neighbours(spark, data_dir)) == collect_tuples(
        expected
    )
