"""Tests for the quality classifier's solver, held-out accuracy and edge cases."""

import tracemalloc
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_text, random_words
from tests.support import collect_dict, collect_tuples
from waycairn.llm import queries
from waycairn.llm.corpus import read_table
from waycairn.llm.quality import (
    NGramConfig,
    TrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
    word_shapes,
)

LABELS_SCHEMA = "doc_id long, quality int"


def random_junk_text(seed):
    """Generate one of three kinds of synthetic low-quality text."""
    words = random_words(30, seed)
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 8)),
    ][seed % 3]


TEXTS = [
    random_text(40, seed) if seed % 2 else random_junk_text(seed) for seed in range(240)
]


def test_word_shapes_encode_character_classes_in_any_script():
    shapes = word_shapes(" Über,\t ΟΔΟΣ!!!\n3.14 山道 👍👍 ")
    assert [shape.decode() for shape in shapes] == ["Aa,", "A!", "0.0", "a", "👍"]


@settings(deadline=None, database=None)
@given(st.text())
def test_word_shapes_match_per_word_reference(text):
    def classify_char(c):
        return "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c

    words = map(bytes.decode, text.encode().split())
    assert word_shapes(text) == [
        "".join(char_class for char_class, _ in groupby(word, classify_char)).encode()
        for word in words
    ]


@settings(deadline=None, database=None)
@given(st.binary())
def test_invalid_utf8_is_treated_as_replacement_characters(text):
    extract_features = NGramConfig().extractor()
    assert np.array_equal(
        extract_features(text), extract_features(text.decode(errors="replace").encode())
    )


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    examples = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(60)]
    ratios = rng.normal(size=12)
    labels = rng.choice([-1.0, 1.0], 60)
    config = TrainingConfig(cost=1.0, max_epochs=3000, tolerance=1e-7)
    matrix = np.array(
        [np.isin(np.arange(12), features) * ratios for features in examples]
    )
    matrix = np.column_stack(
        [
            matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9),
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - labels * (matrix @ weights), 0).sum()
        )

    solution = np.append(*dual_coordinate_descent(examples, labels, ratios, config))
    assert all(
        objective(solution) <= objective(solution + rng.normal(scale=0.01, size=13))
        for _ in range(500)
    )


def test_ratios_use_all_labels_and_sampled_fit_generalizes(tables):
    docs_df = documents(tables, TEXTS, "good", "score", "draw")
    ngrams = NGramConfig(bits=16)
    edge_case_labels = [(1, 1), (161, None), (None, 0), (999, 1), (163, 7)]
    labels_df = tables.of(
        LABELS_SCHEMA, [(i, i % 2) for i in range(160)] + edge_case_labels
    )

    model = fit_quality_model(
        docs_df, labels_df, ngrams, TrainingConfig(max_examples=80)
    )

    counts = np.ones((2, 1 << 16))
    extract_features = ngrams.extractor()
    for i in range(160):
        counts[i % 2, extract_features(TEXTS[i].encode())] += 1
    log_prob_bad, log_prob_good = np.log(counts / counts.sum(axis=1, keepdims=True))
    assert np.allclose(model.ratios, log_prob_good - log_prob_bad, atol=1e-5)
    assert collect_dict(score_quality(docs_df, model), "doc_id", "predicted") == {
        i: i % 2 for i in range(240)
    }


def test_driver_peak_memory_stays_close_to_model_size(tables):
    docs_df = documents(tables, TEXTS[:4])
    labels_df = tables.of(LABELS_SCHEMA, [(i, i % 2) for i in range(4)])
    ngrams = NGramConfig(bits=22)

    tracemalloc.start()
    try:
        model = fit_quality_model(docs_df, labels_df, ngrams)
        scores_df = score_quality(docs_df, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 1.5 * (model.ratios.nbytes + model.weights.nbytes)
    # With so few documents, some feature blocks have no counts.
    counts = np.ones((2, 1 << 22))
    for i in range(4):
        counts[i % 2, ngrams.extractor()(TEXTS[i].encode())] += 1
    log_prob_bad, log_prob_good = np.log(counts / counts.sum(axis=1, keepdims=True))
    assert np.array_equal(
        model.ratios, (log_prob_good - log_prob_bad).astype(np.float32)
    )
    assert collect_dict(scores_df, "doc_id", "predicted") == {
        i: i % 2 for i in range(4)
    }


def test_scores_match_dense_reference_model(tables):
    texts = TEXTS[:60]
    n_labelled = 40
    ngrams = NGramConfig(bits=10)
    # Flip every seventh label so that some examples violate the margin.
    is_good = np.array([(i % 2 == 1) != (i % 7 == 0) for i in range(n_labelled)])
    has_feature = np.array(
        [
            np.isin(np.arange(1 << 10), ngrams.extractor()(text.encode()))
            for text in texts
        ]
    )
    good_counts, bad_counts = (
        has_feature[:n_labelled][mask].sum(axis=0) + 1 for mask in (is_good, ~is_good)
    )
    scaled = has_feature * np.log(
        good_counts / good_counts.sum() / (bad_counts / bad_counts.sum())
    )
    matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(len(texts))]
    )
    signed = matrix[:n_labelled] * np.where(is_good, 1, -1)[:, None]
    gram = signed @ signed.T
    duals = np.zeros(n_labelled)
    for _ in range(50_000):
        duals = np.clip(duals + (1 - gram @ duals) / np.trace(gram), 0, 1)

    docs_df = documents(tables, texts)
    labels_df = tables.of(LABELS_SCHEMA, enumerate(is_good.astype(int).tolist()))
    model = fit_quality_model(
        docs_df,
        labels_df,
        ngrams,
        TrainingConfig(cost=1.0, max_epochs=3000, tolerance=1e-6),
    )

    expected = 1 / (1 + np.exp(-3 * matrix @ (duals @ signed)))
    assert collect_dict(
        score_quality(docs_df, model), "doc_id", "score"
    ) == pytest.approx(dict(enumerate(expected)), abs=1e-4)


def test_scores_edge_case_rows_and_does_not_truncate_long_text(tables):
    model = fit_quality_model(
        documents(tables, TEXTS),
        tables.of(LABELS_SCHEMA, [(i, i % 2) for i in range(240)]),
    )
    long_text = random_text(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (None, "left out"),
        (4, long_text),
        (5, f"{long_text} {random_junk_text(0)}"),
    ]

    scores = collect_dict(
        score_quality(tables.of(DOCUMENTS_SCHEMA, rows), model), "doc_id", "score"
    )

    assert list(scores) == [1, 2, 3, 4, 5] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == scores[3] and scores[5] < scores[4]


@pytest.mark.parametrize("labelled, predicted", [([], 1), ([(0, 0), (1, 0)], 0)])
def test_empty_or_single_class_labels(tables, labelled, predicted):
    docs_df = documents(tables, TEXTS[:6])
    model = fit_quality_model(docs_df, tables.of(LABELS_SCHEMA, labelled))
    assert (
        collect_tuples(score_quality(docs_df, model), "predicted") == [(predicted,)] * 6
    )
    assert collect_tuples(score_quality(documents(tables, []), model)) == []


def test_query_has_high_held_out_recall_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = queries.score_document_quality(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    labelled_df = scores_df.join(labels_df, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    recall_df = labelled_df.filter("held_out").groupBy("quality").agg(avg(is_correct))
    assert [recall >= 0.95 for _, recall in collect_tuples(recall_df)] == [True, True]

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labelled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_tuples(
        queries.score_document_quality(spark, str(tmp_path))
    ) == collect_tuples(scores_df)
