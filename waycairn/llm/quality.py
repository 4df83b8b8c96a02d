"""Text quality classifier using a support vector machine over naive Bayes features.

Implements NBSVM from Wang and Manning, "Baselines and Bigrams" (2012). Each text is represented as a set of
n-grams, each scaled by its log-count ratio between good and bad texts. A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., 2008).

Features are n-grams of words and of word shapes such as ``Aa,`` or ``A!``; a word that repeats the previous
word gets a special shape. Shape features generalize to words and languages absent from the labeled data.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, octet_length, xxhash64

from waycairn.llm.batches import arrow_schema, map_rows
from waycairn.llm.corpus import prepare_texts
from waycairn.llm.words import (
    generate_odd_multipliers,
    hash_ngrams,
    sorted_distinct,
    drop_consecutive_duplicates,
    hash_words,
)
from waycairn.operators.relational import broadcast_if_small
from waycairn.sources.scratch import stage_with_metrics, staging_scope

_CODE_POINT = np.dtype("<u4")
# Maps a support vector's margin of 1 to a score of about 0.95.
_SCORE_SLOPE = 3.0
_FEATURES_PER_BLOCK = 4096


@dataclass(frozen=True)
class NGramConfig:
    """Maximum n-gram lengths for words and word shapes. N-grams are hashed into 2 ** ``bits`` features."""

    words: int = 2
    shapes: int = 4
    bits: int = 20

    def extractor(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that extracts the distinct feature indices of a full text."""
        word_multipliers = [
            generate_odd_multipliers(n, f"{n} words") for n in range(1, self.words + 1)
        ]
        shape_multipliers = [
            generate_odd_multipliers(n, f"{n} shapes")
            for n in range(1, self.shapes + 1)
        ]
        repeat_shape = hash_words([b"the same again"])[0]

        def extract_features(text: bytes) -> np.ndarray:
            decoded = text.decode(errors="replace")
            words = hash_words(decoded.lower().encode().split())
            shapes = hash_words(word_shapes(decoded))
            shapes[1:][words[1:] == words[:-1]] = repeat_shape
            hashes = [hash_ngrams(words, m) for m in word_multipliers] + [
                hash_ngrams(shapes, m) for m in shape_multipliers
            ]
            return sorted_distinct(
                (np.concatenate(hashes) >> np.uint64(64 - self.bits)).astype(np.int32)
            )

        return extract_features


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    Log-count ratios are computed over all labeled documents. The SVM is fitted in a single task on a sample
    selected by id hash: at most ``max_examples`` full documents, stopping early once their text reaches
    ``max_example_bytes``. ``cost`` is the penalty for a margin violation (the SVM's C parameter).
    """

    max_examples: int = 20_000
    max_example_bytes: int = 64 << 20
    smoothing: float = 1.0
    cost: float = 10.0
    max_epochs: int = 30
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: per-feature log-count ratios and weights, plus a bias."""

    ngrams: NGramConfig
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Return a score from 0 to 1, where 0.5 or higher classifies the text as good."""
        margin = (
            self.weights[features] @ _normalize_ratios(features, self.ratios)
            + self.bias
        )
        return float(1 + np.tanh(_SCORE_SLOPE * margin / 2)) / 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: NGramConfig = NGramConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the ``doc_id, text`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Other label values and labels with no matching document are ignored; duplicate labels resolve to the
    minimum. With no labels the model scores every text 0.5, and with a single class it predicts that
    class. Null, blank and duplicate documents are handled as in ``score_quality``.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    with staging_scope(docs.sparkSession):
        labeled_docs = prepare_texts(docs).join(
            broadcast_if_small(valid_labels), "doc_id"
        )
        labeled_docs = labeled_docs.select(
            xxhash64("doc_id").alias("draw"), "good", "text"
        )
        ratios = _log_count_ratios(
            _with_features(labeled_docs, ngrams), ngrams, training.smoothing
        )
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

        def fit(sample: pa.Table) -> pa.Table:
            # The examples are views of the sample; sorting the table itself would copy all features twice.
            order = np.argsort(sample["draw"].to_numpy(), kind="stable")
            examples = [
                sample["features"][row].values.to_numpy() for row in order.tolist()
            ]
            targets = np.where(sample["good"].to_numpy()[order], 1.0, -1.0)
            weights, bias = dual_coordinate_descent(
                examples, targets, broadcast_ratios.value, training
            )
            return pa.table({"weights": [weights.tobytes()], "bias": [bias]})

        sample = _with_features(_bounded_sample(labeled_docs, training), ngrams)
        fitted = (
            sample.groupBy().applyInArrow(fit, "weights binary, bias double").toArrow()
        )
        broadcast_ratios.destroy()
    if not fitted.num_rows:
        return QualityModel(ngrams, ratios, np.zeros(len(ratios)), 0.0)
    return QualityModel(
        ngrams,
        ratios,
        np.frombuffer(fitted["weights"][0].as_buffer()),
        fitted["bias"][0].as_py(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the full ``text``, and ``predicted`` (1 if score >= 0.5, else 0).

    The score depends only on the text. A null or blank text has no features and is scored on the bias alone.
    Rows with a null id are dropped, duplicate ids resolve to the minimum text, and other columns are
    ignored. Empty input returns no rows.
    """
    # Broadcast the arrays: in the task closure they would be copied in full on the driver and in every worker.
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    ngrams, bias = model.ngrams, model.bias

    def make_row_mapper() -> Callable[[int, bytes], tuple]:
        extract_features = ngrams.extractor()
        score = QualityModel(ngrams, *broadcast_arrays.value, bias).score
        return lambda doc_id, text: (doc_id, score(extract_features(text)))

    scores = map_rows(prepare_texts(docs), make_row_mapper, "doc_id long, score double")
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def dual_coordinate_descent(
    examples: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step sets one example's dual variable to its optimal value between 0 and ``cost``. The bias is
    treated as the weight of a constant feature equal to 1.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_update = 0.0
        for index in rng.permutation(len(examples)):
            features = examples[index]
            values = _normalize_ratios(features, ratios)
            gradient = targets[index] * (weights[features] @ values + bias) - 1
            curvature = values @ values + 1
            delta = (
                min(max(duals[index] - gradient / curvature, 0), training.cost)
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights[features] += delta * targets[index] * values
                bias += delta * targets[index]
                max_update = max(max_update, abs(delta) * curvature)
        if max_update < training.tolerance:
            break
    return weights, float(bias)


def word_shapes(text: str) -> list[bytes]:
    """Return each word's shape: its character classes, with consecutive duplicates collapsed."""
    char_classes = _character_classes().take(
        np.frombuffer(text.encode("utf-32-le"), _CODE_POINT)
    )
    return (
        drop_consecutive_duplicates(char_classes)
        .tobytes()
        .decode("utf-32-le")
        .encode()
        .split()
    )


@cache
def _character_classes() -> np.ndarray:
    """Build a code point lookup table: ``A`` for uppercase, ``a`` for other letters, ``0`` for digits, else unchanged."""
    code_points = np.arange(sys.maxunicode + 1, dtype=_CODE_POINT)
    predicates = (np.strings.isupper, np.strings.isalpha, np.strings.isdigit)
    return np.select(
        [predicate(code_points.view("<U1")) for predicate in predicates],
        np.array(list(b"Aa0"), _CODE_POINT),
        code_points,
    )


def _normalize_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalize the features' ratios so that long and short texts have equal weight."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def _with_features(labeled_docs: DataFrame, ngrams: NGramConfig) -> DataFrame:
    def make_row_mapper() -> Callable[[int, bool, bytes], tuple]:
        extract_features = ngrams.extractor()
        return lambda sample_key, is_good, text: (
            sample_key,
            is_good,
            extract_features(text),
        )

    return map_rows(
        labeled_docs, make_row_mapper, "draw long, good boolean, features array<int>"
    )


def _log_count_ratios(
    examples: DataFrame, ngrams: NGramConfig, smoothing: float
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in good texts to that in bad texts.

    The counts are five times the size of the ratios, so only computed ratio blocks are collected to the driver.
    """
    feature_counts = (
        examples.select("good", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    feature_counts, totals = stage_with_metrics(
        feature_counts, good=F.sum("good"), bad=F.sum("bad")
    )
    n_features = 1 << ngrams.bits
    block_size = min(n_features, _FEATURES_PER_BLOCK)

    def compute_ratios(block: pa.Table) -> np.ndarray:
        def compute_log_probs(label: str) -> np.ndarray:
            counts = np.full(block_size, float(smoothing))
            counts[block["feature"].to_numpy() % block_size] += block[label].to_numpy()
            return np.log(counts / ((totals[label] or 0) + smoothing * n_features))

        return (compute_log_probs("good") - compute_log_probs("bad")).astype(np.float32)

    def serialize_ratios(key: tuple, block: pa.Table) -> pa.Table:
        return pa.table(
            {"block": [key[0].as_py()], "ratios": [compute_ratios(block).tobytes()]}
        )

    blocks = feature_counts.withColumn(
        "block", floor(col("feature") / block_size)
    ).groupBy("block")
    default_ratios = compute_ratios(
        arrow_schema("feature int, good long, bad long").empty_table()
    )
    ratios = np.tile(default_ratios, (n_features // block_size, 1))
    for block, values in blocks.applyInArrow(
        serialize_ratios, "block long, ratios binary"
    ).collect():
        ratios[block] = np.frombuffer(values, np.float32)
    return ratios.ravel()


def _bounded_sample(labeled_docs: DataFrame, training: TrainingConfig) -> DataFrame:
    """Sample the labeled documents with the lowest id hashes (``draw``), up to the row and byte limits."""
    candidates = (
        labeled_docs.select("draw", octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(training.max_examples)
    )
    sample_keys, sizes = (column.to_numpy() for column in candidates.toArrow().columns)
    selected_keys = sample_keys[np.cumsum(sizes) - sizes < training.max_example_bytes]
    return (
        labeled_docs.filter(col("draw") <= int(selected_keys[-1]))
        if len(selected_keys)
        else labeled_docs.limit(0)
    )
