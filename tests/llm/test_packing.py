"""Tests for packing plans and the round trip between documents and packed sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_text
from tests.support import collect_tuples
from waycairn.llm import queries
from waycairn.llm.batches import slice_by_size
from waycairn.llm.packing import pack_sequences
from waycairn.llm.packing_plan import plan_patterns, solve_repeats
from waycairn.llm.tokens import Vocabulary, tokenize_documents


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_packs_each_chunk_once_within_capacity(counts):
    packed_counts = Counter()
    for length_counts, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * count for length, count in length_counts.items()
        ) <= len(counts)
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_counts == +Counter(dict(enumerate(counts, start=1)))


def test_least_squares_finds_optimal_packing_that_longest_first_misses():
    histogram = np.bincount([5] * 200 + [4] * 200 + [3] * 200, minlength=13)
    combinations, repeats = solve_repeats(histogram)

    assert (combinations.sum(axis=1) == 12).all() and (repeats >= 0).all()
    assert np.bincount(combinations.ravel(), np.repeat(repeats, 3), 13)[
        1:
    ] == pytest.approx(histogram[1:], abs=0.5)
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) == 200


@pytest.mark.parametrize("seed", range(6))
def test_working_set_residual_matches_least_squares_over_all_combinations(seed):
    max_length = 20 + seed
    lengths = np.arange(max_length + 1)
    histogram = np.random.default_rng(seed).integers(1, 1000, max_length + 1) * (
        lengths > 0
    )

    def count_tokens_by_length(combinations):
        return np.array(
            [
                np.bincount(combination, minlength=max_length + 1) * lengths
                for combination in combinations
            ]
        )

    token_matrix = count_tokens_by_length(
        [c for c in combinations_with_replacement(lengths, 3) if sum(c) == max_length]
    )
    solution = np.zeros(len(token_matrix))
    residual = (histogram * lengths).astype(float)
    for _ in range(1500):
        for i, tokens in enumerate(token_matrix):
            step = max(tokens @ residual / (tokens @ tokens), -solution[i])
            solution[i] += step
            residual -= step * tokens

    combinations, repeats = solve_repeats(histogram)
    error = np.linalg.norm(
        histogram * lengths - repeats @ count_tokens_by_length(combinations)
    )
    assert error == pytest.approx(np.linalg.norm(residual), rel=1e-3)


@pytest.mark.parametrize(
    "file, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_unpack_to_original_token_ids(tables, file, by_words):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], file), 2, by_words
    )
    texts = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ\x0b1234 e\u0301 \u0301x\xa0y\x1cz 🙂 <|endoftext|>",
    ]
    texts += [random_text(seed % 23, seed) for seed in range(300)] + [
        "the same short text"
    ] * 150
    texts += [random_text(5000, "long")]
    docs_df = documents(tables, texts, "ids", "length", "offset")

    chunks = []
    for row in pack_sequences(docs_df, vocabulary, 60, pad_id=9).collect():
        assert len(row.token_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 60
        )
        *parts, padding = np.split(row.token_ids, np.cumsum(row.lengths))
        assert set(padding) <= {9} and sum(row.lengths) == row.n_tokens
        chunks += zip(row.doc_ids, row.starts, map(list, parts))

    unpacked = defaultdict(list)
    for doc_id, start, ids in sorted(chunks):
        assert start == len(unpacked[doc_id])
        unpacked[doc_id] += ids
    assert list(unpacked.values()) == reference_token_ids(vocabulary, texts)


def test_per_word_tokenization_matches_reference_and_rejects_incompatible_tokenizers(
    tables,
):
    rng = random.Random(0)
    vocabulary = queries.training_vocabulary()
    fragments = [
        *map(chr, range(0x180)),
        *"  \n's.,aeiJ" * 30,
        "\u030c",
        "Σ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(1000)]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_tuples(
            tokenize_documents(documents(tables, texts), vocabulary)
        )
    ]
    assert actual == reference_token_ids(vocabulary, texts)

    incompatible_vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, by_words=True
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenize_documents(documents(tables, texts), incompatible_vocabulary)


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    text = b"caf\xe9, Good\xff words. \xc3"
    vocabulary = queries.training_vocabulary()
    docs_df = spark.sql(f"SELECT 1 AS doc_id, CAST(X'{text.hex()}' AS string) AS text")
    actual = np.frombuffer(
        tokenize_documents(docs_df, vocabulary).first().ids, "<u4"
    ).tolist()
    assert [actual] == reference_token_ids(vocabulary, [text.decode(errors="replace")])


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=30), max_size=20))
def test_slices_preserve_all_rows_in_order_and_limit_size(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [rows["text"].to_pylist() for rows in slice_by_size(batch, "text", 16)]
    assert sum(slices, []) == texts and all(slices)
    assert all(len("".join(filter(None, rest)).encode()) < 16 for _, *rest in slices)


def test_duplicate_ids_null_ids_and_empty_table(tables):
    vocabulary = queries.training_vocabulary()
    docs_df = tables.of(DOCUMENTS_SCHEMA, [(1, None), (1, None), (None, "left out")])
    assert collect_tuples(pack_sequences(docs_df, vocabulary)) == [
        (0, [2], 1, [1], [0], [1])
    ]
    assert collect_tuples(pack_sequences(documents(tables, []), vocabulary)) == []


def test_layout_is_contiguous_and_densely_packed_with_valid_checksums(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    token_ids = dict(
        zip(
            table["doc_id"],
            reference_token_ids(queries.training_vocabulary(), table["text"]),
        )
    )
    tokens_per_sequence = Counter()
    tokens_per_doc = Counter()
    for row in queries.sequence_layout(spark, data_dir).orderBy("offset").collect():
        assert (row.offset, row.doc_tokens) == (
            tokens_per_sequence[row.sequence_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4").tobytes()
        )
        tokens_per_sequence[row.sequence_id] += row.length
        tokens_per_doc[row.doc_id] += row.length

    assert tokens_per_doc == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert max(
        tokens_per_sequence.values()
    ) == 4096 and tokens_per_sequence.total() > 0.99 * 4096 * len(tokens_per_sequence)


def test_tokenizer_is_loaded_only_on_executors(tables, monkeypatch):
    vocabulary = queries.training_vocabulary()
    texts = [random_text(20, 0)]
    driver_pid = os.getpid()

    class ExecutorOnlyTokenizer:
        @staticmethod
        def from_str(definition):
            if os.getpid() == driver_pid:
                raise MemoryError("the submitting process loaded a tokenizer")
            return Tokenizer.from_str(definition)

    monkeypatch.setattr("waycairn.llm.tokens.Tokenizer", ExecutorOnlyTokenizer)

    [(ids,)] = collect_tuples(
        tokenize_documents(documents(tables, texts), vocabulary), "ids"
    )

    assert [np.frombuffer(ids, "<u4").tolist()] == reference_token_ids(
        vocabulary, texts
    )
