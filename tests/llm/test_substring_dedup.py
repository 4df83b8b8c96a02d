"""Tests for passage deduplication against a brute-force count of all sliding windows."""

import re
from collections import Counter

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_text, run_named_sql
from tests.support import get_formatted_plan, collect_tuples
from waycairn.llm import queries
from waycairn.llm.substring_dedup import CountMinConfig, remove_duplicate_passages


def brute_force_dedup(texts, window_size):
    tokenized = [(text or "").encode().split() for text in texts]
    counts = Counter(
        tuple(words[i : i + window_size])
        for words in tokenized
        for i in range(len(words) - window_size + 1)
    )
    for doc_id, words in enumerate(tokenized):
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if counts[tuple(words[i : i + window_size])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


@pytest.mark.parametrize(
    "sketch",
    [
        CountMinConfig(),
        CountMinConfig(block_bytes=20_000, fan_out=4),
        CountMinConfig(depth=1, cells_per_byte=0.001),
    ],
)
def test_dedup_matches_brute_force_for_any_sketch_config(tables, sketch):
    passage = random_text(12, "shared")
    too_short = random_text(7, "short")
    texts = [
        f"{random_text(seed, seed)} {passage}\n{random_text(seed % 5, -seed)} {too_short}"
        for seed in range(60)
    ]
    texts += [
        None,
        "",
        " \t",
        too_short,
        too_short,
        passage.replace(" ", "\r\n"),
        passage.upper(),
    ]
    texts += [
        "la " * 8,
        "do " * 9,
        passage.replace(" ", "\xa0"),
        f"{random_text(9, 'x')} and {random_text(9, 'x')}",
    ]
    texts += [f"{random_text(80_000, 'long')} {passage}"]

    deduplicated_df = remove_duplicate_passages(
        documents(tables, texts, "block", "place"), 8, sketch
    )

    rows = collect_tuples(deduplicated_df, "doc_id", "text", "n_words", "n_removed")
    assert [
        (doc_id, text.encode().split(), *counts) for doc_id, text, *counts in rows
    ] == list(brute_force_dedup(texts, 8))


def test_preserves_whitespace_and_reports_removed_ranges(tables):
    rows = [
        (1, " x\ty  a b c\nz "),
        (2, "a b c"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "p q r"),
    ]
    assert collect_tuples(
        remove_duplicate_passages(tables.of(DOCUMENTS_SCHEMA, rows), 3)
    ) == [
        (1, " x\ty  z ", 6, 3, [{"start": 2, "end": 5}]),
        (2, "", 3, 3, [{"start": 0, "end": 3}]),
        (3, "p q r", 3, 0, []),
    ]


def test_text_column_is_not_shuffled(tables):
    plan = get_formatted_plan(
        remove_duplicate_passages(
            documents(tables, [random_text(60, seed % 9) for seed in range(30)])
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


def test_empty_table_returns_no_rows(tables):
    assert collect_tuples(remove_duplicate_passages(documents(tables, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_named_sql("repeated_passages", data_dir, "documents")
    assert collect_tuples(queries.repeated_passages(spark, data_dir)) == collect_tuples(
        expected
    )
