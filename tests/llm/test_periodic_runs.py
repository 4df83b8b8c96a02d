"""Tests for periodic run detection against a brute-force search of all periods and offsets. All texts are synthetic."""

import hashlib
import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_text, random_words
from tests.support import get_formatted_plan, collect_tuples
from waycairn.llm.periodic_runs import (
    RepetitionThresholds,
    find_periodic_runs,
    summarize_runs,
)
from waycairn.llm.recompression import Grammar


def brute_force_runs(words, min_words=24, min_repeats=3):
    periods = {}
    for period in range(len(words) // min_repeats, 0, -1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods[start, size + period] = period
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped
    )
    run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def random_periodic_words(seed):
    """Generate repetitions over a small vocabulary so that runs nest, overlap and end mid-period."""
    rng = random.Random(seed)

    def generate_segment(depth):
        if not depth:
            return rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 6))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_segment(depth - 1)
        ]
        return unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]

    return [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_segment(rng.randint(0, 2))
    ]


def fibonacci_words(min_length):
    previous, words = ["b"], ["a"]
    while len(words) < min_length:
        previous, words = words, words + previous
    return words


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(2, 4), min_size=1, max_size=4), st.integers(1, 6)
        ),
        max_size=5,
    )
)
def test_grammar_computes_longest_common_extensions(segments):
    symbols = [
        0,
        *(symbol for unit, repeats in segments for symbol in unit * repeats),
        1,
    ]
    left_positions, right_positions = (
        indices + 1 for indices in np.triu_indices(len(symbols) - 1, 1)
    )

    def common_prefix_length(left, right):
        return next(i for i, (a, b) in enumerate(zip(left, right)) if a != b)

    grammar = Grammar(np.array(symbols))
    extensions = grammar.extension_ahead(
        left_positions, right_positions
    ), grammar.extension_back(left_positions, right_positions)
    for a, b, forward, backward in zip(left_positions, right_positions, *extensions):
        assert forward == common_prefix_length(symbols[a:], symbols[b:])
        assert backward == common_prefix_length(symbols[:a][::-1], symbols[:b][::-1])


def test_reports_match_brute_force(tables):
    corpus = [
        *map(random_periodic_words, range(300)),
        fibonacci_words(600),
        ["x"] * 23,
        ["x"] * 24,
        ["x"] * 24,
    ]
    report_df = summarize_runs(
        find_periodic_runs(documents(tables, [" ".join(words) for words in corpus]))
    )

    assert collect_tuples(report_df) == [
        reference_report(*entry) for entry in enumerate(corpus)
    ]
    assert sum(len(brute_force_runs(words)) > 1 for words in corpus) > 50
    assert "Exchange" not in get_formatted_plan(report_df)


@pytest.mark.parametrize(
    "wanted", [RepetitionThresholds(2, 2), RepetitionThresholds(7, 4)]
)
def test_custom_thresholds(tables, wanted):
    corpus = list(map(random_periodic_words, range(40)))
    result_rows = (
        find_periodic_runs(
            documents(tables, [" ".join(words) for words in corpus]), wanted
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        brute_force_runs(words, wanted.min_words, wanted.min_repeats)
        for words in corpus
    ]
    assert [list(map(tuple, row.runs)) for row in result_rows] == expected


def test_detects_run_of_exactly_three_periods_at_any_offset(tables):
    unit = [f"u{i}" for i in range(11)]
    texts = [
        " ".join([f"w{i}" for i in range(offset)] + (unit * 3)[:size])
        for offset in range(30)
        for size in (32, 33)
    ]
    result_rows = (
        find_periodic_runs(documents(tables, texts)).orderBy("doc_id").collect()
    )
    expected = [runs for offset in range(30) for runs in ([], [(offset, 33, 11)])]
    assert [list(map(tuple, row.runs)) for row in result_rows] == expected


def test_collapsing_runs_preserves_whitespace_in_remaining_text(tables):
    text = "\tTitle\n\n" + "la la  dí " * 15 + "\x0bend\r\n"
    (row,) = find_periodic_runs(documents(tables, [text])).collect()
    assert (row.n_words, list(map(tuple, row.runs))) == (32, [(1, 30, 2)])
    assert row.text == "\tTitle\n\nla la  dí end\r\n"


def test_long_text_is_searched_without_truncation(tables):
    words = [
        *random_text(150_000, 1).split(),
        "<",
        *["ha"] * 50_000,
        "|",
        *random_words(30_000, 2) * 3,
        ">",
    ]
    (row,) = find_periodic_runs(documents(tables, [" ".join(words)])).collect()
    assert list(map(tuple, row.runs)) == [
        (150_001, 50_000, 1),
        (200_002, 90_000, 30_000),
    ]
    assert len(row.text.split()) == 180_004


def test_edge_case_inputs(tables):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b " * 30),
        (4, "a " * 30),
        (4, "a " * 30),
        (None, "c " * 30),
    ]
    result_df = find_periodic_runs(tables.of(DOCUMENTS_SCHEMA, rows))
    assert collect_tuples(result_df, "doc_id", "n_words", "text") == [
        (1, 0, ""),
        (2, 0, ""),
        (3, 0, " \n"),
        (4, 30, "a "),
    ]
    assert collect_tuples(summarize_runs(result_df))[0] == reference_report(1, [])
    assert collect_tuples(
        find_periodic_runs(documents(tables, ["a b"], "runs", "n_words", "best"))
    ) == [(0, 2, [], "a b")]
    assert summarize_runs(find_periodic_runs(documents(tables, []))).collect() == []
    with pytest.raises(ValueError):
        RepetitionThresholds(min_repeats=1)
