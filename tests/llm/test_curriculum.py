"""Tests comparing data mixes with a reference allocation and numerical integration. All texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import collect_dict, override_spark_conf, collect_tuples
from waycairn.llm.curriculum import (
    MixBudget,
    round_robin_schedules,
    join_mix_texts,
    plan_mix,
    count_words_by_phase,
)
from waycairn.llm.queries import compute_source_mix

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES = {
    "web": [8.0, 2.0],
    "books": [0.0, 0.0, 6.0, 1.0],
    "code": [3.0],
    None: [0.0, 9.0],
}


def fixed_schedules(tables, schedules):
    return lambda _sources: tables.of(
        "source string, schedule array<double>", list(schedules.items())
    )


def reference_source_targets(sizes, weights):
    targets, uncapped_weights = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if uncapped_weights[source] * scale > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_targets
        }


def corpus():
    rng = random.Random(5)
    sources = ["web"] * 900 + ["books"] * 200 + ["code"] * 150 + [None] * 20
    return [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]


def test_mix_follows_source_schedules(spark, tables):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = plan_mix(
            tables.of(DOCS_SCHEMA, corpus()), fixed_schedules(tables, SCHEDULES)
        )
        ordered_rows = mix.order.orderBy("ordinal").collect()

    grid = np.linspace(0, 1, 60_001)
    rates = {
        name: np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for name, knots in SCHEDULES.items()
    }
    integrals = {
        name: np.append(0, np.cumsum(rate[1:] + rate[:-1])) / 120_000
        for name, rate in rates.items()
    }
    sizes = {
        name: sum(len(text.split()) for _, text, source in corpus() if source == name)
        for name in SCHEDULES
    }
    targets = reference_source_targets(
        sizes, {name: integral[-1] for name, integral in integrals.items()}
    )
    assert collect_dict(mix.sources, "source", "target") == pytest.approx(targets)
    assert targets[None] == 3 * sizes[None]

    assert [row.ordinal for row in ordered_rows] == list(range(len(ordered_rows)))
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert [row.offset for row in ordered_rows] == list(
        accumulate((row.words for row in ordered_rows[:-1]), initial=0)
    )
    for name, integral in integrals.items():
        source_rows = [row for row in ordered_rows if row.source == name]
        word_counts = np.array([row.words for row in source_rows])
        scheduled_words = (
            np.interp([row.position for row in source_rows], grid, integral)
            / integral[-1]
            * word_counts.sum()
        )
        assert word_counts.sum() == round(targets[name])
        assert scheduled_words == pytest.approx(
            np.cumsum(word_counts) - word_counts / 2, abs=0.01
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert all(row.words == row.size for row in source_rows[:-1])

    word_sources = [row.source for row in ordered_rows for _ in range(row.words)]
    words_by_phase = {
        (phase, source): n_words
        for phase, source, n_words in count_words_by_phase(mix, 25).collect()
    }
    assert words_by_phase == Counter(
        (offset // 25, source) for offset, source in enumerate(word_sources)
    )


def test_plan_depends_on_seed_but_not_on_partitioning_or_row_order(tables):
    def collect_plan(rows, n_partitions, seed):
        mix = plan_mix(
            tables.of(DOCS_SCHEMA, rows).repartition(n_partitions),
            fixed_schedules(tables, SCHEDULES),
            MixBudget(seed=seed),
        )
        return collect_tuples(mix.order)

    assert (
        collect_plan(corpus(), 1, 0)
        == collect_plan(corpus()[::-1], 7, 0)
        != collect_plan(corpus(), 1, 1)
    )


def test_texts_follow_training_order_and_last_per_source_is_truncated(tables):
    docs = tables.of(DOCS_SCHEMA, [(1, "a\nb " * 100_000, "early"), (2, "x y", "late")])
    mix = plan_mix(
        docs,
        fixed_schedules(tables, {"early": [1.0, 0.0], "late": [0.0, 1.0]}),
        MixBudget(share=6 / 200_002),
    )
    assert [row.text for row in join_mix_texts(docs, mix).collect()] == [
        "a\nb a\n",
        "x y",
        "x ",
    ]


def test_handles_edge_case_rows_and_budget_exceeding_available_data(tables):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, "x y", "a"),
        (3, "z", "b"),
        (3, "x y", "a"),
        (None, "w", "a"),
    ]
    docs = tables.of(
        f"{DOCS_SCHEMA}, size string, epoch string",
        [(*row, "", "") for row in [*rows, (4, "v", "unplanned")]],
    )
    mix = plan_mix(
        docs,
        fixed_schedules(tables, {"a": [1.0], "empty": [1.0], "absent": [1.0]}),
        MixBudget(share=50, max_epochs=2),
    )
    assert collect_dict(mix.sources, "source", "target") == {
        "a": 4,
        "empty": 0,
        "unplanned": 0,
    }
    assert collect_tuples(mix.order, "doc_id", "epoch", "words", "position") == [
        (3, 0, 2, 0.25),
        (3, 1, 2, 0.75),
    ]


def test_handles_empty_input_and_rejects_negative_weights(tables):
    assert (
        plan_mix(tables.of(DOCS_SCHEMA, []), round_robin_schedules([1])).order.collect()
        == []
    )
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            tables.of(DOCS_SCHEMA, [(1, "a", "web")]),
            fixed_schedules(tables, {"web": [1.0, -1.0]}),
        )


def test_query_meets_source_targets(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows_by_doc_id = {
        row.doc_id: row for row in compute_source_mix(spark, data_dir).collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
        sampled_words[doc["source"]] += rows_by_doc_id[doc["doc_id"]].taken
    targets = reference_source_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    )

    assert len(rows_by_doc_id) == len(docs)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for doc in docs:
        row, source = rows_by_doc_id[doc["doc_id"]], doc["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 3 * row.size == 3 * len(doc["text"].encode().split())
