"""Tests for SimHash fingerprints, the SimHash index and detection of injected benchmark items."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, lit, transform, xxhash64

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    PYTHON_OPERATORS,
    documents,
    edited,
    random_text,
    random_words,
)
from tests.support import collect_dict, get_formatted_plan, collect_tuples
from waycairn.llm import decontamination, queries, simhash
from waycairn.llm.corpus import read_table
from waycairn.llm.decontamination import MatchConfig, find_benchmark_matches

ITEMS_SCHEMA = "item_id long, text string"


def test_fingerprints_equal_bitwise_majority_of_word_hashes(tables):
    words = random_words(150, 0)
    segment = tables.of(
        "doc_id long, skipped int, words array<string>", [(0, 0, words)]
    )
    [(hashes,)] = collect_tuples(
        segment.select(transform("words", lambda word: xxhash64(word)))
    )
    windows = decontamination._document_windows(segment, [[1, 1], [2, 6], [16, 64]])
    direct_fingerprint = simhash.fingerprint_from_words(
        F.slice("words", col("position") + 1, col("width"))
    )

    rows = collect_tuples(
        windows.select("position", "width", "bits", direct_fingerprint)
    )
    assert len(rows) == 150 + 73 + 6
    for position, width, bits, direct_bits in rows:
        votes = [
            sum(value >> bit & 1 for value in hashes[position : position + width])
            for bit in range(64)
        ]
        assert (
            bits % 2**64
            == direct_bits % 2**64
            == sum(1 << bit for bit in range(64) if 2 * votes[bit] > width)
        )
    assert not any(name in get_formatted_plan(windows) for name in PYTHON_OPERATORS)


def test_probes_find_all_fingerprints_within_hamming_radius(tables):
    rng = random.Random(0)
    pairs = [
        (
            bits := rng.getrandbits(63),
            bits ^ sum(1 << bit for bit in rng.sample(range(63), 7)),
        )
        for _ in range(3000)
    ]
    keys = [
        [simhash.block_key(col(side), lit(block), lit(8)) for side in "ab"]
        for block in range(simhash.BLOCKS)
    ]
    xor_masks = array(*(left.bitwiseXOR(right) for left, right in keys))
    matched_pairs = tables.of("a long, b long", pairs).filter(
        arrays_overlap(xor_masks, lit(simhash.get_probe_masks(7)))
    )
    assert matched_pairs.count() == len(pairs)


@pytest.mark.parametrize("max_index_rows", [1_000_000, 3000])
def test_finds_exact_matches_at_every_length_and_offset(tables, max_index_rows):
    items = [
        random_text(length, f"item {length}") + "x" for length in [*range(1, 70), 300]
    ]
    injections = [
        (item_id, offset) for item_id in range(len(items)) for offset in range(17)
    ]
    texts = [
        f"{random_text(offset, offset)} {items[item_id]} {random_text(offset % 3, -offset)}"
        for item_id, offset in injections
    ]
    clean_texts = [random_text(200, f"clean {seed}") for seed in range(50)]

    matches = find_benchmark_matches(
        documents(tables, texts + clean_texts, "words", "item_id", "key"),
        tables.of(ITEMS_SCHEMA, list(enumerate(items))),
        MatchConfig(max_index_rows=max_index_rows),
    )

    assert collect_tuples(matches, "doc_id", "item_id", "similarity") == [
        (doc_id, item_id, 1.0) for doc_id, (item_id, _) in enumerate(injections)
    ]


def test_applies_similarity_threshold_to_partial_and_edited_items(tables):
    item = random_words(104, "item")
    texts = [
        " ".join(item[:84]),
        " ".join(item[20:]),
        " ".join(item[:83]),
        " ".join(sorted(item)),
    ]
    texts += [
        "!! ".join(item).upper(),
        f"{' '.join(item[:60])} {random_text(300, 1)} {' '.join(item[56:])}",
    ]
    texts += [
        f"{random_text(seed, seed)} {' '.join(edited(item, 2, seed))}"
        for seed in range(100)
    ]

    matches = find_benchmark_matches(
        documents(tables, texts), tables.of(ITEMS_SCHEMA, [(1, " ".join(item))])
    )

    similarities = collect_dict(matches, "doc_id", "similarity")
    assert {doc_id: similarities[doc_id] for doc_id in similarities if doc_id < 6} == {
        0: 0.8,
        1: 0.8,
        4: 1.0,
    }
    assert len(similarities) >= 3 + 97


def test_downweights_template_shared_by_all_items(tables):
    template = random_text(45, "template")
    items = [(seed, f"{template} {random_text(9, seed)}") for seed in range(40)]
    docs = documents(tables, [f"{template} {random_text(9, 'new')}", items[3][1]])
    assert collect_tuples(
        find_benchmark_matches(docs, tables.of(ITEMS_SCHEMA, items))
    ) == [(1, 3, 1.0, 0)]


def brute_force_matches(texts, items, config):
    """Compare all document-item pairs. Each test document has at most one passage, so no windowing is needed."""

    def get_shingles(words):
        return set(zip(*(words[i:] for i in range(config.shingle_words))))

    shingle_sets = list(map(get_shingles, items))
    frequencies = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )
    get_weight = {
        shingle: math.ceil(1000 * math.log1p(len(items) / count))
        for shingle, count in frequencies.items()
    }.get
    similarities = {
        (doc_id, item_id): sum(map(get_weight, item_shingles & doc_shingles))
        / sum(map(get_weight, item_shingles))
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts))
        for item_id, item_shingles in enumerate(shingle_sets)
    }
    return {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= config.threshold
    }


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shingle_words=3, threshold=0.5)]
)
def test_verbatim_excerpts_match_brute_force_and_edited_items_have_high_recall(
    tables, matching
):
    rng = random.Random(1)
    sizes = [(0, 25), (0, 150), (30, 50), (40, 42), (120, 30)]
    items = [
        random_words(n_shared, n_shared) + random_words(n_unique, rng.random())
        for n_shared, n_unique in sizes * 30
    ]
    excerpts = [
        item[rng.randrange(len(item) // 2) : len(item) - rng.randrange(4)]
        for item in items * 6
    ]
    passages = excerpts + [
        edited(item, rng.randint(1, 3), rng.random()) for item in items * 2
    ]
    texts = [
        random_words(rng.randrange(40), rng.random()) + passage + ["end"]
        for passage in passages
    ]

    benchmark = tables.of(ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    matches = find_benchmark_matches(
        documents(tables, map(" ".join, texts)), benchmark, matching
    )
    actual = set(collect_tuples(matches, "doc_id", "item_id", "similarity"))

    expected = brute_force_matches(texts, items, matching)
    verbatim_matches = {match for match in expected if match[0] < len(excerpts)}
    assert len(verbatim_matches) > 300 and verbatim_matches <= actual <= expected
    assert len(actual - verbatim_matches) >= 0.9 * len(expected - verbatim_matches)


def test_finds_item_in_text_without_spaces(tables):
    item = "山上的湖水在冬天会结冰吗"
    docs = documents(tables, [f"他问我{item}我说不知道", item[::-1]])
    assert collect_tuples(
        find_benchmark_matches(docs, tables.of(ITEMS_SCHEMA, [(1, item)]))
    ) == [(0, 1, 1.0, 3)]


def test_handles_long_texts_edge_case_rows_and_empty_input(tables):
    item = random_text(40, "item")
    rows = [
        (offset, f"{random_text(offset, offset)} {item} {item}")
        for offset in (4050, 4070, 4095, 50_000)
    ]
    rows += [(1, None), (2, ""), (3, "?!"), (4, item), (4, item), (None, item)]
    docs = tables.of(DOCUMENTS_SCHEMA, rows)
    items = tables.of(
        ITEMS_SCHEMA, [(1, item), (1, item), (2, None), (3, "..."), (None, item)]
    )

    actual = collect_tuples(find_benchmark_matches(docs, items), "doc_id", "item_id")
    assert actual == [(doc_id, 1) for doc_id in (4, 4050, 4070, 4095, 50_000)]
    assert (
        collect_tuples(find_benchmark_matches(docs, tables.of(ITEMS_SCHEMA, []))) == []
    )
    assert collect_tuples(find_benchmark_matches(documents(tables, []), items)) == []


def test_query_flags_exactly_the_contaminated_documents(spark, data_dir):
    items = [
        text.upper()
        for (text,) in collect_tuples(read_table(spark, data_dir, "benchmark"), "text")
    ]
    texts = collect_dict(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: any(item in text.upper() for item in items)
        for doc_id, text in texts.items()
    }
    assert (
        collect_dict(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected.values())
