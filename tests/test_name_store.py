"""Tests for the stored gazetteer against brute-force edit distance. Names and misspellings are synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import Row
from pyspark.sql.functions import col

from tests.support import inject_append_failure, measure_scans, collect_tuples
from tests.test_spelling import brute_force_best_entries
from waycairn.plans.name_store import POSTINGS, NameStore

ENTRIES_SCHEMA = (
    "feature_id long, name string, lat double, lon double, importance double"
)
Entry = Row("feature_id", "name", "lat", "lon", "importance")


def gazetteer(count):
    rng = random.Random(3)
    names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 11)))
        + " hill" * (i % 3 == 0)
        for i in range(count)
    ]
    return [
        Entry(i, name, i / 100, 2.0, rng.choice([None, 0.1, 0.5]))
        for i, name in enumerate(names)
    ]


def geocode_texts(store, tables, texts):
    geocoded_df = store.locate(
        tables.of("n int, text string", list(enumerate(texts))), col("text"), "found"
    )
    return [row[1:] for row in collect_tuples(geocoded_df, "n", "found.*")]


def test_lookups_match_brute_force_after_overlapping_and_failed_loads(
    tables, warehouse
):
    entries, store = gazetteer(300), NameStore(warehouse)
    entries += [
        Entry(300 + i, entries[0].name.upper(), 9.0, 9.0, i / 100) for i in range(150)
    ]
    entries += [
        Entry(500, None, 1.0, 1.0, 1.0),
        Entry(501, "?!", 1.0, 1.0, 1.0),
        Entry(502, "Éze", 1.0, 1.0, None),
    ]
    texts = [
        text
        for entry in entries[:300:9]
        for text in (entry.name, entry.name[1:], f"x{entry.name}y")
    ]
    texts += ["eze", "", "?!", "nowhere at all"]
    first_batch_df = tables.of(ENTRIES_SCHEMA, entries[:200])
    second_batch_df = tables.of(ENTRIES_SCHEMA, entries[100:] * 2)

    assert store.load(first_batch_df, 1) == 200
    with inject_append_failure(POSTINGS.name):
        store.load(second_batch_df, 2)
    assert geocode_texts(store, tables, texts) == brute_force_best_entries(
        texts, entries[:200]
    )
    assert (store.load(second_batch_df, 2), store.load(second_batch_df, 3)) == (102, 0)
    assert geocode_texts(
        NameStore(warehouse), tables, texts
    ) == brute_force_best_entries(texts, entries)


def test_fuzzy_lookup_scans_few_segments(tables, warehouse):
    entries = gazetteer(8_000)
    store = NameStore(warehouse)
    assert geocode_texts(store, tables, ["hill", None]) == [(None, None, 0, 0)] * 2
    store.load(tables.of(ENTRIES_SCHEMA, entries), 1)
    name = next(entry.name for entry in entries if len(entry.name) == 5)

    fuzzy_matches_df = store.within_edits(
        tables.of("typed string", [(name[:4] + "0",)])
    )
    entry_df = store.entries_for(tables.of("spelling string", [(name,)]))

    assert (name, 1) in collect_tuples(fuzzy_matches_df, "spelling", "edits")
    for df, table in (
        (fuzzy_matches_df, store.postings.table),
        (entry_df, store.entries.table),
    ):
        scanned_files = [
            path for path in measure_scans(df)[0] if f"/{table.spec.name}/" in path
        ]
        assert 0 < len(scanned_files) <= len(table.read().inputFiles()) / 4
