"""Tests comparing inverted-index search with dense vector search on synthetic places."""

import random
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    assert_same_rows,
    get_formatted_plan,
    collect_tuples,
)
from waycairn.operators.curation import PLACE_KEY, build_gold_history, place_document
from waycairn.operators.vectors import embeddings, word_search
from waycairn.operators.vectors.text_search import (
    search_history,
    search_places,
    with_last_run,
)
from waycairn.plans.word_index import (
    publish_word_history,
    publish_word_index,
    read_word_history,
    read_word_index,
)

GOLD_SCHEMA = "place string, lat double, lon double, pois array<string>"


def words(rng, count):
    return rng.choices(
        [f"w{rank}" for rank in range(1, 900)],
        [1 / rank for rank in range(1, 900)],
        k=count,
    )


@pytest.mark.parametrize("keep", [5, 40])
def test_word_search_matches_dense_search_with_fewer_candidate_pairs(
    tables, warehouse, keep
):
    rng = random.Random(1)
    places = [(f"p{n}", 1.0, 2.0, words(rng, rng.randint(0, 60))) for n in range(1000)]
    places += [
        ("twin", float(n), 0.0, ["twin peaks", *places[0][3]]) for n in range(500)
    ]
    texts = [" ".join(words(rng, rng.randint(1, 5))) for _ in range(60)]
    texts += ["TWIN", "twin", "twin", "unheard", "?", "", None]
    gold_df = tables.of(GOLD_SCHEMA, places)
    searches_df = tables.of("call_id int, query_text string", list(enumerate(texts)))
    assert publish_word_index(warehouse, gold_df) == len(places)
    index = read_word_index(warehouse)

    actual_df = word_search.search_words(searches_df, index, keep)
    expected_df = search_places(
        searches_df,
        embeddings.embed(gold_df, place_document(), embeddings.DOCUMENT_PREFIX),
        keep,
    )
    assert_same_rows(
        *(
            collect_tuples(df, "call_id", "ord", *PLACE_KEY, "score")
            for df in (actual_df, expected_df)
        )
    )
    assert "Arrow" not in get_formatted_plan(
        actual_df
    ) and "In(slot" in get_formatted_plan(actual_df)
    candidate_count = (
        word_search.find_candidates(
            word_search.weighted_queries(searches_df), index, keep
        )
        .distinct()
        .count()
    )
    assert candidate_count < len(places) * len(texts) * (
        0.3 if keep < word_search.TOP_POSTINGS_PER_LIST else 1
    )


def test_point_in_time_word_search_matches_dense_search(tables, warehouse):
    rng = random.Random(2)
    empty_run = "2024-01-29T06:00:00"
    place_updates = [
        (n, run)
        for n in range(600)
        for run in (RUN_1, RUN_2, RUN_3)
        if rng.random() < 0.6
    ]
    poi_rows = [
        (f"p{n}", 1.0, 2.0, poi, run)
        for n, run in place_updates
        for poi in words(rng, rng.randint(1, 15))
    ]
    # The first duplicate documents change, so later searches need duplicates initially flagged as `spare`.
    poi_rows += [("twin", float(n), 0.0, "twin peaks", RUN_1) for n in range(300)]
    poi_rows += [("twin", float(n), 0.0, "old mill", RUN_2) for n in range(30)]
    silver_df = tables.of(
        "place string, lat double, lon double, poi string, ingested_at string", poi_rows
    )
    runs_df = tables.of(
        "run_ts string", [(run,) for run in (RUN_1, RUN_2, RUN_3, empty_run)]
    )
    texts = [" ".join(words(rng, rng.randint(1, 4))) for _ in range(20)] + [
        "twin",
        "mill",
        "unheard",
        "",
        None,
    ]
    calls = [
        (text, datetime(2024, 1, day, 6, tzinfo=UTC))
        for text in texts
        for day in (1, 8, 15, 16, 22, 30)
    ]
    searches_df = tables.of(
        "call_id int, query_text string, asked_at timestamp",
        [(n, *call) for n, call in enumerate(calls)],
    )
    first_runs = {tuple(poi_key): run for *poi_key, run in reversed(poi_rows)}
    assert publish_word_history(warehouse, silver_df) == len(
        {(poi_key[:3], run) for poi_key, run in first_runs.items()}
    )
    index = read_word_history(warehouse)

    actual_df = word_search.search_word_history(searches_df, index, runs_df)

    versions_df = embeddings.embed(
        build_gold_history(silver_df), place_document(), embeddings.DOCUMENT_PREFIX
    )
    columns = "call_id", "ord", *PLACE_KEY, "score", "pois", "run_ts"
    assert_same_rows(
        collect_tuples(actual_df, *columns),
        collect_tuples(search_history(searches_df, versions_df, runs_df), *columns),
    )
    queries_df = word_search.weighted_queries(
        with_last_run(searches_df.filter("query_text <> ''"), runs_df)
    )
    assert (
        word_search.find_candidates(queries_df, index, 5).distinct().count()
        < 0.3 * queries_df.count() * 900
    )


def common_words(rng):
    return " ".join(f"w{rank}" for rank in rng.sample(range(5, 99), 5))


def test_candidate_count_stays_small_for_common_words(tables, warehouse):
    rng = random.Random(3)
    places = [(f"p{n}", 1.0, 2.0, words(rng, rng.randint(3, 80))) for n in range(3000)]
    searches_df = tables.of(
        "query_text string", [(common_words(rng),) for _ in range(20)]
    )
    publish_word_index(warehouse, tables.of(GOLD_SCHEMA, places))
    candidates_df = word_search.find_candidates(
        word_search.weighted_queries(searches_df), read_word_index(warehouse), 5
    )
    assert 20 * 5 <= candidates_df.distinct().count() < 20 * 40


def test_index_ranks_only_top_weight_bands_and_large_duplicate_groups(
    tables, warehouse, monkeypatch
):
    rng = random.Random(5)
    runs = (RUN_1, RUN_2)
    ranked_row_counts = []
    vocabulary = [f"w{n}" for n in range(20)]
    texts = (
        " ".join(rng.choices(vocabulary, k=rng.randint(10, 90))) for _ in range(2000)
    )
    poi_rows = [
        (f"p{n}", 1.0, 2.0, next(texts), run) for n in range(1000) for run in runs
    ]
    poi_rows += [("twin", float(n), 0.0, "twin peaks", RUN_1) for n in range(40)]

    def spy_top_per_group(df, *args, top_per_group=word_search.top_per_group):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(word_search, "top_per_group", spy_top_per_group)
    silver_df = tables.of(
        "place string, lat double, lon double, poi string, ingested_at string", poi_rows
    )
    publish_word_history(warehouse, silver_df)
    index = read_word_history(warehouse)

    postings = index.postings.collect()
    assert ranked_row_counts[0] == 40 and max(ranked_row_counts) < len(postings) / 4
    spare_places_df = (
        index.postings.filter("spare")
        .select("place_no")
        .distinct()
        .join(index.places, "place_no")
    )
    assert collect_tuples(spare_places_df, "place", "lat") == [
        ("twin", n) for n in range(word_search.TOP_POSTINGS_PER_LIST, 40)
    ]
    by_slot = defaultdict(list)
    by_slot_and_run = defaultdict(list)
    for posting in sorted(postings, key=lambda row: (-row.weight, row.place_no)):
        by_slot[posting.slot].append(posting.place_no)
        by_slot_and_run[posting.slot, posting.valid_from].append(posting.place_no)
    leaders = {
        row.slot: (row.size, set(row.leaders)) for row in index.leaders.collect()
    }
    assert leaders == {
        slot: (len(place_nos), set(place_nos[: word_search.TOP_POSTINGS_PER_LIST]))
        for slot, place_nos in by_slot.items()
    }
    expected_run_leaders = {
        (*key, place_no)
        for key, place_nos in by_slot_and_run.items()
        for place_no in place_nos[: word_search.TOP_POSTINGS_PER_LIST]
    }
    assert (
        set(collect_tuples(index.run_leaders, "slot", "as_of", "place_no"))
        == expected_run_leaders
    )


def test_point_in_time_candidates_are_few_and_independent_of_tile_size(
    tables, warehouse, monkeypatch
):
    rng, runs = random.Random(4), (RUN_1, RUN_2)
    poi_rows = [
        (f"p{n}", 1.0, 2.0, poi, run)
        for n in range(1500)
        for run in runs
        for poi in words(rng, 3 + n % 40)
    ]
    silver_df = tables.of(
        "place string, lat double, lon double, poi string, ingested_at string", poi_rows
    )
    publish_word_history(warehouse, silver_df)
    calls = [
        (common_words(rng), datetime.fromisoformat(f"{run}Z")) for run in runs * 10
    ]
    searches_df = tables.of("query_text string, asked_at timestamp", calls)
    queries_df = word_search.weighted_queries(
        with_last_run(searches_df, tables.of("run_ts string", [(run,) for run in runs]))
    )

    candidates = collect_tuples(
        word_search.find_candidates(
            queries_df, read_word_history(warehouse), 5
        ).distinct()
    )

    assert 20 * 5 <= len(candidates) < 20 * 40
    monkeypatch.setattr(word_search, "_TILE_ROWS", 7)
    assert (
        collect_tuples(
            word_search.find_candidates(
                queries_df, read_word_history(warehouse), 5
            ).distinct()
        )
        == candidates
    )
