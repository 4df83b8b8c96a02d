"""Tests for fuzzy geocoding against brute-force pairwise edit distances. All misspellings are synthetic."""

import random
import unicodedata

from pyspark.sql.functions import col

from tests.support import collect_dict, get_formatted_plan, collect_tuples
from waycairn.operators import intake
from waycairn.operators.spelling import NameIndex, folded
from waycairn.plans.intake import accept_forms
from waycairn.queries.intake import rescued_place_names
from waycairn.sources.raw import RawTables


def normalize_text(text):
    chars = [
        (char, unicodedata.category(char)[0])
        for char in unicodedata.normalize("NFD", text.lower())
    ]
    return " ".join(
        "".join(
            char if category in "LN" else " "
            for char, category in chars
            if category != "M"
        ).split()
    )


def bounded_edit_distance(query, candidate):
    """Return the Levenshtein distance, or None if either string is empty or the edit limit is exceeded."""
    max_edits = min(len(query) // 3, 2)
    if not (query and candidate) or abs(len(query) - len(candidate)) > max_edits:
        return None
    costs = list(range(len(candidate) + 1))
    for i, query_char in enumerate(query, 1):
        prev_costs, costs = costs, [i]
        for j, candidate_char in enumerate(candidate):
            costs.append(
                min(
                    prev_costs[j] + (query_char != candidate_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1] if costs[-1] <= max_edits else None


def brute_force_best_entries(texts, entries):
    normalized_entries = [
        (normalize_text(entry.name or ""), entry) for entry in entries
    ]

    def find_best_match(query):
        matches = [
            (edits, entry)
            for name, entry in normalized_entries
            if (edits := bounded_edit_distance(query, name)) is not None
        ]
        matches.sort(
            key=lambda hit: (
                hit[0],
                hit[1].importance is None,
                -(hit[1].importance or 0),
                hit[1].feature_id,
            )
        )
        return next(
            (
                (entry.feature_id, edits, entry.lat, entry.lon)
                for edits, entry in matches
            ),
            (None, None, 0, 0),
        )

    return [find_best_match(normalize_text(text)) for text in texts]


def build_name_index(tables, *entries):
    rows = (
        dict(kind="locality") | (entry if isinstance(entry, dict) else dict(name=entry))
        for entry in entries
    )
    return NameIndex(intake.get_gazetteer_entries(tables("geo_features", *rows)))


def test_text_normalization_matches_python_reference(tables):
    texts = [
        "  Col d'Éze, NORTH ",
        "İzmir",
        "ΟΔΟΣ Άνω",
        "Łódź",
        "Straße",
        "한국",
        "x́²_𝒜",
        "?!",
        "",
    ]
    normalized_df = tables.of(
        "text string", [(text,) for text in [*texts, None]]
    ).withColumn("bare", folded(col("text")))
    assert collect_dict(normalized_df, "text", "bare") == {None: None} | {
        text: normalize_text(text) for text in texts
    }


def test_name_index_matches_brute_force_without_cross_join(tables):
    rng, alphabet = random.Random(4), "abλ山𝒜"

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]

    names = {
        "".join(rng.choices(alphabet, k=rng.choice([*range(1, 10), 63, 66])))
        for _ in range(250)
    }
    names |= {"a" * 7 + "".join(rng.choices(alphabet, k=3)) for _ in range(200)}
    texts = {
        text
        for name in sorted(names)
        for text in (
            apply_random_edit(name),
            apply_random_edit(apply_random_edit(name)),
        )
    } - {""}

    matches_df = build_name_index(tables, *names).within_edits(
        tables.of("typed string", [(text,) for text in texts])
    )
    pairs = [
        (text, name, bounded_edit_distance(text, name))
        for text in texts
        for name in names
    ]
    assert collect_tuples(matches_df) == sorted(
        pair for pair in pairs if pair[2] is not None
    )
    assert "key_salt" in get_formatted_plan(matches_df)
    assert "Cartesian" not in get_formatted_plan(
        matches_df
    ) and "NestedLoop" not in get_formatted_plan(matches_df)


def test_ranks_by_edit_distance_before_importance_and_matches_short_texts_exactly(
    tables,
):
    index = build_name_index(
        tables,
        dict(name="Peñalara", importance=0.1),
        dict(name="Penalura", importance=0.9),
        dict(name="PEÑALARA"),
        dict(name="Penalura", importance=0.9),
        dict(name="Penalora", lat=None),
        *("Aa", "Ulm", "…", None, "lake " * 5000),
    )
    expected = {
        "penalara!": (0, 0),
        "Penalora": (1, 1),
        "Pnlara": (0, 2),
        "Pnlar": None,
        "aa": (5, 0),
        "Ab": None,
    }
    expected |= {
        "Olm": (6, 1),
        "…": None,
        "": None,
        None: None,
        "lake " * 4999 + "like": (9, 1),
    }
    actual = index.locate(
        tables.of("text string", [(text,) for text in expected] * 2), col("text"), "hit"
    ).collect()

    assert len(actual) == 2 * len(expected)
    for text, hit in actual:
        assert tuple(hit) == (
            (*expected[text], 40.78, -3.96) if expected[text] else (None, None, 0, 0)
        )


def test_intake_resolves_misspelled_place_with_name_index(tables, warehouse):
    entries = dict(kind="locality", name="Cercedilla"), dict(
        kind="locality", name="Ávila", lat=1
    )
    features_df = tables("geo_features", *entries)
    forms_df = tables(
        "intake_forms",
        dict(form=dict(activity_start="Cercedila", activity_end="ávila")),
    )
    accepted_df = accept_forms(
        warehouse, forms_df, features_df, tables("gpx_files"), NameIndex(features_df)
    )
    assert collect_tuples(
        accepted_df,
        "activity_start.lat",
        "activity_start.label",
        "activity_end.lat",
        "resolved",
    ) == [(40.78, "Cercedila", 1, True)]


def test_fuzzy_geocoding_matches_brute_force_for_stored_names(spark, data_dir):
    entries = intake.get_gazetteer_entries(
        RawTables(spark, data_dir).read("geo_features")
    ).collect()
    actual = collect_tuples(rescued_place_names(spark, data_dir))
    assert [row[2:] for row in actual] == brute_force_best_entries(
        [row[0] for row in actual], entries
    )
    assert any(row[2] for row in actual)
