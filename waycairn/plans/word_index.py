"""Publish and read the current and historical word indexes for gold places."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waycairn.operators.curation import build_gold_history
from waycairn.operators.vectors.word_search import (
    WordIndex,
    build_word_index,
    weighted_places,
    weighted_versions,
)
from waycairn.sources.warehouse import TableSpec, Warehouse

PLACE_WORDS = TableSpec(
    "place_words",
    "place_no bigint, place string, lat double, lon double, weights map<int, double>",
)
POSTINGS = TableSpec(
    "word_posting", "slot int, band int, weight double, place_no bigint, spare boolean"
)
BANDS = TableSpec("word_band", "slot int, band int, size bigint")
TOP_POSTINGS = TableSpec(
    "word_leaders", "slot int, size bigint, top_weight double, leaders array<bigint>"
)

_VALIDITY_COLUMNS = "valid_from bigint, valid_until bigint"
_PAYLOAD_COLUMNS = "pois array<string>, text string, refreshed_at string"
# Table order must match the field order of WordIndex.
_CURRENT_TABLES = (PLACE_WORDS, POSTINGS, BANDS, TOP_POSTINGS)
_HISTORY_TABLES = (
    TableSpec(
        "past_place_words",
        f"{PLACE_WORDS.columns}, {_VALIDITY_COLUMNS}, {_PAYLOAD_COLUMNS}",
    ),
    TableSpec("past_word_posting", f"{POSTINGS.columns}, {_VALIDITY_COLUMNS}"),
    TableSpec("past_word_band", BANDS.columns),
    TableSpec("past_word_leaders", TOP_POSTINGS.columns),
    TableSpec("past_word_run_leaders", "slot int, as_of bigint, place_no bigint"),
)


def publish_word_index(warehouse: Warehouse, gold: DataFrame) -> int:
    """Rebuild the index from ``gold`` and return the place count. Rerun after a failure."""
    return _publish(warehouse, _CURRENT_TABLES, weighted_places(gold))


def publish_word_history(warehouse: Warehouse, silver: DataFrame) -> int:
    """Rebuild the index of all gold row versions and return the version count. Rerun after a failure."""
    return _publish(
        warehouse, _HISTORY_TABLES, weighted_versions(build_gold_history(silver))
    )


def read_word_index(warehouse: Warehouse) -> WordIndex:
    """Read the most recently published word index."""
    return WordIndex(*(warehouse.table(spec).read() for spec in _CURRENT_TABLES))


def read_word_history(warehouse: Warehouse) -> WordIndex:
    """Read the most recently published index of all gold row versions."""
    return WordIndex(*(warehouse.table(spec).read() for spec in _HISTORY_TABLES))


def _publish(
    warehouse: Warehouse, specs: tuple[TableSpec, ...], term_weights: DataFrame
) -> int:
    places_table, *derived_tables = map(warehouse.table, specs)
    row_count = places_table.replace(term_weights)
    for table, df in zip(derived_tables, build_word_index(places_table.read())[1:]):
        table.replace(df)
    return row_count
