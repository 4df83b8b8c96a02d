"""Tests for per-segment Bloom filters and the appends that use them to avoid full table scans."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import inject_append_failure, measure_scans, collect_tuples
from waycairn.sources import key_filters
from waycairn.sources.key_filters import (
    BloomFilteredTable,
    build_bloom_filters,
    merge_bloom_filters,
    prefilter_by_keys,
)
from waycairn.sources.warehouse import TableSpec

NOTES_SPEC = TableSpec("note", "id bigint, text string", key=("id",))


def notes(spark, *range_args):
    return spark.range(*range_args).withColumn("text", lit("note"))


def test_merged_filters_equal_filter_built_from_union(spark):
    hashes_df = spark.range(900).selectExpr(
        "id", "id % 2 AS segment", "64L AS blocks", "xxhash64(id) AS key_hash"
    )
    partial_filters_df = build_bloom_filters(hashes_df.filter("id < 600")).union(
        build_bloom_filters(hashes_df.filter("id >= 400"))
    )
    assert collect_tuples(merge_bloom_filters(partial_filters_df)) == collect_tuples(
        build_bloom_filters(hashes_df)
    )


def test_broadcast_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch
):
    notes_df = notes(spark, 3000)
    keys_df = spark.range(0, 3000, 10).selectExpr("int(id) AS id")
    expected = set(collect_tuples(notes(spark, 0, 3000, 10)))
    assert set(collect_tuples(prefilter_by_keys(notes_df, keys_df))) == expected

    monkeypatch.setattr(key_filters, "_BROADCAST_BLOCKS", 4)
    assert set(collect_tuples(prefilter_by_keys(notes_df, keys_df))) > expected


def test_small_load_scans_only_segments_with_matching_keys(spark, warehouse):
    table = BloomFilteredTable(warehouse, NOTES_SPEC)
    assert table.insert_new(notes(spark, 100_000), load_no=1) == 100_000
    initial_files = set(table.read().inputFiles())
    assert (
        len(table.segments_with(notes(spark, 0, 100_000, 7)))
        == len(initial_files)
        == 20
    )

    incoming_df = notes(spark, 99_998, 100_300).withColumn("id", col("id").cast("int"))
    scanned_files, _ = measure_scans(table.unseen(incoming_df))
    assert 1 <= len(scanned_files & initial_files) <= 3
    assert [
        table.insert_new(incoming_df.union(incoming_df), load_no)
        for load_no in (2, 2, 3)
    ] == [300, 0, 0]
    assert initial_files < set(table.read().inputFiles())
    assert collect_tuples(table.loaded_by(2), "id") == [
        (key,) for key in range(100_000, 100_300)
    ]
    assert collect_tuples(table.rows_with(notes(spark, 5, 300_000, 100_000)), "id") == [
        (5,),
        (100_005,),
    ]


def test_deduplication_is_exact_above_probe_key_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_filters, "MAX_ASKED_KEYS", 10)
    table = BloomFilteredTable(warehouse, NOTES_SPEC)
    assert [
        table.insert_new(notes(spark, end), load_no)
        for load_no, end in enumerate((50, 70))
    ] == [50, 20]


@pytest.mark.parametrize("crash_after", ["note_filter", "note"])
def test_retrying_failed_load_writes_each_row_exactly_once(
    spark, warehouse, crash_after
):
    table = BloomFilteredTable(warehouse, NOTES_SPEC)
    with inject_append_failure(crash_after):
        table.insert_new(notes(spark, 40), load_no=1)
    table.insert_new(notes(spark, 40), load_no=1)
    assert collect_tuples(table.read()) == collect_tuples(notes(spark, 40))
