"""Tests for warehouse tables, the shared scratch directory, and skew-handling helpers."""

import os
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import get_formatted_plan, collect_tuples
from waycairn.operators.relational import (
    join_lookup,
    top_distinct_per_group,
    top_per_group,
)
from waycairn.plans.audit import AUDIT_EVENT
from waycairn.queries.places import bootstrap_tables
from waycairn.sources import scratch
from waycairn.sources.files import locate
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import KEY_BUCKETS_SETTING, TableSpec, Warehouse

NOTES_SPEC = TableSpec(
    "note", "id int NOT NULL, text string", key=("id",), checks=("length(text) < 9",)
)


@pytest.fixture
def notes(tables):
    return lambda *rows: tables.of("id int, text string", rows)


def test_bootstrap_creates_five_tables_and_preserves_rows_on_rerun(
    spark, small_data_dir
):
    raw = RawTables(spark, small_data_dir)
    assert collect_tuples(bootstrap_tables(spark, small_data_dir)) == [
        (
            "audit_event",
            "event_id,ts,actor,action,plan_id,payload,prev_hash,hash",
            raw.read("audit_log").count(),
        ),
        (
            "bronze_place_raw",
            "place,lat,lon,source,status,payload,ingested_at",
            raw.read("place_responses").count(),
        ),
        ("gold_place", "place,lat,lon,pois", 0),
        ("place_facts", "id,vector,place,lat,lon,pois,text,refreshed_at", 0),
        ("silver_place_poi", "place,lat,lon,poi,source,ingested_at", 0),
    ]


def test_columns_are_matched_by_name(tables, warehouse):
    table = warehouse.table(NOTES_SPEC)
    assert (
        table.append(tables.of("other int, text string, id int", [(0, "a", 1)] * 2))
        == 2
    )
    assert collect_tuples(table.read()) == [(1, "a"), (1, "a")]


def test_append_rejects_audit_rows_with_null_or_missing_required_columns(
    tables, warehouse
):
    table = warehouse.table(AUDIT_EVENT)
    with pytest.raises(Exception, match="actor IS NOT NULL"):
        table.append(tables("audit_log", {}, dict(actor=None)))
    with pytest.raises(Exception, match="plan_id"):
        table.append(tables("audit_log", {}).drop("plan_id"))
    assert table.read().count() == 0


def test_insert_new_and_upsert_are_idempotent(notes, warehouse):
    table = warehouse.table(NOTES_SPEC)
    assert [table.insert_new(notes((1, "a"), (2, "b"))) for _ in range(2)] == [2, 0]
    for _ in range(2):
        table.upsert(notes((2, "new"), (3, "c")))
    assert collect_tuples(table.read()) == [(1, "a"), (2, "new"), (3, "c")]
    assert len(table.superseded_folders()) == 2


def test_upsert_of_new_keys_does_not_rewrite_files(notes, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.upsert(notes((1, "a")))
    files_before = set(table.read().inputFiles())
    table.upsert(notes((2, "b")))
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert files_before < set(table.read().inputFiles())


def test_upsert_rewrites_only_the_bucket_of_a_matched_key(spark, notes, warehouse):
    spec = replace(NOTES_SPEC, bucketed=True)
    table = warehouse.table(spec)
    expected = dict.fromkeys(range(100), "old")
    table.upsert(notes(*expected.items()))
    files_before = set(table.read().inputFiles())

    assert table.upsert(notes((7, "new"), (200, "added"))) == 2

    [rewritten_dir] = {
        os.path.dirname(path) for path in files_before - set(table.read().inputFiles())
    }
    assert [os.path.basename(folder) for folder in table.superseded_folders()] == [
        os.path.basename(rewritten_dir)
    ]
    table.upsert(notes(*((key, "later") for key in range(300, 340))))
    table.upsert(notes((7, "newer")), keys=notes((7, ""), (8, "")))
    expected |= {7: "newer", 200: "added", **dict.fromkeys(range(300, 340), "later")}
    del expected[8]
    reopened = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.location
    ).table(spec)
    assert (
        collect_tuples(table.read())
        == collect_tuples(reopened.read())
        == sorted(expected.items())
    )


def test_small_upsert_rewrites_few_files_of_a_large_table(spark, warehouse):
    table = warehouse.table(replace(NOTES_SPEC, bucketed=True))
    table.upsert(spark.range(20_000).selectExpr("id", "'old' AS text"))
    files_before = set(table.read().inputFiles())

    table.upsert(spark.range(19_970, 20_500).selectExpr("id", "'new' AS text"))

    files_after = set(table.read().inputFiles())
    assert len(files_before - files_after) <= 30 < len(files_before) / 4
    assert len(files_after - files_before) < 40
    assert collect_tuples(table.read()) == [
        (key, "old" if key < 19_970 else "new") for key in range(20_500)
    ]


def test_upsert_supports_an_increased_bucket_count(spark, notes, warehouse):
    spec = replace(NOTES_SPEC, bucketed=True)
    session = spark.newSession()
    session.conf.set(KEY_BUCKETS_SETTING, "13")
    warehouse.table(spec).upsert(notes(*((key, "old") for key in range(30))))
    table = Warehouse(session, warehouse.namespace).table(spec)
    table.upsert(session.range(20, 60).selectExpr("int(id)", "'new' AS text"))
    assert collect_tuples(table.read()) == [
        (key, "old" if key < 20 else "new") for key in range(60)
    ]


def test_failed_or_skipped_replace_preserves_rows_across_catalogs(
    spark, notes, warehouse
):
    table = warehouse.table(NOTES_SPEC)
    table.replace(notes((1, "kept")))
    with pytest.raises(Exception, match="refuses"):
        table.replace(notes((2, "far too long")))
    assert table.replace(notes(), unless_empty=True) == 0

    reopened = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.location
    ).table(NOTES_SPEC)
    assert (
        collect_tuples(table.read()) == collect_tuples(reopened.read()) == [(1, "kept")]
    )
    assert table.replace(notes()) == table.read().count() == 0


def test_replace_applies_the_declared_schema(tables, notes, warehouse):
    warehouse.table(TableSpec("note", "id int, obsolete date")).append(
        tables.of("id int, obsolete date", [(1, None)])
    )
    table = warehouse.table(NOTES_SPEC)
    table.replace(notes((2, "b")))
    assert (table.read().columns, collect_tuples(table.read())) == (
        ["id", "text"],
        [(2, "b")],
    )


def test_new_catalog_discovers_existing_partitions(spark, notes, warehouse):
    spec = replace(NOTES_SPEC, partition_by="text")
    warehouse.table(spec).append(notes((1, "old")))
    warehouse.table(spec).replace(notes((2, "06:00")))
    warehouse.table(spec).append(notes((3, "b")))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert collect_tuples(reopened.table(spec).read()) == [(2, "06:00"), (3, "b")]


def test_namespace_must_be_a_valid_identifier(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "a; DROP TABLE b")


def test_staging_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark, notes):
    def get_first_file_path(df):
        return df.inputFiles()[0].removeprefix("file://")

    outer_path = get_first_file_path(scratch.staged(notes((1, "a"))))
    with scratch.staging_scope(spark):
        inner_path = get_first_file_path(scratch.staged(notes((2, "b"))))
    assert outer_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (os.path.exists(outer_path), os.path.exists(inner_path)) == (True, False)


def test_data_staged_outside_a_scope_is_marked_for_deletion_on_exit(spark, notes):
    staging_dir = (
        scratch.staged(notes((1, "a"))).inputFiles()[0].rpartition("/rows/")[0]
    )
    fs, path = locate(spark, staging_dir.removeprefix("file://"))
    assert fs.cancelDeleteOnExit(path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_aqe_splits_skewed_partitions_for_join_lookup_but_not_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ids_df = session.range(0, 90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 90_000
        return "skew=true" in get_formatted_plan(joined_df)

    assert uses_skew_join(join_lookup(skewed_df, key_counts_df, {"key": col("key")}))
    assert not uses_skew_join(skewed_df.join(key_counts_df, "key", "left"))


@pytest.mark.parametrize("top", [top_per_group, top_distinct_per_group])
def test_top_rows_are_limited_before_the_shuffle(notes, top):
    assert "Partial" in get_formatted_plan(
        top(notes((1, "a"), (2, "a")), ["text"], ["id"], 1)
    )
