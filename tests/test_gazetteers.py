"""Test gazetteer and outbox data skipping for batches of forms, and fuzzy matching for streamed forms."""

import random

from pyspark.sql.functions import col, current_timestamp, lit, struct

from tests.support import (
    collect_dict,
    gpx,
    measure_scans,
    override_spark_conf,
    collect_tuples,
)
from waycairn.operators import intake
from waycairn.operators.gazetteers import SortedGazetteer
from waycairn.operators.tracks import track_summaries
from waycairn.plans import audit
from waycairn.queries.streams import stream_submissions_with_fuzzy_matching
from waycairn.sources.warehouse import Table

SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": "100"}


def test_small_batch_prunes_gazetteer_scan_and_matches_full_scan(spark, tables):
    rng = random.Random(3)
    towns = [
        dict(
            kind="locality",
            name=f"Town {i % 3000}",
            lat=rng.uniform(-80, 80),
            lon=rng.uniform(-180, 180),
        )
        for i in range(4000)
    ]
    towns.append(dict(kind="locality", name="Dateline", lat=-16.5, lon=179.99))
    features_df = tables("geo_features", *towns)
    summaries_df = track_summaries(
        tables("gpx_files", dict(gpx_xml=gpx([(-16.5, -179.99), (-16.9, -179.9)])))
    )
    forms_df = tables(
        "intake_forms",
        dict(
            form=dict(
                departure_origin=" town 7 ",
                activity_start="TOWN 2500",
                activity_end="Nowhere",
            )
        ),
        dict(form={}, gpx_path="t0.gpx"),
    )
    fields_df = intake.with_fields(forms_df)
    with override_spark_conf(spark, SMALL_FILES_CONF):
        gazetteer = SortedGazetteer(features_df)

    name_matches_df = gazetteer.named_in(fields_df)
    nearby_df = gazetteer.around(summaries_df)

    assert (
        measure_scans(name_matches_df)[1] <= 700 and measure_scans(nearby_df)[1] <= 400
    )
    geocoded_df = intake.locate(
        fields_df,
        name_matches_df,
        intake.label_track_endpoints(summaries_df, nearby_df),
    )
    assert collect_tuples(geocoded_df) == collect_tuples(
        intake.locate(
            fields_df,
            features_df,
            intake.label_track_endpoints(summaries_df, features_df),
        )
    )
    assert collect_tuples(
        geocoded_df, "form_id", "start_from", "activity_start.label"
    ) == [
        (0, "gazetteer", "TOWN 2500"),
        (1, "track", "Dateline"),
    ]


def test_audit_record_prunes_outbox_scan_by_plan_id_range(
    spark, warehouse, monkeypatch
):
    def record_events(start, end):
        plans_df = spark.range(start, end, numPartitions=1).select(
            intake.derive_plan_id(col("id")).alias("plan_id")
        )
        return audit.record(
            warehouse,
            plans_df,
            "user",
            lit("seen"),
            current_timestamp(),
            struct("plan_id"),
        )

    assert [record_events(start, start + 100) for start in (0, 100, 200)] == [100] * 3
    rows_read = []

    def spy_append(table, df, original_append=Table.append):
        rows_read.append(measure_scans(df)[1])
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", spy_append)
    assert [record_events(290, 310), record_events(0, 310), record_events(0, 0)] == [
        10,
        0,
        0,
    ]
    assert rows_read[0] == 100


def test_stream_fuzzy_matches_misspelt_place_to_closest_name(spark, raw_folder):
    def make_form(place_name):
        return dict(form=dict(activity_start=place_name, activity_end=place_name))

    input_dir = raw_folder(
        intake_forms=[
            make_form("Peñalara"),
            make_form("penalra"),
            make_form("Somewhere else"),
        ],
        geo_features=[
            dict(kind="locality", name="Peñalara"),
            dict(kind="article", name="Glacial Lake"),
        ],
    )
    plans_df = stream_submissions_with_fuzzy_matching(spark, input_dir)
    assert collect_dict(plans_df, "start_label", "pois") == {
        "Peñalara": "Glacial Lake",
        "penalra": "Glacial Lake",
        "Somewhere else": "",
    }
