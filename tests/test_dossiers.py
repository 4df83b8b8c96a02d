"""Test the plan lifecycle in one warehouse: drafts, narratives, decisions, reports and the audit trail."""

import json

import pytest
from pyspark.sql.functions import col

from tests.support import (
    collect_dict,
    get_formatted_plan,
    minutes_after_noon,
    point,
    collect_tuples,
)
from waycairn.operators.audit.verify import reconcile, verify
from waycairn.operators.dossiers import LookupTables
from waycairn.operators.tracks import get_referenced_summaries
from waycairn.plans import planning, review
from waycairn.plans.audit import AUDIT_OUTBOX, AuditTrail
from waycairn.queries.planning import forecast_lookup, seasonal_baseline


def decision(plan_id, action, offset_minutes, note=None):
    message = json.dumps({"decision": action, "note": note})
    return dict(
        topic=f"outing/plan/{plan_id}/hitl_decision",
        message=message,
        ts=minutes_after_noon(offset_minutes),
    )


@pytest.fixture
def lookups(tables):
    tags = {"extract": "Built long ago.", "url": "https://example.org/b"}
    article = dict(kind="article", name="Old Bridge", tags=tags)
    return LookupTables(
        tracks=tables("gpx_files"),
        service_replies=tables("service_replies"),
        weather_days=tables("weather_days", dict(temp_max_c=31.0, rain_prob_pct=10.0)),
        geo_features=tables(
            "geo_features", article, dict(kind="locality", elevation_m=1800.5)
        ),
        sightings=tables("sightings", dict(species="Pinus nigra")),
    )


def test_plan_lifecycle_from_request_to_audited_report(tables, warehouse, lookups):
    requests_df = tables(
        "plan_requests",
        dict(lang="de"),
        dict(activity_start=point(0, 0)),
        dict(end_time=None),
    )
    for _ in range(2):
        dossiers_df = planning.plan_requests(
            warehouse, requests_df, lookups, tables("phrases")
        )
    matched, unmatched, no_end_time = dossiers_df.orderBy("plan_id").collect()
    assert (matched.weather.altitude_m, matched.place_facts.species) == (
        1800,
        ["Pinus nigra"],
    )
    assert (unmatched.weather.source, unmatched.place_facts.pois, unmatched.status) == (
        "none",
        [],
        "draft",
    )
    assert (
        no_end_time.recommendation.checklist,
        len(no_end_time.recommendation.rationale),
    ) == ([], 1)

    # Stub the language model with a function that echoes the first line of the facts.
    def echo_model(instruction, facts):
        return f"{'German' in instruction}: {facts.splitlines()[0]}"

    assert collect_dict(
        planning.write_narratives(warehouse, {"parrot": echo_model}),
        "plan_id",
        "narrative",
    ) == {
        "p0": "True: History and context: Built long ago.",
        "p1": "",
        "p2": "False: History and context: Built long ago.",
    }

    decisions = [
        decision("p0", "approve", 1),
        decision("p1", "approve", 1),
        decision("p1", "reject", 2),
    ]
    review.apply_decisions(warehouse, requests_df, tables("stage_events", *decisions))
    for _ in range(2):
        review.write_reports(warehouse, tables("phrases"))
    report = review.read_report(warehouse, "p0").collect()
    sections = "header summary weather checklist safety access narrative sources advisory".split()
    assert list(dict.fromkeys(line.section for line in report)) == sections
    assert [line.line_no for line in report] == list(range(1, len(report) + 1))
    assert all(line.content in line.printed and line.printed for line in report)
    assert all(
        text in "".join(line.printed for line in report)
        for text in ("0 m of ascent", "31.0 °C", "1800 m")
    )
    assert collect_tuples(
        review.reviewed_dossiers(warehouse),
        "plan_id",
        "status",
        col("pdf_path").isNotNull(),
    ) == [
        ("p0", "approved", True),
        ("p1", "rejected", True),
        ("p2", "draft", False),
    ]

    trail = AuditTrail(warehouse)
    assert trail.seal() == 8
    action_counts = collect_dict(
        trail.table.read().groupBy("action").count(), "action", "count"
    )
    assert action_counts == {
        "draft_ready": 3,
        "approve": 2,
        "reject": 1,
        "pdf_generated": 2,
    }
    assert set(
        collect_tuples(verify(trail.table.read()), "hash_ok", "link_ok", "forked")
    ) == {(True, True, False)}


def test_decisions_are_deduplicated_and_applied_in_event_time_order(tables, warehouse):
    plans_df = tables("plan_requests", {}, {})
    newer = [
        decision("p0", "approve", 5),
        decision("p0", "approve", 5),
        decision("p0", "share", 6, "look"),
    ]
    invalid = [
        decision("p9", "approve", 1),
        decision("p1", "APPROVE", 1),
        {**decision("p1", "", 1), "message": None},
    ]
    for batch in (newer, [decision("p0", "reject", 1), *invalid], newer + invalid):
        status_df = review.apply_decisions(
            warehouse, plans_df, tables("stage_events", *batch)
        )

    assert collect_tuples(status_df) == [
        ("p0", "approved", minutes_after_noon(5), 3, 1, "share", "look"),
        ("p1", "draft", None, 0, 0, None, None),
    ]
    validation_errors = collect_tuples(
        warehouse.table(review.INVALID_DECISIONS).read(), "problem"
    )
    assert validation_errors == [
        ("unknown decision",),
        ("unknown plan",),
        ("unreadable message",),
    ]
    assert collect_tuples(warehouse.table(review.REPORT_QUEUE).read(), "plan_id") == [
        ("p0",)
    ]
    assert collect_tuples(warehouse.table(AUDIT_OUTBOX).read(), "action", "actor") == [
        (action, review.DECISION_ACTOR) for action in ("approve", "reject", "share")
    ]


def test_reapproval_after_change_generates_new_full_report(tables, warehouse, lookups):
    requests_df = tables("plan_requests", {})
    phrases_df = tables("phrases", dict(text_key="hiking", texts={"en": "A walk"}))
    planning.plan_requests(warehouse, requests_df, lookups, phrases_df)

    def run_review(*decisions):
        review.apply_decisions(
            warehouse, requests_df, tables("stage_events", *decisions)
        )
        review.write_reports(warehouse, phrases_df)

    run_review(decision("p0", "approve", 1))
    # Stub the language model with a synthetic response.
    planning.write_narratives(warehouse, {"model": lambda *_: "A new story."})
    for _ in range(2):
        run_review(decision("p0", "reject", 2), decision("p0", "approve", 3))

    first, second = review.numbered_reports(warehouse).orderBy("approval_no").collect()
    assert (first.is_current, second.is_current) == (False, True)
    assert [line.content for line in second.lines if line not in first.lines] == [
        "A new story."
    ]
    assert [line.section for line in second.lines].count("advisory") == 1
    assert (
        review.read_report(warehouse, "p0").drop("plan_id", "line_no").collect()
        == second.lines
    )
    assert "A walk" in second.lines[0].printed
    assert second.access_text == "(uncertain) none_found [OpenStreetMap]"
    assert any(second.access_text in line.printed for line in second.lines)
    assert collect_tuples(
        review.reviewed_dossiers(warehouse), "reports", "pdf_path"
    ) == [(2, second.pdf_path)]

    outbox_df = warehouse.table(AUDIT_OUTBOX).read()
    audited_paths = [
        json.loads(event.payload)["pdf_path"]
        for event in outbox_df.filter("action = 'pdf_generated'").collect()
    ]
    assert sorted(audited_paths) == sorted([first.pdf_path, second.pdf_path])
    assert ("reported",) not in collect_tuples(
        reconcile(requests_df, outbox_df, tables("stage_events")), "check_name"
    )


def test_each_modification_creates_a_revision_including_late_arrivals(
    tables, warehouse, lookups
):
    requests_df = tables(
        "plan_requests",
        dict(submitted_at=minutes_after_noon(-30_000), other_characteristics="dog"),
        {},
    )
    original_dossiers = collect_tuples(
        planning.plan_requests(warehouse, requests_df, lookups, tables("phrases"))
    )
    newer = [
        decision("p0", "modify", 1, " shorter"),
        decision("p0", "modify", 2, ""),
        decision("p1", "approve", 1),
    ]

    for batch in (newer, [*newer, *newer, decision("p0", "modify", -20_000, "flat")]):
        decisions_df = review.valid_decisions(
            requests_df, tables("stage_events", *batch)
        )
        revisions_df = planning.rebuild_modified(
            warehouse, requests_df, decisions_df, lookups, tables("phrases")
        )

    columns = (
        "plan_id",
        "revision",
        "inputs.other_characteristics",
        "weather.tier",
        "weather.temp_max_c",
    )
    assert collect_tuples(revisions_df, *columns) == [
        ("p0", 1, "dog; flat", "baseline", None),
        ("p0", 2, "dog; flat;  shorter", "national", 31.0),
        ("p0", 3, "dog; flat;  shorter", "national", 31.0),
    ]
    stored_files = set(revisions_df.inputFiles())
    rerun_df = planning.rebuild_modified(
        warehouse, requests_df, decisions_df, lookups, tables("phrases")
    )
    assert set(rerun_df.inputFiles()) == stored_files
    assert (
        collect_tuples(warehouse.table(planning.DOSSIERS).read()) == original_dossiers
    )
    assert collect_tuples(warehouse.table(AUDIT_OUTBOX).read(), "plan_id") == [
        ("p0",)
    ] * 4 + [("p1",)]


def test_provider_filter_is_pushed_down_to_weather_scan(spark, small_data_dir):
    assert "EqualTo(provider,archive)" in get_formatted_plan(
        seasonal_baseline(spark, small_data_dir)
    )
    assert "In(provider, [forecast,national])" in get_formatted_plan(
        forecast_lookup(spark, small_data_dir)
    )
