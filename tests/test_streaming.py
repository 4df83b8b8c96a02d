"""Test that streaming jobs match their batch results despite late data, restarts and replayed micro-batches."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    articles_payload,
    collect_dict,
    build_hash_chain,
    minutes_after_noon,
    point,
    collect_tuples,
)
from waycairn.operators.dossiers import LookupTables
from waycairn.operators.tracks import track_summaries
from waycairn.plans.audit import AUDIT_OUTBOX, AuditTrail
from waycairn.plans.intake import QUARANTINE, REQUESTS
from waycairn.plans.planning import DOSSIERS
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Table, TableSpec
from waycairn.streaming import audit, events, places, submissions
from waycairn.streaming.sinks import LiveTable


@pytest.fixture
def feed(spark, tables, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes each batch to a Parquet file and restarts the job to process it.

    If ``crash_after`` names a table, the first attempt at the last batch fails right after appending to it,
    forcing the restarted job to replay a batch whose rows are already written.
    """

    def run_batches(job, table, *batches, crash_after=None, **options):
        def run_to_completion():
            job(
                warehouse, RawTables(spark, str(tmp_path)).stream(table), **options
            ).awaitTermination()

        def append_and_crash(self, rows, original_append=Table.append):
            original_append(self, rows)
            if self.spec.name == crash_after:
                raise RuntimeError("crash made up for the test")

        source_dir = Path(tmp_path, f"{table}.parquet")
        source_dir.mkdir()
        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                tables.arrow(table, *rows), source_dir / f"{batch_number}.parquet"
            )
            if crash_after and batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash made up"
                ):
                    patch.setattr(Table, "append", append_and_crash)
                    run_to_completion()
            run_to_completion()

    return run_batches


def event(plan_id, stage, minute, message="{}"):
    return dict(
        topic=f"outing/plan/{plan_id}/{stage}",
        ts=minutes_after_noon(minute),
        message=message,
    )


def test_readiness_recovers_state_and_uses_earliest_event_times(feed, warehouse):
    required = {"pack": ("route", "transport")}
    feed(
        events.track_readiness,
        "stage_events",
        [
            event("a", "route", 9),
            event("b", "request", 0),
            event("", "route", 0),
            event("c", "route/retry", 0),
        ],
        [
            event("a", "transport", 2),
            event("a", "route", -5000),
            event("b", "route", 1),
        ],
        crash_after="plan_readiness",
        required=required,
    )
    assert collect_tuples(events.readiness_table(warehouse, required).read()) == [
        ("a", True, minutes_after_noon(2), []),
        ("b", False, None, ["transport"]),
    ]


def test_health_counts_redeliveries_across_batches_without_double_counting_replays(
    feed, warehouse
):
    duplicate_event = event("a", "route", 1)
    null_event = event("a", "route", 2, None)
    feed(
        events.monitor_stages,
        "stage_events",
        [duplicate_event, null_event, event("a", "route", 3000)],
        [
            duplicate_event,
            duplicate_event,
            null_event,
            event("a", "route", 2, "[]"),
            dict(topic="outing/health", ts=minutes_after_noon(-1)),
        ],
        crash_after="stage_health",
    )
    assert collect_tuples(LiveTable(warehouse, events.STAGE_HEALTH).read()) == [
        (minutes_after_noon(-60), "(malformed)", 1, 1, 0),
        (minutes_after_noon(0), "route", 6, 3, 2),
        (minutes_after_noon(3000), "route", 1, 1, 0),
    ]


def test_each_subscriber_receives_every_matching_row_exactly_once(feed, warehouse):
    subscriptions = {"mapper": ["outing/plan/*/route", "outing/plan/a/*"], "idle": []}
    duplicate_event = event("a", "route", 0, None)
    other_events = [
        event("b", "weather", 1),
        event("b/c", "route", 1),
        event("b", "route\n", 1),
        event("b", "route", 1),
    ]
    feed(
        events.route_to_agents,
        "stage_events",
        [duplicate_event],
        [duplicate_event, *other_events],
        subscriptions=subscriptions,
    )
    deliveries_df = events.read_deliveries(warehouse, "mapper")
    assert collect_tuples(deliveries_df, "plan_id", "message") == [
        ("a", None),
        ("a", None),
        ("b", "{}"),
    ]
    assert events.read_deliveries(warehouse, "idle").count() == 0


def test_late_decisions_are_ordered_by_event_time(feed, warehouse):
    def make_audit_event(event_id, plan_id, action, minute):
        return dict(
            event_id=event_id,
            plan_id=plan_id,
            action=action,
            ts=minutes_after_noon(minute).isoformat(),
        )

    feed(
        audit.track_status,
        "audit_log",
        [
            make_audit_event("1", "a", "approve", 5),
            make_audit_event("2", "b", "approve", 5),
            make_audit_event("3", "c", "share", 5),
        ],
        [
            make_audit_event("4", "a", "reject", 1),
            make_audit_event("5", "a", "share", 9),
            make_audit_event("6", "b", "reject", 5),
        ],
        crash_after="plan_status",
    )
    status_df = LiveTable(warehouse, audit.PLAN_STATUS).read()
    assert collect_tuples(status_df.drop("decided_ts")) == [
        ("a", "approved", "1"),
        ("b", "rejected", "6"),
        ("c", "draft", None),
    ]


def test_hash_chain_appends_each_event_once_without_forking(feed, tables, warehouse):
    late, first, second, existing = tables.rows("audit_log", {}, {}, {}, {})
    (head,) = build_hash_chain([existing])
    AuditTrail(warehouse).adopt(tables("audit_log", head))
    feed(
        audit.start_audit_chain_stream,
        "audit_log",
        [second, first, head],
        [first, late, late],
        crash_after="audit_event",
    )

    columns = ("seq", "event_id", "prev_hash", "hash")
    expected = [
        tuple(entry[name] for name in columns)
        for entry in build_hash_chain([first, second, late], head["hash"])
    ]
    assert collect_tuples(AuditTrail(warehouse).sealed_here(), *columns) == expected


def test_gold_fully_merges_late_responses(feed, warehouse):
    def make_response(run_ts, *titles, **overrides):
        return dict(ingested_at=run_ts, payload=articles_payload(*titles), **overrides)

    feed(
        places.merge_into_gold,
        "place_responses",
        [make_response(RUN_2, "b", "c"), make_response(RUN_2, "x", lat=9.0)],
        [
            make_response(RUN_1, "a", "b"),
            make_response(RUN_3, "refused", status=500),
            make_response(RUN_3),
        ],
        crash_after="gold_place_live",
    )
    assert collect_tuples(LiveTable(warehouse, places.LIVE_GOLD).read()) == [
        ("Hill", 1.0, 2.0, ["a", "b", "c"], RUN_1, RUN_2),
        ("Hill", 9.0, 2.0, ["x"], RUN_2, RUN_2),
    ]


def test_progress_is_published_once_and_reports_failed_stages(feed, tables, warehouse):
    empty_lookups = map(tables, ("service_replies", "weather_days", "geo_features"))
    invalid_request = dict(plan_id="broken", departure_origin=None, end_time=None)
    feed(
        events.publish_progress,
        "plan_requests",
        [dict(plan_id="homeless", departure_origin=point(0, 0))],
        [invalid_request],
        crash_after="stage_event",
        lookups=LookupTables(track_summaries(tables("gpx_files")), *empty_lookups),
    )
    published = collect_dict(
        warehouse.table(events.PUBLISHED_EVENTS).read(), "topic", "message"
    )
    common_stages = ["route", "weather", "access", "culture", "recommend", "compose"]
    stages = {
        "homeless": common_stages,
        "broken": [
            *common_stages,
            "transport_error",
            "recommend_error",
            "compose_warning",
        ],
    }
    assert set(published) == {
        f"outing/plan/{plan}/{stage}" for plan in stages for stage in stages[plan]
    }
    assert all(isinstance(json.loads(message), dict) for message in published.values())
    assert (
        published["outing/plan/homeless/route"]
        == '{"distance_km": 8.79, "source": "straight-line-estimate"}'
    )


def test_compaction_drops_only_superseded_rows(tables, warehouse):
    live_table = LiveTable(
        warehouse,
        TableSpec("score", "name string, score int", key=("name",)),
        compact_every=2,
    )
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("b", 3)]]):
        live_table.upsert(tables.of("name string, score int", rows), batch_id)
    assert collect_tuples(live_table.read()) == [("a", 2), ("b", 3)]
    assert live_table.table.read().count() == 3


def test_each_form_is_planned_or_quarantined_exactly_once_after_crash(
    feed, tables, warehouse
):
    features_df = tables("geo_features", dict(kind="locality", name="Hill"))
    lookups = LookupTables(
        *map(tables, ("gpx_files", "service_replies", "weather_days")), features_df
    )
    feed(
        submissions.plan_submissions,
        "intake_forms",
        [
            dict(form_id=1, form=dict(activity_start="hill")),
            dict(form_id=2, form=dict(start_time="noon")),
        ],
        [
            dict(
                form_id=3,
                form=dict(activity_start="Nowhere"),
                submitted_at=minutes_after_noon(-9000),
            )
        ],
        crash_after="dossier",
        lookups=lookups,
        catalogue=tables("phrases"),
    )
    first_id = "000000000001"
    third_id = "000000000003"
    assert collect_dict(
        warehouse.table(DOSSIERS).read(), "plan_id", "inputs.activity_start.lat"
    ) == {first_id: 40.78, third_id: 0}
    assert collect_tuples(warehouse.table(REQUESTS).read(), "plan_id") == [
        (first_id,),
        (third_id,),
    ]
    assert collect_tuples(warehouse.table(QUARANTINE).read(), "form_id", "error") == [
        (2, "start_time")
    ]
    assert collect_tuples(
        warehouse.table(AUDIT_OUTBOX).read(), "plan_id", "action"
    ) == [
        (plan_id, action)
        for plan_id in (first_id, third_id)
        for action in ("draft_ready", "submit_inputs")
    ]
