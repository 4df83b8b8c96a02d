"""Test streams with timers and watermarks: bounded state, late events, restarts and replayed batches."""

import json
import random
from datetime import timedelta

from tests.support import NOON, collect_dict, inject_append_failure, collect_tuples
from waycairn.operators import deadlines
from waycairn.streaming import stalls
from waycairn.streaming.composer import DossierComposer
from waycairn.streaming.stalls import StallMonitor

ALL_PARTS = list(deadlines.PART_SCHEMAS)


def at(offset_seconds):
    return NOON + timedelta(seconds=offset_seconds)


def event(plan_id, stage, offset_seconds, message="{}"):
    return dict(
        topic=f"outing/plan/{plan_id}/{stage}", ts=at(offset_seconds), message=message
    )


def make_out_of_order_batches():
    """Generate two event batches, with about 20% of events in the wrong batch and a third skewed to one plan."""
    rng, batches = random.Random(1), ([], [])
    for plan_no in [*range(60), *[29] * 30]:
        for stage in rng.choices(["request", "request", "compose", *ALL_PARTS], k=14):
            message = rng.choice(
                [
                    "[]",
                    None,
                    *[json.dumps(dict.fromkeys(["count", "flags"], rng.randrange(9)))]
                    * 8,
                ]
            )
            offset_seconds = plan_no * 9 + rng.randrange(
                9 if stage == "request" else 75
            )
            batches[(offset_seconds > 300) != (rng.random() < 0.2)].append(
                event(f"p{plan_no}", stage, offset_seconds, message)
            )
    return batches


def count_state_rows(query):
    query.awaitTermination()
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_stalled_plan_is_reported_once_and_state_retains_only_open_plans(
    warehouse, land
):
    def make_monitor():
        return StallMonitor(warehouse, limit_seconds=10, patience_seconds=5)

    first_batch = [
        event("done", "request", 0),
        event("done", "compose", 10),
        event("stuck", "route", 1),
    ]
    first_batch += [
        event("slow mail", "request", 2),
        event("unknown", "route", 0),
        event("other", "transport", 0),
    ]
    assert (
        count_state_rows(make_monitor().watch(land("stage_events", *first_batch))) == 2
    )
    assert make_monitor().reports.read().isEmpty()

    second_batch = (
        event("stuck", "access", 11),
        event("stuck", "compose", 12),
        event("last", "route", 99),
    )
    stream = land("stage_events", *second_batch)
    with inject_append_failure("stall_report"):
        make_monitor().watch(stream).awaitTermination()
    assert count_state_rows(make_monitor().watch(stream)) == 1
    expected_reports = {
        "slow mail": ALL_PARTS,
        "stuck": ["culture", "recommend", "weather"],
    }
    assert (
        collect_dict(make_monitor().reports.read(), "plan_id", "waiting_for")
        == expected_reports
    )

    late_stream = land(
        "stage_events",
        event("slow mail", "compose", 3),
        *[event("stuck", "request", 0)] * 2,
    )
    assert count_state_rows(make_monitor().watch(late_stream)) == 1
    make_monitor().finish()
    assert collect_tuples(make_monitor().late_steps.read(), "plan_id", "stage") == [
        ("slow mail", "compose"),
        ("stuck", "request"),
    ]
    assert collect_tuples(make_monitor().reports.read(), "plan_id") == [
        ("last",),
        ("slow mail",),
        ("stuck",),
    ]
    all_but_route = ["access", "culture", "recommend", "weather"]
    assert collect_tuples(make_monitor().stalled()) == [
        ("last", at(99), at(99), all_but_route, 0, None),
        ("stuck", at(0), at(1), all_but_route, 2, at(12)),
    ]


def test_plans_share_state_shards_but_are_evicted_individually(
    warehouse, land, monkeypatch
):
    monitor = StallMonitor(warehouse, limit_seconds=1000, patience_seconds=0)
    plan_numbers = range(900)
    request_stream = land(
        "stage_events",
        *(event(f"p{plan_no}", "request", plan_no) for plan_no in plan_numbers),
    )
    assert 0 < count_state_rows(monitor.watch(request_stream)) < len(plan_numbers) / 5

    # A restarted stream must keep its original shard assignment to find each plan's state.
    monkeypatch.setattr(stalls, "_SHARDS_PER_PARTITION", 3)
    second_batch = [
        event(f"p{plan_no}", "compose", plan_no + 1) for plan_no in plan_numbers[::2]
    ] + [event("p899", "route", 1450)]
    monitor.watch(land("stage_events", *second_batch)).awaitTermination()
    expected_outcomes = {
        f"p{plan_no}": plan_no % 2 == 1
        for plan_no in plan_numbers
        if plan_no % 2 == 0 or plan_no < 450
    }
    assert collect_tuples(
        monitor.journal.results.table.read(), "plan_id", "stalled"
    ) == sorted(expected_outcomes.items())
    assert collect_tuples(monitor.reports.read(), "plan_id") == sorted(
        (f"p{plan_no}",) for plan_no in plan_numbers[1:450:2]
    )
    assert monitor.late_steps.read().isEmpty()


def test_late_steps_are_detected_despite_duplicates_and_null_topics_or_timestamps(
    warehouse, land
):
    monitor = StallMonitor(warehouse, limit_seconds=10, patience_seconds=5)
    first_batch = [event("open", "request", 100)] * 2 + [
        event("", "route", 100),
        dict(topic=None, ts=at(100)),
    ]
    assert count_state_rows(monitor.watch(land("stage_events", *first_batch))) == 1

    untimed_plan_events = event("untimed", "route", 0) | dict(ts=None), event(
        "untimed", "request", 101
    )
    assert (
        count_state_rows(
            monitor.watch(
                land("stage_events", *untimed_plan_events, event("late", "route", 0))
            )
        )
        == 1
    )
    assert collect_tuples(monitor.late_steps.read(), "plan_id") == [("late",)]
    assert collect_dict(monitor.reports.read(), "plan_id", "opened_at") == {
        "late": at(0),
        "untimed": at(101),
    }


def test_draft_is_written_on_completion_or_timeout_and_updated_by_late_parts(
    warehouse, land
):
    def make_composer():
        return DossierComposer(warehouse, wait_seconds=10, patience_seconds=5)

    first_batch = [event(plan_id, "request", 0) for plan_id in ("whole", "partial")] + [
        event("unasked", "route", 1)
    ]
    first_batch += [event("whole", part, 2) for part in ALL_PARTS] + [
        event("partial", "route", 10)
    ]
    make_composer().compose(land("stage_events", *first_batch)).awaitTermination()
    assert collect_dict(make_composer().drafts(), "plan_id", "composed_at") == {
        "whole": at(2)
    }

    stream = land("stage_events", event("last", "request", 99))
    with inject_append_failure("dossier_draft"):
        make_composer().compose(stream).awaitTermination()
    assert count_state_rows(make_composer().compose(stream)) == 2 + len(ALL_PARTS)
    assert collect_dict(make_composer().drafts(), "plan_id", "recommendation") == {
        "whole": "attached",
        "partial": "skipped",
    }

    late_events = (
        event("partial", "weather", 3),
        event("partial", "access", 11),
        event("unasked", "request", 0),
    )
    late_stream = land("stage_events", *late_events)
    make_composer().compose(late_stream).awaitTermination()
    assert make_composer().drafts().count() == 3
    make_composer().finish()
    assert collect_tuples(
        make_composer().drafts(),
        "plan_id",
        "composed_at",
        "recommendation",
        "missing_parts",
    ) == [
        ("last", at(109), "skipped", ALL_PARTS),
        ("partial", at(10), "not_produced", ["access", "culture", "recommend"]),
        ("unasked", at(10), "skipped", ["access", "culture", "recommend", "weather"]),
        ("whole", at(2), "attached", []),
    ]


def test_streams_match_batch_results_regardless_of_arrival_order(
    tables, warehouse, land
):
    monitor = StallMonitor(warehouse)
    composer = DossierComposer(warehouse)
    for batch in make_out_of_order_batches():
        stream = land("stage_events", *batch)
        for query in (monitor.watch(stream), composer.compose(stream)):
            query.awaitTermination()
    monitor.finish()
    composer.finish()

    events_df = tables("stage_events", *sum(make_out_of_order_batches(), []))
    outcomes_df = deadlines.detect_stalled_plans(
        deadlines.get_progress_steps(events_df), 60
    )
    assert collect_tuples(monitor.stalled()) == collect_tuples(
        outcomes_df.filter("stalled").drop("stalled")
    )
    assert collect_tuples(composer.drafts()) == collect_tuples(
        deadlines.assemble_drafts(deadlines.get_request_and_part_events(events_df), 40)
    )
    assert not monitor.late_steps.read().isEmpty()


def test_draft_uses_first_parseable_part_and_nulls_mistyped_fields(tables):
    events_df = tables(
        "stage_events",
        event("a", "request", 0, "not JSON"),
        event("a", "route", -1, '{"distance_km": 1}'),
        event("a", "route", 0, '{"distance_km": 2'),
        event("a", "route", 1, '{"source": 7, "distance_km": 4}'),
        event("a", "route", 1, '{"source": 7, "distance_km": 3}'),
        event("a", "weather", 2, '{"is_forecast": "true", "source": "national"}'),
        event("a", "access", 3, '{"count": "2"}'),
        event("a", "culture", 4, '{"pois": [1], "species": 6}'),
        event("a", "recommend", 40, '{"flags": 2.5}'),
    )
    assert collect_tuples(
        deadlines.assemble_drafts(deadlines.get_request_and_part_events(events_df), 40)
    ) == [
        (
            "a",
            at(0),
            at(40),
            3.0,
            None,
            "national",
            None,
            None,
            None,
            6,
            "attached",
            None,
            [],
        )
    ]
