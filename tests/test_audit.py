"""Test the audit trail against a pure-Python reference hash chain. All events here are synthetic."""

import hashlib
import json
import random
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    serialize_event,
    collect_dict,
    build_hash_chain,
    deduplicate_and_sort_events,
    minutes_after_noon,
    parse_payload,
    collect_tuples,
)
from waycairn.operators.audit import bodies, chain, lineage, verify
from waycairn.plans.audit import (
    AUDIT_EVENT,
    AUDIT_OUTBOX,
    AuditTrail,
    PlanLedger,
    recover_plans,
)
from waycairn.queries import audit as queries
from waycairn.queries.streams import stream_audit_append
from waycairn.sources.audit_jsonl import read_audit_jsonl, write_audit_jsonl
from waycairn.streaming.audit import drain_outbox

LINK_COLUMNS = ("event_id", "seq", "prev_hash", "hash")
EDGE_CASE_PAYLOADS = {
    '{"b":1.0,"a":{"z":[1E2,-0,null,true],"é":0.10}}': '{"a": {"z": [1E2, -0, null, true], "é": 0.10}, "b": 1.0}',
    r'{"note":"é\/\"\\\n\u001F👍"}': r'{"note": "é/\"\\\n\u001f👍"}',
    '"just text"': '"just text"',
    " [ ] ": "[]",
    r'{"half":"\ud83d"}': r'{"half": "\ud83d"}',
    '{"n": NaN}': "null",
    '{"cut": ': "null",
    None: "null",
}


@pytest.fixture(scope="module")
def log(data_dir):
    return pq.read_table(f"{data_dir}/audit_log.parquet").to_pylist()


def links(events):
    return sorted(tuple(event[name] for name in LINK_COLUMNS) for event in events)


def has_valid_hash(event):
    return (
        event["hash"]
        == hashlib.sha256(
            ((event["prev_hash"] or "") + serialize_event(event)).encode()
        ).hexdigest()
    )


def reference_plan_chains(events):
    by_plan = groupby(
        sorted(deduplicate_and_sort_events(events), key=lambda e: e["plan_id"]),
        key=lambda e: e["plan_id"],
    )
    chains = [build_hash_chain(group) for _, group in by_plan]
    return sorted(
        (*links([event])[0], event is plan_chain[-1])
        for plan_chain in chains
        for event in plan_chain
    )


def reference_chain_verification(events):
    events = {event["event_id"]: event for event in events if event["hash"] is not None}
    is_edited = {
        event_id: not has_valid_hash(event) for event_id, event in events.items()
    }
    ids_by_hash = {}
    for event_id in sorted(events):
        ids_by_hash.setdefault(events[event_id]["hash"], []).append(event_id)

    def trace_to_root(event_id):
        path = [event_id]
        while parent_ids := [
            e
            for e in ids_by_hash.get(events[path[-1]]["prev_hash"] or None, [])
            if e != path[-1]
        ]:
            if len(path) > len(events):
                return event_id, None, None, False, None, False
            path.append(parent_ids[0])
        anchored = not events[path[-1]]["prev_hash"]
        edit_count = sum(is_edited[node_id] for node_id in path)
        return (
            event_id,
            path[-1],
            len(path) - 1,
            anchored,
            edit_count,
            anchored and not edit_count,
        )

    return [trace_to_root(event_id) for event_id in sorted(events)]


def test_event_hash_matches_known_value(tables):
    event = dict(
        event_id="e1",
        plan_id="p1",
        ts="2024-01-01T00:00:00+00:00",
        payload='{"status":"draft"}',
    )
    linked_df = chain.link_events(bodies.deduplicate_events(tables("audit_log", event)))
    assert (
        linked_df.first()["hash"]
        == "ff2748ec34a9515c313fd00577b1b6c18b0cdcdf970b53cfef81fc2743b31bcd"
    )


def test_bodies_match_the_standard_encoder(spark, data_dir, log):
    assert collect_dict(queries.audit_bodies(spark, data_dir), "event_id", "body") == {
        e["event_id"]: serialize_event(e) for e in log
    }


def test_jsonl_round_trip_preserves_edge_case_payloads(spark, tables, tmp_path):
    events_df = tables(
        "audit_log",
        *(dict(payload=payload, actor='a "b"\r\nç') for payload in EDGE_CASE_PAYLOADS),
    )
    sealed_df = chain.link_events(bodies.deduplicate_events(events_df))
    write_audit_jsonl(sealed_df, str(tmp_path / "export"))
    reloaded_df = read_audit_jsonl(spark, str(tmp_path / "export"))

    assert [
        payload for _, payload in collect_tuples(reloaded_df, "event_id", "payload")
    ] == list(EDGE_CASE_PAYLOADS.values())
    assert set(
        collect_tuples(verify.verify(reloaded_df), "hash_ok", "link_ok", "forked")
    ) == {(True, True, False)}
    assert "👍" in "".join(
        path.read_text("utf-8") for path in Path(tmp_path, "export").glob("part-*")
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_audit_jsonl(sealed_df, str(tmp_path / "export"))


def test_jsonl_round_trip_preserves_full_log(spark, data_dir, log):
    def to_expected_row(event):
        payload = json.dumps(parse_payload(event), sort_keys=True, ensure_ascii=False)
        return tuple({**event, "payload": payload}.values())

    assert collect_tuples(queries.audit_jsonl_round_trip(spark, data_dir)) == sorted(
        {to_expected_row(event) for event in log}
    )


@pytest.mark.parametrize("query", [queries.audit_append, stream_audit_append])
def test_pending_events_are_chained_from_stored_head(spark, data_dir, log, query):
    head_hash = deduplicate_and_sort_events(
        event for event in log if event["hash"] is not None
    )[-1]["hash"]
    expected = build_hash_chain(
        deduplicate_and_sort_events(event for event in log if event["hash"] is None),
        head_hash,
    )
    assert collect_tuples(query(spark, data_dir), *LINK_COLUMNS) == links(expected)


def test_seal_appends_late_events_and_is_idempotent(tables, warehouse):
    first, late, last = tables.rows(
        "audit_log", dict(ts=minutes_after_noon(9).isoformat()), {}, {}
    )
    trail = AuditTrail(warehouse)
    assert chain.get_global_chain_head(trail.table.read()) == ("", 0)
    assert trail.seal(tables("audit_log", first, first)) == 1
    assert trail.seal(tables("audit_log", first, late)) == 1
    assert trail.seal(tables("audit_log", first, late)) == 0
    assert trail.seal(tables("audit_log", last)) == 1
    assert collect_tuples(trail.table.read(), *LINK_COLUMNS) == links(
        build_hash_chain([first, late, last])
    )


def test_drain_outbox_resumes_from_checkpoint(tables, warehouse):
    events = tables.rows("audit_log", *[{}] * 6)
    late = events[:1]
    first = events[1:4]
    last = events[4:]
    outbox = warehouse.table(AUDIT_OUTBOX)
    batch_sizes = []

    class SpyAuditTrail(AuditTrail):
        def seal(self, pending):
            batch_sizes.append(pending.count())
            return super().seal(pending)

    class FailingAuditTrail(AuditTrail):
        def seal(self, pending):
            super().seal(pending.orderBy("ts").limit(1))
            raise OSError("lost the store")

    assert drain_outbox(SpyAuditTrail(warehouse)) == 0
    for batch in (first, late):
        outbox.append(tables("audit_log", *batch))
        assert drain_outbox(SpyAuditTrail(warehouse)) == len(batch)
    outbox.append(tables("audit_log", *last))
    with pytest.raises(StreamingQueryException, match="lost the store"):
        drain_outbox(FailingAuditTrail(warehouse))

    assert [drain_outbox(SpyAuditTrail(warehouse)) for _ in range(2)] == [1, 0]
    assert batch_sizes == [3, 1, 2]
    assert collect_tuples(AuditTrail(warehouse).table.read(), *LINK_COLUMNS) == links(
        build_hash_chain(first + late + last)
    )


def test_each_plan_has_its_own_chain(spark, data_dir, log):
    assert collect_tuples(
        queries.audit_chain_per_plan(spark, data_dir), *LINK_COLUMNS, "is_head"
    ) == reference_plan_chains(log)


def test_long_chains_are_linked_in_chunks(tables):
    rng = random.Random(3)
    plan_ids = ["hot"] * 70 + ["warm"] * 30 + [f"p{n % 9}" for n in range(25)]
    overrides = (
        dict(plan_id=plan_id, ts=minutes_after_noon(rng.randrange(40)).isoformat())
        for plan_id in plan_ids
    )
    events = tables.rows("audit_log", *overrides)
    events_df = bodies.deduplicate_events(tables("audit_log", *events))

    assert collect_tuples(
        chain.link_events(events_df, "plan_id", leg_events=20), *LINK_COLUMNS, "is_head"
    ) == reference_plan_chains(events)
    continued_df = chain.link_events(
        events_df, head=chain.ChainHead("abc", 5), leg_events=50
    ).withColumn("seq", col("seq") - 5)
    assert collect_tuples(continued_df, *LINK_COLUMNS) == links(
        build_hash_chain(deduplicate_and_sort_events(events), "abc")
    )


def test_verification_matches_python_reference(spark, data_dir, log):
    copy_counts = Counter(event["event_id"] for event in log)
    events = deduplicate_and_sort_events(
        event for event in log if event["hash"] is not None
    )
    hashes = {e["hash"] for e in events}
    child_counts = Counter(e["prev_hash"] for e in events if e["prev_hash"])

    def to_expected_row(e):
        link_ok = not e["prev_hash"] or e["prev_hash"] in hashes
        return (
            e["event_id"],
            e["plan_id"],
            has_valid_hash(e),
            link_ok,
            child_counts[e["prev_hash"]] > 1,
            copy_counts[e["event_id"]],
        )

    assert collect_tuples(queries.audit_verify(spark, data_dir)) == sorted(
        map(to_expected_row, events)
    )


def test_verify_detects_edits_deletions_forks_and_self_links(tables):
    events = tables.rows("audit_log", *[dict(payload='{"n": 1}')] * 7)
    intact, edited, _removed, orphan, last = build_hash_chain(events[:5])
    (forked,) = build_hash_chain(events[5:6], orphan["hash"])
    self_linked = {**events[6], "prev_hash": "x", "hash": "x"}
    events_df = tables(
        "audit_log",
        intact,
        intact,
        {**edited, "payload": '{"n": 1.0}'},
        orphan,
        last,
        forked,
        self_linked,
    )
    assert collect_tuples(verify.verify(events_df).drop("plan_id")) == [
        ("e0000", True, True, False, 2),
        ("e0001", False, True, False, 1),
        ("e0003", True, False, False, 1),
        ("e0004", True, True, True, 1),
        ("e0005", True, True, True, 1),
        ("e0006", False, False, False, 1),
    ]


def test_chain_walk_matches_python_reference(spark, data_dir, log):
    assert collect_tuples(
        queries.audit_chain_walk(spark, data_dir)
    ) == reference_chain_verification(log)


def test_lineage_ignores_timestamp_order_and_terminates_on_cycles(spark, tables):
    rng = random.Random(5)
    events = tables.rows(
        "audit_log",
        *(
            dict(ts=minutes_after_noon(rng.randrange(999)).isoformat())
            for _ in range(90)
        ),
    )
    main_chain = build_hash_chain(events[:60])
    main_chain[20] = {**main_chain[20], "actor": "edited"}
    invalid_links = [
        ("b", "a"),
        ("c", "b"),
        ("a", "c"),
        ("a", "d"),
        ("self", "self"),
        ("twin", "twin"),
        (None, "twin"),
    ]
    invalid_events = [
        {**event, "prev_hash": prev_hash, "hash": event_hash}
        for event, (prev_hash, event_hash) in zip(events[80:], invalid_links)
    ]
    rows = (
        main_chain
        + build_hash_chain(events[60:70], main_chain[9]["hash"])
        + build_hash_chain(events[70:80], "missing")
        + invalid_events
    )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        assert collect_tuples(
            lineage.trace_lineage(tables("audit_log", *rows))
        ) == reference_chain_verification(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("depth", [1100, 20_000])
def test_canonicalize_json_preserves_deeply_nested_payload(depth):
    nested = '{"a":[' * depth + "1.0" + "]}" * depth
    assert bodies.canonicalize_json([nested, nested[:-1]]) == [
        nested.replace(":", ": "),
        "null",
    ]


def test_stored_pending_events_are_sealed_exactly_once(tables, warehouse):
    events = tables.rows("audit_log", *[{}] * 6)
    sealed = build_hash_chain(events[:2])
    warehouse.table(AUDIT_EVENT).append(
        tables("audit_log", sealed[0], *events[1:], events[5])
    )
    trail = AuditTrail(warehouse)

    assert trail.adopt(tables("audit_log", *sealed)) == 1
    assert [trail.seal(), trail.seal(), AuditTrail(warehouse).seal()] == [4, 0, 0]
    assert collect_tuples(trail.sealed_here(), *LINK_COLUMNS) == links(
        build_hash_chain(events[2:], sealed[-1]["hash"])
    )


@pytest.mark.parametrize("leg_events", [100, 3])
def test_each_plan_continues_from_its_own_stored_head(tables, warehouse, leg_events):
    events = tables.rows(
        "audit_log", *(dict(plan_id=plan_id) for plan_id in "aaaaabcaaaaabd")
    )
    late, first = events[:7], events[7:]
    ledger = PlanLedger(warehouse)

    appended_counts = [
        ledger.append(tables("audit_log", *batch), leg_events=leg_events)
        for batch in (first, events * 2, events)
    ]

    assert appended_counts == [7, 7, 0]
    chains = [
        build_hash_chain(
            [event for event in first + late if event["plan_id"] == plan_id]
        )
        for plan_id in "abcd"
    ]
    expected = [
        (*links([e])[0], 1 + (e["ts"] < first[0]["ts"]), e is plan_chain[-1])
        for plan_chain in chains
        for e in plan_chain
    ]
    assert collect_tuples(ledger.read(), *LINK_COLUMNS, "run_no", "is_head") == sorted(
        expected
    )
    ledger.verify()


def test_ledger_verification_detects_edits_gaps_and_forks(tables):
    valid_chain = build_hash_chain(tables.rows("audit_log", *[{}] * 7))
    tampered = [
        valid_chain[0],
        {**valid_chain[1], "actor": "other"},
        valid_chain[2],
        valid_chain[4],
        valid_chain[5],
        valid_chain[6],
        valid_chain[6],
    ]
    schema = f"{AUDIT_EVENT.columns}, seq bigint"
    columns = (*bodies.EVENT_FIELDS, "prev_hash", "hash", "seq")
    ledger_df = tables.of(
        schema, [tuple(map(event.get, columns)) for event in tampered]
    )
    assert collect_tuples(verify.find_ledger_violations(ledger_df), "seq") == [
        (2,),
        (5,),
        (7,),
    ]


def test_plan_recovery_uses_only_latest_events(tables, warehouse):
    location = {"lat": 1, "lon": 2.5, "label": "Hill"}
    valid_inputs = dict(
        activity_type="padel",
        activity_date="2024-02-29",
        start_time="09:00:30",
        end_time="10:00:00",
    )
    valid_inputs |= dict.fromkeys(
        ("departure_origin", "activity_start", "activity_end"), location
    )
    malformed_inputs = {
        **valid_inputs,
        "activity_date": "2023-02-29",
        "start_time": "09:00",
        "activity_start": {"lat": "x", "lon": 3},
    }
    event_specs = [
        ("a", "submit_inputs", malformed_inputs),
        ("a", "submit_inputs", valid_inputs),
        ("a", "approve", {}),
        ("a", "pdf_generated", {"pdf_path": "a.pdf"}),
        ("b", "submit_inputs", valid_inputs),
        ("b", "submit_inputs", malformed_inputs),
        ("c", "reject", {}),
    ]
    events = tables.rows(
        "audit_log",
        *(
            dict(plan_id=p, action=a, payload=json.dumps(body))
            for p, a, body in event_specs
        ),
    )
    events[-1] = {**build_hash_chain(events[-1:])[0], "actor": "other"}

    recovered_df = recover_plans(warehouse, tables("audit_log", *events, *events))

    columns = (
        "plan_id",
        col("activity_date").cast("string"),
        "start_time",
        "activity_start.lat",
        "activity_start.lon",
    )
    assert collect_tuples(
        recovered_df, *columns, "pdf_path", "complete", "status", "edited"
    ) == [
        ("a", "2024-02-29", 32430, 1.0, 2.5, "a.pdf", True, "approved", False),
        ("b", None, None, None, 3.0, None, False, "draft", False),
        ("c", None, None, None, None, None, False, "rejected", True),
    ]
