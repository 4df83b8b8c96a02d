"""Tests for the decision ledger and audit checkpoints, checked against a plain hashlib reference."""

import hashlib
import json
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, sha2

from tests.support import (
    build_hash_chain,
    inject_append_failure,
    deduplicate_and_sort_events,
    minutes_after_noon,
    run_sql,
    collect_tuples,
)
from waycairn.operators.audit import merkle
from waycairn.plans.checkpoints import CheckpointStore
from waycairn.queries.audit import audit_checkpoint
from waycairn.queries.sql_forms import load_sql
from waycairn.queries.streams import stream_decisions_to_ledger
from waycairn.streaming.governance import GovernanceAgent


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_proofs_and_root(head_hashes):
    level, proofs, depth = (
        [digest(f"leaf:{head}") for head in head_hashes],
        [[] for _ in head_hashes],
        0,
    )
    while len(level) > 1:
        for leaf, proof in enumerate(proofs):
            if (sibling := leaf >> depth ^ 1) < len(level):
                proof.append("LR"[sibling % 2] + level[sibling])
        unpaired = level[-1:] * (len(level) % 2)
        level, depth = [
            digest(f"node:{a}{b}") for a, b in zip(level[::2], level[1::2])
        ] + unpaired, depth + 1
    return proofs, level[0]


def get_chain_heads(events):
    by_plan = groupby(
        sorted(deduplicate_and_sort_events(events), key=lambda event: event["plan_id"]),
        lambda event: event["plan_id"],
    )
    return {plan_id: build_hash_chain(chain)[-1] for plan_id, chain in by_plan}


def decision(plan_id, minute, choice, **extra_fields):
    message = json.dumps({"decision": choice, **extra_fields})
    return dict(
        topic=f"outing/plan/{plan_id}/hitl_decision",
        ts=minutes_after_noon(minute),
        message=message,
    )


@pytest.mark.parametrize(("leaves", "levels_per_pass"), [(1, 8), (16, 2), (69, 2)])
def test_merkle_tree_is_independent_of_levels_per_pass(tables, leaves, levels_per_pass):
    heads = [(f"p{i:02d}", f"head {i}") for i in range(leaves)]
    proofs_df = merkle.with_proofs(
        tables.of("plan_id string, head_hash string", heads[::-1]), levels_per_pass
    )
    proofs, root = merkle_proofs_and_root([head for _, head in heads])
    actual = collect_tuples(
        proofs_df, "*", merkle.compute_root_from_proof(col("head_hash"), col("proof"))
    )
    assert actual == [
        (*head, i, proof, root, root)
        for i, (head, proof) in enumerate(zip(heads, proofs), 1)
    ]


def test_checkpoint_detects_changed_and_missing_chains_and_corrupt_heads(
    tables, warehouse
):
    plan_ids = ["cut", "edited", "grown", "kept", "lost"]
    events = tables.rows(
        "audit_log", *(dict(plan_id=plan_id) for plan_id in plan_ids * 2)
    )
    checkpoints = CheckpointStore(warehouse)
    root = checkpoints.take(tables("audit_log", *events))
    new_event = dict(
        plan_id="grown", event_id="x", ts=minutes_after_noon(99).isoformat()
    )
    tampered_events = [
        *events[:4],
        events[6] | {"actor": "intruder"},
        *events[7:9] * 2,
        new_event,
    ]

    verdicts_df = CheckpointStore(warehouse).check(
        root, tables("audit_log", *tampered_events)
    )
    assert collect_tuples(
        verdicts_df, "plan_id", "found_events", "verdict", "continued"
    ) == [
        ("cut", 1, "changed", False),
        ("edited", 2, "changed", False),
        ("grown", 3, "changed", True),
        ("kept", 2, "intact", False),
        ("lost", 0, "missing", False),
    ]
    heads_df = tables.of(
        checkpoints.heads.spec.columns, collect_tuples(checkpoints.heads.read())
    )
    for corrupt_df in (
        heads_df.filter("plan_id <> 'lost'"),
        heads_df.withColumn("head_hash", sha2("plan_id", 256)),
    ):
        checkpoints.heads.replace(corrupt_df)
        with pytest.raises(RuntimeError, match="damaged"):
            checkpoints.verify(root)


def test_audit_checkpoint_matches_reference(spark, data_dir):
    events = pq.read_table(f"{data_dir}/audit_log.parquet").to_pylist()
    heads = get_chain_heads(events)
    current_heads = get_chain_heads(
        [event for event in events if event["hash"] is not None]
    )
    proofs, root = merkle_proofs_and_root([head["hash"] for head in heads.values()])

    def get_count_and_verdict(plan_id):
        if plan_id not in current_heads:
            return 0, "missing"
        return current_heads[plan_id]["seq"], (
            "intact"
            if current_heads[plan_id]["hash"] == heads[plan_id]["hash"]
            else "changed"
        )

    assert collect_tuples(audit_checkpoint(spark, data_dir)) == [
        (
            plan_id,
            head["seq"],
            head["hash"],
            i + 1,
            ";".join(proofs[i]),
            root,
            *get_count_and_verdict(plan_id),
        )
        for i, (plan_id, head) in enumerate(heads.items())
    ]


def test_decisions_are_chained_and_published_once_with_late_events_appended(
    tables, warehouse, land
):
    def make_agent():
        return GovernanceAgent(warehouse, tables("plan_requests", *[{}] * 3000))

    p0_events = [
        decision("p0", 5, "share"),
        decision("p0", 5, "modify", note="a b"),
        decision("p0", 5, "modify", note="a"),
    ]
    p0_events += [
        decision("p0", 5, "share", note=""),
        decision("p0", 6, "shrug"),
        decision("stranger", 6, "approve"),
    ]
    other_events = [decision(f"p{i}", 1, "approve") for i in range(1, 3000)]
    make_agent().follow(
        land("stage_events", *p0_events, *other_events)
    ).awaitTermination()
    assert (
        len(make_agent().chains.segments_with(tables("plan_requests", {})))
        == 1
        < len(make_agent().chains.read().inputFiles())
    )

    stream = land("stage_events", *p0_events, decision("p0", -9, "reject", note='é"\n'))
    with inject_append_failure("decision_ledger"):
        make_agent().follow(stream).awaitTermination()
    make_agent().follow(stream).awaitTermination()

    make_agent().ledger.verify()
    chain = [
        row.asDict()
        for row in make_agent()
        .chains.read()
        .filter("plan_id = 'p0'")
        .orderBy("seq")
        .collect()
    ]
    assert chain == build_hash_chain(chain)
    actions_and_notes = [
        (entry["action"], json.loads(entry["payload"])["note"]) for entry in chain
    ]
    assert actions_and_notes == [
        ("modify", "a"),
        ("modify", "a b"),
        ("share", ""),
        ("reject", 'é"\n'),
    ]
    topic = concat(lit("outing/plan/"), "plan_id", lit("/audit"))
    assert collect_tuples(
        make_agent().announcements.read(), "topic", "event_id"
    ) == collect_tuples(make_agent().chains.read(), topic, "event_id")
    assert collect_tuples(make_agent().invalid.read(), "problem") == [
        ("unknown decision",),
        ("unknown plan",),
    ]


def test_stored_decisions_form_one_valid_hash_chain_per_plan(spark, data_dir):
    valid_decisions = set(
        collect_tuples(run_sql(load_sql("valid_decisions"), data_dir))
    )
    ledger = (
        stream_decisions_to_ledger(spark, data_dir).orderBy("plan_id", "seq").collect()
    )

    assert [row[:4] for row in ledger] == sorted(
        (plan_id, ts.isoformat(), *rest) for plan_id, ts, *rest in valid_decisions
    )
    for _, entries in groupby(ledger, lambda row: row.plan_id):
        chain = [
            entry.asDict() | {"payload": json.dumps({"note": entry.note})}
            for entry in entries
        ]
        assert chain == build_hash_chain(chain)
