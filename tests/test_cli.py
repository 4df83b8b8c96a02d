"""Test the CLI commands in typical workflow order."""

import pytest

from tests.support import NOON
from waycairn.cli import main
from waycairn.schemas import DESCRIPTIONS_SCHEMA
from waycairn.sources.raw import RawTables


@pytest.fixture
def run(warehouse, small_data_dir, capsys):
    def run_command(name, *options):
        main(
            [
                name,
                "--data",
                small_data_dir,
                "--namespace",
                warehouse.namespace,
                *options,
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def rows_in(spark, warehouse):
    def count_rows(table):
        spark.catalog.refreshTable(f"{warehouse.namespace}.{table}")
        return spark.table(f"{warehouse.namespace}.{table}").count()

    return count_rows


def test_place_commands(spark, warehouse, run, rows_in):
    assert "gold_place" in run("bootstrap")
    assert run("full-load").endswith("gold places")
    run("backfill")
    assert "failed_rows=0" in run(
        "refresh", "--answers", "extracts", "--run-ts", "2024-03-11T06:00:00"
    )
    for command in (
        "merge-graph",
        "merge-places",
        "publish-history",
        "upsert-vectors",
        "compact-vectors",
    ):
        run(command)
    run("stream-gold")
    assert all(
        map(
            rows_in,
            (
                "place_facts",
                "graph_edge",
                "vector_point",
                "gold_place_live",
                "refresh_run",
            ),
        )
    )
    assert (
        0
        < rows_in("merged_place")
        <= rows_in("gold_place")
        <= rows_in("place_facts_history")
    )
    first_edge = (
        spark.table(f"{warehouse.namespace}.graph_edge")
        .filter("rel = 'HAS_POI'")
        .orderBy("target")
        .first()
    )
    assert run("related-pois", first_edge.place).startswith(first_edge.target.strip())
    assert len(run("search", "old bridge").splitlines()) == 5
    with pytest.raises(SystemExit, match="--user-agent"):
        run("refresh", "--answers", "live")


def test_planning_commands(spark, small_data_dir, warehouse, run, rows_in, tmp_path):
    for command in (
        "import-tracks",
        "accept-forms",
        "plan",
        "apply-decisions",
        "write-reports",
        "seal-audit",
    ):
        run(command)
    run("export-audit", str(tmp_path / "export"))

    raw_request_count = RawTables(spark, small_data_dir).read("plan_requests").count()
    assert rows_in("dossier") == raw_request_count + rows_in("plan_request")
    assert rows_in("report") == rows_in("report_queue") > 0
    run("export-dossiers", str(tmp_path / "dossiers"))
    assert spark.read.text(str(tmp_path / "dossiers")).count() == rows_in("dossier")
    assert (
        spark.read.text(str(tmp_path / "export")).count()
        == rows_in("audit_event")
        > rows_in("audit_outbox")
    )
    assert run("seal-audit") == "0 events sealed"
    assert run("verify-audit").startswith(f"{rows_in('audit_event')} events")
    reported_plan_id = spark.table(f"{warehouse.namespace}.report").first().plan_id
    assert run("show-report", reported_plan_id).startswith("Outing report")
    assert run("rebuild-modified") == f"{rows_in('dossier_revision')} revisions"
    assert run("extend-ledger") == f"{rows_in('audit_ledger')} events appended"
    assert run("recover-plans").startswith(f"{rows_in('recovered_plan')} plans")


def test_index_commands(run, rows_in, tmp_path):
    run("backfill")
    assert run("index-words") == f"{rows_in('gold_place')} places indexed"
    assert len(run("search-words", "old bridge").splitlines()) == 5
    assert (
        run("load-lookups", "--load-no", "1")
        != run("load-lookups", "--load-no", "2")
        == "0 new records"
    )
    run("export-holdings", str(tmp_path / "holdings"), "--load-no", "1")
    assert (
        run("accept-forms", "--forgive-typos")
        == f"{rows_in('plan_request')} accepted requests"
    )
    assert run("serve-vectors") == f"{rows_in('vector_answer')} stored answers"


def test_name_commands(spark, warehouse, run, rows_in):
    assert run("load-names", "--load-no", "1") == f"{rows_in('name_entry')} new entries"
    entry = (
        spark.table(f"{warehouse.namespace}.name_entry")
        .filter("length(spelling) > 8")
        .first()
    )
    assert run("locate", f"{entry.spelling.upper()}7").endswith("edits: 1")


def test_word_history_commands(spark, run, rows_in, tmp_path):
    run("backfill")
    assert (
        run("index-word-history") == f"{rows_in('past_place_words')} versions indexed"
    )
    run("replay-searches", str(tmp_path / "hits"))
    assert {
        row.ord for row in spark.read.parquet(str(tmp_path / "hits")).collect()
    } == {1, 2, 3, 4, 5}


def test_deadline_and_checkpoint_commands(run, rows_in):
    assert (
        run("stream-stalls", "--seconds", "8", "--finish")
        == f"{rows_in('stall_report')} stalled plans"
    )
    assert run("stream-drafts", "--seconds", "40") != "0 drafts"
    run("stream-decisions")
    assert rows_in("decision_ledger") == rows_in("audit_announcement") > 0
    run("seal-audit")
    assert (
        run("check-checkpoint", run("take-checkpoint"))
        == f"{rows_in('audit_checkpoint_head')} intact"
    )


def test_model_commands(tables, run, rows_in, tmp_path, monkeypatch):
    # Stub the language model with a synthetic response.
    monkeypatch.setattr(
        "waycairn.cli.jobs.ChatModel",
        lambda *_: lambda *_: '{"activity_type": "padel"}',
    )
    model_args = ("--model", "https://example.org/chat", "small")
    tables.of(
        DESCRIPTIONS_SCHEMA, [(1, NOON, "en", None, "A game of padel")]
    ).write.parquet(str(tmp_path / "texts"))

    assert (
        run("accept-descriptions", str(tmp_path / "texts"), *model_args)
        == "1 accepted requests"
    )
    assert rows_in("plan_request") == 1
    assert run("write-narratives", *model_args) == "0 dossiers without a narrative"


def test_query_command_writes_to_new_directory(spark, small_data_dir, tmp_path):
    main(
        [
            "query",
            "hydration",
            "--data",
            small_data_dir,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "plan_id",
        "hours",
        "litres",
        "needs_food",
    ]
