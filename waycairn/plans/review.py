"""Apply review decisions to plans and write a report for every approval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    current_timestamp,
    desc,
    format_string,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from waycairn.operators import reviews
from waycairn.operators.reports import explode_report_lines, with_report
from waycairn.plans import audit
from waycairn.plans.planning import DOSSIERS
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import TableSpec, Warehouse

DECISION_ACTOR = "reviewer"
REPORT_SHARDS = 16
_REPORT_ORDER = ("approved_at", "decision_id")

DECISION_LOG = TableSpec(
    "review_decision",
    "decision_id string, plan_id string, ts timestamp, decision string, note string",
    key=("decision_id",),
)
INVALID_DECISIONS = TableSpec(
    "review_quarantine",
    "decision_id string, plan_id string, ts timestamp, message string, problem string",
    key=("decision_id",),
)
PLANS = TableSpec(
    "plan",
    """plan_id string NOT NULL, status string, decided_at timestamp, decisions bigint,
    approvals bigint, last_decision string, last_note string""",
    key=("plan_id",),
    bucketed=True,
)
REPORT_QUEUE = TableSpec(
    "report_queue",
    "decision_id string, plan_id string, ts timestamp",
    key=("decision_id",),
)
# Each report is a single row, so it is written atomically and never interleaved with another.
REPORTS = TableSpec(
    "report",
    """decision_id string NOT NULL, plan_id string, approved_at timestamp, pdf_path string, title string,
    access_text string, lines array<struct<section: string, content: string, printed: string>>, shard int""",
    key=("decision_id",),
    partition_by="shard",
)


def valid_decisions(plans: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Return the valid decisions that ``apply_decisions`` would log."""
    return reviews.flag_unknown_plans(
        reviews.extract_decisions(stage_events), plans
    ).filter(col("problem").isNull())


def apply_decisions(
    warehouse: Warehouse, plans: DataFrame, stage_events: DataFrame
) -> DataFrame:
    """Log, audit and apply the decisions in ``stage_events``, and return the stored plan table.

    Status is derived from the full decision log, so events may be out of order, split across
    runs or duplicated. Each approval queues a report.
    """
    validated = staged(
        reviews.flag_unknown_plans(reviews.extract_decisions(stage_events), plans)
    )
    valid = validated.filter(col("problem").isNull())
    warehouse.table(INVALID_DECISIONS).insert_new(
        validated.filter(col("problem").isNotNull())
    )
    decision_log = warehouse.table(DECISION_LOG)
    decision_log.insert_new(valid)
    audit.record(
        warehouse,
        valid,
        DECISION_ACTOR,
        col("decision"),
        col("ts"),
        struct("note"),
        col("decision_id"),
    )
    warehouse.table(REPORT_QUEUE).insert_new(
        valid.filter(col("decision") == reviews.APPROVE)
    )
    stored_plans = warehouse.table(PLANS)
    stored_plans.upsert(
        reviews.compute_review_status(plans, decision_log.read()), keys=plans
    )
    return stored_plans.read()


def write_reports(
    warehouse: Warehouse, catalogue: DataFrame, approvals: DataFrame | None = None
) -> DataFrame:
    """Write and audit a complete report for each approval that has none, and return all stored reports.

    ``approvals`` defaults to the report queue. A report is a snapshot of the current dossier, so
    reapproving after a change creates a new report and leaves the earlier one unchanged. Approvals
    without a stored dossier are deferred to a later run.
    """
    reports = warehouse.table(REPORTS)
    approvals = warehouse.table(REPORT_QUEUE).read() if approvals is None else approvals
    pending = approvals.select("decision_id", "plan_id", col("ts").alias("approved_at"))
    pending = pending.join(reports.read(), "decision_id", "left_anti")
    path = format_string(
        "%s/shard=%d#%s/%s", lit(REPORTS.name), "shard", "plan_id", "decision_id"
    )
    new_reports = staged(
        with_report(
            pending.join(warehouse.table(DOSSIERS).read(), "plan_id"), catalogue
        )
        .withColumn("shard", _shard(col("plan_id")))
        .withColumn("pdf_path", path)
        .select(*reports.schema.names)
    )
    # Write audit events first, because a retry skips reports that are already stored.
    action = lit("pdf_generated")
    payload = struct("pdf_path")
    audit.record(
        warehouse,
        new_reports,
        "system",
        action,
        current_timestamp(),
        payload,
        col("decision_id"),
    )
    reports.append(new_reports.sortWithinPartitions("shard", "plan_id"))
    return reports.read()


def numbered_reports(warehouse: Warehouse) -> DataFrame:
    """Return stored reports with a 1-based ``approval_no``. ``is_current`` flags an approved plan's latest report."""
    plan_window = Window.partitionBy("plan_id").orderBy(*_REPORT_ORDER)
    is_latest = lead("decision_id").over(plan_window).isNull()
    return (
        warehouse.table(REPORTS)
        .read()
        .join(
            warehouse.table(PLANS).read().select("plan_id", "status"), "plan_id", "left"
        )
        .withColumn("approval_no", row_number().over(plan_window))
        .withColumn(
            "is_current", is_latest & col("status").eqNullSafe(reviews.APPROVED)
        )
    )


def reviewed_dossiers(warehouse: Warehouse) -> DataFrame:
    """Return the stored dossiers with their current ``status``, ``decided_at`` and ``last_decision``.

    ``reports`` counts a plan's reports, and ``approved_at`` and ``pdf_path`` come from the latest one. These
    columns come from separate narrow tables so that a decision never rewrites the wide dossier table.
    """
    statuses = warehouse.table(PLANS).read()
    statuses = statuses.select(
        "plan_id", col("status").alias("decided"), "decided_at", "last_decision"
    )
    latest = F.max(struct(*_REPORT_ORDER, "pdf_path")).alias("latest")
    report_stats = (
        warehouse.table(REPORTS)
        .read()
        .groupBy("plan_id")
        .agg(count("*").alias("reports"), latest)
    )
    return (
        warehouse.table(DOSSIERS)
        .read()
        .join(statuses, "plan_id", "left")
        .join(
            report_stats.select(
                "plan_id", "reports", "latest.approved_at", "latest.pdf_path"
            ),
            "plan_id",
            "left",
        )
        .withColumns(
            {"status": coalesce("decided", "status"), "reports": zeroifnull("reports")}
        )
        .drop("decided")
    )


def read_report(warehouse: Warehouse, plan_id: str) -> DataFrame:
    """Return the lines of a plan's latest report in order, reading only that plan's shard partition."""
    plan_filter = (col("shard") == _shard(lit(plan_id))) & (col("plan_id") == plan_id)
    latest = (
        warehouse.table(REPORTS)
        .read()
        .filter(plan_filter)
        .orderBy(*map(desc, _REPORT_ORDER))
        .limit(1)
    )
    return explode_report_lines(latest).orderBy("line_no")


def _shard(plan_id: Column) -> Column:
    return (crc32(plan_id) % REPORT_SHARDS).cast("int")
