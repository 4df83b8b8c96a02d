"""Export and import the audit trail as UTF-8 JSON Lines, for archival and external audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from waycairn.operators.audit.bodies import EVENT_FIELDS, canonical_member, json_object
from waycairn.schemas import RAW_SCHEMAS

LINE_FIELDS = (*EVENT_FIELDS, "prev_hash", "hash")


def write_audit_jsonl(audit_log: DataFrame, output_dir: str) -> None:
    """Write each distinct event as one JSON line with a nested payload. ``output_dir`` must not already exist."""
    audit_log.select(*LINE_FIELDS).distinct().select(
        json_object(*LINE_FIELDS)
    ).write.text(output_dir)


def read_audit_jsonl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read an export as audit rows whose hashes still verify. A malformed line fails the read.

    The payload is extracted from the raw line separately, because Spark's JSON reader would
    reformat its numbers and change the hashed content.
    """
    line = col("value")
    event = from_json(line, RAW_SCHEMAS["audit_log"], {"mode": "FAILFAST"})
    return (
        spark.read.text(input_dir)
        .filter(line != "")
        .select(
            event.alias("event"), canonical_member(line, "payload").alias("payload")
        )
        .select(
            *(name if name == "payload" else f"event.{name}" for name in LINE_FIELDS)
        )
    )
