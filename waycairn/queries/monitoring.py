"""Monitoring queries for service reliability, translation coverage and the planning funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waycairn.operators import advice, monitoring
from waycairn.queries.planning import with_route_and_weather
from waycairn.sources.raw import RawTables


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls, plans recovered by a retry and plans that used a fallback, per service."""
    return monitoring.service_reliability(
        RawTables(spark, data_dir).read("service_replies")
    )


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing translation with the number of affected plans."""
    raw = RawTables(spark, data_dir)
    return monitoring.translation_gaps(
        advice.with_risk_flags(with_route_and_weather(raw)), raw.read("phrases")
    )


def planning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drafted, decided, approved and reported requests per week and activity."""
    raw = RawTables(spark, data_dir)
    return monitoring.planning_funnel(raw.read("plan_requests"), raw.read("audit_log"))
