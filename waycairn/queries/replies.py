"""The stored answers in ``service_replies``, parsed into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waycairn.functions.text import empty_if_null
from waycairn.operators import transport
from waycairn.operators.relational import explode_with_position
from waycairn.operators.replies import parse_replies, get_usable_replies
from waycairn.sources.raw import RawTables

_ID_COLUMNS = ("reply_id", "plan_id")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("service_replies")


def _read_usable_answers(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return get_usable_replies(_read_replies(spark, data_dir), service).select(
        *_ID_COLUMNS, "answer.*"
    )


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract, link and description of each stored article summary."""
    return _read_usable_answers(spark, data_dir, "article_summary")


def heritage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null labels in each knowledge-base response with their positions."""
    replies = get_usable_replies(_read_replies(spark, data_dir), "heritage")
    return explode_with_position(replies, _ID_COLUMNS, "answer").filter(
        col("label").isNotNull()
    )


def map_element_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per map response element with its access, barrier and name tags."""
    replies = get_usable_replies(
        _read_replies(spark, data_dir), "map_access", "map_areas"
    )
    return explode_with_position(replies, [*_ID_COLUMNS, "service"], "answer")


def forecast_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each global forecast into a weather panel with a daylight note."""
    return (
        _read_usable_answers(spark, data_dir, "forecast")
        .drop("source")
        .withColumnRenamed("note", "sun_note")
    )


def archive_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather archive response into a seasonal baseline panel."""
    panels = _read_usable_answers(spark, data_dir, "archive")
    return panels.drop("source", "gust_kmh", "uv_index").withColumnRenamed(
        "note", "warning"
    )


def national_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each usable national forecast into a weather panel."""
    return _read_usable_answers(spark, data_dir, "national").drop(
        "source", "gust_kmh", "uv_index", "note"
    )


def routed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, ascent and point count of each routing response."""
    return _read_usable_answers(spark, data_dir, "route")


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance (km) and duration (minutes) of each driving and cycling response."""
    return get_usable_replies(
        _read_replies(spark, data_dir), *transport.SERVICES
    ).select(*_ID_COLUMNS, "service", "answer.*")


def place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short label for each local reverse-geocoding response, or an empty string on failure."""
    replies = parse_replies(_read_replies(spark, data_dir), "reverse_local")
    return replies.select(*_ID_COLUMNS, empty_if_null(col("answer")).alias("label"))


def admin_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipal reverse-geocoding response's administrative context, or an empty string on failure."""
    replies = parse_replies(_read_replies(spark, data_dir), "reverse_admin")
    return replies.select(
        *_ID_COLUMNS, empty_if_null(col("answer")).alias("admin_text")
    )
