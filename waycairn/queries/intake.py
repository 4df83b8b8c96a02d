"""Intake queries that turn form submissions and uploaded tracks into plan requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waycairn.functions.geo import flatten_point, format_location
from waycairn.operators import access, intake, map_shapes, tracks
from waycairn.operators.spelling import NameIndex
from waycairn.plans.intake import accept_forms, import_tracks
from waycairn.plans.name_store import NameStore
from waycairn.schemas import INTAKE_FIELDS
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import Warehouse

_TYPED_FIELDS = (
    "activity_type",
    "activity_date",
    "start_time",
    "end_time",
    "other_characteristics",
)


def _fields(raw: RawTables) -> DataFrame:
    return intake.with_fields(raw.read("intake_forms"))


def _get_labelled_endpoints(raw: RawTables) -> DataFrame:
    return intake.label_track_endpoints(
        tracks.track_summaries(raw.read("gpx_files")), raw.read("geo_features")
    )


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of all parseable GPX files with their indices in the document."""
    return tracks.track_points(RawTables(spark, data_dir).read("gpx_files")).drop(
        "position"
    )


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, ascent and descent between consecutive track points."""
    return tracks.track_steps(RawTables(spark, data_dir).read("gpx_files"))


def gpx_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all GPX files and summarize each as a route, reporting parse failures."""
    return import_tracks(
        Warehouse.scratch(spark), RawTables(spark, data_dir).read("gpx_files")
    )


def track_endpoint_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each track's start and end with the nearest local gazetteer entry."""
    columns = []
    for endpoint in intake.ENDS:
        columns += [
            *flatten_point(f"track_{endpoint}", endpoint),
            format_location(col(f"track_{endpoint}"), decimals=4).alias(
                f"{endpoint}_shown"
            ),
        ]
    return _get_labelled_endpoints(RawTables(spark, data_dir)).select(
        "gpx_path", *columns
    )


def access_along_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restrictions and barriers within 100 m of each track's recorded points."""
    raw = RawTables(spark, data_dir)
    points = tracks.track_points(raw.read("gpx_files")).select(
        "gpx_path", "position", "lat", "lon"
    )
    return access.summarize_access_along_tracks(
        staged(points), raw.read("geo_features")
    )


def access_along_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restrictions and barriers that intersect or lie within 100 m of each track's line segments."""
    raw = RawTables(spark, data_dir)
    return map_shapes.find_track_restrictions(
        raw.read("gpx_files"), raw.read("geo_features")
    )


def tracks_through_protected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's length inside each protected area and its total length, in kilometres."""
    raw = RawTables(spark, data_dir)
    return map_shapes.measure_protected_area_overlap(
        raw.read("gpx_files"), raw.read("geo_features")
    )


def intake_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight request fields as strings from each user-entered form or model response."""
    return _fields(RawTables(spark, data_dir)).select(
        "form_id", "parsed", *INTAKE_FIELDS
    )


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each submission's activity, date and times, applying defaults and reporting validation errors."""
    return intake.normalize(_fields(RawTables(spark, data_dir))).select(
        "form_id", *_TYPED_FIELDS, "error"
    )


def geocode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct submitted place name with its usage count and best gazetteer match."""
    raw = RawTables(spark, data_dir)
    name_counts = intake.count_place_names(_fields(raw))
    geocoded = intake.geocode(
        name_counts, col("label"), intake.gazetteer(raw.read("geo_features")), "found"
    )
    return geocoded.select("label", "uses", "found.*")


def rescued_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted place names that failed geocoding, each with its best fuzzy match, if any."""
    raw = RawTables(spark, data_dir)
    unmatched = (
        geocode_names(spark, data_dir)
        .filter(col("feature_id").isNull())
        .select("label", "uses")
    )
    index = NameIndex(intake.get_gazetteer_entries(raw.read("geo_features")))
    return index.locate(unmatched, col("label"), "found").select(
        "label", "uses", "found.*"
    )


def serve_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load municipalities and then all entries into a name store, and fuzzy-match submitted place names against it."""
    raw = RawTables(spark, data_dir)
    store = NameStore(Warehouse.scratch(spark))
    features = raw.read("geo_features")
    for load_no, batch in enumerate(
        [features.filter(col("kind") == "municipality"), features], start=1
    ):
        store.load(intake.get_gazetteer_entries(batch), load_no)
    return store.locate(
        intake.count_place_names(_fields(raw)), col("label"), "found"
    ).select("label", "uses", "found.*")


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each submission's start and end from either the entered place or the uploaded track."""
    raw = RawTables(spark, data_dir)
    return intake.locate(
        _fields(raw), raw.read("geo_features"), _get_labelled_endpoints(raw)
    ).select(
        "form_id",
        *flatten_point("activity_start", "start"),
        "start_from",
        *flatten_point("activity_end", "end"),
        "end_from",
    )


def intake_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake and return the accepted requests; malformed forms go to quarantine."""
    raw = RawTables(spark, data_dir)
    accepted = accept_forms(
        Warehouse.scratch(spark),
        *map(raw.read, ("intake_forms", "geo_features", "gpx_files")),
    )
    return accepted.select(
        "form_id",
        "plan_id",
        "lang",
        *_TYPED_FIELDS,
        *flatten_point("departure_origin", "origin"),
        *flatten_point("activity_start", "start"),
        *flatten_point("activity_end", "end"),
        "resolved",
        "gpx_path",
    )
