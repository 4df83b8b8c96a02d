"""Planning queries for each request's route, transport, weather, advice and resulting dossier."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, explode, get, inline, posexplode

from waycairn.functions.arrays import joined
from waycairn.operators import (
    activities,
    advice,
    dossiers,
    narratives,
    phrases,
    routes,
    transport,
    weather,
)
from waycairn.operators.relational import explode_with_position
from waycairn.operators.replies import with_latest_replies
from waycairn.operators.surroundings import with_surroundings
from waycairn.operators.tracks import track_summaries
from waycairn.operators.transport_texts import guidance_lines
from waycairn.plans import planning
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Warehouse


def read_lookups(raw: RawTables) -> dossiers.LookupTables:
    """Read the raw lookup tables used to plan requests."""
    return dossiers.LookupTables(
        tracks=raw.read("gpx_files"),
        service_replies=raw.read("service_replies"),
        weather_days=raw.read("weather_days"),
        geo_features=raw.read("geo_features"),
        sightings=raw.read("sightings"),
    )


def _with_replies(raw: RawTables, *services: str) -> DataFrame:
    return with_latest_replies(
        raw.read("plan_requests"), raw.read("service_replies"), *services
    )


def _with_route(raw: RawTables) -> DataFrame:
    return routes.with_route(
        _with_replies(raw, *routes.SERVICES), track_summaries(raw.read("gpx_files"))
    )


def _with_readings(raw: RawTables, *providers: str) -> DataFrame:
    return weather.with_readings(
        raw.read("plan_requests"), raw.read("weather_days"), providers
    )


def _with_weather(raw: RawTables) -> DataFrame:
    return weather.with_weather(raw.read("plan_requests"), raw.read("weather_days"))


def with_route_and_weather(raw: RawTables) -> DataFrame:
    """Enrich each request with its route, weather readings and weather panel."""
    return weather.with_weather(_with_route(raw), raw.read("weather_days"))


def classify_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's activity family, routing profile and localized label."""
    raw = RawTables(spark, data_dir)
    activity = col("activity_type")
    return phrases.with_phrasebook(
        raw.read("plan_requests"), raw.read("phrases")
    ).select(
        "plan_id",
        activity,
        activities.family(activity).alias("family"),
        activities.routing_profile(activity).alias("profile"),
        phrases.translate(activity).alias("label"),
    )


def resolve_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plan's route from its uploaded track, falling back to the routed path, then a straight line."""
    return (
        _with_route(RawTables(spark, data_dir))
        .select(
            "plan_id",
            "route.*",
            element_at("route.meeting_points", -1).alias("meeting_point"),
        )
        .withColumnRenamed("source", "route_source")
        .drop("meeting_points")
    )


def transport_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car, public transport and other travel options from each plan's origin to its start."""
    plans = transport.with_transport(
        _with_replies(RawTables(spark, data_dir), *transport.SERVICES)
    )
    return (
        explode_with_position(plans, ["plan_id"], "transport")
        .drop("ord")
        .withColumn("notes", joined(col("notes")))
    )


def transport_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return localized guidance for each transport option: the summary at ``ord`` 0, followed by its notes."""
    raw = RawTables(spark, data_dir)
    plans = transport.with_transport(_with_replies(raw, *transport.SERVICES))
    options = plans.select("plan_id", "lang", explode("transport").alias("option"))
    lines = phrases.with_phrasebook(options, raw.read("phrases")).select(
        "plan_id",
        "option.travel_mode",
        posexplode(guidance_lines(col("option"))).alias("ord", "line"),
    )
    return lines.select("plan_id", "travel_mode", "ord", "line.*")


def drive_estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driving minutes for plans where routing failed, calibrated on successfully routed plans."""
    return transport.estimate_drive_times(
        _with_replies(RawTables(spark, data_dir), *transport.DRIVE_SERVICES)
    )


def forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest forecast for every plan's start location and date."""
    providers = [weather.NATIONAL, weather.FORECAST]
    readings = _with_readings(RawTables(spark, data_dir), *providers)
    return readings.unpivot("plan_id", providers, "provider", "reading").select(
        "plan_id", "provider", "reading.*"
    )


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at each plan's start on the same calendar day one year earlier."""
    return _with_readings(RawTables(spark, data_dir), weather.ARCHIVE).select(
        "plan_id",
        weather.shift_years(col("activity_date"), -1).alias("baseline_date"),
        *(
            f"{weather.ARCHIVE}.{name}"
            for name in ("reading_id", "temp_min_c", "temp_max_c", "wind_kmh")
        ),
    )


def resolve_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's weather tier and its weather panel after applying fallbacks."""
    panels = _with_weather(RawTables(spark, data_dir)).select(
        "plan_id", "tier", "weather.*"
    )
    return panels.withColumnRenamed("source", "weather_source").drop("note")


def altitude_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans that start above 1500 m and rely on the global forecast."""
    raw = RawTables(spark, data_dir)
    plans = with_surroundings(
        raw.read("plan_requests"), raw.read("geo_features"), only=("elevation",)
    )
    altitude_m = weather.warning_altitude_m(col("weather"), col("terrain.elevation_m"))
    return (
        weather.with_weather(plans, raw.read("weather_days"))
        .select("plan_id", "terrain.feature_id", altitude_m.alias("altitude_m"))
        .filter(col("altitude_m").isNotNull())
    )


def hydration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outing's duration, water requirement in litres and whether food is needed."""
    plans = advice.with_hydration(_with_weather(RawTables(spark, data_dir)))
    return plans.select("plan_id", "hours", "litres", "needs_food")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk flags triggered by each plan's weather, route and activity."""
    plans = advice.with_risk_flags(with_route_and_weather(RawTables(spark, data_dir)))
    return explode_with_position(plans, ["plan_id"], "risk_flags").drop("ord")


def localized_risk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localize each risk flag, falling back to English and then to its translation key."""
    raw = RawTables(spark, data_dir)
    plans = phrases.with_phrasebook(
        advice.with_risk_flags(with_route_and_weather(raw)), raw.read("phrases")
    )
    return plans.select(
        "plan_id", inline(advice.localize_flags(col("risk_flags")))
    ).drop("code", "measure")


def equipment_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's localized checklist in order: base kit, extras, activity kit, water and food."""
    raw = RawTables(spark, data_dir)
    plans = advice.with_hydration(_with_weather(raw))
    translations = raw.read("phrases")
    plans = phrases.with_phrasebook(
        phrases.with_base_kit(plans, translations), translations
    )
    return explode_with_position(plans, ["plan_id"], advice.checklist())


def weather_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk flags raised or cleared once a forecast is available for plans created without one."""
    changes = advice.recheck_weather(with_route_and_weather(RawTables(spark, data_dir)))
    return changes.withColumns(
        {name: joined(col(name)) for name in ("raised", "cleared")}
    )


def grounding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grounding facts and language hint a model uses to generate each plan's narrative."""
    raw = RawTables(spark, data_dir)
    plans = with_surroundings(
        raw.read("plan_requests"), raw.read("geo_features"), raw.read("sightings")
    )
    return narratives.with_grounding(plans).select(
        "plan_id", "grounding", "hint_language"
    )


def access_notes_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each plan's access notes from its stored map response, distinguishing failure from no restrictions."""
    plans = _with_replies(RawTables(spark, data_dir), dossiers.ACCESS_SERVICE)
    return explode_with_position(
        plans, ["plan_id"], dossiers.stored_access_notes()
    ).drop("note", "source")


def replay_plans_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each plan's weather, route, risk flags and access notes from its stored service responses."""
    raw = RawTables(spark, data_dir)
    summaries = track_summaries(raw.read("gpx_files"))
    return dossiers.replay(
        raw.read("plan_requests"), raw.read("service_replies"), summaries
    ).select(
        "plan_id",
        "tier",
        col("weather.source").alias("weather_source"),
        "weather.temp_min_c",
        "weather.temp_max_c",
        col("route.source").alias("route_source"),
        "route.distance_km",
        "litres",
        joined(col("risk_flags.code")).alias("risk_codes"),
        joined(col("access_notes.code")).alias("access_codes"),
    )


def dossier_overview(*names: str) -> list[Column]:
    """Return the flattened dossier columns in ``names``, or all of them if none are given."""
    car_option = get("transport", 0)
    columns = {
        "route_source": col("route.source"),
        **{name: col("route")[name] for name in ("distance_km", "ascent_m", "is_loop")},
        "weather_source": col("weather.source"),
        **{
            name: col("weather")[name]
            for name in ("temp_min_c", "temp_max_c", "altitude_m")
        },
        **{name: col("place_facts")[name] for name in ("history", "landscape")},
        "litres": col("recommendation.litres"),
        "car_km": car_option["distance_km"],
        "car_minutes": car_option["duration_min"],
        "access_codes": joined(col("access_notes.code")),
        "pois": joined(col("place_facts.pois")),
        "species": joined(col("place_facts.species")),
        "checklist": joined(col("recommendation.checklist.item")),
        "risk_codes": joined(col("recommendation.risk_flags.code")),
    }
    return [columns[name].alias(name) for name in names or columns]


def _plan_and_summarize(raw: RawTables, lookups: dossiers.LookupTables) -> DataFrame:
    warehouse = Warehouse.scratch(raw.spark)
    stored_dossiers = planning.plan_requests(
        warehouse, raw.read("plan_requests"), lookups, raw.read("phrases")
    )
    return stored_dossiers.select("plan_id", "status", *dossier_overview())


def plan_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every request end to end and return one overview row per stored dossier."""
    raw = RawTables(spark, data_dir)
    return _plan_and_summarize(raw, read_lookups(raw))


def plan_outings_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``plan_outings``, but match roads and parks by full geometry, even if their vertices are out of range."""
    raw = RawTables(spark, data_dir)
    return _plan_and_summarize(raw, replace(read_lookups(raw), whole_shapes=True))
