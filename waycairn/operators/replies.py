"""Readers for the stored answers of the services that are asked about a plan.

Each reader turns a payload into a small value, or into null if the answer cannot be used. They run
before any shuffle, so payload text never leaves the task that read it.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_filter,
    map_values,
    max_by,
    rint,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from waycairn.functions.arrays import coalesce_array
from waycairn.functions.numbers import round_exact
from waycairn.functions.payloads import read_json
from waycairn.functions.text import first_non_empty, null_if_empty, empty_if_null
from waycairn.operators import weather
from waycairn.operators.relational import with_computed
from waycairn.schemas import HTTP_OK

# Address fields used for a place label, in priority order, and those for its administrative area.
LABEL_PARTS = (
    "tourism",
    "leisure",
    "natural",
    "road",
    "hamlet",
    "village",
    "town",
    "city",
)
ADMIN_PARTS = ("municipality", "county", "state", "country")

# Maps each weather panel measure to its daily series in the global weather service's response.
_DAILY_SERIES = {
    "temp_min_c": "temperature_2m_min",
    "temp_max_c": "temperature_2m_max",
    "wind_kmh": "wind_speed_10m_max",
    "gust_kmh": "wind_gusts_10m_max",
    "rain_prob_pct": "precipitation_probability_max",
    "uv_index": "uv_index_max",
}
_DAILY_SCHEMA = f"""struct<daily: struct<
    {", ".join(f"{series}: array<double>" for series in _DAILY_SERIES.values())},
    snowfall_sum: array<double>, sunrise: array<string>, sunset: array<string>>>"""
_NATIONAL_SCHEMA = """array<struct<prediccion: struct<dia: array<struct<
    temperatura: struct<maxima: double, minima: double>,
    viento: array<struct<velocidad: double>>,
    probPrecipitacion: array<struct<value: double>>,
    probNieve: array<struct<value: double>>>>>>>"""
_ROUTE_SCHEMA = """struct<features: array<struct<
    properties: struct<summary: struct<distance: double>, ascent: double, descent: double>,
    geometry: struct<coordinates: array<array<double>>>>>>"""
_LEG_SCHEMA = "struct<distance: double, duration: double>"
_ARTICLE_SCHEMA = """struct<extract: string, description: string,
    content_urls: struct<desktop: struct<page: string>>>"""
_BINDINGS_SCHEMA = (
    "struct<results: struct<bindings: array<struct<itemLabel: struct<value: string>>>>>"
)
_ELEMENTS_SCHEMA = "struct<elements: array<struct<tags: map<string, string>>>>"
_ADDRESS_SCHEMA = "struct<name: string, address: map<string, string>>"


def parse_global_forecast(payload: Column) -> Column:
    """Parse the first day of a global forecast, including a sunrise and sunset note."""

    def extract(doc: Column) -> Column:
        def first_day_value(series: str) -> Column:
            return get(doc["daily"][series], 0)

        def format_time(series: str) -> Column:
            time_part = substr(
                null_if_empty(first_day_value(series)), lit(len("YYYY-MM-DDT") + 1)
            )
            return coalesce(time_part, lit("n/a"))

        daylight = when(
            first_non_empty(
                first_day_value("sunrise"), first_day_value("sunset")
            ).isNotNull(),
            concat(
                lit("Sunrise "),
                format_time("sunrise"),
                lit(", sunset "),
                format_time("sunset"),
            ),
        )
        measures = {
            name: first_day_value(series) for name, series in _DAILY_SERIES.items()
        }
        return weather.build_panel(
            weather.FORECAST,
            daylight,
            snow=first_day_value("snowfall_sum") > 0,
            **measures,
        )

    return read_json(payload, _DAILY_SCHEMA, extract)


def parse_weather_archive(payload: Column) -> Column:
    """Parse the first day of a weather archive response. The baseline uses only temperature and wind."""

    def extract(doc: Column) -> Column:
        names = ("temp_min_c", "temp_max_c", "wind_kmh")
        return weather.build_panel(
            weather.ARCHIVE,
            **{name: get(doc["daily"][_DAILY_SERIES[name]], 0) for name in names},
        )

    return read_json(payload, _DAILY_SCHEMA, extract)


def parse_national_forecast(payload: Column) -> Column:
    """Parse the first day of a national forecast. A day with an empty list of rain periods is invalid."""

    def extract(doc: Column) -> Column:
        day = get(get(doc, 0)["prediccion"]["dia"], 0)
        rain = day["probPrecipitacion"]
        wind = array_max(
            transform(day["viento"], lambda period: zeroifnull(period["velocidad"]))
        )
        panel = weather.build_panel(
            weather.NATIONAL,
            temp_min_c=day["temperatura"]["minima"],
            temp_max_c=day["temperatura"]["maxima"],
            wind_kmh=when(wind != 0, wind),
            rain_prob_pct=get(rain, 0)["value"],
            snow=array_max(day["probNieve"]["value"]) > 0,
        )
        return when(day.isNotNull() & ~array_size(rain).eqNullSafe(0), panel)

    return read_json(payload, _NATIONAL_SCHEMA, extract)


def parse_route(payload: Column) -> Column:
    """Parse the distance, ascent, descent and point count of the router's first path."""

    def extract(doc: Column) -> Column:
        path = get(doc["features"], 0)
        properties = path["properties"]
        points = path["geometry"]["coordinates"]
        metrics = struct(
            round_exact(zeroifnull(properties["summary"]["distance"]) / 1000, 2).alias(
                "distance_km"
            ),
            rint(zeroifnull(properties["ascent"])).alias("ascent_m"),
            rint(zeroifnull(properties["descent"])).alias("descent_m"),
            array_size(points).cast("bigint").alias("point_count"),
        )
        return when(properties["summary"].isNotNull() & points.isNotNull(), metrics)

    return read_json(payload, _ROUTE_SCHEMA, extract)


def _build_leg(metrics: Column) -> Column:
    metres = metrics["distance"]
    seconds = metrics["duration"]
    leg = struct(
        round_exact(metres / 1000, 1).alias("distance_km"),
        rint(seconds / 60).alias("duration_min"),
    )
    return when(metres.isNotNull() & seconds.isNotNull(), leg)


def parse_summary_leg(payload: Column) -> Column:
    """Parse the first route's distance (km) and duration (minutes) from its nested ``summary``."""
    schema = f"struct<routes: array<struct<summary: {_LEG_SCHEMA}>>>"
    return read_json(
        payload, schema, lambda doc: _build_leg(get(doc["routes"], 0)["summary"])
    )


def parse_flat_leg(payload: Column) -> Column:
    """Parse the first route's distance (km) and duration (minutes) from its top-level fields."""
    return read_json(
        payload,
        f"struct<routes: array<{_LEG_SCHEMA}>>",
        lambda doc: _build_leg(get(doc["routes"], 0)),
    )


def article_summary(payload: Column) -> Column:
    """Parse an article's extract, URL and description. Empty fields become null."""

    def extract(doc: Column) -> Column:
        return struct(
            null_if_empty(doc["extract"]).alias("extract_text"),
            null_if_empty(doc["content_urls"]["desktop"]["page"]).alias("url"),
            null_if_empty(doc["description"]).alias("description"),
        )

    return read_json(payload, _ARTICLE_SCHEMA, extract)


def parse_heritage_bindings(payload: Column) -> Column:
    """Parse the ``label`` of each binding in a knowledge-base response. Missing labels are null."""

    def extract_label(binding: Column) -> Column:
        return struct(binding["itemLabel"]["value"].alias("label"))

    return read_json(
        payload,
        _BINDINGS_SCHEMA,
        lambda doc: transform(doc["results"]["bindings"], extract_label),
    )


def parse_map_elements(payload: Column) -> Column:
    """Parse the ``access``, ``barrier`` and ``name`` tags and the ``tag_count`` of each map element."""

    def extract_tags(element: Column) -> Column:
        tags = element["tags"]
        count = when(tags.isNotNull(), size(tags)).otherwise(0).alias("tag_count")
        return struct(
            *(tags[key].alias(key) for key in ("access", "barrier", "name")), count
        )

    return read_json(
        payload,
        _ELEMENTS_SCHEMA,
        lambda doc: coalesce_array(transform(doc["elements"], extract_tags)),
    )


def derive_place_label(name: Column, address: Column) -> Column:
    """Return the place's name, falling back to its highest-priority address field, then to ``''``."""
    return empty_if_null(
        first_non_empty(name, *(address[part] for part in LABEL_PARTS))
    )


def parse_place_label(payload: Column) -> Column:
    """Parse the place label from a reverse-geocoding response."""
    return read_json(
        payload,
        _ADDRESS_SCHEMA,
        lambda doc: derive_place_label(doc["name"], doc["address"]),
    )


def parse_admin_context(payload: Column) -> Column:
    """Concatenate the administrative fields of a reverse-geocoding response, preserving their order."""

    def extract(doc: Column) -> Column:
        parts = map_filter(
            doc["address"], lambda key, value: key.isin(*ADMIN_PARTS) & (value != "")
        )
        return concat_ws(", ", map_values(parts))

    return read_json(payload, _ADDRESS_SCHEMA, extract)


PARSERS: dict[str, Callable[[Column], Column]] = {
    "national": parse_national_forecast,
    "forecast": parse_global_forecast,
    "archive": parse_weather_archive,
    "route": parse_route,
    "drive_primary": parse_summary_leg,
    "drive_secondary": parse_flat_leg,
    "cycle": parse_summary_leg,
    "article_summary": article_summary,
    "heritage": parse_heritage_bindings,
    "map_access": parse_map_elements,
    "map_areas": parse_map_elements,
    "reverse_local": parse_place_label,
    "reverse_admin": parse_admin_context,
}


def _answer(service: str) -> Column:
    succeeded = (col("service") == service) & (col("status") == HTTP_OK)
    return when(succeeded, PARSERS[service](col("payload")))


def is_usable() -> Column:
    """Return whether a reply succeeded and its service's parser yields a non-null value."""
    return reduce(operator.or_, (_answer(service).isNotNull() for service in PARSERS))


def parse_replies(replies: DataFrame, *services: str) -> DataFrame:
    """Parse each reply from ``services`` into a nullable ``answer``. Their parsers must share an output schema."""
    service_replies = replies.filter(col("service").isin(*services))
    parsed = with_computed(service_replies, "answer", coalesce(*map(_answer, services)))
    return parsed.select("reply_id", "plan_id", "service", "answer")


def get_usable_replies(replies: DataFrame, *services: str) -> DataFrame:
    """Like ``parse_replies``, but drop failed and unusable replies."""
    successful_replies = replies.filter(col("status") == HTTP_OK)
    return parse_replies(successful_replies, *services).filter(
        col("answer").isNotNull()
    )


def with_latest_replies(
    requests: DataFrame, replies: DataFrame, *services: str
) -> DataFrame:
    """Add ``<service>_reply`` for each service: the plan's latest reply, even if it failed.

    The column is null if the service was never called, and its ``answer`` is null if the reply is
    unusable. All services share one scan, one aggregation and one join.
    """

    def latest_reply(service: str) -> Column:
        order_key = when(col("service") == service, col("reply_id"))
        return max_by(struct(col("answers")[service].alias("answer")), order_key).alias(
            f"{service}_reply"
        )

    answers = struct(*(_answer(service).alias(service) for service in services))
    parsed = with_computed(
        replies.filter(col("service").isin(*services)), "answers", answers
    )
    return requests.join(
        parsed.groupBy("plan_id").agg(*map(latest_reply, services)), "plan_id", "left"
    )
