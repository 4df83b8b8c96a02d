"""Weather panels per plan: national forecast, global forecast or last year's baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    datediff,
    dayofmonth,
    floor,
    lit,
    max_by,
    month,
    struct,
    when,
)

from waycairn.functions.arrays import array_of_non_null
from waycairn.functions.times import utc_date
from waycairn.operators.relational import join_lookup

NATIONAL = "national"
FORECAST = "forecast"
ARCHIVE = "archive"
NO_WEATHER = "none"
BASELINE = "baseline"

# Bounding box of the national service, and the national and global forecast horizons.
NATIONAL_LAT = (27, 44)
NATIONAL_LON = (-18, 5)
NATIONAL_DAYS = 6
FORECAST_DAYS = 10

CELLS_PER_DEGREE = 10
HIGH_ALTITUDE_M = 1500

MEASURES = (
    "temp_min_c",
    "temp_max_c",
    "wind_kmh",
    "gust_kmh",
    "rain_prob_pct",
    "uv_index",
)
# Panel fields populated from each provider.
_FIELDS_BY_SOURCE = {
    NATIONAL: ("temp_min_c", "temp_max_c", "wind_kmh", "rain_prob_pct", "snow"),
    FORECAST: (*MEASURES, "snow"),
    ARCHIVE: ("temp_min_c", "temp_max_c", "wind_kmh"),
}

SUMMARIES = {
    NATIONAL: "Forecast of the national weather service.",
    FORECAST: "Global forecast.",
    ARCHIVE: "Weather of the same day last year.",
    NO_WEATHER: "No weather could be found.",
}
BASELINE_WARNING = "These figures are a seasonal baseline from last year, so look again once a forecast is out."


def build_panel(source: str, note: Column | None = None, **values: Column) -> Column:
    """Build a weather panel struct. Omitted measures are null, and ``snow`` defaults to false."""
    if source == ARCHIVE:
        note = lit(BASELINE_WARNING)
    return struct(
        lit(source).alias("source"),
        *(lit(values.get(name)).cast("double").alias(name) for name in MEASURES),
        coalesce(lit(values.get("snow")), lit(False)).alias("snow"),
        lit(source != ARCHIVE).alias("is_forecast"),
        lit(note).cast("string").alias("note"),
    )


def days_ahead() -> Column:
    """Return the number of days from a request's submission to its activity date."""
    return datediff("activity_date", utc_date(col("submitted_at")))


def weather_tier(lead_days: Column, national: bool = True) -> Column:
    """Return the best weather tier for the start location, ``lead_days`` before the activity."""
    has_national_coverage = (
        lit(national)
        & lead_days.between(0, NATIONAL_DAYS)
        & col("activity_start.lat").between(*NATIONAL_LAT)
        & col("activity_start.lon").between(*NATIONAL_LON)
    )
    return (
        when(has_national_coverage, NATIONAL)
        .when(lead_days.between(0, FORECAST_DAYS), FORECAST)
        .otherwise(BASELINE)
    )


def shift_years(day: Column, years: int) -> Column:
    """Shift a date by ``years``, returning null for 29 February."""
    is_leap_day = (month(day) == 2) & (dayofmonth(day) == 29)
    return when(~is_leap_day, add_months(day, 12 * years))


def choose_panel(
    tier: Column, national: Column, forecast: Column, archive: Column
) -> Column:
    """Select the panel for ``tier``. National falls back to the global forecast; the default is ``NO_WEATHER``."""
    panel = (
        when(tier == NATIONAL, coalesce(national, forecast))
        .when(tier == FORECAST, forecast)
        .when(shift_years(col("activity_date"), -1).isNotNull(), archive)
    )
    return coalesce(panel, build_panel(NO_WEATHER))


def reading_key() -> dict[str, Column]:
    """Return the join key (grid cell and day) for ``weather_days``. Archive dates are shifted forward a year."""
    valid_on = col("valid_on")
    day = when(col("provider") == ARCHIVE, shift_years(valid_on, 1)).otherwise(valid_on)
    return {**_cell(col("lat"), col("lon")), "day": day}


def request_key() -> dict[str, Column]:
    """Return the request-side join key that matches ``reading_key``."""
    return {
        **_cell(col("activity_start.lat"), col("activity_start.lon")),
        "day": col("activity_date"),
    }


def _cell(lat: Column, lon: Column) -> dict[str, Column]:
    return {
        "cell_lat": floor(lat * CELLS_PER_DEGREE),
        "cell_lon": floor(lon * CELLS_PER_DEGREE),
    }


def with_readings(
    requests: DataFrame,
    weather_days: DataFrame,
    providers: Sequence[str] = tuple(_FIELDS_BY_SOURCE),
) -> DataFrame:
    """Add each provider's latest reading for the start location's grid cell and the activity date.

    Each new column is named after its provider and is null if there is no reading. A single join covers
    all ``providers``, and rows from other providers are filtered out first.
    """
    provider = col("provider")
    reading = struct("reading_id", *MEASURES, "snow")

    def get_latest_reading(name: str) -> Column:
        return max_by(
            reading, when(provider == name, struct("issued_at", "reading_id"))
        ).alias(name)

    readings = (
        weather_days.filter(provider.isin(*providers))
        .withColumns(reading_key())
        .filter(col("day").isNotNull())
        .groupBy(*reading_key())
        .agg(*map(get_latest_reading, providers))
    )
    return join_lookup(requests, readings, request_key())


def panel_from_readings(tier: Column) -> Column:
    """Build the panel for ``tier`` from ``with_readings`` output. Fields are never mixed across readings."""
    panels = (
        when(
            col(source).isNotNull(),
            build_panel(source, **{name: col(source)[name] for name in fields}),
        )
        for source, fields in _FIELDS_BY_SOURCE.items()
    )
    return choose_panel(tier, *panels)


def with_weather(
    requests: DataFrame, weather_days: DataFrame, national: bool = True
) -> DataFrame:
    """Add the readings, ``tier`` and the ``weather`` panel as of the submission date."""
    return (
        with_readings(requests, weather_days)
        .withColumn("tier", weather_tier(days_ahead(), national))
        .withColumn("weather", panel_from_readings(col("tier")))
    )


def warning_altitude_m(weather: Column, elevation_m: Column) -> Column:
    """Return the start altitude in whole metres if it exceeds ``HIGH_ALTITUDE_M`` and the global forecast is used."""
    needs_warning = (weather["source"] == FORECAST) & (elevation_m > HIGH_ALTITUDE_M)
    return when(needs_warning, elevation_m.try_cast("int"))


def weather_warnings(weather: Column, altitude_m: Column) -> Column:
    """Return an array of the panel's note and the altitude warning, omitting nulls."""
    altitude_warning = concat(
        lit("The start lies at "), altitude_m, lit(" m: expect thinner and colder air.")
    )
    return array_of_non_null(weather["note"], altitude_warning)
