"""Explainable advice per plan: water and food, risk flags and the equipment checklist.

Every rule is a row-level column expression, so computing advice adds no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    transform,
    when,
)

from waycairn.functions.arrays import coalesce_array, array_of_non_null
from waycairn.functions.numbers import format_fixed_decimals, round_exact
from waycairn.functions.times import SECONDS_PER_HOUR
from waycairn.operators import activities, phrases
from waycairn.operators import weather as panels

WARNING = "warning"
CAUTION = "caution"
INFO = "info"
WATER = "water"
NO_ADVICE_MESSAGE = (
    "No advice can be given without a route, the weather and the outing's times."
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the advice rules. All comparisons are inclusive except ``enough_in_heat_litres``."""

    assumed_high_c: float = 18.0
    assumed_low_c: float = 10.0
    litres_per_hour: float = 0.5
    thirsty_c: float = 28.0
    thirsty_extra_litres: float = 0.3
    food_hours: float = 3.0
    hot_c: float = 30.0
    warm_c: float = 26.0
    cold_c: float = 3.0
    rain_pct: float = 50.0
    cycling_wind_kmh: float = 40.0
    other_wind_kmh: float = 50.0
    long_on_foot_km: float = 18.0
    cycling_ascent_m: float = 1200.0
    dusk_hour: int = 19
    long_in_heat_km: float = 15.0
    enough_in_heat_litres: float = 2.0


DEFAULT_THRESHOLDS = Thresholds()


def _weather_or_defaults(
    weather: Column, thresholds: Thresholds
) -> tuple[Column, Column, Column, Column]:
    """Return the high, low, wind and rain values, replacing nulls with mild, calm defaults."""
    return (
        coalesce(weather["temp_max_c"], lit(thresholds.assumed_high_c)),
        coalesce(weather["temp_min_c"], lit(thresholds.assumed_low_c)),
        coalesce(weather["wind_kmh"], lit(0.0)),
        coalesce(weather["rain_prob_pct"], lit(0.0)),
    )


def with_hydration(
    plans: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``hours``, ``litres`` and ``needs_food`` to plans with ``weather``.

    A zero or negative duration is treated as one hour.
    """
    seconds = col("end_time") - col("start_time")
    hours = col("hours")
    high = _weather_or_defaults(col("weather"), thresholds)[0]
    extra_litres = when(
        high >= thresholds.thirsty_c, thresholds.thirsty_extra_litres
    ).otherwise(0.0)
    return (
        plans.withColumn(
            "hours", when(seconds <= 0, 1.0).otherwise(seconds / SECONDS_PER_HOUR)
        )
        .withColumn("litres", hours * thresholds.litres_per_hour + extra_litres)
        .withColumns(
            {
                "litres": round_exact(col("litres"), 1),
                "needs_food": hours >= thresholds.food_hours,
            }
        )
    )


def with_risk_flags(
    plans: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add hydration columns and the applicable ``risk_flags`` to plans with ``weather`` and ``route``."""
    weather = col("weather")
    km = col("route.distance_km")
    ascent = col("route.ascent_m")
    high, low, wind, rain = _weather_or_defaults(weather, thresholds)
    family = activities.family(col("activity_type"))
    is_cycling = family == activities.CYCLING
    is_on_foot = family == activities.FOOT
    is_hot = high >= thresholds.hot_c
    is_low_on_water = col("litres") < thresholds.enough_in_heat_litres
    rules = [
        ("heat_warning", WARNING, high, is_hot),
        ("heat_caution", CAUTION, high, (high >= thresholds.warm_c) & ~is_hot),
        ("cold", CAUTION, low, low <= thresholds.cold_c),
        ("rain", CAUTION, rain, rain >= thresholds.rain_pct),
        ("snow", WARNING, None, weather["snow"]),
        (
            "wind_cycling",
            WARNING,
            wind,
            is_cycling & (wind >= thresholds.cycling_wind_kmh),
        ),
        (
            "wind_exposed",
            CAUTION,
            wind,
            ~is_cycling & (wind >= thresholds.other_wind_kmh),
        ),
        ("long_foot", CAUTION, None, is_on_foot & (km >= thresholds.long_on_foot_km)),
        (
            "climbing",
            CAUTION,
            None,
            is_cycling & (km != 0) & (ascent >= thresholds.cycling_ascent_m),
        ),
        (
            "hot_long",
            WARNING,
            None,
            is_hot & (km >= thresholds.long_in_heat_km) & is_low_on_water,
        ),
        ("no_forecast", INFO, None, ~weather["is_forecast"]),
    ]

    def build_flag(
        rule_no: int, code: str, level: str, measure: Column | None, condition: Column
    ) -> Column:
        return when(
            condition,
            struct(
                lit(rule_no).alias("rule_no"),
                lit(code).alias("code"),
                lit(level).alias("level"),
                lit(measure).cast("double").alias("measure"),
            ),
        )

    flags = array_of_non_null(
        *(build_flag(rule_no, *rule) for rule_no, rule in enumerate(rules, start=1))
    )
    return with_hydration(plans, thresholds).withColumn("risk_flags", flags)


def risk_message_key(code: Column) -> Column:
    """Return the translation key for a risk flag's message."""
    return concat(lit("risk_"), code)


def localize_flags(flags: Column) -> Column:
    """Add ``lang_used`` and ``message`` to each flag. The row must include its phrasebook."""

    def localize_flag(flag: Column) -> Column:
        key = risk_message_key(flag["code"])
        value = format_fixed_decimals(flag["measure"], 0)
        message = phrases.fill_template(
            phrases.translate(key), t=value, p=value, w=value
        )
        return flag.withField("lang_used", phrases.resolve_language(key)).withField(
            "message", message
        )

    return transform(flags, localize_flag)


def checklist_keys(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return ordered translation keys per checklist section. Requires weather, hydration and base kit columns."""
    high, low, _, rain = _weather_or_defaults(col("weather"), thresholds)
    is_on_foot = activities.family(col("activity_type")) == activities.FOOT
    extras = array_of_non_null(
        when(high >= thresholds.hot_c, "extra_sun"),
        when(low <= thresholds.cold_c, "extra_warm"),
        when(rain >= thresholds.rain_pct, "extra_waterproof"),
        when(
            is_on_foot & (col("end_time") >= thresholds.dusk_hour * SECONDS_PER_HOUR),
            "extra_headtorch",
        ),
    )
    return {
        "personal": concat(coalesce_array(col("personal_kit")), extras),
        "activity_specific": coalesce_array(col("activity_specific_kit")),
        "nutrition_hydration": array_of_non_null(
            lit(WATER), when(col("needs_food"), "food")
        ),
    }


def checklist(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build ordered ``(section, text_key, item)`` entries from ``checklist_keys`` and the row's phrasebook."""

    def build_entries(section: str, keys: Column) -> Column:
        def build_entry(key: Column) -> Column:
            text = phrases.translate(key)
            item = when(
                key == WATER,
                phrases.fill_template(text, n=format_string("%.1f", "litres")),
            ).otherwise(text)
            return struct(
                lit(section).alias("section"), key.alias("text_key"), item.alias("item")
            )

        return transform(keys, build_entry)

    return concat(
        *(
            build_entries(section, keys)
            for section, keys in checklist_keys(thresholds).items()
        )
    )


def with_recommendation(
    plans: DataFrame, catalogue: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the localized ``recommendation`` struct to plans with ``weather`` and ``route``.

    Plans with missing rule inputs get empty arrays and an explanation in ``rationale``.
    """
    plans = with_risk_flags(plans, thresholds)
    plans = phrases.with_phrasebook(phrases.with_base_kit(plans, catalogue), catalogue)
    has_inputs = has_advice_inputs()

    def items_or_empty(items: Column) -> Column:
        return when(has_inputs, items).otherwise(array())

    recommendation = struct(
        when(has_inputs, col("litres")).alias("litres"),
        items_or_empty(checklist(thresholds)).alias("checklist"),
        items_or_empty(localize_flags(col("risk_flags"))).alias("risk_flags"),
        array_of_non_null(when(~has_inputs, NO_ADVICE_MESSAGE)).alias("rationale"),
    )
    return plans.withColumn("recommendation", recommendation)


def has_advice_inputs() -> Column:
    """Return whether a row from ``with_risk_flags`` has all required rule inputs."""
    return (
        col("route.distance_km").isNotNull()
        & col("weather").isNotNull()
        & col("hours").isNotNull()
    )


def recheck_weather(
    plans: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the flags raised or cleared by the same-day forecast for plans made without a forecast.

    ``plans`` must have ``route`` and come from ``with_weather``, whose readings are reused here.
    """
    without_forecast = col("weather.source").isin(panels.ARCHIVE, panels.NO_WEATHER)
    before = with_risk_flags(
        plans.filter(without_forecast & (panels.days_ahead() >= 0)), thresholds
    )
    with_same_day_weather = before.withColumns(
        {
            "old_source": col("weather.source"),
            "old_codes": col("risk_flags.code"),
            "weather": panels.panel_from_readings(panels.weather_tier(lit(0))),
        }
    )
    after = with_risk_flags(
        with_same_day_weather.filter(col("weather.source") != panels.NO_WEATHER),
        thresholds,
    )
    raised = F.filter(
        "risk_flags", lambda flag: ~array_contains("old_codes", flag["code"])
    )
    return after.select(
        "plan_id",
        "old_source",
        col("weather.source").alias("new_source"),
        raised["code"].alias("raised"),
        array_except("old_codes", "risk_flags.code").alias("cleared"),
        array_contains(raised["level"], WARNING).alias("new_warning"),
    )
