"""Boundary tests for the weather, route, transport and advice thresholds."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import TODAY, collect_dict, minutes_after_noon, point, collect_tuples
from waycairn.operators import (
    advice,
    narratives,
    phrases,
    routes,
    surroundings,
    transport,
    weather,
)
from waycairn.operators.replies import with_latest_replies
from waycairn.operators.tracks import track_summaries

RULE_CASES = [
    (dict(), []),
    (dict(high=25.9, low=3.1, rain=49.9, wind=49.9, km=17.99), []),
    (
        dict(high=26, low=3, rain=50, snow=True),
        ["heat_caution", "cold", "rain", "snow"],
    ),
    (dict(high=30, km=18, hours=3), ["heat_warning", "long_foot", "hot_long"]),
    (dict(high=30, km=15, hours=3.4), ["heat_warning"]),
    (dict(high=30, km=14.99, hours=1), ["heat_warning"]),
    (dict(low=0, wind=50), ["cold", "wind_exposed"]),
    (dict(activity="cycling_mtb", wind=39.9, km=0, ascent=1500), []),
    (dict(activity="cycling_road", wind=40, km=50, ascent=1199), ["wind_cycling"]),
    (
        dict(activity="cycling_gravel", wind=60, km=0.01, ascent=1200),
        ["wind_cycling", "climbing"],
    ),
    (dict(activity="climbing", km=30, ascent=2000, forecast=False), ["no_forecast"]),
]


def make_plans(tables, *cases):
    """Build one plan per case with explicit weather and route values."""

    def make_row(
        n,
        activity="hiking",
        hours=5,
        km=1,
        ascent=0,
        snow=False,
        forecast=True,
        lang="en",
        **measurements
    ):
        weather_values = (
            *(measurements.get(name) for name in ("high", "low", "wind", "rain")),
            snow,
            forecast,
        )
        return (
            n,
            lang,
            activity,
            36000,
            36000 + round(hours * 3600),
            weather_values,
            (km, ascent),
        )

    schema = """n int, lang string, activity_type string, start_time int, end_time int,
        weather struct<temp_max_c: double, temp_min_c: double, wind_kmh: double, rain_prob_pct: double,
            snow: boolean, is_forecast: boolean>,
        route struct<distance_km: double, ascent_m: double>"""
    return tables.of(schema, [make_row(n, **case) for n, case in enumerate(cases)])


def values_sorted_by_key(df, key, value):
    return list(collect_dict(df, key, value).values())


def test_risk_rules_trigger_at_their_thresholds(tables):
    flagged_df = advice.with_risk_flags(
        make_plans(tables, *(case for case, _ in RULE_CASES))
    )
    assert values_sorted_by_key(flagged_df, "n", "risk_flags.code") == [
        codes for _, codes in RULE_CASES
    ]


def test_thresholds_are_configurable(tables):
    flagged_df = advice.with_risk_flags(
        make_plans(tables, dict(rain=20)), advice.Thresholds(rain_pct=20)
    )
    assert values_sorted_by_key(flagged_df, "n", "risk_flags.code") == [["rain"]]


def test_hydration_depends_on_duration_and_temperature(tables):
    cases = [
        dict(hours=5),
        dict(hours=2.5),
        dict(hours=0.7),
        dict(hours=-8),
        dict(hours=3, high=28),
    ]
    assert collect_tuples(
        advice.with_hydration(make_plans(tables, *cases)),
        "n",
        "hours",
        "litres",
        "needs_food",
    ) == [
        (0, 5, 2.5, True),
        (1, 2.5, 1.2, False),
        (2, 0.7, 0.3, False),
        (3, 1, 0.5, False),
        (4, 3, 1.8, True),
    ]


def test_advice_translation_falls_back_to_english_then_text_key(tables):
    def make_kit_slots(section, position):
        return [dict(activity_type="hiking", section=section, ord=position)]

    phrases_df = tables(
        "phrases",
        dict(
            text_key="boots",
            texts={"de": "Stiefel", "en": "Boots"},
            kit_slots=make_kit_slots("personal", 2),
        ),
        dict(
            text_key="hat",
            texts={"de": "", "en": "Hat {n}"},
            kit_slots=make_kit_slots("personal", 1),
        ),
        dict(
            text_key="Check the map", kit_slots=make_kit_slots("activity_specific", 1)
        ),
        dict(text_key="water", texts={"de": "{n} l, ja {n}"}),
        dict(text_key="risk_cold", texts={"en": "Down to {t} $1"}),
    )
    plans_df = make_plans(
        tables,
        dict(lang="de", low=-0.4, high=30.5, hours=9),
        dict(lang="DE", activity="padel", hours=1),
    )
    german, unknown = values_sorted_by_key(
        advice.with_recommendation(plans_df, phrases_df), "n", "recommendation"
    )

    assert [entry["item"] for entry in german["checklist"]] == (
        [
            "Hat {n}",
            "Stiefel",
            "extra_sun",
            "extra_warm",
            "extra_headtorch",
            "Check the map",
            "4.8 l, ja 4.8",
            "food",
        ]
    )
    assert [(flag["lang_used"], flag["message"]) for flag in german["risk_flags"]] == [
        (None, "risk_heat_warning"),
        ("en", "Down to -0 $1"),
    ]
    assert [entry["item"] for entry in unknown["checklist"]] == ["water"]


def test_fill_template_preserves_placeholder_for_null_value(tables):
    df = tables.of("template string, value string", [("{t} and {p}", None)])
    assert collect_tuples(
        df, phrases.fill_template(col("template"), t=col("value"), p=lit("5"))
    ) == [("{t} and 5",)]


def test_weather_tier_depends_on_forecast_horizon_and_national_bounding_box(tables):
    requests = [
        dict(activity_date=TODAY + timedelta(days)) for days in (-1, 0, 6, 7, 10, 11)
    ]
    requests += [
        dict(activity_start=point(44, -18)),
        dict(activity_start=point(44.01, 0)),
    ]
    df = tables("plan_requests", *requests)
    expected_tiers = "baseline national national forecast forecast baseline national forecast".split()
    assert (
        values_sorted_by_key(df, "plan_id", weather.weather_tier(weather.days_ahead()))
        == expected_tiers
    )
    assert "national" not in values_sorted_by_key(
        df, "plan_id", weather.weather_tier(weather.days_ahead(), national=False)
    )


def test_weather_falls_back_to_forecast_but_not_to_baseline(tables):
    days = [
        TODAY,
        date(2024, 2, 2),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2025, 2, 28),
    ]
    readings_df = tables(
        "weather_days",
        dict(issued_at=minutes_after_noon(1), temp_max_c=None),
        dict(temp_max_c=20.0),
        *(
            dict(provider="archive", valid_on=day, temp_max_c=5.0)
            for day in (date(2023, 2, 2), date(2023, 2, 28), days[3])
        ),
    )
    plans_df = weather.with_weather(
        tables("plan_requests", *(dict(activity_date=day) for day in days)), readings_df
    )
    assert collect_tuples(
        plans_df,
        "plan_id",
        "weather.source",
        "weather.temp_max_c",
        "weather.is_forecast",
    ) == [
        ("p0", "forecast", None, True),
        ("p1", "none", None, True),
        ("p2", "archive", 5.0, False),
        ("p3", "none", None, True),
        ("p4", "none", None, True),
    ]


def test_altitude_warning_applies_only_to_global_forecast_above_threshold(tables):
    cases = [
        (0, ("forecast",), 1500.0),
        (1, ("forecast",), 1500.9),
        (2, ("national",), 3000.0),
    ]
    df = tables.of("n int, weather struct<source: string>, metres double", cases)
    assert values_sorted_by_key(
        df, "n", weather.warning_altitude_m(col("weather"), col("metres"))
    ) == [None, 1500, None]


def test_route_is_not_marked_as_loop_when_routing_fails(tables):
    round_trip = dict(activity_start=point(1, 1), activity_end=point(1, 1.002))
    requests_df = tables(
        "plan_requests", round_trip, round_trip, dict(gpx_path="t0.gpx")
    )
    plans_df = with_latest_replies(
        requests_df,
        tables("service_replies", dict(service="route", status=500)),
        "route",
    )
    plans_df = routes.with_route(
        plans_df, track_summaries(tables("gpx_files", dict(gpx_xml="")))
    )
    assert collect_tuples(
        plans_df, "plan_id", "route.source", "route.distance_km", "route.is_loop"
    ) == [
        ("p0", "estimate", 0.22, False),
        ("p1", "straight-line-estimate", 0.22, True),
        ("p2", "straight-line-estimate", 8.79, False),
    ]


def test_transport_options_depend_on_straight_line_distance(tables):
    long_trip = dict(
        departure_origin=point(40.58, -4.14), activity_start=point(41.13, -3.58)
    )
    cycle_reply = dict(
        service="cycle",
        payload='{"routes": [{"summary": {"distance": 9900, "duration": 1800}}]}',
    )
    requests_df = tables(
        "plan_requests", {}, long_trip, dict(departure_origin=point(0, 0))
    )
    replies_df = tables(
        "service_replies", cycle_reply, dict(**cycle_reply, plan_id="p1")
    )
    plans_df = with_latest_replies(requests_df, replies_df, *transport.SERVICES)
    near, distant, missing_origin = values_sorted_by_key(
        transport.with_transport(plans_df), "plan_id", "transport"
    )

    assert [
        (o["distance_km"], o["duration_min"], o["notes"][0], o["cycle_km"])
        for o in near + distant[1:]
    ] == [
        (8.8, 11, "parking", None),
        (8.8, 0, "commuter", None),
        (8.8, 0, "cycle", 9.9),
        (77.2, 0, "intercity", None),
        (77.2, 0, "car_share", None),
    ]
    assert all(
        "40.74,-4.05" in option["map_link"] and "40.78,-3.96" in option["map_link"]
        for option in near
    )
    assert missing_origin == []
    estimates_df = transport.estimate_drive_times(plans_df)
    assert (
        collect_tuples(estimates_df, "minutes_per_km", "trained_on")
        == [(pytest.approx(1.2), 0)] * 2
    )


def test_merged_lists_keep_duplicates_within_a_source_only_for_titles(tables):
    df = tables.of("n int", [(0,)])
    pois = surroundings.merge_pois(
        lit(["a", "", "a"]), lit(["a", "h"]), lit(["h", "p", "", "p"])
    )
    species = surroundings.likely_species(
        lit(list("aabcdefghijklm")), lit(list("mabcdefghxyz"))
    )
    assert collect_tuples(df, pois["name"], species["name"]) == [
        (list("aahp"), list("abcdefghijklmx"))
    ]


def test_access_notes_use_only_the_thirty_nearest_features(tables):
    open_ways = [dict(tags={"access": "yes"})] * 28
    gates = [
        dict(lat=40.781, tags={"barrier": "gate"}),
        dict(lat=40.782, tags={"barrier": "gate", "access": "permit"}),
    ]
    features_df = tables(
        "geo_features", dict(lat=40.783, tags={"access": "no"}), *open_ways, *gates
    )
    plans_df = surroundings.with_surroundings(
        tables("plan_requests", {}, dict(activity_start=point(0, 0))), features_df
    )
    assert values_sorted_by_key(plans_df, "plan_id", "access_notes.code") == [
        ["barrier=gate", "access=permit"],
        ["none_found"],
    ]
    assert values_sorted_by_key(
        narratives.with_grounding(plans_df), "plan_id", "grounding"
    ) == ["", ""]
