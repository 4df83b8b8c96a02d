"""End-to-end query tests on small inputs with hand-computed expected results. All service responses are synthetic."""

import json
from datetime import date

import pytest

from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    articles_payload,
    minutes_after_noon,
    point,
    collect_tuples,
)
from waycairn.operators.phrases import LANGUAGES
from waycairn.operators.transport_texts import MESSAGE_TEMPLATES
from waycairn.queries.catalog import all_queries

DEGREES_PER_KM = 1 / 111.195


@pytest.fixture
def answer(spark, raw_folder):
    return lambda query_name, *columns, **rows_by_table: collect_tuples(
        all_queries()[query_name](spark, raw_folder(**rows_by_table)), *columns
    )


def reply(service, body, **columns):
    return dict(
        service=service,
        payload=body if isinstance(body, str) else json.dumps(body),
        **columns,
    )


def north_of_start(km, **columns):
    """Build a feature or sighting row ``km`` kilometres north of the default start point."""
    return dict(lat=40.78 + km * DEGREES_PER_KM, **columns)


def make_drive_response(service, duration_seconds, **columns):
    leg = {"distance": 12_340, "duration": duration_seconds}
    return reply(
        service,
        {"routes": [leg if service == "drive_secondary" else {"summary": leg}]},
        **columns,
    )


def test_article_summaries_parse_each_field_independently(answer):
    full_summary = {
        "extract": " Old\n",
        "description": "",
        "content_urls": {"desktop": {"page": "u"}},
    }
    replies = [
        reply("article_summary", body)
        for body in (full_summary, {}, "[]", '{"extract": "cut')
    ]
    replies += [
        reply("article_summary", full_summary, status=404),
        reply("heritage", full_summary),
    ]
    rows = answer("article_summaries", service_replies=replies)
    assert rows == [(0, "p0", " Old\n", "u", None), (1, "p0", None, None, None)]


def test_heritage_labels_preserve_ordinal_gaps_empty_strings_and_duplicates(answer):
    bindings = [
        {"itemLabel": {"value": value}} for value in ("Fort", None, "", "Fort")
    ] + [{}]
    replies = [
        reply("heritage", {"results": {"bindings": bindings}}, status=status)
        for status in (200, 500)
    ]
    assert answer("heritage_labels", "ord", "label", service_replies=replies) == [
        (1, "Fort"),
        (3, ""),
        (4, "Fort"),
    ]


def test_map_elements_match_tag_keys_exactly(answer):
    elements = [
        {"tags": {"access": "", "Barrier": "gate", "name": "Lane"}},
        {},
        {"tags": {"barrier": "gate"}},
    ]
    replies = [
        reply(service, {"elements": elements}) for service in ("map_areas", "heritage")
    ]
    columns = ("service", "ord", "access", "barrier", "name", "tag_count")
    assert answer("map_element_tags", *columns, service_replies=replies) == [
        ("map_areas", 1, "", None, "Lane", 3),
        ("map_areas", 2, None, None, None, 0),
        ("map_areas", 3, None, "gate", None, 1),
    ]


def test_archive_panels_use_first_day_and_ignore_rain_and_snow(answer):
    daily = dict(
        temperature_2m_min=[0, 9],
        temperature_2m_max=[None, 9],
        wind_speed_10m_max=[7.5],
    )
    daily |= dict(precipitation_probability_max=[80], snowfall_sum=[3])
    rows = answer(
        "archive_panels",
        service_replies=[
            reply("archive", body) for body in ({"daily": daily}, {}, "oops")
        ],
    )
    assert [row[2:-1] for row in rows] == [
        (0.0, None, 7.5, None, False, False),
        (None, None, None, None, False, False),
    ]
    assert rows[0][-1] == rows[1][-1] and "baseline" in rows[0][-1]


def test_classify_activities_assigns_family_profile_and_label(answer):
    expected = {
        "climbing": ("none", "foot-hiking", "climbing"),
        "cultural": ("none", "foot-walking", "Culture"),
        "cycling_gravel": ("cycling", "cycling-regular", "cycling_gravel"),
        "cycling_mtb": ("cycling", "cycling-mountain", "cycling_mtb"),
        "cycling_road": ("cycling", "cycling-road", "cycling_road"),
        "hiking": ("foot", "foot-hiking", "Wandern"),
        "kayaking": ("none", "foot-hiking", "kayaking"),
        "padel": ("racket", "foot-hiking", "padel"),
        "tennis": ("racket", "foot-hiking", "tennis"),
        "trail_running": ("foot", "foot-hiking", "trail_running"),
    }
    translations = {
        "hiking": {"de": "Wandern", "en": "Hiking"},
        "cultural": {"de": "", "en": "Culture"},
        "padel": {"en": ""},
    }
    rows = answer(
        "classify_activities",
        plan_requests=[
            dict(activity_type=activity, lang="de") for activity in expected
        ],
        phrases=[
            dict(text_key=key, texts=value) for key, value in translations.items()
        ],
    )
    assert {row[1]: row[2:] for row in rows} == expected


def test_heritage_sites_deduplicate_names_before_limit(answer):
    def make_site(km, name, kind="heritage", type_id="Q23442"):
        return north_of_start(km, kind=kind, name=name, tags={"type": type_id})

    features = [
        make_site(0.1, ""),
        make_site(0.1, "Mall", type_id="Q1"),
        make_site(0.1, "Page", kind="article"),
    ]
    features += [make_site(1 + step / 100, "Fort") for step in range(12)] + [
        make_site(2, name) for name in "KJIHGFEDCBA"
    ]
    rows = answer(
        "heritage_sites",
        "ord",
        "name",
        "distance_km",
        plan_requests=[{}],
        geo_features=features,
    )
    assert [name for _, name, _ in rows] == ["Fort", *"ABCDEFGHI"] and rows[0][
        2
    ] == pytest.approx(1, abs=1e-4)
    boundary_sites = [make_site(7.99, "In"), make_site(8.01, "Out")]
    assert answer(
        "heritage_sites", "name", plan_requests=[{}], geo_features=boundary_sites
    ) == [("In",)]


def test_protected_areas_deduplicate_names_after_limit(answer):
    reserve = {"leisure": "nature_reserve"}
    park = {"boundary": "national_park"}
    features = [
        north_of_start(
            50,
            kind="relation",
            name="Park",
            tags=park,
            outline=[dict(lat=40.78, lon=-3.96)],
        )
    ]
    features += [
        north_of_start(1, name=name, tags=reserve)
        for name in ["", None, *["Marsh"] * 11]
    ]
    features += [
        north_of_start(2, kind="way", name="Fifteenth", tags=reserve),
        north_of_start(3, name="Sixteenth", tags=reserve),
    ]
    features += [
        north_of_start(0, kind="relation", name="Wrong tag", tags=reserve),
        north_of_start(0, name="Wrong kind", tags=park),
    ]
    rows = answer(
        "protected_areas",
        "ord",
        "name",
        "feature_id",
        plan_requests=[{}],
        geo_features=features,
    )
    assert rows == [(1, "Park", 0), (2, "Marsh", 3), (3, "Fifteenth", 14)]


def test_place_facts_use_two_extracts_for_history_and_third_for_landscape(answer):
    pages = [
        ("", "Untitled.", "u0"),
        ("A", "One. ", "u1"),
        ("B", "", "u1"),
        ("C", "Two.", ""),
        ("D", "Three. ", "u4"),
    ]
    features = [
        north_of_start(
            km, kind="article", name=title, tags=dict(extract=extract, url=url)
        )
        for km, (title, extract, url) in enumerate(pages)
    ]
    features += [
        north_of_start(
            7,
            kind="article",
            name="Sixth",
            tags=dict(extract="Too far down.", url="u5"),
        )
    ]
    address = dict(country="Spain", county="", municipality="Town", postcode="1")
    features += [north_of_start(24, kind="municipality", tags=address)]
    requests = [
        dict(activity_start=point(40.78 + km * DEGREES_PER_KM, -3.96))
        for km in (0, 30, 60)
    ]
    assert answer(
        "plan_place_facts", plan_requests=requests, geo_features=features
    ) == [
        ("p0", "Town, Spain", "One.  Two.", "Town, Spain. Three.", "u1; u1; u4"),
        ("p1", "Town, Spain", "", "Town, Spain.", ""),
        ("p2", "", "", "", ""),
    ]


def test_access_notes_distinguish_failed_lookup_from_no_restrictions(answer):
    tags = [
        {"barrier": "gate", "access": "no"},
        {"access": "yes"},
        {"access": "Private"},
        {"barrier": "gate"},
    ]
    tagged_payload = {"elements": [{"tags": element_tags} for element_tags in tags]}
    replies = [
        reply("map_access", tagged_payload, plan_id=plan_id)
        for plan_id in ("p0", "p1", "p2")
    ]
    replies += [
        reply("map_access", tagged_payload, plan_id="p1", status=504),
        reply("map_access", {}, plan_id="p2"),
    ]
    assert answer(
        "access_notes_from_replies", plan_requests=[{}] * 4, service_replies=replies
    ) == [
        ("p0", 1, "access=no", "likely"),
        ("p0", 2, "barrier=gate", "likely"),
        ("p1", 1, "unavailable", "uncertain"),
        ("p2", 1, "none_found", "uncertain"),
        ("p3", 1, "unavailable", "uncertain"),
    ]


def test_replay_falls_back_from_national_forecast_but_never_to_archive(answer):
    hot_weather = {"daily": dict(temperature_2m_min=[20], temperature_2m_max=[31])}
    replies = [reply("national", "[]"), reply("forecast", hot_weather)]
    replies += [
        reply("archive", hot_weather, plan_id=plan_id) for plan_id in ("p1", "p2", "p3")
    ]
    requests = [
        {},
        {},
        dict(activity_date=date(2024, 2, 28)),
        dict(activity_date=date(2024, 2, 29)),
    ]
    columns = (
        "plan_id",
        "tier",
        "weather_source",
        "temp_max_c",
        "litres",
        "risk_codes",
        "access_codes",
    )
    assert answer(
        "replay_plans_from_replies",
        *columns,
        plan_requests=requests,
        service_replies=replies,
    ) == [
        ("p0", "national", "forecast", 31.0, 2.8, "heat_warning", "unavailable"),
        ("p1", "national", "none", None, 2.5, "", "unavailable"),
        (
            "p2",
            "baseline",
            "archive",
            31.0,
            2.8,
            "heat_warning; no_forecast",
            "unavailable",
        ),
        ("p3", "baseline", "none", None, 2.5, "", "unavailable"),
    ]


def test_weather_recheck_reports_raised_and_cleared_flags(answer):
    days = [dict(temp_max_c=31.0, rain_prob_pct=50.0)]
    days += [dict(provider="archive", valid_on=date(2023, 2, 1), temp_min_c=0.0)]
    early_request = dict(submitted_at=minutes_after_noon(-30_000))
    requests = [
        early_request,
        {},
        dict(submitted_at=minutes_after_noon(3000)),
        dict(early_request, activity_date=date(2024, 2, 2)),
    ]
    assert answer("weather_recheck", plan_requests=requests, weather_days=days) == [
        ("p0", "archive", "forecast", "heat_warning; rain", "cold; no_forecast", True)
    ]


def test_reconciliation_counts_duplicates_once_and_missing_events_as_zero(answer):
    draft_event = dict(event_id="same", ts=minutes_after_noon(0).isoformat())
    audit_rows = [
        draft_event,
        draft_event,
        dict(action="submit_inputs"),
        dict(action="approve"),
        dict(action="share"),
    ]
    topics = [
        "p0/compose",
        "p0/compose",
        "p0/hitl_decision",
        "p0/x/hitl_decision",
        "ghost/compose",
    ]
    events = [
        dict(topic=f"outing/plan/{topic}", ts=minutes_after_noon(0)) for topic in topics
    ]
    assert answer(
        "audit_event_reconciliation",
        plan_requests=[{}, {}],
        audit_log=audit_rows,
        stage_events=events,
    ) == [
        ("ghost", "drafted", 0, 1),
        ("p0", "decided", 2, 1),
        ("p0", "reported", 1, 0),
        ("p1", "submitted", 1, 0),
    ]


def test_source_health_assigns_each_call_to_first_matching_category(answer):
    valid_payload = articles_payload("A", "A")
    calls = [
        (-1, valid_payload),
        (429, valid_payload),
        (200, None),
        (200, "[]"),
        (200, '{"results": [1]}'),
        (200, valid_payload),
        (200, valid_payload),
    ]
    responses = [dict(status=status, payload=payload) for status, payload in calls]
    responses += [
        dict(source="gbif", place=place, payload='{"results": [{}]}')
        for place in ("Hill", "hill")
    ]
    assert answer("source_health_by_run", place_responses=responses) == [
        (RUN_1, "gbif", 2, 2, 0, 0, 0, 0, 2, 2),
        (RUN_1, "wikipedia_geosearch", 7, 1, 1, 1, 2, 1, 2, 4),
    ]


def test_reappearing_poi_counts_as_added_but_not_first_seen(answer):
    snapshots = [("Hill", RUN_1, "AB"), ("Hill", RUN_2, "BC"), ("Hill", RUN_3, "AD")]
    snapshots += [("Dale", RUN_1, "A"), ("Dale", RUN_2, ""), ("Dale", RUN_3, "A")]
    responses = [
        dict(place=place, ingested_at=run, payload=articles_payload(*names))
        for place, run, names in snapshots
    ]
    assert answer("poi_changes_between_runs", place_responses=responses) == [
        ("Dale", RUN_1, None, 1, 1, 0, 1),
        ("Dale", RUN_3, RUN_1, 1, 0, 0, 0),
        ("Hill", RUN_1, None, 2, 2, 0, 2),
        ("Hill", RUN_2, RUN_1, 2, 1, 1, 1),
        ("Hill", RUN_3, RUN_2, 2, 2, 2, 1),
    ]


def test_driving_pace_uses_least_squares_fit_through_origin(answer):
    origins = [point(40.78 + km * DEGREES_PER_KM, -3.96) for km in (10, 20, 30)] + [
        point(0, 0)
    ]
    replies = [
        make_drive_response("drive_primary", 600),
        make_drive_response("drive_secondary", 2700, plan_id="p1"),
    ]
    replies += [
        make_drive_response("drive_primary", 60, plan_id="p2", status=500),
        make_drive_response("drive_primary", 60, plan_id="p3"),
    ]
    requests = [dict(departure_origin=origin) for origin in origins]
    [(plan_id, *metrics)] = answer(
        "drive_estimate_calibration", plan_requests=requests, service_replies=replies
    )
    # (10 * 10 + 20 * 45) / (10 * 10 + 20 * 20) is 2 minutes per kilometre.
    assert (plan_id, metrics) == ("p2", pytest.approx([30, 2, 2, 60], rel=1e-5))


def test_refresh_from_extracts_applies_per_source_distance_and_row_limits(answer):
    features = [dict(kind="locality", name="Hill", listed=True)]
    features += [
        north_of_start(step / 2, kind="article", name=f"Page {step}")
        for step in range(9)
    ]
    inaturalist_fields = dict(source="inaturalist", quality_grade="research")
    sightings = [
        north_of_start(9.9, common_name="Kite", **inaturalist_fields),
        north_of_start(10.1, common_name="Far", **inaturalist_fields),
    ]
    sightings += [
        north_of_start(11, species="Pinus"),
        north_of_start(11.3, species="Far"),
    ]
    sightings += [north_of_start(0, species="Old", basis_of_record="FOSSIL")]
    assert answer(
        "refresh_from_extracts",
        "poi",
        "source",
        geo_features=features,
        sightings=sightings,
    ) == [
        ("Kite", "inaturalist"),
        *((f"Page {step}", "wikipedia") for step in range(8)),
        ("Pinus", "gbif"),
    ]


def test_service_reliability_determines_recovery_from_latest_reply(answer):
    calls = [
        ("a", "{}", 500),
        ("a", "{}", 200),
        ("b", "{}", 200),
        ("b", "<html>", 200),
        ("c", "{}", 200),
    ]
    replies = [
        reply("article_summary", body, plan_id=plan_id, status=status)
        for plan_id, body, status in calls
    ]
    assert answer("service_reliability", service_replies=replies) == [
        ("article_summary", 5, 1, 1, 3, 1, 1)
    ]


def test_translation_gaps_count_plans_using_fallback_text(answer):
    translations = {
        "hiking": {"de": "Wandern", "en": "Hiking"},
        "water": {"de": "", "en": "Water"},
    }
    rows = answer(
        "translation_gaps",
        plan_requests=[dict(lang="de"), dict(lang="de", end_time=10 * 3600), {}],
        phrases=[
            dict(text_key=key, texts=value) for key, value in translations.items()
        ],
    )
    assert rows == [
        ("de", "food", None, 1),
        ("de", "water", "en", 2),
        ("en", "food", None, 1),
    ]


def test_planning_funnel_counts_steps_ever_reached_by_week(answer):
    steps = [
        ("p0", "draft_ready"),
        ("p0", "approve"),
        ("p0", "reject"),
        ("p1", "draft_ready"),
        ("p1", "share"),
    ]
    audit_rows = [
        dict(plan_id=plan_id, action=action)
        for plan_id, action in [*steps, ("p3", "pdf_generated")]
    ]
    sunday_night = 3 * 1440 + 719
    requests = [
        {},
        {},
        dict(submitted_at=minutes_after_noon(sunday_night)),
        dict(submitted_at=minutes_after_noon(sunday_night + 1)),
    ]
    assert answer("planning_funnel", plan_requests=requests, audit_log=audit_rows) == [
        (date(2024, 1, 29), "hiking", 3, 2, 2, 1, 0),
        (date(2024, 2, 5), "hiking", 1, 0, 0, 0, 1),
    ]


def test_transport_guidance_prefers_catalog_phrase_in_same_language(answer):
    override = dict(
        text_key="transport_car_summary", texts={"en": "{d} km, {t} min, {d}", "de": ""}
    )
    rows = answer(
        "transport_guidance",
        plan_requests=[
            dict(lang="xx"),
            dict(lang="de"),
            dict(departure_origin=point(0, 0)),
        ],
        service_replies=[
            make_drive_response("drive_primary", 900),
            make_drive_response("cycle", 3000),
            make_drive_response("drive_primary", 900, plan_id="p1"),
        ],
        phrases=[
            override,
            dict(text_key="transport_taxi", texts={"en": "Taxi {d}", "xx": "unused"}),
        ],
    )
    lines = {
        (row[0], row[3].removeprefix("transport_")): (row[2], *row[4:7], row[8])
        for row in rows
    }
    assert (len(rows), {row[0] for row in rows}) == (10 + 9, {"p0", "p1"})
    assert lines["p0", "car_summary"] == (
        0,
        "en",
        "12.3",
        "15",
        "12.3 km, 15 min, 12.3",
    )
    assert lines["p0", "cycle"] == (
        1,
        "en",
        "12.3",
        "50",
        "You could ride there: 12.3 km in about 50 minutes.",
    )
    assert lines["p0", "taxi"] == (3, "en", None, None, "Taxi {d}")
    assert (
        lines["p1", "car_summary"][-1]
        == "Die Fahrt ist etwa 12.3 km lang und dauert rund 15 Minuten."
    )


def test_transport_templates_are_distinct_with_expected_placeholders_in_all_languages():
    for language in LANGUAGES:
        assert (
            len({translations[language] for translations in MESSAGE_TEMPLATES.values()})
            == 11
        )
        for name, translations in MESSAGE_TEMPLATES.items():
            assert (
                ("{d}" in translations[language])
                == ("{t}" in translations[language])
                == (name in ("car_summary", "cycle"))
            )
