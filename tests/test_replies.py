"""Tests for parsing stored service replies. All payloads are synthetic."""

import json

from tests.support import collect_dict, get_formatted_plan, collect_tuples
from waycairn.operators.replies import parse_replies, with_latest_replies
from waycairn.queries import replies as queries


def answers(tables, service, *payloads):
    replies_df = tables(
        "service_replies",
        *(dict(service=service, payload=json.dumps(payload)) for payload in payloads)
    )
    return list(
        collect_dict(parse_replies(replies_df, service), "reply_id", "answer").values()
    )


def test_forecast_parser_reads_only_first_day(tables):
    daily = {
        "temperature_2m_min": [0, 5],
        "uv_index_max": [],
        "snowfall_sum": [0.1],
        "sunset": ["2024-02-01T18:05"],
    }
    populated, empty, non_object = answers(tables, "forecast", {"daily": daily}, {}, [])
    assert (populated["temp_min_c"], populated["uv_index"], populated["snow"]) == (
        0,
        None,
        True,
    )
    assert populated["note"] == "Sunrise n/a, sunset 18:05"
    assert (empty["snow"], empty["note"], non_object) == (False, None, None)


def test_national_forecast_rejects_missing_day_or_empty_rain_list(tables):
    def make_payload(day):
        return [{"prediccion": {"dia": [day]}}]

    calm, windy, *invalid = answers(
        tables,
        "national",
        make_payload(
            {"viento": [{"velocidad": 0}, {}], "probNieve": [{"value": 0}, None]}
        ),
        make_payload(
            {
                "viento": [{"velocidad": 5}, {"velocidad": 9}],
                "probPrecipitacion": [{}, {"value": 7}],
            }
        ),
        make_payload({"probPrecipitacion": []}),
        make_payload(None),
        [],
        make_payload({})[0],
    )
    assert (
        calm["wind_kmh"],
        calm["snow"],
        windy["wind_kmh"],
        windy["rain_prob_pct"],
    ) == (None, False, 9, None)
    assert invalid == [None] * 4


def test_route_requires_summary_and_coordinates_but_allows_empty_values(tables):
    def make_payload(properties, geometry):
        return {"features": [{"properties": properties, "geometry": geometry}]}

    assert answers(
        tables,
        "route",
        make_payload({"summary": {}, "ascent": 2.5}, {"coordinates": []}),
        make_payload({"summary": None}, {"coordinates": []}),
        make_payload({"summary": {}}, {}),
    ) == [
        {"distance_km": 0, "ascent_m": 2, "descent_m": 0, "point_count": 0},
        None,
        None,
    ]


def test_leg_rounding_uses_exact_float_value(tables):
    legs = [
        {"routes": [{"distance": 350, "duration": 150}]},
        {"routes": [{"distance": 350}]},
        {"routes": []},
    ]
    assert answers(tables, "drive_secondary", *legs) == [
        {"distance_km": 0.3, "duration_min": 2},
        None,
        None,
    ]


def test_labels_use_field_priority_and_contexts_use_payload_order(tables):
    address = {
        "country": "Spain",
        "city": "Town",
        "road": "Lane",
        "state": "",
        "county": "Spain",
        "postcode": "1",
    }
    assert answers(tables, "reverse_local", {"name": "", "address": address}, {}) == [
        "Lane",
        "",
    ]
    with_municipality = {"address": {**address, "municipality": "M"}}
    assert answers(tables, "reverse_admin", with_municipality, {}) == [
        "Spain, Spain, M",
        "",
    ]


def test_failed_retry_supersedes_earlier_success(tables):
    leg_reply = dict(
        service="drive_secondary",
        payload='{"routes": [{"distance": 1000, "duration": 60}]}',
    )
    replies_df = tables(
        "service_replies",
        leg_reply,
        dict(**leg_reply, status=500),
        dict(**leg_reply, plan_id="p1"),
    )
    plans_df = with_latest_replies(
        tables("plan_requests", {}, {}, {}), replies_df, "drive_secondary"
    )
    assert collect_tuples(plans_df, "plan_id", "drive_secondary_reply") == [
        ("p0", {"answer": None}),
        ("p1", {"answer": {"distance_km": 1, "duration_min": 1}}),
        ("p2", None),
    ]


def test_filters_are_pushed_down_and_each_payload_is_parsed_once(spark, small_data_dir):
    plan = get_formatted_plan(queries.forecast_panels(spark, small_data_dir))
    assert "EqualTo(service,forecast)" in plan and "EqualTo(status,200)" in plan
    assert "fetched_at" not in plan
    assert plan.count("from_json") == 1
