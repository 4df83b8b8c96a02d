"""Tests for converting intake forms to plan requests. All model replies are synthetic."""

import json
from datetime import date
from io import BytesIO
from unittest import mock

import pytest

from tests.support import NOON, TODAY, collect_dict, gpx, point, collect_tuples
from waycairn.operators import intake, seeds
from waycairn.operators.tracks import track_summaries
from waycairn.plans.audit import AUDIT_OUTBOX
from waycairn.plans.intake import QUARANTINE, REQUESTS, accept_forms
from waycairn.sources.chat import ChatModel


def make_conversational_request(reply, **columns):
    return dict(intake_mode="conversational", reply=reply, **columns)


@pytest.fixture
def features(tables):
    return tables(
        "geo_features",
        dict(kind="locality", name="Peña", lat=9.0, lon=9.0),
        dict(kind="municipality", name=" PEÑA", lat=5.0, lon=6.0, importance=0.1),
        dict(kind="article", name="Peña", lat=7.0, lon=7.0, importance=0.9),
        dict(
            kind="locality",
            name="",
            lat=1.01,
            lon=2.0,
            tags={"road": "Mill Lane", "city": "Town"},
        ),
    )


def test_reply_parsing_strips_code_fences_and_requires_a_json_object(tables):
    body = '{"activity_start": " A ", "start_time": 9, "end_time": null}'
    valid = [body, f" ```json\n{body}\n```\n", f"```{body}```", f"```json```{body}"]
    invalid = [
        f"Sure: {body}",
        f"{body} Enjoy!",
        f"```JSON{body}```",
        f"[{body}]",
        body[:-1],
        body.replace('"', "'"),
        None,
    ]
    fields_df = intake.with_fields(
        tables(
            "intake_forms",
            *map(make_conversational_request, valid + invalid),
            dict(reply=body),
        )
    )
    assert [
        row[1:]
        for row in collect_tuples(
            fields_df, "form_id", "parsed", "activity_start", "start_time", "end_time"
        )
    ] == ([(True, " A ", "", "")] * 4 + [(False, "", "", "")] * 8)


def test_normalize_fills_defaults_and_reports_first_malformed_field(tables):
    forms_df = tables(
        "intake_forms",
        {},
        dict(
            form=dict(
                activity_type="Padel", activity_date="2024-02-30", end_time="25:00"
            )
        ),
        dict(
            form=dict(
                activity_type="padel",
                activity_date="2024-02-29",
                start_time="22:00:05",
                end_time="1pm",
            )
        ),
    )
    columns = (
        "form_id",
        "activity_type",
        "activity_date",
        "start_time",
        "end_time",
        "error",
    )
    assert collect_tuples(intake.normalize(intake.with_fields(forms_df)), *columns) == [
        (0, "hiking", TODAY, 32400, 50400, None),
        (1, "hiking", None, 32400, None, "activity_date"),
        (2, "padel", date(2024, 2, 29), 79205, None, "end_time"),
    ]


def test_place_name_takes_precedence_over_track_only_in_form_mode(tables, features):
    forms_df = tables(
        "intake_forms",
        dict(form=dict(activity_start="peña\n", activity_end=" "), gpx_path="t0.gpx"),
        dict(form=dict(activity_start="Pena"), gpx_path="t0.gpx"),
        make_conversational_request('{"activity_start": "Peña"}', gpx_path="t0.gpx"),
        make_conversational_request('{"activity_start": " "}', gpx_path="missing.gpx"),
    )
    summaries_df = track_summaries(
        tables("gpx_files", dict(gpx_xml=gpx([(1, 2), (3, 4)])))
    )
    geocoded_df = intake.locate(
        intake.with_fields(forms_df),
        features,
        intake.label_track_endpoints(summaries_df, features),
    )
    assert collect_tuples(
        geocoded_df,
        "form_id",
        "activity_start",
        "start_from",
        "activity_end",
        "resolved",
    ) == [
        (0, point(5, 6, "peña\n"), "gazetteer", point(3, 4), True),
        (1, point(0, 0, "Pena"), "unresolved", point(3, 4), False),
        (2, point(1, 2, "Mill Lane"), "track", point(3, 4), True),
        (3, point(0, 0, " "), "unresolved", point(0, 0), False),
    ]


def test_each_form_is_accepted_and_audited_or_quarantined_exactly_once(
    tables, warehouse, features
):
    valid = dict(form_id=255, form=dict(activity_start="Peña"))
    malformed = dict(form=dict(start_time="x"))
    forms_df = tables("intake_forms", valid, malformed)
    for _ in range(2):
        accept_forms(
            warehouse, forms_df, features, track_summaries(tables("gpx_files"))
        )

    requests_df = warehouse.table(REQUESTS).read()
    events_df = warehouse.table(AUDIT_OUTBOX).read()
    assert requests_df.columns == tables("plan_requests").columns
    assert collect_tuples(requests_df, "plan_id") == [("0000000000ff",)]
    assert collect_tuples(warehouse.table(QUARANTINE).read(), "form_id", "reason") == [
        (1, "malformed start_time")
    ]
    assert collect_tuples(events_df, "actor", "action", "ts") == [
        ("user", "submit_inputs", NOON.isoformat())
    ]
    assert json.loads(events_df.first().payload)["start_time"] == "09:00:00"
    assert collect_tuples(
        seeds.demand_events(events_df, "2024-02-02T00:00:00"), "place", "lat"
    ) == [("Peña", 5.0)]


def test_form_extraction_uses_first_model_that_responds(tables):
    def primary_model(instruction, text):
        if "paddle" not in text or "activity_type" not in instruction:
            raise ConnectionError("overloaded")
        return '```json\n{"activity_type": "kayaking"}\n```'

    def fallback_model(_instruction, text):
        return '{"activity_type": "tennis"}' if "racket" in text else None

    schema = "form_id bigint, submitted_at timestamp, lang string, gpx_path string, description string"
    descriptions_df = tables.of(
        schema,
        [
            (i, NOON, "en", None, text)
            for i, text in enumerate(["paddle", "racket", None])
        ],
    )
    fields_df = intake.with_fields(
        intake.extract_forms_from_descriptions(
            descriptions_df, {"first": primary_model, "second": fallback_model}
        )
    )
    assert collect_dict(fields_df, "form_id", "activity_type") == {
        0: "kayaking",
        1: "tennis",
        2: "",
    }


def test_chat_model_sends_both_messages_and_reads_api_key_from_env(monkeypatch):
    # The API key, request and response are fake test data.
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    response = BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert (
            ChatModel("https://example.org/chat", "small", "CHAT_KEY")("be brief", "hi")
            == "hello"
        )
    request = mock_urlopen.call_args.args[0]
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    assert [message["content"] for message in json.loads(request.data)["messages"]] == [
        "be brief",
        "hi",
    ]
