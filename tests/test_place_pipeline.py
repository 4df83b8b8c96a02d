"""Tests for place selection, response ingestion, and the bronze, silver and gold jobs, including reruns."""

import json
import urllib.error
from io import BytesIO
from unittest import mock
from urllib.parse import parse_qs, urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    articles_payload,
    collect_dict,
    point,
    collect_tuples,
)
from waycairn.operators import curation, extracts, seeds
from waycairn.plans.places import (
    PlacePipeline,
    RefreshSummary,
    captured,
    make_extract_provider,
)
from waycairn.sources import open_data


@pytest.fixture
def listed(tables):
    return tables.of(
        "place string, lat double, lon double",
        [("Hill", 1.0, 2.0), ("Dale", 0.0005, -4.0)],
    )


@pytest.fixture
def pipeline(warehouse):
    return PlacePipeline(warehouse)


def make_submit_event(lat, lon, label, ts="2024-01-15T06:00:00+00:00"):
    return dict(
        action="submit_inputs",
        ts=ts,
        payload=json.dumps({"activity_start": point(lat, lon, label)}),
    )


def test_demand_events_require_recent_submission_with_coordinates_and_label(tables):
    audit_df = tables(
        "audit_log",
        make_submit_event(1, 1, "on the limit"),
        make_submit_event(1, 1, "too old", ts="2024-01-15T05:59:59.999999+00:00"),
        make_submit_event(-0.002, 1, " later ", ts="2030-01-01T00:00:00+00:00"),
        make_submit_event(0.001, 1, "equator"),
        make_submit_event(1, 0, "meridian"),
        make_submit_event(1, 1, ""),
        {**make_submit_event(1, 1, "other action"), "action": "approve"},
        {**make_submit_event(1, 1, "unreadable"), "payload": None},
    )
    assert collect_tuples(
        seeds.demand_events(audit_df.union(audit_df), RUN_3), "place"
    ) == [(" later ",), ("on the limit",)]


def test_place_deduplication_prefers_listed_place_then_earliest_demand(tables, listed):
    audit_df = tables(
        "audit_log",
        make_submit_event(7, 7, "Hill"),
        make_submit_event(8, 8, "hill"),
        make_submit_event(9, 9, "hill"),
    )
    assert collect_tuples(
        seeds.get_places_to_refresh(listed, seeds.demand_events(audit_df, RUN_2))
    ) == [
        ("Dale", 0.0005, -4.0, "listed", 0),
        ("Hill", 1.0, 2.0, "listed", 1),
        ("hill", 8.0, 8.0, "demand", 2),
    ]


def test_response_join_prefers_success_and_records_missing_responses(tables, listed):
    responses_df = tables(
        "place_responses",
        dict(status=503, payload="z"),
        dict(payload=None),
        dict(place="Elsewhere"),
    )
    joined_df = seeds.join_captured_responses(
        seeds.build_service_calls(listed, [curation.ARTICLES]), responses_df
    )
    assert collect_tuples(joined_df, "place", "status", "payload") == [
        ("Dale", -1, "no response"),
        ("Hill", 200, None),
    ]


def test_curation_prefers_first_source_and_keeps_empty_names_only_for_articles(tables):
    taxa = [
        {"taxon": {"preferred_common_name": "", "name": "Kite"}},
        {"taxon": {"name": "Fox"}},
        {"taxon": None},
        None,
    ]
    occurrences = [{"species": "Fox"}, {"species": "", "scientificName": "Pinus"}, {}]
    bronze_df = tables(
        "place_responses",
        dict(source="gbif", payload=json.dumps({"results": occurrences})),
        dict(source="inaturalist", payload=json.dumps({"results": taxa})),
        dict(payload=articles_payload("Kite", None), lat=5.0),
        dict(payload=articles_payload("Refused"), status=500),
    )
    assert collect_tuples(curation.curate_runs(bronze_df), "poi", "source", "lat") == [
        ("", "wikipedia", 5.0),
        ("Fox", "inaturalist", 1.0),
        ("Kite", "wikipedia", 5.0),
        ("Pinus", "gbif", 1.0),
    ]
    assert collect_tuples(curation.curate_articles(bronze_df), "poi") == [
        ("",),
        ("Kite",),
        ("Refused",),
    ]


def test_refresh_is_idempotent_and_runs_without_audit_table(tables, pipeline, listed):
    responses_df = tables(
        "place_responses",
        dict(payload=articles_payload("b", "a")),
        dict(payload=articles_payload("b", "c"), ingested_at=RUN_2),
    )
    assert pipeline.refresh(
        listed, captured(responses_df, RUN_1), RUN_1
    ) == RefreshSummary(RUN_1, 2, 0, 6, 5, 2, 1, 1)
    pipeline.refresh(listed, captured(responses_df, RUN_2), RUN_2)
    layers = (pipeline.bronze, pipeline.silver, pipeline.gold, pipeline.vectors)
    snapshot = [collect_tuples(layer.read()) for layer in layers]

    rerun_summary = pipeline.refresh(listed, captured(responses_df, RUN_2), RUN_2)
    assert (rerun_summary.bronze_rows, rerun_summary.silver_rows) == (0, 0)
    assert [collect_tuples(layer.read()) for layer in layers] == snapshot
    (embedding_row,) = pipeline.vectors.read().collect()
    assert (
        embedding_row.text,
        embedding_row.refreshed_at,
        len(embedding_row.vector),
    ) == ("Hill: a, b, c", RUN_2, 768)
    assert np.linalg.norm(embedding_row.vector) == pytest.approx(1)


def test_full_load_is_idempotent_and_empty_rebuild_preserves_silver(
    tables, pipeline, listed
):
    distant_articles = [dict(kind="article", name="Far", lat=1.06, lon=2.0)]
    features_df = tables(
        "geo_features",
        *distant_articles,
        dict(kind="article", name="Near", lat=1.04, lon=2.0),
    )
    provider = make_extract_provider(
        features_df, tables("sightings"), extracts.INITIAL_LOAD_LIMITS
    )
    assert [pipeline.full_load(listed, provider, RUN_1) for _ in range(2)] == [1, 1]
    assert (pipeline.bronze.read().count(), pipeline.vectors.read().count()) == (2, 1)

    assert pipeline.rebuild_silver(tables("place_responses", dict(payload="{}"))) == 0
    assert collect_tuples(pipeline.silver.read(), "place", "poi") == [("Hill", "Near")]
    assert pipeline.publish_gold(pipeline.silver.read().limit(0), RUN_2) == (0, 0)
    assert pipeline.gold.read().count() == 0


def test_backfill_completes_missing_and_partially_written_runs(tables, pipeline):
    def make_response(ingested_at, title):
        return dict(ingested_at=ingested_at, payload=articles_payload(title))

    rows = [
        make_response(RUN_1, "a"),
        make_response(RUN_2, "b"),
        make_response(RUN_2, "b"),
        make_response(RUN_2, "a"),
        make_response(RUN_3, "c"),
    ]
    pipeline.backfill(tables("place_responses", *rows[:2]))
    for _ in range(2):
        pipeline.backfill(tables("place_responses", *rows))

    assert collect_tuples(pipeline.bronze.read()) == collect_tuples(
        tables("place_responses", *rows)
    )
    assert collect_tuples(pipeline.gold.read()) == [("Hill", 1.0, 2.0, ["a", "b", "c"])]
    growth_df = curation.summarize_growth_by_run(
        pipeline.bronze.read(), pipeline.silver.read()
    )
    assert collect_tuples(growth_df) == [
        (RUN_1, 1, 1, 1, 1),
        (RUN_2, 3, 2, 1, 2),
        (RUN_3, 1, 1, 1, 3),
    ]


def test_live_ingestion_records_successes_http_errors_and_timeouts(pipeline, listed):
    # Stub out the network with synthetic responses.
    def fake_get(url, user_agent, timeout_s):
        if "gbif" in url:
            raise TimeoutError(f"no answer in {timeout_s} s")
        return (
            (429, "slow down")
            if "inaturalist" in url
            else (200, json.dumps({"asked_by": user_agent}))
        )

    client = open_data.OpenDataClient("test agent", pause_s=0, get=fake_get)
    assert [
        pipeline.ingest(listed, curation.SOURCES, client, RUN_1) for _ in range(2)
    ] == [6, 0]
    assert collect_tuples(
        pipeline.bronze.read().filter(col("place") == "Hill"),
        "source",
        "status",
        "payload",
    ) == [
        ("gbif", -1, "no answer in 30 s"),
        ("inaturalist", 429, "slow down"),
        ("wikipedia_geosearch", 200, '{"asked_by": "test agent"}'),
    ]


def test_request_urls_include_decimal_coordinates_and_search_limits(listed):
    calls_df = seeds.build_service_calls(
        listed.filter("place = 'Dale'"), curation.SOURCES
    )
    urls = collect_dict(
        calls_df, "source", open_data.build_request_url(extracts.INITIAL_LOAD_LIMITS)
    )
    articles, observations, occurrences = (
        parse_qs(urlsplit(urls[source]).query) for source in curation.SOURCES
    )
    assert (articles["gscoord"], articles["gsradius"], articles["gslimit"]) == (
        ["0.0005|-4.0"],
        ["5000"],
        ["5"],
    )
    assert (observations["lat"], observations["radius"], observations["per_page"]) == (
        ["0.0005"],
        ["10"],
        ["30"],
    )
    assert (occurrences["decimalLongitude"], occurrences["limit"]) == (
        ["-4.1,-3.9"],
        ["40"],
    )


def test_http_get_returns_status_and_body_on_http_error():
    http_error = urllib.error.HTTPError(
        "https://example.org", 503, "busy", {}, BytesIO(b"try later")
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error):
        assert open_data.http_get("https://example.org", "test agent", 1) == (
            503,
            "try later",
        )
