"""Test that sketch-based queries match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql, collect_tuples
from waycairn.operators.surroundings import estimate_species_richness
from waycairn.queries.nearby import approximate_species_richness
from waycairn.queries.sql_forms import load_sql
from waycairn.queries.streams import approximate_stage_latency


def test_richness_is_close_to_the_exact_count(spark, data_dir):
    exact_rows = collect_tuples(run_sql(load_sql("exact_species_richness"), data_dir))
    assert collect_tuples(approximate_species_richness(spark, data_dir)) == [
        (place, last_seen, pytest.approx(taxa, rel=0.05, abs=2 * bool(taxa)))
        for place, last_seen, taxa in exact_rows
    ]


def test_richness_handles_high_cardinality_and_ignores_duplicates_and_nulls(
    spark, tables
):
    place_rows = [("rich", 0.0, 0.0), ("blank", 5.0, 0.0), ("bare", 9.0, 0.0)]
    places_df = tables.of("place string, lat double, lon double", place_rows)
    sightings_df = spark.range(90_000).selectExpr(
        "if(id < 80000, id % 20000, NULL) AS taxon_id",
        "if(id < 80000, 0d, 5d) AS lat",
        "0d AS lon",
        "date(NULL) AS observed_on",
    )
    assert collect_tuples(
        estimate_species_richness(places_df, sightings_df), "place", "taxa"
    ) == [
        ("bare", 0),
        ("blank", 0),
        ("rich", pytest.approx(20_000, rel=0.05)),
    ]


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    latencies_by_stage = {}
    for stage, seconds in sorted(
        collect_tuples(run_sql(load_sql("stage_latencies"), data_dir))
    ):
        latencies_by_stage.setdefault(stage, []).append(seconds)

    estimates = collect_tuples(approximate_stage_latency(spark, data_dir))
    assert [stage for stage, *_ in estimates] == list(latencies_by_stage)
    for stage, plan_count, *quantiles, max_latency in estimates:
        latencies = latencies_by_stage[stage]
        assert (plan_count, max_latency) == (len(latencies), latencies[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in latencies
            assert (
                bisect_left(latencies, value)
                <= probability * plan_count
                <= bisect_right(latencies, value) + 1
            )
