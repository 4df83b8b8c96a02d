"""Check the physical plan of every DataFrame a job writes, since jobs often return only a scan of their output."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_formatted_plan
from waycairn.queries.catalog import all_queries
from waycairn.sources.scratch import staged

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
JOBS = (
    "access_along_track_lines",
    "cosine_top_k",
    "intake_requests",
    "merge_duplicate_places",
    "place_graph_hops",
    "places_sharing_pois",
    "plan_outings_by_shape",
    "review_decisions",
    "search_places_by_words",
    "serve_lookups_by_location",
    "weekly_refresh",
)


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    def init_with_plan_check(writer, df, original_init=DataFrameWriter.__init__):
        plan = get_formatted_plan(df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


def test_plan_check_detects_cross_join_in_staged_write(spark):
    with pytest.raises(AssertionError):
        staged(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_avoid_cross_joins_and_row_at_a_time_python_udfs(
    spark, data_dir, side_by_side, name
):
    assert side_by_side(lambda job: all_queries()[job](spark, data_dir).columns)
