"""Tests that each query with a SQL equivalent returns the same rows as that SQL statement."""

import pytest

from tests.support import assert_same_rows, get_formatted_plan, run_sql, collect_tuples
from waycairn.queries.catalog import all_queries
from waycairn.queries.sql_forms import has_sql, load_sql

QUERIES = all_queries()

# Maps each query with a free-form column to the SQL statement that covers its remaining columns.
PARTIAL_SQL_STATEMENTS = {
    "gold_publish": "gold_documents",
    "transport_options": "transport_figures",
    "dossier_reports": "report_contents",
    "approval_reports": "reports_by_approval",
    "reviewed_dossiers": "dossiers_with_status",
    "stream_publish_stage_events": "progress_messages",
}
STATEMENTS = {name: name for name in QUERIES if has_sql(name)} | PARTIAL_SQL_STATEMENTS


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_equivalent_without_cross_joins(
    spark, data_dir, side_by_side, name
):
    def assert_matches_sql(query):
        expected = run_sql(load_sql(STATEMENTS[query]), data_dir)
        actual_df = QUERIES[query](spark, data_dir)

        assert expected.num_rows > 0
        assert len(actual_df.columns) == expected.num_columns + (
            query in PARTIAL_SQL_STATEMENTS
        )
        assert_same_rows(
            collect_tuples(actual_df, *expected.column_names), collect_tuples(expected)
        )
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
            "SinglePartition",
        ):
            assert operator not in get_formatted_plan(actual_df)

    side_by_side(assert_matches_sql)
