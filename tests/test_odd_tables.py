"""Tests that run every query on dirty tables (nulls, duplicate rows, duplicate keys) and on empty tables."""

import os

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from waycairn.queries.catalog import all_queries
from waycairn.queries.sql_forms import has_sql, load_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def odd_dir():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_dirty_tables(spark, odd_dir, side_by_side, name):
    rows = side_by_side(
        lambda query_name: collect_tuples(QUERIES[query_name](spark, odd_dir))
    )
    assert rows
    if has_sql(name):
        assert_same_rows(rows, collect_tuples(run_sql(load_sql(name), odd_dir)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, raw_folder, side_by_side, name):
    folder = raw_folder()
    expected_count = {"bootstrap_tables": 5, "weekly_refresh_summary": 1}.get(name, 0)
    assert (
        len(
            side_by_side(
                lambda query_name: QUERIES[query_name](spark, folder).collect()
            )
        )
        == expected_count
    )
