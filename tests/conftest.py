"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import TableFactory
from waycairn.schemas import RAW_SCHEMAS
from waycairn.session import build_session
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture
def side_by_side(request, started_cases):
    """Return a helper that runs ``run_case(name)`` for a test's selected cases and returns this case's result.

    The cases run concurrently in a thread pool because a single small query leaves most cores idle.
    """

    def get_case_result(run_case):
        test_func = request.function
        if test_func not in started_cases:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(5) as pool:
                started_cases[test_func] = {
                    name: pool.submit(run_case, name) for name in names
                }
        return started_cases[test_func].pop(request.getfixturevalue("name")).result()

    return get_case_result


@pytest.fixture
def tables(spark):
    return TableFactory(spark)


@pytest.fixture
def raw_folder(tables, tmp_path_factory):
    """Return a helper that writes every raw table to a new directory. Unspecified tables are written empty."""

    def write_raw_tables(**rows_by_table):
        raw_dir = tmp_path_factory.mktemp("raw")
        for table in RAW_SCHEMAS:
            pq.write_table(
                tables.arrow(table, *rows_by_table.get(table, ())),
                raw_dir / f"{table}.parquet",
            )
        return str(raw_dir)

    return write_raw_tables


@pytest.fixture
def land(spark, tables, tmp_path):
    """Return a helper that appends rows to a raw table as a new file and returns a streaming DataFrame."""

    def append_rows(table, *rows):
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            tables.arrow(table, *rows),
            table_dir / f"{len(os.listdir(table_dir))}.parquet",
        )
        return RawTables(spark, str(tmp_path)).stream(table)

    return append_rows


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
