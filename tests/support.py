"""Builders for small raw test tables and pure-Python reference implementations of shared formulas."""

import hashlib
import json
import math
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waycairn.schemas import RAW_SCHEMAS
from waycairn.sources.warehouse import Table

NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)
TODAY = date(2024, 2, 1)
RUN_1 = "2024-01-08T06:00:00"
RUN_2 = "2024-01-15T06:00:01.250000"
RUN_3 = "2024-01-22T06:00:00"


def point(lat, lon, label=""):
    return {"lat": float(lat), "lon": float(lon), "label": label}


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def _defaults(table, index):
    return {
        "place_responses": dict(
            place="Hill",
            lat=1.0,
            lon=2.0,
            source="wikipedia_geosearch",
            status=200,
            ingested_at=RUN_1,
        ),
        "audit_log": dict(
            event_id=f"e{index:04d}",
            ts=minutes_after_noon(index).isoformat(),
            actor="system",
            action="draft_ready",
            plan_id="p0",
        ),
        "plan_requests": dict(
            plan_id=f"p{index}",
            lang="en",
            activity_type="hiking",
            departure_origin=point(40.74, -4.05, "Home"),
            activity_start=point(40.78, -3.96, "Hill"),
            activity_end=point(40.74, -4.05, "Dale"),
            activity_date=TODAY,
            start_time=9 * 3600,
            end_time=14 * 3600,
            other_characteristics="",
            submitted_at=NOON,
        ),
        "intake_forms": dict(
            form_id=index, submitted_at=NOON, lang="en", intake_mode="template"
        ),
        "gpx_files": dict(gpx_path=f"t{index}.gpx"),
        "service_replies": dict(
            reply_id=index, plan_id="p0", status=200, fetched_at=NOON
        ),
        "stage_events": dict(message="{}", ts=minutes_after_noon(index)),
        "sightings": dict(
            sighting_id=index,
            source="gbif",
            basis_of_record="HUMAN_OBSERVATION",
            lat=40.78,
            lon=-3.96,
        ),
        "geo_features": dict(
            feature_id=index, kind="node", lat=40.78, lon=-3.96, listed=False
        ),
        "weather_days": dict(
            reading_id=index,
            provider="forecast",
            lat=40.75,
            lon=-3.95,
            valid_on=TODAY,
            issued_at=NOON,
        ),
        "vector_calls": dict(
            call_id=index, kind="upsert", point_id=f"v{index}", refreshed_at=NOON
        ),
        "phrases": dict(texts={}, kit_slots=[]),
    }[table]


@dataclass
class TableFactory:
    """Builds raw tables from partial row dictionaries, filling in defaults so tests only specify relevant columns."""

    spark: SparkSession

    def rows(self, table, *rows):
        return [{**_defaults(table, index), **row} for index, row in enumerate(rows)]

    def arrow(self, table, *rows):
        schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
        return pa.Table.from_pylist(self.rows(table, *rows), schema)

    def __call__(self, table, *rows):
        return self.spark.createDataFrame(self.arrow(table, *rows), RAW_SCHEMAS[table])

    def of(self, schema, rows):
        """Create a DataFrame from a DDL schema and row tuples."""
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row)) for row in rows]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )


def collect_tuples(table, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples in deterministic order."""
    if isinstance(table, DataFrame):
        table = table.select(*(columns or ["*"]))
        table = table.toDF(*(f"c{index}" for index in range(len(table.columns))))
        table = table.select(
            [
                table[field.name].cast(field.dataType)
                for field in table.schema.toNullable()
            ]
        ).toArrow()

    def sort_key(value):
        if isinstance(value, (int, float)):
            return 0, float(f"{value:.7g}") if isinstance(value, float) else value
        return 1 + (value is None), str(value)

    def column_to_list(column):
        return (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()

    return sorted(
        zip(*map(column_to_list, table.columns)),
        key=lambda row: [sort_key(value) for value in row],
    )


def collect_dict(df, key_column, value_column):
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    pairs = collect_tuples(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def run_sql(query, data_dir):
    """Run a DuckDB query against the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def get_formatted_plan(df):
    """Return the formatted query plan. ``explain`` only prints to stdout, which is shared across test threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_scans(df):
    """Execute a query and return the files its Parquet scans opened and their output row count before filtering."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scanned_files = set()
    row_count = 0
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "FileSourceScanExec":
            row_count += node.metrics().apply("numOutputRows").value()
            scanned_files |= {
                file.urlEncodedPath()
                for partition in node.inputRDD().partitions()
                for file in partition.files()
            }
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return scanned_files, row_count


def measure_shuffle_bytes(df):
    """Execute a query and return the total shuffle bytes written."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    bytes_written = 0
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            bytes_written += node.metrics().apply("shuffleBytesWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return bytes_written


@contextmanager
def inject_append_failure(table_name, written=True):
    """Fail the next append to a table (after the write if ``written``, else before) and assert that the block raises."""

    def failing_append(self, rows, original_append=Table.append):
        count = (
            original_append(self, rows)
            if written or self.spec.name != table_name
            else 0
        )
        if self.spec.name == table_name:
            raise RuntimeError("crash made up for the test")
        return count

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        patch.setattr(Table, "append", failing_append)
        yield


@contextmanager
def override_spark_conf(spark, changed):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def haversine(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, coords) for coords in (a, b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def articles_payload(*titles):
    return json.dumps({"query": {"geosearch": [{"title": title} for title in titles]}})


def gpx(*segments):
    """Build a single-track GPX document. Each segment is a list of (lat, lon) or (lat, lon, ele) tuples."""

    def format_track_point(lat, lon, *ele):
        return f'<trkpt lat="{lat}" lon="{lon}">{"".join(f"<ele>{e}</ele>" for e in ele)}</trkpt>'

    body = "".join(
        f"<trkseg>{''.join(format_track_point(*coords) for coords in segment)}</trkseg>"
        for segment in segments
    )
    return f"<gpx><trk>{body}</trk></gpx>"


def parse_payload(event):
    try:
        return json.loads(event.get("payload") or "")
    except ValueError:
        return None


def serialize_event(event):
    fields = {
        name: event[name] for name in ("event_id", "ts", "actor", "action", "plan_id")
    }
    return json.dumps(
        {**fields, "payload": parse_payload(event)}, sort_keys=True, ensure_ascii=False
    )


def build_hash_chain(events, prev_hash=""):
    """Return the events in input order with hash chain fields added, continuing from ``prev_hash``."""
    chained_events = []
    for seq, event in enumerate(events, start=1):
        digest = hashlib.sha256(
            (prev_hash + serialize_event(event)).encode()
        ).hexdigest()
        chained_events.append(
            {**event, "seq": seq, "prev_hash": prev_hash, "hash": digest}
        )
        prev_hash = digest
    return chained_events


def deduplicate_and_sort_events(events):
    events_by_id = {event["event_id"]: event for event in events}
    return sorted(
        events_by_id.values(), key=lambda event: (event["ts"], event["event_id"])
    )
