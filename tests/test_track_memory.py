"""Test that GPX parsing never holds the points of an entire batch in memory. All tracks are synthetic."""

from collections.abc import Iterator

import pyarrow as pa
import pytest

from tests.support import gpx, collect_tuples
from waycairn.operators import tracks
from waycairn.sources import gpx as gpx_source


@pytest.fixture
def recordings(tables, monkeypatch):
    """Return 60 files of 2,000 points in one batch and patch the parser to fail if 30 parsed files are in memory."""
    live_ids = set()

    class TrackedPoints(list):
        def __del__(self):
            live_ids.discard(id(self))

    def read_points_with_limit(document, read_points=gpx_source._read_points):
        points = TrackedPoints(read_points(document))
        live_ids.add(id(points))
        if len(live_ids) >= 30:
            raise ValueError("too many files are held")
        return points

    monkeypatch.setattr(gpx_source, "_read_points", read_points_with_limit)
    files = [
        (f"{n}.gpx", gpx([(n, step / 1000) for step in range(2000)])) for n in range(60)
    ]
    return tables.of("gpx_path string, gpx_xml string", files).coalesce(1)


def test_points_are_emitted_in_chunks_with_correct_file_path(recordings):
    counts_df = tracks.track_points(recordings).groupBy("gpx_path", "lat").count()
    assert set(collect_tuples(counts_df)) == {(f"{n}.gpx", n, 2000) for n in range(60)}


def test_referenced_summaries_limit_parsed_files_in_memory(recordings):
    summaries_df = tracks.get_referenced_summaries(
        recordings.select("gpx_path"), recordings
    )
    actual = collect_tuples(
        summaries_df, "gpx_path", "point_count", "start_lat", "end_lon"
    )
    assert set(actual) == {(f"{n}.gpx", 2000, n, 1.999) for n in range(60)}


def test_summaries_limit_arrow_batch_bytes(spark, tables, monkeypatch):
    read_documents = gpx_source._read_documents
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def read_documents_with_limit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            if documents.nbytes > 4e6:
                raise ValueError(f"{documents.nbytes} bytes at once")
            yield from read_documents([documents])

    monkeypatch.setattr(gpx_source, "_read_documents", read_documents_with_limit)
    padded_files = [
        (f"{n}.gpx", gpx([(n, 1), (n, 2)]) + " " * 200_000) for n in range(60)
    ]
    files_df = tables.of("gpx_path string, gpx_xml string", padded_files).coalesce(1)
    original_max_bytes = spark.conf.get(conf_key)
    actual = collect_tuples(
        tracks.track_summaries(files_df), "gpx_path", "point_count", "start_lat"
    )
    assert set(actual) == {(f"{n}.gpx", 2, n) for n in range(60)}
    assert spark.conf.get(conf_key) == original_max_bytes
