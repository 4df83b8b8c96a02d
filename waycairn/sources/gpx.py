"""Read uploaded GPX files into a DataFrame and parse their track points."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    parse_url,
    replace,
    substr,
    url_decode,
)

from waycairn.sources.files import input_file_count, input_file_uris, locate

_POINTS_SCHEMA = (
    "array<struct<trk: int, seg: int, pt: int, lat: double, lon: double, ele: double>>"
)
_ARROW_POINT_TYPE = pa.struct(
    dict.fromkeys(("trk", "seg", "pt"), pa.int32())
    | dict.fromkeys(("lat", "lon", "ele"), pa.float64())
)
# Flush the buffer once it holds this many points (3 MB as Python objects).
_POINTS_PER_BATCH = 16_384
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
# ``float`` alone would also accept "1_000" and non-ASCII digits.
_DECIMAL_PATTERN = re.compile(
    r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
)


def read_gpx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.gpx`` files as ``gpx_path`` (relative to ``folder``) and ``gpx_xml``.

    Spark lists zero-byte files but never reads them. They are added back from the file
    listing, so that they are reported as unreadable like any other corrupt upload.
    """
    fs, path = locate(spark, folder)
    root = fs.makeQualified(path)
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.[gG][pP][xX]"
    )
    loaded_files = files.select(
        substr("path", lit(len(root.toString()) + 2)).alias("gpx_path"),
        make_valid_utf8(col("content").cast("string")).alias("gpx_xml"),
    )
    if files.count() == input_file_count(files):
        return loaded_files
    # Plus signs are literal in a path, so escape them to stop url_decode from turning them into spaces.
    escaped_path = replace(parse_url("uri", lit("PATH")), lit("+"), lit("%2B"))
    relative_path = substr(
        url_decode(escaped_path), lit(len(root.toUri().getPath()) + 2)
    )
    listed_files = input_file_uris(files).select(
        relative_path.alias("gpx_path"), lit("").alias("gpx_xml")
    )
    return loaded_files.union(listed_files.join(loaded_files, "gpx_path", "left_anti"))


@contextmanager
def limit_parser_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit the parser's Arrow batches to about 2 MB, instead of Spark's 64 MB, for jobs run in this context."""
    previous_limit = spark.conf.get(_BATCH_SETTING)
    if previous_limit == _BATCH_BYTES:
        yield
        return
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def parse_track_points(document: Column) -> Column:
    """Parse a GPX document into an ordered array of track points, or null if it is unreadable.

    A document is unreadable if its XML is malformed, if a point lacks valid coordinates, or if the
    first or last point is missing, which indicates a truncated recording.

    ``from_xml`` is unsuitable here: its runtime is quadratic in segment length, and it accepts
    trailing content after the root element.
    """
    return arrow_udf(_read_documents, _POINTS_SCHEMA)(document)


def _read_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for documents in batches:
        buffer, point_count = [], 0
        for document_no, text in enumerate(documents, 1):
            buffer.append(_read_points(text.as_py() or ""))
            point_count += len(buffer[-1] or ())
            if point_count >= _POINTS_PER_BATCH or document_no == len(documents):
                yield pa.array(buffer, pa.list_(_ARROW_POINT_TYPE))
                buffer, point_count = [], 0


def _read_points(document: str) -> list[tuple] | None:
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    tracks = [
        [trkseg.findall("{*}trkpt") for trkseg in track.iterfind("{*}trkseg")]
        for track in root.iterfind("{*}trk")
    ]
    if not all(tracks and tracks[index] and tracks[index][index] for index in (0, -1)):
        return None

    points = []
    for trk, segments in enumerate(tracks):
        for seg, segment in enumerate(segments):
            for pt, point in enumerate(segment):
                lat = _parse_finite_float(point.get("lat"))
                lon = _parse_finite_float(point.get("lon"))
                if lat is None or lon is None:
                    return None
                points.append((trk, seg, pt, lat, lon, _parse_elevation(point)))
    return points


def _parse_elevation(point: ElementTree.Element) -> float | None:
    for child in point:
        if child.tag == "ele" or child.tag.endswith("}ele"):
            return _parse_finite_float(child.text)
    return None


def _parse_finite_float(text: str | None) -> float | None:
    value = float(text) if text and _DECIMAL_PATTERN.fullmatch(text) else math.nan
    return value if math.isfinite(value) else None
