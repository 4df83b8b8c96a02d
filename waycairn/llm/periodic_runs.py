"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run with period q matches itself shifted by q words over most of its length. It must therefore contain a
point on a grid whose step grows with q, and the grids for all periods total about n log n points. At each
point, the text's grammar (``recompression``) gives the longest common extension in both directions.
Documents are processed independently, so the search needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    expr,
    format_string,
    get,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from waycairn.llm.batches import (
    arrow_schema,
    to_list_array,
    concat_ranges,
    run_starts,
    slice_by_size,
    split_words,
)
from waycairn.llm.corpus import prepare_texts
from waycairn.llm.recompression import Grammar

RUN_FIELDS = ("start", "length", "period")

_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
# Bytes of text per grammar, and approximate number of grid points evaluated per batch.
_SLICE_BYTES = 1 << 20
_POINTS_PER_BATCH = 1 << 19
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum run size: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    def least_length(self, period: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * period)


def find_periodic_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``text`` with each run collapsed to one period.

    A run is a maximal periodic span of words, given by its zero-based start index, length and smallest period.
    Runs are sorted by start and period and may overlap. A word is removed if it lies within any run past that
    run's first period. Retained words keep their trailing whitespace.

    A null text is treated as empty and has no runs. Rows with a null id are dropped, duplicate ids resolve
    to the minimum text, and other columns are ignored. Empty input returns no rows. Each text is searched
    in full in a single task, regardless of length, using about 150 bytes of memory per word.
    """
    schema = arrow_schema(_RESULT_SCHEMA)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(batch, "text", _SLICE_BYTES):
                yield pa.record_batch(
                    [
                        batch_slice["doc_id"],
                        *_find_and_collapse_runs(batch_slice["text"], thresholds),
                    ],
                    schema=schema,
                )

    return prepare_texts(docs).mapInArrow(process_batches, _RESULT_SCHEMA)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarize_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarize each ``find_periodic_runs`` row: ``n_runs``, the most repeated run, and hashes of the runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", *(run[name] for name in RUN_FIELDS)),
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return doc_runs.withColumn("best", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _find_and_collapse_runs(
    texts: pa.Array, thresholds: RepetitionThresholds
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return word counts, runs and collapsed texts. Texts are concatenated with unique sentinels for the search."""
    words, word_rows = split_words(texts)
    word_counts = np.bincount(word_rows, minlength=len(texts))
    boundaries = np.append(0, np.cumsum(word_counts + 1))
    symbols = np.empty(boundaries[-1] + 1, np.int32)
    symbols[boundaries] = np.arange(len(boundaries))
    symbols[np.arange(len(words)) + word_rows + 1] = (
        words.dictionary_encode().indices.to_numpy() + len(boundaries)
    )

    start, length, period = _find_runs(
        symbols, _grid_points(boundaries[:-1] + 1, word_counts, thresholds), thresholds
    )
    run_rows = np.searchsorted(boundaries, start) - 1
    runs = pa.StructArray.from_arrays(
        [start - boundaries[run_rows] - 1, length, period], RUN_FIELDS
    )
    drop_starts, drop_ends = (
        np.bincount(start + offset, minlength=len(symbols))
        for offset in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends) == 0

    def collapse_text(row: int) -> str:
        text = texts[row].as_py().encode()
        retained_words = compress(
            _WORD_WITH_SPACE_PATTERN.findall(text),
            keep_mask[boundaries[row] + 1 : boundaries[row + 1]],
        )
        return (
            text[: len(text) - len(text.lstrip())] + b"".join(retained_words)
        ).decode()

    has_runs = np.bincount(run_rows, minlength=len(texts)) > 0
    collapsed_texts = pa.array(map(collapse_text, np.flatnonzero(has_runs)), texts.type)
    runs_per_text = to_list_array(
        runs, np.searchsorted(run_rows, np.arange(len(texts)))
    )
    return (
        word_counts,
        runs_per_text,
        pc.replace_with_mask(texts, pa.array(has_runs), collapsed_texts),
    )


def _grid_points(
    text_starts: np.ndarray, word_counts: np.ndarray, thresholds: RepetitionThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and periods such that every run contains a position for its period and the word one period later."""
    n_periods = np.where(
        word_counts >= thresholds.min_words, word_counts // thresholds.min_repeats, 0
    )
    period = concat_ranges(np.ones_like(n_periods), n_periods)
    step = thresholds.least_length(period) - period
    origin = np.repeat(text_starts - 1, n_periods)
    n_points = (np.repeat(word_counts, n_periods) - period) // step
    for grids in np.split(
        np.arange(len(period)), run_starts(np.cumsum(n_points) // _POINTS_PER_BATCH)[1:]
    ):
        sizes = n_points[grids]
        point_index = concat_ranges(np.ones_like(sizes), sizes)
        yield np.repeat(origin[grids], sizes) + point_index * np.repeat(
            step[grids], sizes
        ), np.repeat(period[grids], sizes)


def _find_runs(
    symbols: np.ndarray,
    points: Iterator[tuple[np.ndarray, np.ndarray]],
    thresholds: RepetitionThresholds,
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs containing ``points``, sorted by start and period."""
    grammar = Grammar(symbols)
    runs = np.empty((3, 0), np.int64)
    for position, period in points:
        is_match = symbols[position] == symbols[position + period]
        position = position[is_match]
        period = period[is_match]
        left_extension = grammar.extension_back(position, position + period)
        length = (
            left_extension
            + period
            + grammar.extension_ahead(position, position + period)
        )
        meets_min_length = length >= thresholds.least_length(period)
        runs = np.hstack(
            [
                runs,
                np.stack([position - left_extension, length, period])[
                    :, meets_min_length
                ],
            ]
        )
        # A run also matches at multiples of its period, so deduplicate and keep the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, run_starts(runs[0], runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]
