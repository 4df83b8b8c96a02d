"""Mix sources into a single training order, using weights that change over the course of training.

A *schedule* lists a source's weights at evenly spaced points from the start (0) to the end (1) of training,
with linear interpolation between them. The area under the curve determines the source's target. Scaled to
that target, the area up to a point is the source's cumulative demand, and a document is positioned where
that demand reaches its midpoint. Only ids and sizes are shuffled until the texts are joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waycairn.functions.arrays import index_range, prefix_scan
from waycairn.functions.text import empty_if_null
from waycairn.llm.corpus import deduplicate_by_id
from waycairn.operators.ordering import with_row_index, with_preceding_sums
from waycairn.operators.relational import first_per_group, join_lookup, spread
from waycairn.sources.scratch import staged, stage_with_metrics

# Maps a DataFrame of distinct sources to ``source, schedule`` rows.
ScheduleProvider = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixBudget:
    """Sampling budget for a data mix.

    Attributes:
        share: Target word count, as a fraction of the corpus word count.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Random seed for ordering a source's documents, which are reshuffled each epoch.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        documents: ``doc_id``, ``source`` and ``size`` in words of every document.
        sources: Each ``source`` with its ``source_size``, ``schedule``, mean ``weight`` and ``target``.
        order: One row per sampled copy: ``doc_id``, ``source``, zero-based ``epoch``, ``size``, the ``words`` used,
            its ``position``, its zero-based ``ordinal``, and the ``offset`` of its first word in training.
    """

    documents: DataFrame
    sources: DataFrame
    order: DataFrame


def round_robin_schedules(*schedules: Sequence[float]) -> ScheduleProvider:
    """Assign schedules round-robin to sources sorted by name (code point order, nulls last)."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        schedule_array = array(
            *(lit([float(weight) for weight in schedule]) for schedule in schedules)
        )
        indexed_sources = with_row_index(sources, [asc_nulls_last("source")], "number")
        schedule_index = (col("number") % len(schedules)).cast("int")
        return indexed_sources.select(
            "source", get(schedule_array, schedule_index).alias("schedule")
        )

    return assign_schedules


def plan_mix(
    docs: DataFrame,
    schedule_provider: ScheduleProvider,
    budget: MixBudget = MixBudget(),
) -> MixPlan:
    """Build a deterministic plan of which documents to train on, how often and in what order.

    The budget is allocated to sources by mean weight. Whatever a source cannot supply within ``max_epochs``
    is reallocated to the others, and the mix falls short if all are exhausted. A source's last copy is
    truncated to meet its target word count exactly.

    A null source is treated as a regular source. A source with no schedule is skipped, one with several uses
    the first in sort order, and a single weight is a constant schedule. A null, negative or infinite weight
    raises an error. Documents with no words or null text are never sampled. Rows with a null id are dropped,
    duplicate ids keep the text that sorts first, and other columns are ignored. Empty input gives an empty mix.
    """
    word_count = regexp_count(empty_if_null(col("text")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    documents, metrics = stage_with_metrics(
        spread(_deduplicate_docs(docs)).select(
            "doc_id", "source", word_count.alias("size")
        ),
        words=F.sum("size"),
    )
    sources = staged(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_schedule(sources, schedule_provider(sources.select("source")))
    sources = staged(
        _with_target(sources, budget.share * (metrics["words"] or 0), budget.max_epochs)
    )

    copies = _sample_copies(documents, sources, budget.seed)
    midpoint_area = (
        (col("before") + col("words") / 2) / F.round("target") * col("weight")
    )
    positioned = copies.select(
        "doc_id",
        "source",
        "epoch",
        "size",
        "words",
        _invert_schedule_area(midpoint_area).alias("position"),
    )
    sort_keys = ["position", "doc_id", "epoch"]
    order = with_preceding_sums(
        staged(positioned), (), sort_keys, ordinal=lit(1), offset=col("words")
    )
    return MixPlan(documents, sources.drop("areas"), order)


def join_mix_texts(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Join ``text`` onto the mix's order and sort globally, so that output files are in training order."""
    words_with_spacing = regexp_extract_all("text", lit(rf"{_WORD_PATTERN}\s*"), 0)
    truncated_text = array_join(
        F.slice(words_with_spacing, 1, col("words").cast("int")), ""
    )
    text = when(col("words") < col("size"), truncated_text).otherwise(col("text"))
    return (
        mix.order.join(_deduplicate_docs(docs).drop("source"), "doc_id")
        .withColumn("text", text)
        .orderBy("ordinal")
    )


def count_words_by_phase(mix: MixPlan, phase_words: int) -> DataFrame:
    """Count ``words`` per ``source`` and training ``phase``, to inspect the resulting curriculum.

    Phases are zero-based and ``phase_words`` words long; the last may be shorter. A copy that crosses a phase
    boundary is split between the phases. Zero counts are omitted, so an empty mix returns no rows.
    """
    start = col("offset")
    end = col("offset") + col("words")
    phase = col("phase")
    spanned_phases = sequence(
        *(call_function("div", offset, lit(phase_words)) for offset in (start, end - 1))
    )
    words_in_phase = least(end, (phase + 1) * phase_words) - greatest(
        start, phase * phase_words
    )
    exploded = mix.order.withColumn("phase", explode(spanned_phases))
    return exploded.groupBy("phase", "source").agg(F.sum(words_in_phase).alias("words"))


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text", "source"), "doc_id"
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return join_lookup(df, sources, {"source": col("source")})


def _with_schedule(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add a ``schedule`` of at least two weights, the cumulative ``areas`` under it, and the total area as ``weight``."""
    raw_weights = col("schedule").cast("array<double>")
    schedule = col("schedule")
    is_valid = forall(
        raw_weights,
        lambda weight: weight.isNotNull() & (weight >= 0) & (weight < float("inf")),
    )
    validated_schedule = (
        when(
            ~is_valid,
            raise_error("a schedule's weights must be finite and not negative"),
        )
        .when(size(raw_weights) > 1, raw_weights)
        .otherwise(array_repeat(coalesce(get(raw_weights, 0), lit(0.0)), 2))
    )
    n_intervals = size(schedule) - 1
    trapezoid_areas = transform(
        index_range(n_intervals),
        lambda i: (schedule[i] + schedule[i + 1]) / 2 / n_intervals,
    )
    return staged(
        _join_sources(
            sources,
            first_per_group(
                schedules.select("source", "schedule"), ["source"], ["schedule"]
            ),
        )
        .withColumn("schedule", validated_schedule)
        .withColumn(
            "areas",
            array_prepend(prefix_scan(trapezoid_areas, lambda acc, x: acc + x), 0.0),
        )
        .withColumn("weight", element_at("areas", -1))
    )


def _with_target(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: increase words per unit weight until unexhausted sources cover the shortfall."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    weighted_sources = sources.filter(weight > 0)
    rate = 0.0
    while True:
        is_capped = capacity <= weight * rate
        capped_words, remaining_weight = weighted_sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not remaining_weight
            or (next_rate := (word_budget - (capped_words or 0)) / remaining_weight)
            <= rate
        ):
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * rate)
            )
        rate = next_rate


def _sample_copies(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return sampled copies with their source's columns, ``words`` used, and preceding words per source (``before``)."""
    n_epochs = ceil(try_divide(F.round("target"), "source_size")).cast("int")
    candidates = _join_sources(
        documents.filter(col("size") > 0),
        sources.select("source", n_epochs.alias("epochs")),
    )
    candidates = candidates.select(
        *documents.columns, explode(index_range(col("epochs"))).alias("epoch")
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"]
    with_offsets = _join_sources(
        with_preceding_sums(candidates, ["source"], sort_keys, before=col("size")),
        sources,
    )
    sampled_words = least("size", F.round("target").cast("long") - col("before"))
    return with_offsets.withColumn("words", sampled_words).filter(col("words") > 0)


def _invert_schedule_area(area: Column) -> Column:
    """Return the position where the schedule's cumulative area equals ``area``, strictly between 0 and the total."""
    schedule = col("schedule")
    n_intervals = size("schedule") - 1
    interval = (
        size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1
    )
    remainder = (area - col("areas")[interval]) * n_intervals
    w0 = schedule[interval]
    w1 = schedule[interval + 1]
    # Solve w0 * x + (w1 - w0) * x^2 / 2 = remainder, using a form that also holds when w0 == w1.
    sqrt_discriminant = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remainder, lit(0.0)))
    return (interval + 2 * remainder / (w0 + sqrt_discriminant)) / n_intervals
