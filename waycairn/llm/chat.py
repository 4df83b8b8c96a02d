"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Prefix sums of token counts split a conversation into spans of whole turns. Each window repeats the
system turn and some recent history before its span. The loss mask covers only the assistant's texts in
the span, so every response is trained on exactly once.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_union,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from waycairn.functions.arrays import bind_once, prefix_scan
from waycairn.functions.text import empty_if_null
from waycairn.operators.ordering import with_preceding_sums
from waycairn.operators.relational import join_lookup, union_all, with_computed
from waycairn.sources.scratch import staged, stage_with_count

SYSTEM, ASSISTANT = "system", "assistant"
# Per-turn overhead: three delimiters and the role.
_TOKENS_PER_TURN = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``begin``, role, ``separator``, text, ``end``.

    To prevent turn injection, roles and texts are escaped: a backslash is inserted after the first character
    of every delimiter and ``reserved`` control string, and backslashes are doubled. Control strings must have
    at least two characters, and the first character of one must not appear at a later position in any of them.
    """

    begin: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings must not be able to overlap each other or the escape character"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.begin, self.separator, self.end, *self.reserved

    def escaped(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """Reverse ``escaped`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted window into an array of ``role, text`` structs."""

        def extract_between(prefix: str, suffix: str) -> Column:
            matches = regexp_extract_all(
                formatted, lit(f"(?s){re.escape(prefix)}(.*?){re.escape(suffix)}"), 1
            )
            return transform(matches, lambda part: self.unescaped(part))

        roles = extract_between(self.begin, self.separator)
        texts = extract_between(self.separator, self.end)
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(role.alias("role"), text.alias("text")),
        )


def token_upper_bound(text: Column) -> Column:
    """Return the byte length, an upper bound for any byte-level tokenizer. A tighter count packs windows better."""
    return octet_length(text)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window and for the history it repeats.

    To bound the data per task, a window also ends where the conversation's cumulative token count crosses
    a multiple of ``section_tokens``. The next window includes the system turn and history as usual.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_tokens: int = 1 << 18
    count_tokens: Callable[[Column], Column] = token_upper_bound


def build_chat_windows(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as windows in which every turn is new exactly once.

    Returns ``conv_id``; ``position``, the window's sort key within its conversation; the formatted ``text``;
    ``loss_spans``, the end-exclusive code point ranges of its new assistant texts; ``n_repeated``, the
    number of leading turns repeated from earlier windows; and ``n_tokens``.

    Turns are never truncated. A turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. A null role or text is treated as empty. Turns are ordered by number (nulls last),
    then by role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored. Empty input produces no windows.
    """
    sections = _aggregate_sections(turns, template, budget)
    spans = sections.select(
        "conv_id", "section", posexplode(_window_spans(budget)).alias("window", "span")
    )
    lengths = transform("span.turns", lambda turn: length(turn["text"]))
    spans = with_computed(spans, "ends", prefix_scan(lengths, operator.add))

    def loss_span(turn: Column, index: Column) -> Column:
        end = col("ends")[index] - len(template.end)
        is_target = turn["is_answer"] & (index >= col("span.n_repeated"))
        return when(
            is_target, struct((end - turn["n_chars"]).alias("start"), end.alias("end"))
        )

    n_tokens = aggregate(
        "span.turns", lit(0).cast("long"), lambda acc, turn: acc + turn["tokens"]
    )
    return spans.select(
        "conv_id",
        struct("section", "window").alias("position"),
        array_join("span.turns.text", "").alias("text"),
        array_compact(transform("span.turns", loss_span)).alias("loss_spans"),
        "span.n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from the formatted windows alone, to audit the formatting.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points covered by the loss mask.
    ``formatted_chars`` is the total length of all windows. Each conversation must fit in a single row.
    """
    text = col("text")
    new_turns = F.filter(
        template.parsed(text), lambda _, index: index >= col("n_repeated")
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    content = struct(
        "position",
        array_join(lines, "").alias("lines"),
        template.unescaped(array_join(loss_texts, "")).alias("loss"),
    )
    conversations = (
        with_computed(windows, "turns", new_turns)
        .select(
            "conv_id",
            content.alias("content"),
            size("turns").alias("n_turns"),
            length(text).alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("content")).alias("contents"),
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_chars").alias("formatted_chars"),
        )
    )
    loss_text = array_join("contents.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("contents.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``tokens`` and ``section`` to each turn, and replicate turns that later sections need as context."""
    df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        empty_if_null(col("role")).alias("role"),
        empty_if_null(col("text")).alias("text"),
    )
    df = df.withColumn(
        "tokens", (budget.count_tokens(col("text")) + _TOKENS_PER_TURN).cast("long")
    )
    lengths = df.groupBy("conv_id").agg(F.sum("tokens").alias("length"))
    long_convs, n_long = stage_with_count(
        lengths.filter(col("length") > budget.section_tokens)
    )
    single_section_cols = {"section": lit(0).cast("long"), "is_own": lit(True)}
    if not n_long:
        return df.withColumns(single_section_cols)

    # A unique row id breaks ties, so even duplicate rows can be split across range partitions.
    long_conv_turns = staged(
        df.join(long_convs, "conv_id", "left_semi").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    ranked = with_preceding_sums(
        long_conv_turns,
        ["conv_id"],
        [*_turn_sort_order(), "row_no"],
        rank=lit(1),
        before=col("tokens"),
    )
    ranked = staged(
        ranked.withColumn("section", floor(col("before") / budget.section_tokens))
    )
    section_starts = ranked.groupBy("conv_id", "section").agg(
        F.min("rank").alias("first")
    )
    system_ranks = (
        ranked.filter(col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(F.min("rank").alias("system"))
    )
    context_ranks = array_union(
        sequence(col("first") - budget.history_turns, "first"), array("system")
    )
    context_keys = join_lookup(
        section_starts, system_ranks, {"conv_id": col("conv_id")}
    ).withColumn("rank", explode(context_ranks))
    context_turns = context_keys.filter(col("rank") < col("first")).join(
        ranked.drop("section"), ["conv_id", "rank"]
    )
    parts = (
        df.join(long_convs, "conv_id", "left_anti").withColumns(single_section_cols),
        ranked.withColumn("is_own", lit(True)),
        context_turns.withColumn("is_own", lit(False)),
    )
    return union_all(part.select(*df.columns, *single_section_cols) for part in parts)


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _aggregate_sections(
    turns: DataFrame, template: ChatTemplate, budget: WindowBudget
) -> DataFrame:
    """Collect each section's formatted ``turns`` in order, with the inclusive running token count in ``through``."""
    window_spec = Window.partitionBy("conv_id", "section").orderBy(
        "is_own", *_turn_sort_order()
    )
    cumulative_tokens = F.sum("tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    section_turns = _assign_sections(turns, budget).withColumn(
        "through", cumulative_tokens
    )
    section_turns = section_turns.withColumn("text", template.escaped(col("text")))
    header = concat(
        lit(template.begin), template.escaped(col("role")), lit(template.separator)
    )
    formatted = struct(
        "through",
        "tokens",
        "is_own",
        (col("role") == SYSTEM).alias("is_system"),
        (col("role") == ASSISTANT).alias("is_answer"),
        length("text").alias("n_chars"),
        concat(header, "text", lit(template.end)).alias("text"),
    )
    return section_turns.groupBy("conv_id", "section").agg(
        sort_array(collect_list(formatted)).alias("turns")
    )


def _window_spans(budget: WindowBudget) -> Column:
    """Split a section into windows of ``turns``, where the first ``n_repeated`` turns are repeated context."""
    turns = col("turns")

    def tokens_before(index: Column) -> Column:
        return turns[index]["through"] - turns[index]["tokens"]

    def build_spans(system_index: Column) -> Column:
        def start_span(first: Column) -> Column:
            """Create a span with its ``first`` new turn, ``history`` start index and prefix sum limit (``reach``)."""

            def system_tokens(start: Column) -> Column:
                return when(
                    system_index.between(0, start - 1), turns[system_index]["tokens"]
                ).otherwise(0)

            def fits_budget(start: Column) -> Column:
                required_tokens = (
                    system_tokens(start)
                    + turns[first]["through"]
                    - tokens_before(start)
                )
                return (
                    tokens_before(first) - tokens_before(start) <= budget.history_tokens
                ) & (required_tokens <= budget.tokens)

            history_starts = sequence(
                greatest(first - budget.history_turns, lit(0)), first
            )
            return bind_once(
                coalesce(array_min(F.filter(history_starts, fits_budget)), first),
                lambda start: struct(
                    first.alias("first"),
                    start.alias("history"),
                    (tokens_before(start) + budget.tokens - system_tokens(start)).alias(
                        "reach"
                    ),
                ),
            )

        def assign_turn(spans: Column, index: Column) -> Column:
            fits_last_span = (
                turns[index]["through"] <= try_element_at(spans, lit(-1))["reach"]
            )
            skip_new_span = ~turns[index]["is_own"] | fits_last_span
            return when(skip_new_span, spans).otherwise(
                concat(spans, array(start_span(index)))
            )

        def build_window(span: Column, next_span: Column) -> Column:
            end = coalesce(next_span["first"], size(turns))
            n_system_turns = system_index.between(0, span["history"] - 1).cast("int")
            system_prefix = F.slice(
                turns, greatest(system_index, lit(0)) + 1, n_system_turns
            )
            return struct(
                concat(
                    system_prefix,
                    F.slice(turns, span["history"] + 1, end - span["history"]),
                ).alias("turns"),
                (n_system_turns + span["first"] - span["history"]).alias("n_repeated"),
            )

        empty_spans = array().cast("array<struct<first int, history int, reach long>>")
        return aggregate(
            sequence(lit(0), size(turns) - 1),
            empty_spans,
            assign_turn,
            lambda spans: transform(
                spans, lambda span, index: build_window(span, get(spans, index + 1))
            ),
        )

    return bind_once(
        (array_position(col("turns.is_system"), True) - 1).cast("int"), build_spans
    )
