"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density. The
second resolves ambiguous blocks from their nearest good or bad neighbours, since both articles and
boilerplate come in runs (Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011).

Reader comments and cookie notices look like prose, so semantic markup is also taken into account.
However, markup cannot exclude the bulk of the text or cause a teaser to be selected instead.
Only block parsing runs in Python. Both passes are column expressions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from waycairn.functions.arrays import bind_once, prefix_scan
from waycairn.llm.batches import map_rows
from waycairn.llm.html_blocks import (
    ARTICLE,
    BLOCKS_SCHEMA,
    FURNITURE,
    MAIN,
    UNMARKED,
    parse_page_blocks,
)
from waycairn.operators.relational import spread, with_computed

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from or an not but have has had
    they you we he she his her their which were will can if there been its our
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als auch es er aus bei
    nach wird sind wie einer um am sie oder aber
    de la le et les en un du une que pour est par qui dans avec sur pas au ce il ne se plus sont ou aux
    elle nous mais à
    el y los del las por con no su una para al lo como más pero sus o este esta son
    """.split())
_BAD, _SHORT, _NEARLY_GOOD, _GOOD = range(4)
_SENTENCE_END_PATTERN = r"(?:[.!?…](?!\w)|[。！？।؟])[\"'»”)]*"
_SEPARATOR_PATTERN = "[,;|/·•]"
# A marked article counts as a teaser if its length is at most this fraction of the prose outside it.
_TEASER_SHARE = 1 / 3


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions of the block."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Extract the article from each row's full ``html`` and return ``page_id, url, text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A null, empty or all-boilerplate page yields an empty string.
    Unclosed and truncated markup is parsed as far as possible. Rows are processed independently, even
    if their ids are null or duplicated, and other columns are ignored. Empty input returns no rows.
    """

    def create_row_parser() -> Callable[[int, bytes, bytes], tuple]:
        return lambda page_id, url, html: (
            page_id,
            url,
            parse_page_blocks((html or b"").decode(errors="replace")),
        )

    def annotate_block(block: Column, index: Column) -> Column:
        return block.withField("label", _classify_block(block, thresholds)).withField(
            "at", index
        )

    raw = spread(pages.select(col("page_id").cast("long"), "url", "html"))
    parsed = map_rows(
        raw, create_row_parser, f"page_id long, url binary, blocks {BLOCKS_SCHEMA}"
    )
    blocks = col("blocks")
    title_index = col("title")
    zone = col("zone")
    classified = with_computed(parsed, "blocks", transform(blocks, annotate_block))
    classified = with_computed(classified, "title", _find_title_index(blocks))
    classified = with_computed(
        classified, "zone", _select_article_zone(blocks, title_index)
    )
    classified = with_computed(
        classified,
        "blocks",
        _select_candidate_blocks(blocks, title_index, zone, thresholds),
    )
    content_blocks = _filter_by_context(blocks, is_marked=zone > UNMARKED)
    return classified.select(
        "page_id",
        col("url").cast("string"),
        array_join(content_blocks["text"], "\n").alias("text"),
    )


def _classify_block(block: Column, thresholds: BlockThresholds) -> Column:
    """Classify a block without context (first pass).

    A long block without stop words may be in another language, so that only makes it bad if it looks like a list.
    """
    text = block["text"]
    length = F.length(block["text"])
    is_unmarked = block["zone"] == UNMARKED
    is_long = length >= thresholds.long_length

    def classify_by_stop_words(words: Column) -> Column:
        n_stop_words = size(
            F.filter(words, lambda word: word.isin(*sorted(thresholds.stop_words)))
        )
        is_list = ~text.rlike(_SENTENCE_END_PATTERN) & (
            regexp_count(text, lit(_SEPARATOR_PATTERN)) * 3 > size(words)
        )
        return bind_once(
            n_stop_words / greatest(size(words), lit(1)),
            lambda density: when(
                (density >= thresholds.high_stop_density) & is_long, _GOOD
            )
            .when(
                (density >= thresholds.low_stop_density) | is_long & ~is_list,
                _NEARLY_GOOD,
            )
            .when(is_unmarked & is_long, _BAD)
            .otherwise(_SHORT),
        )

    # Titles and sentences containing links are not menu entries, even with a high link density.
    is_sentence = text.rlike(rf"{_SENTENCE_END_PATTERN}\z") & (
        ~is_unmarked | (block["link_chars"] < length)
    )
    may_be_content = (
        is_sentence | (block["heading"] == 1) | ~is_unmarked & (block["heading"] > 0)
    )
    return (
        when(block["zone"] == FURNITURE, _BAD)
        .when(
            block["link_chars"] > length * thresholds.max_link_density,
            when(may_be_content, _SHORT).otherwise(_BAD),
        )
        .when(
            is_unmarked & (text.startswith("©") | text.contains("©") & ~is_long), _BAD
        )
        .when(length < thresholds.short_length, _SHORT)
        .otherwise(
            bind_once(
                regexp_extract_all(lower(text), lit(r"\p{L}+"), 0),
                classify_by_stop_words,
            )
        )
    )


def _find_title_index(blocks: Column) -> Column:
    """Return the index of the first h1 followed by text and preceded by at most one prose block, or -1."""
    is_title_candidate = transform(
        blocks,
        lambda block, index: (block["heading"] == 1)
        & (block["label"] != _BAD)
        & (get(blocks, index + 1)["label"] != _BAD),
    )

    def accept_if_near_top(title_index: Column) -> Column:
        preceding_prose = F.filter(
            blocks,
            lambda block, index: (index < title_index)
            & (block["label"] >= _NEARLY_GOOD),
        )
        return when(size(preceding_prose) <= 1, title_index).otherwise(-1)

    return bind_once(array_position(is_title_candidate, True) - 1, accept_if_near_top)


def _select_article_zone(blocks: Column, title_index: Column) -> Column:
    """Return the most specific zone that contains text and is not a teaser relative to the prose outside it."""

    def count_chars(predicate: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            F.filter(blocks, predicate),
            lit(0),
            lambda total, block: total + F.length(block["text"]),
        )

    def contains_article(zone: int) -> Column:
        chars_inside = count_chars(
            lambda block, _: (block["zone"] >= zone) & (block["label"] != _BAD)
        )
        chars_outside = count_chars(
            lambda block, index: (block["zone"] < zone)
            & (block["label"] >= _NEARLY_GOOD)
            & (index > title_index)
        )
        return chars_inside > chars_outside * _TEASER_SHARE

    return (
        when(contains_article(ARTICLE), ARTICLE)
        .when(contains_article(MAIN), MAIN)
        .otherwise(UNMARKED)
    )


def _select_candidate_blocks(
    blocks: Column, title_index: Column, zone: Column, thresholds: BlockThresholds
) -> Column:
    """Select the article zone's blocks and any heading just above it, and seed good labels for the second pass.

    The title is labelled good, and unmarked ambiguous blocks above it bad. If no block is good by stop word
    density, as in an unsupported language, the best block and all long ones are promoted to good.
    """

    def is_candidate(block: Column) -> Column:
        is_zone_heading = (
            (block["heading"] > 0)
            & (block["label"] != _BAD)
            & (get(blocks, block["at"] + 1)["zone"] == zone)
        )
        is_teaser = (
            (block["zone"] > zone)
            & (block["label"] == _SHORT)
            & (block["at"] != title_index)
        )
        return (
            (zone == UNMARKED) | (block["zone"] >= zone) | is_zone_heading
        ) & ~is_teaser

    def seed_labels(candidates: Column) -> Column:
        def rank_key(block: Column) -> Column:
            return struct(
                block["label"].alias("label"),
                F.length(block["text"]),
                (-block["at"]).alias("earliness"),
            )

        def resolve_label(block: Column, best_key: Column) -> Column:
            is_long = (block["label"] == _NEARLY_GOOD) & (
                F.length(block["text"]) >= thresholds.long_length
            )
            return (
                when(block["label"].isin(_BAD, _GOOD), block["label"])
                .when(block["at"] == title_index, _GOOD)
                .when((block["at"] < title_index) & (block["zone"] == UNMARKED), _BAD)
                .when(
                    (best_key["label"] != _GOOD)
                    & (is_long | (block["at"] == -best_key["earliness"])),
                    _GOOD,
                )
                .otherwise(block["label"])
            )

        def relabel_blocks(best_key: Column) -> Column:
            return transform(
                candidates,
                lambda block: block.withField("label", resolve_label(block, best_key)),
            )

        return bind_once(array_max(transform(candidates, rank_key)), relabel_blocks)

    return bind_once(F.filter(blocks, is_candidate), seed_labels)


def _filter_by_context(blocks: Column, is_marked: Column) -> Column:
    """Keep good blocks and resolve ambiguous ones from their nearest good or bad neighbours (second pass).

    An ambiguous block is kept if both neighbours are good. One is enough if the block is nearly good, shares that
    neighbour's parent element, or is its heading. One is also enough in a marked article, whose boundaries count as good.
    """

    def get_decision(block: Column) -> Column:
        decision = struct(
            (block["label"] == _GOOD).alias("good"), block["parent"].alias("parent")
        )
        return when(block["label"].isin(_BAD, _GOOD), decision)

    def forward_fill_decisions(ordered_blocks: Column) -> Column:
        return prefix_scan(
            transform(ordered_blocks, get_decision),
            lambda previous, current: coalesce(current, previous),
        )

    def should_keep(block: Column, before: Column, after: Column) -> Column:
        good_before, good_after = (
            coalesce(neighbour["good"], is_marked) for neighbour in (before, after)
        )
        needs_one_neighbour = is_marked | (block["label"] == _NEARLY_GOOD)
        return good_before & (
            good_after
            | needs_one_neighbour
            | before["parent"].eqNullSafe(block["parent"])
        ) | good_after & (
            needs_one_neighbour
            | (block["heading"] > 0)
            | after["parent"].eqNullSafe(block["parent"])
        )

    # A good or bad block is its own nearest neighbour on both sides, so it keeps its label.
    next_decisions = reverse(forward_fill_decisions(reverse(blocks)))
    neighbours = zip_with(
        forward_fill_decisions(blocks),
        next_decisions,
        lambda before, after: array(before, after),
    )
    return bind_once(
        neighbours,
        lambda pairs: F.filter(
            blocks,
            lambda block, index: should_keep(block, pairs[index][0], pairs[index][1]),
        ),
    )
