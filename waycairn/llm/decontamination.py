"""Detect benchmark contamination in documents, using only built-in Spark functions.

1. Each item is assigned one of a fixed set of window sizes, close to the length of its shortest matching
   span. Item windows are fingerprinted at *every* offset, so documents only need strided windows:
   wherever the span starts, one document window aligns with an item window.
2. Item fingerprints are indexed by Hamming blocks. The lookup finds every document window within the
   Hamming radius of an item window, so a window with an edited word is usually found too.
3. Each hit gives a candidate start position for the item. The passage there is verified against the
   whole item by exact weighted shingle containment.

Documents are scanned once per index shard, and only candidate passages are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from waycairn.functions.arrays import bind_once, index_range
from waycairn.llm import simhash
from waycairn.llm.corpus import deduplicate_by_id, prepare_texts
from waycairn.operators.relational import salted_join, with_computed
from waycairn.sources.scratch import (
    StagedIterations,
    with_staging_cleanup,
    staged,
    stage_with_metrics,
    stage_with_count,
)

# A window spans up to four strides, and a stride is a power of two up to 16 words.
_MAX_STRIDES, _MAX_STRIDE = 4, 16
_SEGMENT_WORDS = 4096
# Hiragana, katakana and Chinese characters.
_UNSPACED_SCRIPTS = r"\u3041-\u30FF\u3400-\u9FFF"
# The first alternative is only a fast path that lets plain ASCII words skip the slower second one.
_WORD_PATTERN = (
    r"[A-Z]++(?![^ .,])|[\p{L}\p{M}\p{N}&&[^" + _UNSPACED_SCRIPTS + r"]]+|\p{L}"
)


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and search limits for matching passages to benchmark items.

    Similarity is the weighted fraction of the item's distinct shingles contained in the passage. Shingles
    are weighted by inverse frequency across items, so a shared question template contributes little.
    Windows are candidates if their 64-bit fingerprints are within Hamming distance ``radius``. The index is
    broadcast in shards of about ``max_index_rows`` rows, or roughly 800,000 item words by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    max_index_rows: int = 2_000_000


@with_staging_cleanup
def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, first_word`` for each item (``item_id, text``) found in a document.

    Words are runs of letters and digits, or single Chinese and Japanese characters, compared case-insensitively.
    The best passage is reported, with ties going to the earliest, and ``first_word`` is the item's approximate
    start. A passage with one contiguous run that meets the weighted threshold is always found. An edited
    passage is found if one of its windows stays within the radius, which is likely but not guaranteed.

    Null texts and texts with no words never match. An item shorter than a shingle must occur in full. Rows
    with a null id are dropped, duplicate ids keep the text that sorts first, and other columns are ignored.
    The result is empty if either input is empty.
    """
    items, n_items = stage_with_count(_tokenize_items(benchmark))
    if not n_items:
        placeholder_cols = (lit(0.0).alias("similarity"), lit(0).alias("first_word"))
        return items.select(
            lit(0).cast("long").alias("doc_id"), "item_id", *placeholder_cols
        )

    texts = prepare_texts(docs)
    shingles = staged(_weighted_shingles(items, n_items, matching))
    items, metrics = stage_with_metrics(
        _with_window_size(items, shingles, matching),
        words=F.sum("n_words"),
        windows=F.sum(col("n_words") - col("width") + 1),
        longest=F.max("n_words"),
        shapes=collect_set(array("stride", "width")),
    )
    windows = _document_windows(
        _split_into_segments(texts, overlap=2 * metrics["longest"]),
        sorted(metrics["shapes"]),
    )
    # Probe masks can be applied to either join side. Expand the index if it fits, to reduce lookups per document.
    masks = simhash.get_probe_masks(matching.radius)
    n_keys = metrics["windows"] * simhash.BLOCKS
    index_masks, probe_masks = (
        (masks, [0]) if n_keys * len(masks) <= matching.max_index_rows else ([0], masks)
    )
    probes = _explode_block_keys(windows, "bits", probe_masks)
    # An item has no more shingles than words, and a shingle is about twice as wide as an index row.
    n_shards = math.ceil(max(n_keys, 2 * metrics["words"]) / matching.max_index_rows)
    matches = StagedIterations(docs.sparkSession)
    for shard in range(n_shards):
        in_shard = pmod(xxhash64("item_id"), lit(n_shards)) == shard
        passages = _find_candidate_passages(
            probes, _build_item_index(items.filter(in_shard), index_masks), matching
        )
        matches.add(_verify_passages(passages, shingles.filter(in_shard), matching))
    return matches.read()


def _words(text: Column) -> Column:
    # Normalize to uppercase so that "ß" also matches the "SS" in an all-caps copy.
    return regexp_extract_all(upper(text), lit(_WORD_PATTERN), 0)


def _shingles_in_order(words: Column, matching: MatchConfig) -> Column:
    width = least(col("n_words"), lit(matching.shingle_words))
    starts = index_range(size(words) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start + 1, width), " ")
    )


def _distinct_shingles(words: Column, matching: MatchConfig) -> Column:
    return array_distinct(_shingles_in_order(words, matching))


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    items = deduplicate_by_id(benchmark.select("item_id", "text"), "item_id")
    items = items.select("item_id", _words(col("text")).alias("words")).withColumn(
        "n_words", size("words")
    )
    return items.filter(col("n_words") > 0)


def _with_window_size(
    items: DataFrame, shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add the ``stride`` and ``width`` of the windows used to search for each item.

    The width is the largest supported size that fits, at any alignment, in the item's shortest contiguous
    run that meets the weighted threshold. For items with a shared prompt, that run is a small part of the item.
    """
    positioned_shingles = items.select(
        "item_id",
        posexplode(_shingles_in_order(col("words"), matching)).alias("at", "shingle"),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item_id").orderBy("at")
    )
    prefix_sums = (
        positioned_shingles.join(shingles, ["item_id", "shingle"])
        .withColumn("through", cumulative_weight)
        .groupBy("item_id", "item_weight")
        .agg(
            array_prepend(
                sort_array(collect_list("through")), lit(0).cast("long")
            ).alias("totals")
        )
    )
    min_run_length = least(
        "n_words", _max_shingles_below(matching.threshold) + matching.shingle_words
    )
    run = col("run")
    stride = least(
        F.pow(2, floor(log2(greatest((run + 1) / 3, lit(1))))), lit(_MAX_STRIDE)
    ).cast("int")
    width = stride * least(floor((run + 1) / stride) - 1, lit(_MAX_STRIDES)).cast("int")
    items_with_run = with_computed(
        items.join(prefix_sums, "item_id"), "run", min_run_length
    )
    return items_with_run.select(
        *items.columns, stride.alias("stride"), width.alias("width")
    )


def _max_shingles_below(threshold: float) -> Column:
    """Binary search ``totals`` for the largest n such that every run of n shingles is below the threshold."""
    prefix_sums = col("totals")
    item_weight = col("item_weight")

    def set_bit_if_below(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        run_weights = transform(
            index_range(size(prefix_sums) - candidate),
            lambda i: prefix_sums[i + candidate] - prefix_sums[i],
        )
        return when(
            array_max(run_weights) / item_weight < threshold, candidate
        ).otherwise(count)

    return aggregate(sequence(lit(29), lit(0)), lit(0), set_bit_if_below)


def _weighted_shingles(
    items: DataFrame, n_items: int, matching: MatchConfig
) -> DataFrame:
    """Return ``item_id, shingle, weight, item_weight``. The IDF weights are integers, so their sums are exact."""
    shingles = items.select(
        "item_id", explode(_distinct_shingles(col("words"), matching)).alias("shingle")
    )
    frequencies = staged(shingles.groupBy("shingle").agg(F.count("*").alias("size")))
    weighted = salted_join(
        shingles, frequencies, ["shingle"], spread_by="item_id"
    ).select(
        "item_id", "shingle", ceil(1000 * log1p(n_items / col("size"))).alias("weight")
    )
    return weighted.join(
        weighted.groupBy("item_id").agg(F.sum("weight").alias("item_weight")), "item_id"
    )


def _build_item_index(items: DataFrame, probe_masks: list[int]) -> DataFrame:
    """Build index rows ``key, item_bits, item_id, n_words, offset`` for each window of each item."""
    width = col("width")
    windows = items.withColumn(
        "offset", explode(index_range(col("n_words") - width + 1))
    )
    window_words = F.slice("words", col("offset") + 1, width)
    windows = with_computed(
        windows, "item_bits", simhash.fingerprint_from_words(window_words)
    )
    return _explode_block_keys(windows, "item_bits", probe_masks).select(
        "key", "item_bits", "item_id", "n_words", "offset"
    )


def _explode_block_keys(
    windows: DataFrame, fingerprint_column: str, probe_masks: list[int]
) -> DataFrame:
    """Explode each window into one join ``key`` per fingerprint block and probe mask."""
    variant = col("variant")
    block_mask = (1 << simhash.BLOCK_BITS) - 1
    variants = [
        block << simhash.BLOCK_BITS | mask
        for block in range(simhash.BLOCKS)
        for mask in probe_masks
    ]
    key = simhash.block_key(
        col(fingerprint_column), shiftright(variant, simhash.BLOCK_BITS), col("width")
    )
    exploded = windows.withColumn("variant", explode(lit(variants)))
    return exploded.withColumn("key", key.bitwiseXOR(variant.bitwiseAND(block_mask)))


def _split_into_segments(texts: DataFrame, overlap: int) -> DataFrame:
    """Split texts into overlapping ``doc_id, skipped, words`` segments, so each passage is fully contained in one."""
    step = max(_SEGMENT_WORDS, overlap * _MAX_STRIDE)

    def build_segments(words: Column) -> Column:
        return transform(
            index_range(size(words), step),
            lambda start: struct(
                start.alias("skipped"),
                F.slice(words, start + 1, step + overlap).alias("words"),
            ),
        )

    return texts.select(
        "doc_id", inline(bind_once(_words(col("text")), build_segments))
    )


def _document_windows(segments: DataFrame, shapes: list[list[int]]) -> DataFrame:
    """Explode each segment into windows with their ``position``, ``width`` and fingerprint ``bits``.

    SimHash bit votes are counted once, over short runs of words. Longer strides sum adjacent pairs of
    those counts, and a window sums the counts of its strides.
    """
    stride, max_stride = min(shapes[0][0], simhash.MAX_NIBBLE_WORDS), shapes[-1][0]
    with_votes = with_computed(
        segments, f"tallies_{stride}", _word_tallies(col("words"), stride)
    )
    while stride < max_stride:
        with_votes = with_computed(
            with_votes,
            f"tallies_{2 * stride}",
            _sum_tally_pairs(col(f"tallies_{stride}")),
        )
        stride *= 2

    shape_structs = [
        struct(
            lit(stride), lit(width // stride), col(f"tallies_{stride}").alias("tallies")
        )
        for stride, width in shapes
    ]
    n_strides = col("n")
    start = col("at")
    votes = col("tallies")
    windows = with_votes.select(
        *segments.columns, inline(array(*shape_structs)).alias("stride", "n", "tallies")
    )
    windows = windows.withColumn(
        "at", explode(index_range(size(votes) - n_strides + 1))
    )
    vote_cols = {
        f"part_{i}": when(n_strides > i, votes[start + i]).otherwise(
            simhash.count_bit_votes([])
        )
        for i in range(_MAX_STRIDES)
    }
    windows = windows.withColumns(
        {
            **vote_cols,
            "position": start * col("stride"),
            "width": n_strides * col("stride"),
        }
    )
    fingerprint = simhash.fingerprint_from_votes(
        simhash.sum_bit_votes([col(name) for name in vote_cols]), col("width")
    )
    # Inlining this expression into the join's null check would make the stage too large for the JVM to compile.
    return with_computed(windows, "bits", fingerprint).select(
        *segments.columns, "position", "width", "bits"
    )


def _word_tallies(words: Column, stride: int) -> Column:
    def count_votes(start: Column) -> Column:
        hashes = array(*(xxhash64(words[start + i]) for i in range(stride)))
        return bind_once(
            hashes,
            lambda bound: simhash.count_bit_votes_small(
                [bound[i] for i in range(stride)]
            ),
        )

    return transform(index_range(size(words) - stride + 1, stride), count_votes)


def _sum_tally_pairs(votes: Column) -> Column:
    def sum_pair(start: Column) -> Column:
        pair = array(votes[start], votes[start + 1])
        return bind_once(
            pair, lambda bound: simhash.sum_bit_votes([bound[0], bound[1]])
        )

    return transform(index_range(size(votes) - 1, 2), sum_pair)


def _find_candidate_passages(
    probes: DataFrame, index: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Extract the ``passage`` at each candidate start position, padded to allow for inserted words."""
    hamming_distance = bit_count(col("bits").bitwiseXOR(col("item_bits")))
    hits = probes.join(broadcast(index), "key").filter(
        hamming_distance <= matching.radius
    )

    item_start = col("position") - col("offset")
    n_words = col("n_words")
    padding = ceil(n_words * (1 - matching.threshold)).cast("int")
    passage_start = greatest(item_start - padding, lit(0))
    return hits.select(
        "doc_id",
        "item_id",
        "n_words",
        greatest(col("skipped") + item_start, lit(0)).alias("first_word"),
        F.slice(
            "words", passage_start + 1, item_start + n_words + padding - passage_start
        ).alias("passage"),
    ).distinct()


def _verify_passages(
    passages: DataFrame, shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Score candidate passages and return the best match per document and item that meets the threshold."""
    group_keys = ("doc_id", "item_id", "first_word", "passage_key")
    candidates = passages.withColumn("passage_key", xxhash64("passage"))
    candidates = candidates.select(
        *group_keys,
        explode(_distinct_shingles(col("passage"), matching)).alias("shingle"),
    )
    return (
        candidates.join(broadcast(shingles), ["item_id", "shingle"])
        .groupBy(*group_keys)
        .agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
        .filter(col("similarity") >= matching.threshold)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by("first_word", struct(-col("similarity"), "first_word")).alias(
                "first_word"
            ),
        )
    )
