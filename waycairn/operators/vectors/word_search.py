"""Free-text search over an inverted index of the default encoder's sparse vectors.

A query first scores the top-weighted places for its terms to get a score threshold. A place's score is
at most its maximum weight among the shared terms times the query's total weight for those terms, so
only the top of each posting list is read. Most of a place's terms have its minimum weight, so two bits
per slot give a tight upper bound in the join: whether the term is present, and whether it exceeds that
minimum. Only pairs that can still reach the threshold are materialized and scored. The result is exact.

An index may also hold every place version, each indexed once with its validity interval. A point-in-time
search then derives its threshold from the versions valid at query time and skips the others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_entries,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    rint,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from waycairn.operators import tiles
from waycairn.operators.curation import PLACE_KEY, place_document
from waycairn.operators.relational import (
    broadcast_if_small,
    join_lookup,
    repartition_by,
    top_per_group,
)
from waycairn.operators.vectors.embeddings import (
    DIMENSIONS,
    DOCUMENT_PREFIX,
    QUERY_PREFIX,
    with_word_weights,
)
from waycairn.operators.vectors.search import AS_OF, VALIDITY
from waycairn.operators.vectors.text_search import with_last_run, with_validity
from waycairn.sources.scratch import staged, stage_with_metrics

# Number of top-weighted places precomputed for each posting list.
TOP_POSTINGS_PER_LIST = 16
# Posting lists are bucketed into this many weight bands, so a join can read only the top ones.
_NUM_BANDS = 64
# Scores are rounded to 9 decimals for ranking.
_SCORE_STEP = 1e-9
# Rows (queries or postings) per side of a tile.
_TILE_ROWS = 2048
# Number of 64-bit masks needed for a bitset of all slots.
_NUM_MASKS = -(-DIMENSIONS // 64)


class WordIndex(NamedTuple):
    """Inverted index from the encoder's word slots to places.

    Attributes:
        places: ``place_no``, the place key, and ``weights`` by slot. ``place_no`` is a hash and may
            collide, which only causes an extra place to be scored.
        postings: ``slot``, ``band``, ``weight`` and ``place_no``. ``spare`` flags a place with the same term
            weights as ``TOP_POSTINGS_PER_LIST`` earlier ones, needed only when more results are requested.
        bands: The posting count (``size``) per slot and band.
        leaders: Per slot, its ``size``, its ``top_weight`` and the ids of its top-weighted places (``leaders``).
        run_leaders: Only for versioned indexes, whose places and postings also have the ``VALIDITY`` columns.
            Per ``slot``, the ``place_no`` of the top-weighted versions created by the run at ``AS_OF``.
    """

    places: DataFrame
    postings: DataFrame
    bands: DataFrame
    leaders: DataFrame
    run_leaders: DataFrame | None = None


def weighted_places(gold: DataFrame) -> DataFrame:
    """Build ``WordIndex.places`` from gold rows."""
    weighted = with_word_weights(gold, place_document(), DOCUMENT_PREFIX)
    places = weighted.withColumns(
        {"place_no": xxhash64(*PLACE_KEY), "weights": map_from_entries("weights")}
    )
    return places.select("place_no", *PLACE_KEY, "weights")


def weighted_versions(versions: DataFrame) -> DataFrame:
    """Build ``WordIndex.places`` from ``curation.build_gold_history`` output, keeping the payload columns."""
    documents = with_validity(versions).withColumn("text", place_document())
    weighted = with_word_weights(documents, col("text"), DOCUMENT_PREFIX)
    version_id = xxhash64(*PLACE_KEY, "refreshed_at")
    return weighted.withColumns(
        {"place_no": version_id, "weights": map_from_entries("weights")}
    )


def build_word_index(places: DataFrame) -> WordIndex:
    """Build the full index from the materialized output of ``weighted_places`` or ``weighted_versions``."""
    validity_cols = _existing_columns(places, *VALIDITY)
    flagged_places = _flag_redundant_places(places, validity_cols)
    words = flagged_places.select(
        "place_no", *validity_cols, "spare", explode("weights").alias("slot", "weight")
    )
    postings = staged(words.withColumn("band", _band(col("weight"))))
    # A slot's overall top postings are a subset of its per-run top postings.
    list_key = ["slot", *validity_cols[:1]]
    band_sizes = staged(
        postings.groupBy(*list_key, "band").agg(count("*").alias("size"))
    )
    top_postings = staged(
        _top_postings(_top_bands(postings, band_sizes, list_key), list_key)
    )
    top_by_slot = _top_postings(top_postings, ["slot"]).groupBy("slot")
    leaders = top_by_slot.agg(
        F.max("weight").alias("top_weight"), collect_list("place_no").alias("leaders")
    )
    return WordIndex(
        places,
        postings.orderBy(_storage_sort_key()),
        band_sizes.groupBy("slot", "band").agg(F.sum("size").alias("size")),
        leaders.join(
            band_sizes.groupBy("slot").agg(F.sum("size").alias("size")), "slot"
        ),
        (
            top_postings.select("slot", col(VALIDITY[0]).alias(AS_OF), "place_no")
            if validity_cols
            else None
        ),
    )


def _flag_redundant_places(places: DataFrame, validity_cols: list[str]) -> DataFrame:
    """Add the ``spare`` flag.

    Term lists are shuffled and compared only when more than ``TOP_POSTINGS_PER_LIST`` places share a hash.
    """
    words = map_entries("weights")
    hashed = places.withColumn("words_hash", xxhash64(words, *validity_cols))
    frequent_hashes = (
        hashed.groupBy("words_hash")
        .agg((count("*") > TOP_POSTINGS_PER_LIST).alias("crowded"))
        .filter("crowded")
    )
    flagged = hashed.join(broadcast_if_small(frequent_hashes), "words_hash", "left")
    duplicates = flagged.filter("crowded").withColumn("words", words)
    top_duplicates = top_per_group(
        duplicates,
        ["words_hash", "words", *validity_cols],
        PLACE_KEY,
        TOP_POSTINGS_PER_LIST,
    ).select("place_no", "ord")
    ranked = flagged.join(broadcast_if_small(top_duplicates), "place_no", "left")
    return ranked.withColumn("spare", col("crowded").isNotNull() & col("ord").isNull())


def _top_bands(postings: DataFrame, sizes: DataFrame, lists: list[str]) -> DataFrame:
    """Filter each posting list to the bands containing its top postings, to avoid sorting the rest."""
    count_above = F.sum("size").over(
        Window.partitionBy(*lists).orderBy(desc("band"))
    ) - col("size")
    top_bands = sizes.withColumn("above", count_above).filter(
        col("above") < TOP_POSTINGS_PER_LIST
    )
    cutoffs = top_bands.groupBy(xxhash64(*lists).alias("list_no")).agg(
        F.min("band").alias("lowest_band")
    )
    postings_with_cutoff = postings.withColumn("list_no", xxhash64(*lists)).join(
        broadcast_if_small(cutoffs), "list_no"
    )
    return postings_with_cutoff.filter(col("band") >= col("lowest_band")).select(
        *lists, "weight", "place_no"
    )


def _top_postings(postings: DataFrame, lists: list[str]) -> DataFrame:
    return top_per_group(
        postings, lists, [desc("weight"), "place_no"], TOP_POSTINGS_PER_LIST
    )


def _storage_sort_key() -> Column:
    """Pack slot, band and the high bits of ``place_no`` into one long, so sorting avoids row comparisons."""
    band_no = col("slot").cast("long") * (_NUM_BANDS + 1) + col("band")
    return shiftleft(band_no, 16) + shiftrightunsigned("place_no", 48)


def search_words(searches: DataFrame, index: WordIndex, keep: int = 5) -> DataFrame:
    """Join each search to its top places, adding ``ord``, the place key and a positive ``score``.

    The result matches ``text_search.search_places``. Each distinct ``query_text`` is searched once,
    and empty queries return no rows.
    """
    searches = searches.filter(col("query_text") != "")
    queries = weighted_queries(searches)
    top_matches = _score_top_k(
        find_candidates(queries, index, keep), queries, index, keep
    ).drop("query_no")
    join_keys = {
        name: col(name) for name in _existing_columns(searches, "query_text", AS_OF)
    }
    return join_lookup(searches, top_matches, join_keys).filter(col("ord").isNotNull())


def search_word_history(
    searches: DataFrame, index: WordIndex, runs: DataFrame, keep: int = 5
) -> DataFrame:
    """Like ``search_words``, but as of the latest run at or before each search's ``asked_at``.

    Adds that ``run_ts`` and each hit's stored ``pois`` and ``text``. The hits match those of
    ``text_search.search_history``, so searches before the first run return no rows.
    """
    results = search_words(with_last_run(searches, runs), index, keep)
    version_key = [*PLACE_KEY, *VALIDITY]
    payloads = index.places.select(*version_key, "pois", "text")
    return join_lookup(
        results, payloads, {name: col(name) for name in version_key}
    ).drop(AS_OF, *VALIDITY)


def weighted_queries(searches: DataFrame) -> DataFrame:
    """Deduplicate on ``query_text`` (and ``AS_OF`` if present), adding ``query_no`` and weighted ``words``."""
    distinct_queries = searches.select(
        _existing_columns(searches, "query_text", AS_OF)
    ).distinct()
    weighted = with_word_weights(distinct_queries, col("query_text"), QUERY_PREFIX)
    queries = weighted.withColumn("query_no", monotonically_increasing_id())
    return staged(queries.withColumnRenamed("weights", "words"))


def find_candidates(queries: DataFrame, index: WordIndex, keep: int) -> DataFrame:
    """Return the (``query_no``, ``place_no``) pairs that could rank in a query's top ``keep``."""
    as_of_cols = _existing_columns(queries, AS_OF)
    # Safe to broadcast: index.leaders has one row of bounded size per slot.
    query_terms = queries.select("query_no", *as_of_cols, inline("words")).join(
        broadcast(index.leaders), "slot"
    )
    seed_pairs = query_terms.select("query_no", explode("leaders").alias("place_no"))
    if as_of_cols:
        seed_pairs = seed_pairs.union(
            query_terms.join(index.run_leaders, ["slot", AS_OF]).select(
                *seed_pairs.columns
            )
        )
    seed_matches = _score_top_k(seed_pairs, queries, index, keep)
    kth_matches = seed_matches.filter(col("ord") == keep)
    score_thresholds = kth_matches.select(
        "query_no", (col("score") - 2 * _SCORE_STEP).alias("to_beat")
    )

    weight_thresholds, metrics = stage_with_metrics(
        _with_weight_thresholds(query_terms.join(score_thresholds, "query_no", "left")),
        slots=collect_set("slot"),
    )
    tiers = explode(
        sequence(_tier(_band(col("floor"))), _tier(_band(col("top_weight"))))
    )
    probes = weight_thresholds.withColumn("tier", tiers)
    postings = index.postings.filter(
        col("slot").isin(list(metrics["slots"]))
        & (~col("spare") | (keep > TOP_POSTINGS_PER_LIST))
    )

    def bound_query_weight(mask: str) -> Column:
        """Return an upper bound on the query's total weight for the terms in the given place mask."""
        overlap_count = sum(
            bit_count(col(f"asked_{part}").bitwiseAND(col(f"{mask}_{part}")))
            for part in range(_NUM_MASKS)
        )
        return overlap_count * col("lightest") + col("excess")

    weight = col("weight")
    base_weight = least("base", "weight")
    upper_bound = base_weight * bound_query_weight("held") + (
        weight - base_weight
    ) * bound_query_weight("heavy")
    pairs = _filter_valid_at_query_time(_join_postings_tiled(probes, postings, index))
    return pairs.filter(
        (weight >= col("floor")) & (upper_bound >= col("to_beat"))
    ).select("query_no", "place_no")


def _with_weight_thresholds(words: DataFrame) -> DataFrame:
    """Compute ``floor``, the minimum posting weight to read, per query term and ``is_heavy`` value.

    A place is retrieved through its top-weighted shared term. If all shared terms have the place's
    minimum weight, the rarest is enough, so terms that occur in every place are cheap.
    """
    query_window = Window.partitionBy("query_no")
    weight = col("weight")
    score_threshold = greatest(zeroifnull("to_beat"), lit(0.0))
    total_weight = F.sum(weight).over(query_window)
    min_weight = F.min(weight).over(query_window)
    cumulative_weight = F.sum(weight).over(query_window.orderBy(desc("size"), "slot"))
    term_bounds = words.select(
        *_existing_columns(words, "query_no", AS_OF, "slot", "top_weight"),
        *(
            _slot_mask(col("slot"), part).over(query_window).alias(f"asked_{part}")
            for part in range(_NUM_MASKS)
        ),
        score_threshold.alias("to_beat"),
        min_weight.alias("lightest"),
        (total_weight - min_weight * count("*").over(query_window)).alias("excess"),
        create_map(
            lit(True),
            score_threshold / total_weight,
            lit(False),
            score_threshold / cumulative_weight,
        ).alias("floors"),
    )
    weight_thresholds = term_bounds.select(
        "*", explode("floors").alias("is_heavy", "floor")
    ).drop("floors")
    return weight_thresholds.filter(col("top_weight") >= col("floor"))


def _join_postings_tiled(
    probes: DataFrame, postings: DataFrame, index: WordIndex
) -> DataFrame:
    """Join probes to postings on ``slot``, ``tier`` and ``is_heavy``, adding the ``_build_place_masks`` columns."""
    join_keys = ["slot", "tier"]
    tier = _tier(col("band"))
    probe_blocks = probes.groupBy(*join_keys).agg(
        tiles.block_count(count("*"), _TILE_ROWS).alias("left_blocks")
    )
    bands = index.bands.withColumn("tier", tier)
    posting_blocks = bands.groupBy(*join_keys).agg(
        tiles.block_count(F.sum("size"), _TILE_ROWS).alias("right_blocks")
    )
    # Safe to broadcast: one row per slot and tier, and both are bounded.
    layout = broadcast(probe_blocks.join(posting_blocks, join_keys))
    probed_postings = (
        postings.withColumn("tier", tier)
        .join(layout, join_keys)
        .join(_build_place_masks(index.places), "place_no")
    )
    tile_key = [*join_keys, "is_heavy", *tiles.TILE]
    left = tiles.assign_left_tiles(probes.join(layout, join_keys), col("query_no"))
    right = tiles.assign_right_tiles(
        probed_postings.withColumn("is_heavy", col("weight") > col("least")),
        col("place_no"),
    )
    return repartition_by(left, *tile_key).join(
        repartition_by(right, *tile_key).hint("merge"), tile_key
    )


def _build_place_masks(places: DataFrame) -> DataFrame:
    """Build bitmasks per ``place_no``: ``held`` for all its slots, ``heavy`` for those above its minimum weight.

    ``base`` is that minimum. On a ``place_no`` collision, ``base`` is the largest minimum and ``least`` the smallest.
    """
    places_with_base = places.withColumn("base", array_min(map_values("weights")))
    words = places_with_base.select(
        "place_no", "base", explode("weights").alias("slot", "weight")
    )
    slots = {
        "held": col("slot"),
        "heavy": when(col("weight") > col("base"), col("slot")),
    }
    masks = (
        _slot_mask(slot, part).alias(f"{name}_{part}")
        for name, slot in slots.items()
        for part in range(_NUM_MASKS)
    )
    return words.groupBy("place_no").agg(
        F.max("base").alias("base"), F.min("base").alias("least"), *masks
    )


def _slot_mask(slot: Column, part: int) -> Column:
    """Aggregate the ``slot`` values where ``slot // 64 == part`` into a 64-bit mask."""
    bit = call_function("shiftleft", lit(1).cast("long"), slot % 64)
    return bit_or(when(shiftright(slot, 6) == part, bit).otherwise(0))


def _tier(band: Column) -> Column:
    """Map a band to a log-scale tier (four per doubling), so sparse high-weight bands are joined together."""
    return floor(4 * log2(band + 1)).cast("int")


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def _filter_valid_at_query_time(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose version was valid at the query's ``AS_OF``. No-op without that column."""
    valid_from, valid_until = map(col, VALIDITY)
    return (
        pairs.filter((valid_from <= col(AS_OF)) & (col(AS_OF) < valid_until))
        if AS_OF in pairs.columns
        else pairs
    )


def _band(weight: Column) -> Column:
    return floor(weight * _NUM_BANDS).cast("int")


def _score_top_k(
    pairs: DataFrame, queries: DataFrame, index: WordIndex, keep: int
) -> DataFrame:
    """Compute exact scores for query-place pairs and return the top ``keep`` per query."""

    def add_term_score(acc: Column, term: Column) -> Column:
        return acc + term["weight"] * coalesce(
            try_element_at("weights", term["slot"]), lit(0.0)
        )

    candidates = join_lookup(
        pairs.distinct().join(queries, "query_no"),
        index.places,
        {"place_no": col("place_no")},
    )
    score = aggregate("words", lit(0.0), add_term_score)
    time_cols = _existing_columns(candidates, AS_OF, *VALIDITY)
    scored = _filter_valid_at_query_time(candidates).select(
        "query_no", "query_text", *PLACE_KEY, *time_cols, score.alias("score")
    )
    return top_per_group(
        scored,
        ["query_no"],
        [rint(col("score") / _SCORE_STEP).desc(), *PLACE_KEY],
        keep,
    )
