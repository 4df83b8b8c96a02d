"""Find each place's top-k neighbors by exact Jaccard similarity of their point-of-interest (POI) names.

A self-join on name would be quadratic for names that many places share, so only rare names are fully
self-joined, at a bounded cost per row. Every other pair must be found through its least frequent
shared name, where only each place's *tail* matters: that name and the place's more frequent ones.
This allows three lossless optimizations:

* Places with the same tail are interchangeable except for size and name, so only the top k + 1 are
  kept as representatives.
* If a name still has many representatives, short tails are not joined pairwise. They enumerate every
  subset of names they could share and join only to the top k + 1 places for each subset.
* The matches found so far give a lower bound on a place's k-th best score. A name is skipped when
  even sharing the whole tail could not reach that bound (prefix filtering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    getbit,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waycairn.operators.relational import (
    join_lookup,
    repartition_by,
    top_per_group,
    union_all,
)
from waycairn.sources.scratch import staged, stage_with_metrics, stage_with_count

# A name is common when it occurs in more than this many places.
COMMON_NAME_THRESHOLD = 32
# Maximum number of names per place to sort in a single task.
MAX_SORTED_NAMES = 1_000_000
# Maximum number of names in a short tail, which gives at most 128 subsets containing its first name.
MAX_SHORT_TAIL_SIZE = 8

_PAIR_COLUMNS = ["place", "size", "other_place", "other_size"]


def find_similar_places(
    links: DataFrame,
    k: int = 5,
    common_places: int = COMMON_NAME_THRESHOLD,
    sorted_names: int = MAX_SORTED_NAMES,
) -> DataFrame:
    """Return top-k matches as ``place, ord, other_place, shared, jaccard`` from distinct ``place, poi`` links."""
    sizes = links.groupBy("place").agg(count("*").alias("size"))
    poi_counts = links.groupBy("poi").agg(count("*").alias("places"))
    shared_links = join_lookup(links, poi_counts, {"poi": col("poi")}).filter(
        col("places") > 1
    )
    is_common = col("places") > common_places
    entries, metrics = stage_with_metrics(
        join_lookup(shared_links, sizes, {"place": col("place")}),
        common=count_if(is_common),
    )

    rare_entries = entries.filter(~is_common)
    pairs = (
        _join_other_places(rare_entries, rare_entries)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    if metrics["common"]:
        pairs = staged(pairs)
        tails = staged(_with_tails(entries.filter(is_common), sorted_names))
        pairs = _count_shared_names(
            union_all([pairs, _find_common_name_pairs(pairs, tails, k, common_places)]),
            tails,
        )
    return _top_pairs(pairs, k).select(
        "place", "ord", "other_place", "shared", "jaccard"
    )


def _join_other_places(
    probes: DataFrame, candidates: DataFrame, on: str = "poi"
) -> DataFrame:
    candidates = candidates.select(
        on, col("place").alias("other_place"), col("size").alias("other_size")
    )
    return probes.join(candidates, on).filter(col("place") != col("other_place"))


def _jaccard(shared: Column) -> Column:
    return shared / (col("size") + col("other_size") - shared)


def _top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("jaccard", _jaccard(col("shared")))
    return top_per_group(
        scored, ["place"], [desc("jaccard"), desc("shared"), "other_place"], k
    )


def _top_distinct_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Like ``_top_pairs``, but deduplicate pairs first, keeping the highest lower bound on ``shared``."""
    return _top_pairs(
        pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")), k
    )


def _select_representatives(df: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    """Select the ``k + 1`` smallest places per group. The extra row allows for a self-match."""
    return staged(top_per_group(df, group_keys, ["size", "place"], k + 1))


def _with_tails(common_entries: DataFrame, sorted_names: int) -> DataFrame:
    """Add ``tail`` (a 128-bit digest), ``tail_size`` and ``commoner`` (more frequent names, capped to a short tail).

    A place with more than ``sorted_names`` names is not sorted in one task. Each of its tails is treated
    as unique and of maximum length, which only makes pruning more conservative.
    """
    is_oversized = col("size") > sorted_names
    by_frequency = Window.partitionBy("place", when(is_oversized, col("poi"))).orderBy(
        desc("places"), "poi"
    )
    tail_window = by_frequency.rowsBetween(Window.unboundedPreceding, 0)
    hashes = (
        xxhash64(lit(seed), "poi", when(is_oversized, col("place")))
        for seed in range(2)
    )
    return common_entries.withColumns(
        {
            "tail": struct(
                *(bit_xor(name_hash).over(tail_window) for name_hash in hashes)
            ),
            "tail_size": when(is_oversized, col("size")).otherwise(
                count("*").over(tail_window)
            ),
            "commoner": collect_list("poi").over(
                by_frequency.rowsBetween(1 - MAX_SHORT_TAIL_SIZE, -1)
            ),
        }
    )


def _find_common_name_pairs(
    rare_pairs: DataFrame, tails: DataFrame, k: int, common_places: int
) -> DataFrame:
    """Return a superset of the top-k pairs that share only common names."""
    representatives = _select_representatives(tails, ["tail", "poi"], k)
    hot_keys, hot_key_count = stage_with_count(
        representatives.groupBy("poi").count().filter(col("count") > common_places)
    )
    tails, representatives = (
        join_lookup(df, hot_keys, {"poi": col("poi")})
        for df in (tails, representatives)
    )
    use_subsets = col("count").isNotNull() & (col("tail_size") == size("commoner") + 1)
    subset_pairs = (
        [staged(_top_pairs_by_subset(tails.filter(use_subsets), k))]
        if hot_key_count
        else []
    )

    kth_pairs = _top_distinct_pairs(union_all([rare_pairs, *subset_pairs]), k).filter(
        col("ord") == k
    )
    min_scores = staged(kth_pairs.select("place", col("jaccard").alias("floor")))
    min_score = zeroifnull("floor")
    probes = join_lookup(tails, min_scores, {"place": col("place")}).filter(
        col("tail_size") / col("size") >= min_score
    )
    matches = _join_other_places(probes.filter(~use_subsets), representatives)
    matches = matches.union(
        _join_other_places(
            probes.filter(use_subsets), representatives.filter(~use_subsets)
        )
    )
    candidate_pairs = matches.filter(
        _jaccard(least("tail_size", "other_size")) >= min_score
    )
    return union_all(
        pairs.select(*_PAIR_COLUMNS) for pairs in (candidate_pairs, *subset_pairs)
    )


def _top_pairs_by_subset(short_tails: DataFrame, k: int) -> DataFrame:
    """Return each place's top-k matches among short tails. ``shared`` is the size of the largest matched subset."""
    bitmasks = explode(sequence(lit(0), F.pow(2, size("commoner")).cast("int") - 1))
    selected_names = F.filter("commoner", lambda _, bit: getbit("choice", bit) == 1)
    names = sort_array(array_append(selected_names, col("poi"))).alias("names")
    subsets = staged(
        repartition_by(short_tails, "place")
        .withColumn("choice", bitmasks)
        .select("place", "size", names)
    )
    matches = _join_other_places(
        subsets, _select_representatives(subsets, ["names"], k), on="names"
    )
    return _top_distinct_pairs(
        matches.withColumn("shared", size("names").cast("bigint")), k
    ).select(*_PAIR_COLUMNS, "shared")


def _count_shared_names(pairs: DataFrame, tails: DataFrame) -> DataFrame:
    """Deduplicate ``pairs`` and add each pair's common-name overlap to the rare-name count in ``shared``."""
    pairs = staged(pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared")))
    # Join the smaller place's names first to avoid fanning out a very large place once per pair.
    is_smaller = col("size") <= col("other_size")
    place = col("place")
    other = col("other_place")
    join_keys = {
        "smaller": when(is_smaller, place).otherwise(other),
        "larger": when(is_smaller, other).otherwise(place),
    }
    common_links = tails.select("place", "poi")
    overlaps = (
        pairs.withColumns(join_keys)
        .join(common_links.toDF("smaller", "poi"), "smaller")
        .join(common_links.toDF("larger", "poi"), ["larger", "poi"], "left_semi")
        .select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    return (
        pairs.unionByName(overlaps)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
