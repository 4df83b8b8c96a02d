"""Exact top-k BM25 retrieval for batches of queries over a length-stratified index.

A *tile* pairs one index shard with one block of queries, and receives only the postings for that block's
terms. Within a tile, each query computes a score upper bound per stratum, scans strata by descending bound,
and stops early once no remaining bound reaches its current k-th score. The per-tile results are then merged.

Out of n shards, a sample of about sqrt(n) is searched first. Its merged results give each query a lower
bound (``floor``) on its k-th score. The remaining shards use that bound to prune strata, so the number of
hits to merge grows with the square root of the corpus size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit, log, pmod, xxhash64

from waycairn.llm.batches import arrow_schema, concat_ranges, run_starts
from waycairn.llm.corpus import deduplicate_by_id
from waycairn.llm.lexical_index import Bm25, LexicalIndex, build_index, extract_terms
from waycairn.operators.relational import (
    broadcast_if_small,
    join_lookup,
    repartition_by,
    top_per_group,
)
from waycairn.sources.scratch import with_staging_cleanup, staged, stage_with_count

# Target number of (query, term) pairs per block.
BLOCK_TERMS = 200_000

_TILE_KEYS = ("shard", "block")
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@with_staging_cleanup
def rank_documents(
    docs: DataFrame, queries: DataFrame, keep: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Index ``docs`` for the terms in ``queries`` and run ``search``. See ``build_index`` for document edge cases."""
    return search(
        build_index(docs, scoring, needed=_count_query_terms(queries)), queries, keep
    )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    keep: int = 20,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for each query's top ``keep`` documents with a positive score.

    Queries have an ``item_id`` and a ``text``, in which every occurrence of a term counts. Ties are broken
    by ``doc_id``. A null or empty query returns no hits, as does an empty index. Queries with a null id
    are dropped, duplicate ids resolve to the minimum text, and other columns are ignored.
    """
    query_terms, n_query_terms = stage_with_count(_count_query_terms(queries))
    n_blocks = n_query_terms // block_terms + 1
    query_terms = query_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks))
    )
    postings = index.postings.join(
        broadcast_if_small(query_terms.select("term", "block").distinct()), "term"
    )

    idf = floor(1000 * log(lit(2.0 * index.n_docs + 2) / (2 * F.sum("df") + 1)))
    term_idfs = postings.groupBy("term", "block").agg(idf.alias("rarity"))
    weighted_terms = join_lookup(
        query_terms, term_idfs, {name: col(name) for name in ("term", "block")}
    )
    weighted_terms = weighted_terms.select(
        "block", "item_id", "term", (col("count") * col("rarity")).alias("weight")
    )
    weighted_terms = staged(weighted_terms.filter(col("weight") > 0))
    tiles, n_tiles = stage_with_count(postings.select(*_TILE_KEYS).distinct())
    is_sampled = pmod(xxhash64("shard"), lit(math.isqrt(n_tiles // n_blocks) or 1)) == 0

    def search_shards(shard_filter: Column, terms: DataFrame) -> DataFrame:
        tile_queries = repartition_by(tiles.filter(shard_filter), *_TILE_KEYS).join(
            broadcast_if_small(terms), "block"
        )
        return _search_tiles(
            postings.filter(shard_filter), tile_queries, index.scoring, keep
        )

    def select_top_hits(hits: DataFrame) -> DataFrame:
        return top_per_group(hits, ["item_id"], [desc("score"), "doc_id"], keep)

    sample_hits = staged(
        select_top_hits(
            search_shards(is_sampled, weighted_terms.withColumn("floor", lit(1)))
        )
    )
    min_scores = sample_hits.filter(col("ord") == keep).select(
        "item_id", col("score").alias("floor")
    )
    remaining_hits = search_shards(
        ~is_sampled,
        weighted_terms.join(min_scores, "item_id", "left").fillna(1, "floor"),
    )
    top_hits = select_top_hits(remaining_hits.unionByName(sample_hits.drop("ord")))
    return top_hits.select("item_id", col("ord").alias("rank"), "doc_id", "score")


def _search_tiles(
    postings: DataFrame, tile_queries: DataFrame, scoring: Bm25, keep: int
) -> DataFrame:
    """Return the top ``keep`` documents per tile and query that score at least the query's ``floor``."""
    schema = arrow_schema(_HITS_SCHEMA)

    def search_tile(lists: pa.Table, terms: pa.Table) -> pa.Table:
        terms = (
            terms.append_column("list", pc.index_in(terms["term"], lists["term"]))
            .drop_null()
            .sort_by("item_id")
        )
        item_ids, list_indices, weights, min_scores = (
            terms[name].to_numpy() for name in ("item_id", "list", "weight", "floor")
        )
        tile_postings = StratifiedPostings(lists, scoring)
        hits = [schema.empty_table()]
        for query_rows in np.split(np.arange(len(item_ids)), run_starts(item_ids))[1:]:
            doc_ids, scores = tile_postings.best(
                list_indices[query_rows],
                weights[query_rows],
                keep,
                int(min_scores[query_rows[0]]),
            )
            hits.append(
                pa.table(
                    [np.full(len(scores), item_ids[query_rows[0]]), doc_ids, scores],
                    schema=schema,
                )
            )
        return pa.concat_tables(hits).combine_chunks()

    cogrouped = (
        repartition_by(postings, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(tile_queries.groupBy(*_TILE_KEYS))
    )
    return cogrouped.applyInArrow(search_tile, _HITS_SCHEMA)


def _count_query_terms(queries: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        queries.select(col("item_id").cast("long"), "text"), "item_id"
    )
    return (
        deduplicated.select(
            "item_id", explode(extract_terms(col("text"))).alias("term")
        )
        .groupBy("item_id", "term")
        .count()
    )


class StratifiedPostings:
    """A searchable in-memory subset of one shard's posting lists. ``visited`` counts the strata scored so far."""

    def __init__(self, lists: pa.Table, scoring: Bm25):
        m, tf, self._size = (
            pc.list_flatten(lists[name]).to_numpy().astype(np.int64)
            for name in ("m", "tf", "size")
        )
        self._impact = scoring.impacts(tf, m)
        self._first_posting = np.cumsum(self._size) - self._size
        self._n_groups = pc.list_value_length(lists["m"]).to_numpy()
        self._first_group = np.cumsum(self._n_groups) - self._n_groups
        self._normalisers, self._stratum = np.unique(m, return_inverse=True)
        self._gains_most = np.zeros(len(m), bool)
        self._gains_most[
            run_starts(np.repeat(np.arange(len(lists)), self._n_groups), m)
        ] = True
        docs = pc.list_flatten(lists["doc_ids"]).combine_chunks().dictionary_encode()
        self._doc = docs.indices.to_numpy()
        self._doc_ids = docs.dictionary.to_numpy()
        self.visited = 0

    def best(
        self,
        list_indices: np.ndarray,
        weights: np.ndarray,
        keep: int,
        min_score: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``keep`` documents in the given posting lists that reach ``min_score``."""
        groups = concat_ranges(
            self._first_group[list_indices], self._n_groups[list_indices]
        )
        contributions = (
            np.repeat(weights, self._n_groups[list_indices]) * self._impact[groups]
        )
        group_strata = self._stratum[groups]
        upper_bounds = np.zeros(len(self._normalisers), np.int64)
        np.add.at(upper_bounds, group_strata, contributions * self._gains_most[groups])
        scan_rank = np.argsort(np.argsort(-upper_bounds))[group_strata]

        scores = np.zeros(max(len(self._doc_ids), keep), np.int64)
        threshold = min_score
        n_scanned = 0
        while n_scanned < (
            n_candidate_strata := np.count_nonzero(upper_bounds >= threshold)
        ):
            # Grow the batch of strata geometrically to keep the number of iterations logarithmic.
            batch_end = min(4 * n_scanned + 1, n_candidate_strata)
            in_batch = (n_scanned <= scan_rank) & (scan_rank < batch_end)
            sizes = self._size[groups[in_batch]]
            np.add.at(
                scores,
                self._doc[concat_ranges(self._first_posting[groups[in_batch]], sizes)],
                np.repeat(contributions[in_batch], sizes),
            )
            threshold = max(np.partition(scores, -keep)[-keep], min_score)
            n_scanned = batch_end
        self.visited += n_scanned

        hit_indices = np.flatnonzero(scores >= threshold)
        hit_indices = hit_indices[
            np.lexsort((self._doc_ids[hit_indices], -scores[hit_indices]))[:keep]
        ]
        return self._doc_ids[hit_indices], scores[hit_indices]
