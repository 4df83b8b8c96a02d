"""A persistent gazetteer that accepts overlapping batches and supports fuzzy matching without a full scan.

Entries are indexed by spelling and posting lists by trigram, both with Bloom filters. A search reads the
segments for exact matches, then those for the rarest trigrams of unmatched spellings, and finally those for
the fuzzy matches. A load appends postings only for new spellings and never rewrites existing postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waycairn.operators.spelling import (
    NameSearch,
    deduplicate_by_spelling,
    posting_list_sizes,
    normalize_entries,
    build_trigram_postings,
)
from waycairn.sources.key_filters import BloomFilteredTable
from waycairn.sources.scratch import staged, stage_with_count
from waycairn.sources.warehouse import TableSpec, Warehouse

ENTRIES = TableSpec(
    "name_entry",
    "spelling string, feature_id bigint, lat double, lon double, importance double",
    key=("spelling", "feature_id"),
)
POSTINGS = TableSpec(
    "name_posting", "gram string, length int, at int, spelling string, gram_bits bigint"
)
POSTING_LIST_SIZES = TableSpec("name_list", "gram string, length int, size bigint")


class NameStore(NameSearch):
    """The place name index of a warehouse. Stored entries are immutable. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse):
        self.entries = BloomFilteredTable(warehouse, ENTRIES, by=["spelling"])
        self.postings = BloomFilteredTable(warehouse, POSTINGS, by=["gram"])
        self._lists = warehouse.table(POSTING_LIST_SIZES)

    def load(self, entries: DataFrame, load_no: int) -> int:
        """Insert the batch's top-ranked entry per spelling unless already stored, and return the number added.

        Entries are written last, so an interrupted load does not affect results and can be retried. It may leave
        duplicate postings, which searches deduplicate, and inflated list sizes, which only guide trigram selection.
        """
        incoming = staged(normalize_entries(entries))
        existing = self.entries.rows_with(incoming)
        new_entries, count = stage_with_count(
            incoming.join(existing, list(ENTRIES.key), "left_anti")
        )
        if not count:
            return 0
        postings = build_trigram_postings(
            new_entries.join(existing, "spelling", "left_anti"), self.max_edits
        )
        sizes = self.sizes().unionByName(posting_list_sizes(postings))
        self._lists.replace(
            sizes.groupBy("gram", "length").agg(F.sum("size").alias("size"))
        )
        self.postings.append(postings, load_no)
        return self.entries.append(new_entries, load_no)

    def entries_for(self, spellings: DataFrame) -> DataFrame:
        return deduplicate_by_spelling(self.entries.rows_with(spellings))

    def postings_for(self, grams: DataFrame) -> DataFrame:
        return self.postings.read(self.postings.segments_with(grams))

    def sizes(self) -> DataFrame:
        return self._lists.read()
