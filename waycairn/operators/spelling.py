"""Fuzzy matching of place names, tolerant of typos, missing accents and punctuation.

One edit changes at most three of a string's trigrams and shifts the others by at most one position. At least
one of any 3k + 1 trigrams therefore survives k edits, so only the 3k + 1 rarest are looked up.
Candidate names are filtered by length, trigram position and number of missing trigrams before the edit
distance is computed. All of this runs inside the join, so only true matches are shuffled.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    asc_nulls_first,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    expr,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    trim,
)

from waycairn.functions.arrays import index_range
from waycairn.operators.relational import (
    first_per_group,
    join_lookup,
    salted_join,
    top_per_group,
    with_computed,
)
from waycairn.sources.scratch import staged

MAX_EDITS = 2
# Number of query characters required for each allowed edit.
LETTERS_PER_EDIT = 3

_NGRAM_SIZE = 3
# The padding character never appears in normalized text.
_PADDING = "#" * (_NGRAM_SIZE - 1)
# Lookup trigrams are selected from this many leading trigrams. Any selection finds every match.
_CHOICE = 64


def folded(text: Column) -> Column:
    """Normalize text: lowercase it, strip accents, and separate alphanumeric tokens with single spaces."""

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(normalize_nfd(lower(text)), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate ``feature_id, name, lat, lon, importance`` rows by ``spelling``, the normalized name."""
    normalized = with_computed(entries, "spelling", folded(col("name"))).filter(
        col("spelling") != ""
    )
    return deduplicate_by_spelling(
        normalized.select("spelling", "feature_id", "lat", "lon", "importance")
    )


def deduplicate_by_spelling(entries: DataFrame) -> DataFrame:
    """Keep the entry with the highest importance for each spelling, breaking ties by lowest id."""
    return first_per_group(entries, ["spelling"], _entry_sort_order())


def build_trigram_postings(entries: DataFrame, max_edits: int) -> DataFrame:
    """Build an inverted index of ``spelling`` values, keyed by ``length`` and each searchable ``gram``."""
    postings = _with_trigrams(
        entries.select("spelling"), "spelling", _CHOICE + max_edits
    )
    return postings.withColumn("length", length("spelling"))


def posting_list_sizes(postings: DataFrame) -> DataFrame:
    """Return the posting list ``size`` for each ``gram`` and ``length``."""
    return postings.groupBy("gram", "length").agg(count("*").alias("size"))


class NameSearch(ABC):
    """Base class for fuzzy gazetteer search. Subclasses provide the entries and posting lists."""

    max_edits = MAX_EDITS

    @abstractmethod
    def entries_for(self, spellings: DataFrame) -> DataFrame:
        """Return the best entry for every known ``spelling`` in ``spellings``. May include other entries."""

    @abstractmethod
    def postings_for(self, grams: DataFrame) -> DataFrame:
        """Return all postings for every ``gram`` in ``grams``. May include other postings."""

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return the stored ``posting_list_sizes``."""

    def locate(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add the best match as ``output_col``, a struct of ``feature_id``, ``edits``, ``lat`` and ``lon``.

        Matches rank by fewest edits, then highest importance, then lowest id. Unmatched text, or text without
        letters or digits, gets nulls and (0, 0). Queries are deduplicated after normalization.
        """
        df = staged(df.withColumn("typed", folded(text)))
        queries = df.select("typed").filter(col("typed") != "").distinct()
        is_exact_match = col("typed") == col("spelling")
        entries = self.entries_for(queries.toDF("spelling"))
        exact = queries.join(entries, is_exact_match).withColumn("edits", lit(0))
        fuzzy = staged(
            self.within_edits(
                staged(queries.join(entries, is_exact_match, "left_anti"))
            )
        )
        fuzzy = join_lookup(
            fuzzy, self.entries_for(fuzzy), {"spelling": col("spelling")}
        ).dropna(subset="feature_id")
        best_matches = exact.unionByName(
            first_per_group(fuzzy, ["typed"], ["edits", *_entry_sort_order()])
        )

        matches = best_matches.select(
            "typed", struct("feature_id", "edits", "lat", "lon").alias(output_col)
        )
        no_match = expr(
            "named_struct('feature_id', NULL, 'edits', NULL, 'lat', 0D, 'lon', 0D)"
        )
        return (
            join_lookup(df, matches, {"typed": col("typed")})
            .withColumn(output_col, coalesce(output_col, no_match))
            .drop("typed")
        )

    def within_edits(self, queries: DataFrame) -> DataFrame:
        """Return every ``spelling`` within the allowed ``edits`` of each distinct, normalized query in ``typed``."""
        allowed_edits = least(
            floor(length("typed") / LETTERS_PER_EDIT), lit(self.max_edits)
        ).cast("int")
        sizes = self.sizes()
        frequencies = sizes.groupBy("gram").agg(F.sum("size").alias("frequency"))
        grams = join_lookup(
            _with_trigrams(queries, "typed", _CHOICE),
            frequencies,
            {"gram": col("gram")},
        )
        rarest_grams = top_per_group(
            grams,
            ["typed"],
            [asc_nulls_first("frequency"), "at"],
            _NGRAM_SIZE * self.max_edits + 1,
        )
        probes = rarest_grams.filter(
            (col("ord") <= _NGRAM_SIZE * allowed_edits + 1)
            & col("frequency").isNotNull()
        ).select(
            "typed",
            "gram",
            allowed_edits.alias("allowed"),
            col("at").alias("typed_at"),
            col("gram_bits").alias("typed_bits"),
            explode(sequence(-allowed_edits, allowed_edits)).alias("longer_by"),
        )
        probes = staged(probes.withColumn("length", length("typed") + col("longer_by")))
        pairs = salted_join(
            self.postings_for(probes),
            probes,
            ["gram", "length"],
            spread_by="spelling",
            sizes=sizes,
        )

        shift = col("at") - col("typed_at")
        can_align = F.abs(shift) + F.abs(col("longer_by") - shift) <= col("allowed")
        missing_gram_count = bit_count(
            col("typed_bits").bitwiseAND(bitwise_not("gram_bits"))
        )
        candidates = pairs.filter(
            can_align & (missing_gram_count <= _NGRAM_SIZE * col("allowed"))
        )
        scored = with_computed(
            candidates, "edits", levenshtein("typed", "spelling", self.max_edits)
        )
        matches = scored.filter(col("edits").between(0, col("allowed")))
        return matches.select("typed", "spelling", "edits").distinct()


class NameIndex(NameSearch):
    """A staged gazetteer index of ``feature_id, name, lat, lon, importance``. Each search does a full scan."""

    def __init__(self, entries: DataFrame, max_edits: int = MAX_EDITS):
        self.max_edits = max_edits
        self._entries = staged(normalize_entries(entries))
        self._postings = build_trigram_postings(self._entries, max_edits)
        self._sizes = staged(posting_list_sizes(self._postings))

    def entries_for(self, spellings: DataFrame) -> DataFrame:
        return self._entries

    def postings_for(self, grams: DataFrame) -> DataFrame:
        return self._postings

    def sizes(self) -> DataFrame:
        return self._sizes


def _entry_sort_order() -> list[Column]:
    return [desc_nulls_last("importance"), asc("feature_id")]


def _with_trigrams(df: DataFrame, text_col: str, max_grams: int) -> DataFrame:
    """Explode to one row per ``gram`` and its position ``at``. ``gram_bits`` is a bitmask of the text's hashed grams."""
    padded = concat(lit(_PADDING), left(text_col, lit(max_grams)), lit(_PADDING))
    positions = index_range(least(length(text_col) + len(_PADDING), lit(max_grams)))
    with_grams = with_computed(
        df,
        "grams",
        transform(positions, lambda pos: substring(padded, pos + 1, _NGRAM_SIZE)),
    )

    def set_gram_bit(bitmask: Column, gram: Column) -> Column:
        return bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(gram), lit(64)))
        )

    with_bitmask = with_computed(
        with_grams, "gram_bits", aggregate("grams", lit(0).cast("long"), set_gram_bit)
    )
    return with_bitmask.select(
        *df.columns, "gram_bits", posexplode("grams").alias("at", "gram")
    )
