"""An inverted index stratified by document length.

BM25 depends on document length only through an integer normaliser m. Documents with the same m form
a *stratum*, and a term's postings in a stratum are grouped by term frequency tf. All documents in a
group have the same impact (score contribution), and a term's first group in a stratum has the highest.

The index is split into *shards* of consecutive documents. Each is inverted within its input partition, so
building needs no shuffle, and neither a frequent term nor a common length produces an oversized row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_extract_all, translate

from waycairn.llm.batches import (
    arrow_schema,
    to_list_array,
    run_starts,
    slice_by_size,
    split_words,
)
from waycairn.llm.corpus import prepare_texts
from waycairn.operators.relational import MAX_BROADCAST_BYTES, stage_and_estimate_size
from waycairn.sources.scratch import staged

SHARD_BYTES = 16 << 20

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_POSTINGS_SCHEMA = "shard long, term string, df long, m array<long>, tf array<int>, size array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    Attributes:
        saturation: 10 * k1. Higher values make term frequency saturate more slowly.
        length_share: 100 * b. Set to 0 to disable document length normalisation.
    """

    saturation: int = 12
    length_share: int = 25

    def normalisers(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the normaliser m for each document length. The average length gives 100."""
        scaled = lengths.astype(object) * (self.length_share * n_docs) // n_terms
        return 100 - self.length_share + scaled.astype(np.int64)

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return the score contributions of a term with weight 1, each below one million."""
        return 10**9 * tf // (1000 * tf + self.saturation * m)


@dataclass(frozen=True)
class LexicalIndex:
    """The ``postings`` of a corpus in which ``n_docs`` documents contain at least one term.

    Each row is the posting list of one term in one shard, with ``df`` documents. ``m``, ``tf`` and ``size`` describe
    its groups, sorted by m ascending and tf descending, and ``doc_ids`` lists their documents in that order.
    """

    postings: DataFrame
    n_docs: int
    scoring: Bm25


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms, lowercasing only A to Z."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(_TERM_PATTERN), 0
    )


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    needed: DataFrame | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> LexicalIndex:
    """Index the full text of every document and stage the postings in the shared directory.

    If ``needed`` lists the ``term`` values that will be queried and is small enough to broadcast,
    postings for other terms are not stored. Document lengths always include all terms.

    A null text has no terms, and a document without terms is not counted. Rows with a null id are
    dropped, duplicate ids resolve to the minimum text, and other columns are ignored. Empty input
    returns an empty index. A very long text is not split, so its shard grows accordingly.
    """
    texts = prepare_texts(docs)
    schema = arrow_schema(_POSTINGS_SCHEMA)
    partial_stats = texts.select("text").mapInArrow(
        _compute_corpus_stats, "n_docs long, n_terms long"
    )
    n_docs, n_terms = (total or 0 for total in partial_stats.groupBy().sum().first())
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        None if needed is None else _collect_if_broadcastable(needed)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slice_by_size(batch, "text", shard_bytes):
                terms, doc_indices = _extract_terms_arrow(shard["text"])
                if len(terms):
                    m = scoring.normalisers(np.bincount(doc_indices), n_docs, n_terms)
                    columns = _build_postings(
                        terms,
                        doc_indices,
                        shard["doc_id"].to_numpy(),
                        m,
                        vocabulary.value,
                    )
                    yield pa.record_batch(columns, names=schema.names).cast(schema)

    return LexicalIndex(
        staged(texts.mapInArrow(index_partition, _POSTINGS_SCHEMA)), n_docs, scoring
    )


def _collect_if_broadcastable(needed: DataFrame) -> pa.Array | None:
    terms, size_bytes = stage_and_estimate_size(needed.select("term").distinct())
    return (
        terms.toArrow()["term"].combine_chunks()
        if size_bytes <= MAX_BROADCAST_BYTES
        else None
    )


def _extract_terms_arrow(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like ``extract_terms``, returning a flat array of terms and the index of each term's source text."""
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, translated])
    )


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch, "text", 1 << 20):
            _, doc_indices = _extract_terms_arrow(chunk["text"])
            yield pa.record_batch(
                {
                    "n_docs": [len(run_starts(doc_indices))],
                    "n_terms": [len(doc_indices)],
                }
            )


def _build_postings(
    terms: pa.Array,
    doc_indices: np.ndarray,
    doc_ids: np.ndarray,
    m: np.ndarray,
    vocabulary: pa.Array | None,
) -> list:
    """Build the postings columns for one shard. The shard id is the id of its first document."""
    if vocabulary is not None:
        in_vocabulary = pc.is_in(terms, vocabulary)
        terms = terms.filter(in_vocabulary)
        doc_indices = doc_indices[in_vocabulary.to_numpy(zero_copy_only=False)]
    encoded_terms = terms.dictionary_encode()
    term_doc_keys, tf = np.unique(
        encoded_terms.indices.to_numpy().astype(np.int64) * len(doc_ids) + doc_indices,
        return_counts=True,
    )
    posting_terms, posting_docs = np.divmod(term_doc_keys, len(doc_ids))
    order = np.lexsort((-tf, m[posting_docs], posting_terms))
    posting_docs, tf = posting_docs[order], tf[order]

    list_starts = run_starts(posting_terms)
    group_starts = run_starts(posting_terms, m[posting_docs], tf)
    group_columns = (
        m[posting_docs[group_starts]],
        tf[group_starts],
        np.diff(group_starts, append=len(posting_docs)),
    )
    return [
        np.full(len(list_starts), doc_ids[0]),
        encoded_terms.dictionary,
        np.diff(list_starts, append=len(posting_docs)),
        *(
            to_list_array(values, run_starts(posting_terms[group_starts]))
            for values in group_columns
        ),
        to_list_array(doc_ids[posting_docs], list_starts),
    ]
