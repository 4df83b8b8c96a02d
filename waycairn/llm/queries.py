"""Queries that run each operator with its production settings on the full input table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    length,
    regexp_replace,
    sha2,
    trim,
    when,
    zeroifnull,
)

from waycairn.llm.corpus import read_table
from waycairn.llm.curriculum import MixBudget, round_robin_schedules, plan_mix
from waycairn.llm.decontamination import MatchConfig, find_benchmark_matches
from waycairn.llm.embedding_dedup import RangeJoinConfig, find_embedding_duplicates
from waycairn.llm.html_text import extract_main_text
from waycairn.llm.lexical_search import rank_documents
from waycairn.llm.near_dedup import SimilarityConfig, find_near_duplicates
from waycairn.llm.packing import chunk_documents, assign_to_sequences
from waycairn.llm.quality import fit_quality_model, score_quality
from waycairn.llm.substring_dedup import remove_duplicate_passages
from waycairn.llm.tokens import Vocabulary, tokenize_documents
from waycairn.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_HOST_RULES,
    Rule,
    classify_urls,
    create_rule_table,
)
from waycairn.operators.relational import join_lookup

SEQUENCE_TOKENS = 4096
# Site-level allow and block rules for the crawl.
SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Source weights at the start, middle and end of training (means of 5, 2 and 1). The mix gets more uniform over time.
SOURCE_SCHEDULES = ((6, 5.25, 3.5), (1.5, 2, 2.5), (0.5, 0.75, 2))


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the vocabulary used for sequence packing. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(directory, "word_bpe_49k.json"), end_id=2, by_words=True
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's links and duplicate group within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), RangeJoinConfig(threshold=0.98)
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    tokenized = tokenize_documents(
        read_table(spark, data_dir, "documents"), training_vocabulary()
    )
    chunks = chunk_documents(tokenized, SEQUENCE_TOKENS)
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_to_sequences(checksummed, SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full, partial or edited leaks: pairs where a document has at least half of an item's three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(
        docs, items, MatchConfig(shingle_words=3, threshold=0.5)
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site ``rule``, then by a blocked-host ``pattern``. Unmatched pages are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, SITE_RULES + BLOCKED_HOST_RULES),
    )
    is_site_rule = col("priority") >= 0
    return classified.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows, and hash the remaining words."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        keep=20,
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training offset in a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(
        docs,
        round_robin_schedules(*SOURCE_SCHEDULES),
        MixBudget(share=1.0, max_epochs=3),
    )
    doc_totals = mix.order.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.min("offset").alias("first_offset")
    )
    return (
        join_lookup(mix.documents, mix.sources, {"source": col("source")})
        .join(doc_totals, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "first_offset",
        )
    )
