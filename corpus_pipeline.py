"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. Every stage except the last preserves its input columns.

All stages accept an empty DataFrame. Filters operate on ``doc_id``: rows with the same ID are kept or dropped
together based on their minimum text value, and rows with a null ID pass through until packing drops them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from waycairn.llm.corpus import read_table, exclude_documents
from waycairn.llm.decontamination import find_benchmark_matches
from waycairn.llm.near_dedup import find_near_duplicates
from waycairn.llm.packing import pack_sequences
from waycairn.llm.quality import fit_quality_model, score_quality
from waycairn.llm.queries import SEQUENCE_TOKENS, training_vocabulary
from waycairn.llm.secret_scan import with_secrets_redacted
from waycairn.session import build_session
from waycairn.sources.scratch import with_staging_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if there are no labels."""
    scores = score_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return exclude_documents(docs, scores.filter(col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are not clustered and are kept."""
    return exclude_documents(docs, find_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null texts never match."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping every document. Recompute ``n_chars`` if the column exists."""
    redacted = with_secrets_redacted(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token IDs and ``doc_ids``. Null text is treated as empty."""
    return pack_sequences(docs, training_vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


@with_staging_cleanup
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in the shared directory."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = with_staging_cleanup(stage)(spark, docs, sf_dir)
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("destination", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.corpus).write.parquet(
        args.destination
    )


if __name__ == "__main__":
    main()
