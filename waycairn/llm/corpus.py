"""Read training corpus tables and apply the null and duplicate handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from waycairn.functions.text import empty_if_null
from waycairn.operators.relational import broadcast_if_small, first_per_group, spread


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by all columns ascending (nulls last).

    Ids are nearly always unique. Uniqueness is checked on the id column alone, so wide rows are shuffled
    only when there are duplicates.
    """
    valid_df = df.filter(col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().filter(col("count") > 1).isEmpty():
        return valid_df
    return first_per_group(
        valid_df, [id_column], [asc_nulls_last(name) for name in valid_df.columns]
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``doc_id, text`` by id, distribute it across cores, and replace null text with an empty string."""
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    return spread(texts).withColumn("text", empty_if_null(col("text")))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, leaving the remaining rows unchanged."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
