"""L2-normalized embeddings for place documents and search queries.

The default encoder uses feature hashing to map words to slots. It is lexical, needs no model and runs
in the JVM. A custom model can replace it, with the same prefixes and normalization.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    lit,
    lower,
    md5,
    pandas_udf,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from waycairn.functions.text import empty_if_null
from waycairn.operators.relational import with_computed

DIMENSIONS = 768

# Task prefixes that tell a retrieval model whether a text is a document or a query.
DOCUMENT_PREFIX = "search_document: "
QUERY_PREFIX = "search_query: "

# Called once per task to load a model; the model maps a batch of texts to one vector each.
EncoderLoader = Callable[[], Callable[[Sequence[str]], np.ndarray]]

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def with_word_weights(
    df: DataFrame, text: Column, prefix: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add ``weights``: the default encoder's sparse vector as ``(slot, weight)`` entries, sorted by slot.

    Term frequencies come from sorting and run-length encoding each row's slots, which avoids a shuffle.
    """
    words = regexp_extract_all(lower(_add_prefix(text, prefix)), lit(_WORD_PATTERN), 0)
    slots = col("word_slots")
    run_ends = col("run_ends")
    counts = col("slot_counts")

    def hash_to_slot(word: Column) -> Column:
        return (
            conv(substring(md5(word), 1, 8), 16, 10).cast("bigint") % dimensions
        ).cast("int")

    def run_end(slot: Column, index: Column) -> Column:
        return when(~slot.eqNullSafe(get(slots, index + 1)), index)

    def run_length(end: Column, run_index: Column) -> Column:
        return (end - coalesce(get(run_ends, run_index - 1), lit(-1))).cast("double")

    def build_entry(end: Column, count: Column) -> Column:
        return struct(
            slots[end].alias("slot"), (count / col("count_norm")).alias("weight")
        )

    intermediate_columns = {
        "word_slots": sort_array(transform(words, hash_to_slot)),
        "run_ends": array_compact(transform(slots, run_end)),
        "slot_counts": transform(run_ends, run_length),
        "count_norm": sqrt(aggregate(counts, lit(0.0), lambda acc, n: acc + n * n)),
    }
    for name, expression in intermediate_columns.items():
        df = with_computed(df, name, expression)
    return df.withColumn("weights", zip_with(run_ends, counts, build_entry)).drop(
        *intermediate_columns
    )


def embed(
    df: DataFrame,
    text: Column,
    prefix: str,
    encoder: EncoderLoader | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Add ``vector``: the L2-normalized embedding of the full ``prefix + text``."""
    if encoder is not None:
        return df.withColumn(
            "vector", _model_udf(encoder, dimensions)(_add_prefix(text, prefix))
        )
    weighted_df = with_word_weights(df, text, prefix, dimensions)
    entries = col("entries")

    def left_pad_weight(entry: Column, index: Column) -> Column:
        gap = entry["slot"] - coalesce(get(entries, index - 1)["slot"] + 1, lit(0))
        return concat(array_repeat(lit(0.0), gap), array(entry["weight"]))

    filled_length = coalesce(try_element_at(entries, lit(-1))["slot"] + 1, lit(0))
    dense_vector = concat(
        flatten(transform(entries, left_pad_weight)),
        array_repeat(lit(0.0), dimensions - filled_length),
    )
    return (
        with_computed(weighted_df, "entries", col("weights"))
        .withColumn("vector", dense_vector)
        .drop("weights", "entries")
    )


def _add_prefix(text: Column, prefix: str) -> Column:
    return concat(lit(prefix), empty_if_null(text))


def _model_udf(encoder: EncoderLoader, dimensions: int):
    @pandas_udf("array<double>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder()
        for texts in batches:
            vectors = np.asarray(model(texts.tolist()), dtype=np.float64)
            if vectors.shape != (len(texts), dimensions):
                raise ValueError(
                    f"expected {dimensions} numbers per text, got shape {vectors.shape}"
                )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pd.Series(list(vectors / np.where(norms > 0, norms, 1.0)))

    return encode
