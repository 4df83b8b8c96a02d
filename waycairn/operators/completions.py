"""Batch LLM completions, with fallback from one model to the next.

Models are only used to phrase text and parse descriptions. Equipment and risk flags never depend on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, sha2, to_json

from waycairn.operators.relational import join_lookup
from waycairn.sources.scratch import staged

# Takes an instruction and input text, and returns the reply or raises. Runs on executors.
Model = Callable[[str, str], str]

CONCURRENT_CALLS = 16


def with_completion(
    df: DataFrame,
    instruction: Column,
    text: Column,
    models: Mapping[str, Model],
    concurrent_calls: int = CONCURRENT_CALLS,
) -> DataFrame:
    """Add the ``reply`` and ``model`` name from the first of ``models`` that succeeds.

    If all models fail, both are null and ``failure`` holds the errors. Prompts are deduplicated, and
    replies are materialized before use so that downstream retries do not repeat paid model calls.
    """

    def complete_with_fallback(
        instruction: str, text: str
    ) -> tuple[str | None, str | None, str | None]:
        failures = []
        for name, model in models.items():
            try:
                return model(instruction, text).strip(), name, None
            except Exception as error:
                failures.append(f"{name}: {error}")
        return None, None, "; ".join(failures)

    def complete_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reply, model, failure = zip(
                *map(complete_with_fallback, batch["instruction"], batch["text"])
            )
            yield batch[["prompt_id"]].assign(reply=reply, model=model, failure=failure)

    prompt_id = sha2(to_json(array(instruction, text)), 256)
    replies = (
        df.select(
            prompt_id.alias("prompt_id"),
            instruction.alias("instruction"),
            text.alias("text"),
        )
        .distinct()
        .repartition(concurrent_calls)
        .mapInPandas(
            complete_batches,
            "prompt_id string, reply string, model string, failure string",
        )
    )
    return join_lookup(df, staged(replies), {"prompt_id": prompt_id})
