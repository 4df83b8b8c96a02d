"""Current and point-in-time free-text search over place embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from waycairn.functions.times import parse_utc_micros
from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.relational import join_lookup, join_marks_asof
from waycairn.operators.vectors.embeddings import QUERY_PREFIX, EncoderLoader, embed
from waycairn.operators.vectors.search import AS_OF, VALIDITY, exact_search
from waycairn.sources.key_filters import prefilter_by_keys
from waycairn.sources.scratch import staged

_MAX_INSTANT = 2**63 - 1


def search_places(
    searches: DataFrame,
    places: DataFrame,
    keep: int = 5,
    encoder: EncoderLoader | None = None,
) -> DataFrame:
    """Join each search to its top places, adding ``ord``, ``score`` and the places' non-vector columns.

    ``searches`` needs a ``query_text`` column, and ``places`` a ``vector`` from the same encoder. Query
    texts are deduplicated, so each is encoded and searched once.
    """
    return _run_text_search(searches, ["query_text"], places, PLACE_KEY, keep, encoder)


def search_history(
    searches: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    keep: int = 5,
    encoder: EncoderLoader | None = None,
) -> DataFrame:
    """Like ``search_places``, but as of the latest run at or before each search's ``asked_at``.

    ``versions`` are valid from ``refreshed_at`` until ``superseded_at``. ``runs`` lists every ``run_ts``,
    and the matched one is added to the result. Searches before the first run return no rows.
    """
    searches_with_run = with_last_run(searches, runs)
    version_key = [*PLACE_KEY, *VALIDITY]
    return _run_text_search(
        searches_with_run,
        ["query_text", AS_OF],
        with_validity(versions),
        version_key,
        keep,
        encoder,
    ).drop(AS_OF, *VALIDITY)


def with_last_run(searches: DataFrame, runs: DataFrame) -> DataFrame:
    """Stage the searches with the latest ``run_ts`` at or before their ``asked_at``.

    ``AS_OF`` holds the same timestamp in microseconds. Searches before the first run are dropped.
    """
    run_times = runs.select(
        parse_utc_micros(col("run_ts")).alias("micros"), col("run_ts").alias("mark")
    ).dropna()
    searches_with_run = join_marks_asof(
        searches, run_times, col("asked_at")
    ).withColumnRenamed("mark", "run_ts")
    return staged(
        searches_with_run.dropna(subset=["run_ts"]).withColumn(
            AS_OF, parse_utc_micros(col("run_ts"))
        )
    )


def with_validity(versions: DataFrame) -> DataFrame:
    """Add the ``VALIDITY`` columns: ``refreshed_at`` and ``superseded_at`` in epoch microseconds."""
    bounds = parse_utc_micros(col("refreshed_at")), coalesce(
        parse_utc_micros(col("superseded_at")), lit(_MAX_INSTANT)
    )
    return versions.withColumns(dict(zip(VALIDITY, bounds)))


def _run_text_search(
    searches: DataFrame,
    query_key: Sequence[str],
    places: DataFrame,
    place_key: Sequence[str],
    keep: int,
    encoder: EncoderLoader | None,
) -> DataFrame:
    searches = searches.filter(col("query_text") != "")
    queries = embed(
        searches.select(*query_key).distinct(), col("query_text"), QUERY_PREFIX, encoder
    )
    matches = exact_search(
        queries, places.select(*place_key, "vector"), place_key, keep
    )
    results = join_lookup(
        searches, matches, {name: col(name) for name in query_key}
    ).filter(col("score") > 0)
    # Payloads are large, so join them to the hits afterwards instead of carrying them through the search.
    payloads = places.drop("vector")
    if len(payloads.columns) == len(place_key):
        return results
    matched_keys = matches.filter(col("score") > 0).select(*place_key)
    return join_lookup(
        results,
        prefilter_by_keys(payloads, matched_keys),
        {name: col(name) for name in place_key},
    )
