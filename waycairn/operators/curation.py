"""Transform raw API responses (bronze) into place-POI pairs (silver) and one row per place (gold)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from waycairn.functions.payloads import read_json
from waycairn.functions.text import first_non_empty, empty_if_null
from waycairn.operators.relational import first_per_group, union_all, with_computed
from waycairn.schemas import CALL_FAILED, HTTP_OK

ARTICLES = "wikipedia_geosearch"
OBSERVATIONS = "inaturalist"
OCCURRENCES = "gbif"
# Bronze sources in priority order. If several report the same POI for a place, the first takes precedence.
SOURCES = (ARTICLES, OBSERVATIONS, OCCURRENCES)
# The name of the article source in silver.
SILVER_ARTICLES = "wikipedia"

PLACE_KEY = ("place", "lat", "lon")


def article_titles(payload: Column) -> Column:
    """Extract the titles from an article search response. Missing titles become ``''``."""
    return read_json(
        payload,
        "struct<query: struct<geosearch: array<struct<title: string>>>>",
        lambda doc: transform(
            doc["query"]["geosearch"], lambda page: empty_if_null(page["title"])
        ),
    )


def observation_names(payload: Column) -> Column:
    """Extract each observation's common name, falling back to its scientific name. Skip unnamed records."""

    def extract_name(result: Column) -> Column:
        return first_non_empty(
            result["taxon"]["preferred_common_name"], result["taxon"]["name"]
        )

    return read_json(
        payload,
        "struct<results: array<struct<taxon: struct<preferred_common_name: string, name: string>>>>",
        lambda doc: array_compact(transform(doc["results"], extract_name)),
    )


def occurrence_names(payload: Column) -> Column:
    """Extract each occurrence's species, falling back to its scientific name. Skip unnamed records."""

    def extract_name(result: Column) -> Column:
        return first_non_empty(result["species"], result["scientificName"])

    return read_json(
        payload,
        "struct<results: array<struct<species: string, scientificName: string>>>",
        lambda doc: array_compact(transform(doc["results"], extract_name)),
    )


def extract_mentions(bronze: DataFrame) -> DataFrame:
    """Explode each successful response into one row per distinct ``poi``. Supports streaming DataFrames."""
    source = col("source")
    payload = col("payload")
    pois = (
        when(source == ARTICLES, article_titles(payload))
        .when(source == OBSERVATIONS, observation_names(payload))
        .otherwise(occurrence_names(payload))
    )
    return bronze.filter((col("status") == HTTP_OK) & source.isin(*SOURCES)).select(
        *PLACE_KEY, explode(array_distinct(pois)).alias("poi"), "source", "ingested_at"
    )


def curate_runs(bronze: DataFrame) -> DataFrame:
    """Build silver for incremental refreshes: one row per run, place and POI across all three sources."""
    ranked = extract_mentions(bronze).withColumn(
        "rank", array_position(lit(list(SOURCES)), col("source")).cast("int")
    )
    deduplicated = first_per_group(
        ranked, ["poi", "place", "ingested_at"], ["rank", "lat", "lon"]
    )
    source = element_at(lit([SILVER_ARTICLES, OBSERVATIONS, OCCURRENCES]), col("rank"))
    return deduplicated.select(*PLACE_KEY, "poi", source.alias("source"), "ingested_at")


def curate_articles(bronze: DataFrame) -> DataFrame:
    """Build silver for a full load: one row per place and article title, keeping the earliest run.

    Bronze rows are not filtered by status, because an error response may still have a valid payload.
    """
    titles = bronze.withColumn("poi", explode(article_titles(col("payload"))))
    deduplicated = first_per_group(
        titles, ["poi", "place"], ["ingested_at", "lat", "lon"]
    )
    return deduplicated.select(
        *PLACE_KEY, "poi", lit(SILVER_ARTICLES).alias("source"), "ingested_at"
    )


def gold_places(silver: DataFrame) -> DataFrame:
    """Collect the sorted, distinct POI names (``pois``) for each place and position."""
    return _aggregate_names(silver.select("poi", *PLACE_KEY).distinct())


def build_gold_places_with_runs(silver: DataFrame) -> DataFrame:
    """Build ``gold_places`` rows with the ``first_run`` and ``last_run`` that reported a POI for the place."""
    run_ts = col("ingested_at")
    pois = silver.groupBy("poi", *PLACE_KEY).agg(
        F.min(run_ts).alias("first"), F.max(run_ts).alias("last")
    )
    return _aggregate_names(
        pois, F.min("first").alias("first_run"), F.max("last").alias("last_run")
    )


def build_gold_history(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of gold ``pois``, valid from ``refreshed_at`` to ``superseded_at`` (null if current)."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("refreshed_at")
    return (
        silver.groupBy("poi", *PLACE_KEY)
        .agg(F.min("ingested_at").alias("refreshed_at"))
        .groupBy(*PLACE_KEY, "refreshed_at")
        .agg(collect_list("poi").alias("added"))
        .select(
            *PLACE_KEY,
            sort_array(flatten(collect_list("added").over(place_window))).alias("pois"),
            "refreshed_at",
            lead("refreshed_at").over(place_window).alias("superseded_at"),
        )
    )


def _aggregate_names(pois: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect POIs per place. The input is already deduplicated, so a hot key's task gets only the POIs it outputs."""
    return pois.groupBy(*PLACE_KEY).agg(
        sort_array(collect_list("poi")).alias("pois"), *extra_aggs
    )


def place_document() -> Column:
    """Format a gold row as a search document: ``<place>: <poi>, <poi>, ...``."""
    return concat(col("place"), lit(": "), concat_ws(", ", "pois"))


def count_new_names(silver: DataFrame, run_ts: str) -> DataFrame:
    """Count each gold row's POIs that appear only in the run at ``run_ts``, as ``new_pois``."""
    return (
        silver.groupBy("poi", *PLACE_KEY)
        .agg(bool_and(col("ingested_at") == run_ts).alias("is_new"))
        .groupBy(*PLACE_KEY)
        .agg(count_if("is_new").alias("new_pois"))
    )


def summarize_growth_by_run(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each run's bronze and silver row counts, with running totals of gold places and POIs."""
    first_run = F.min("ingested_at").alias("ingested_at")
    new_pois = silver.groupBy("poi", *PLACE_KEY).agg(first_run)
    dfs_by_metric = {
        "bronze_rows": bronze,
        "silver_rows": silver,
        "gold_places": new_pois.groupBy(*PLACE_KEY).agg(first_run),
        "gold_pois": new_pois,
    }
    run_counts = (
        union_all(
            df.select("ingested_at", lit(name).alias("kind"))
            for name, df in dfs_by_metric.items()
        )
        .groupBy("ingested_at")
        .agg(*(count_if(col("kind") == name).alias(name) for name in dfs_by_metric))
    )
    # An unpartitioned window is safe here because there is only one row per run.
    run_window = Window.orderBy("ingested_at")
    return run_counts.withColumns(
        {name: F.sum(name).over(run_window) for name in ("gold_places", "gold_pois")}
    )


def summarize_source_health(bronze: DataFrame) -> DataFrame:
    """Count failed, refused, unparseable, empty and usable API calls per run and source."""
    status = col("status")
    payload = col("payload")
    size = col("size")

    def count_items(items: Column) -> Column:
        return coalesce(array_size(items), lit(0))

    article_count = read_json(
        payload,
        "struct<query: struct<geosearch: array<string>>>",
        lambda doc: count_items(doc["query"]["geosearch"]),
    )
    record_count = read_json(
        payload,
        "struct<results: array<string>>",
        lambda doc: count_items(doc["results"]),
    )
    result_count = when(
        status == HTTP_OK,
        when(col("source") == ARTICLES, article_count).otherwise(record_count),
    )
    return (
        with_computed(bronze, "size", result_count)
        .groupBy("ingested_at", "source")
        .agg(
            count("*").alias("calls"),
            count_distinct("place").alias("places"),
            count_if(status == CALL_FAILED).alias("failed"),
            count_if(~status.isin(CALL_FAILED, HTTP_OK)).alias("refused"),
            count_if((status == HTTP_OK) & size.isNull()).alias("unreadable"),
            count_if(size == 0).alias("no_results"),
            count_if(size > 0).alias("usable"),
            coalesce(F.sum(size), lit(0)).alias("results"),
        )
    )


def diff_consecutive_runs(silver: DataFrame) -> DataFrame:
    """Count the POIs added to and removed from each place since its previous run.

    Avoids set comparisons by tagging each POI with the last run that reported it for the place and counting
    by that tag. Partitions of both windows grow only with the number of runs, even for popular places.
    """
    poi_window = Window.partitionBy("place", "poi").orderBy("ingested_at")
    place_window = Window.partitionBy("place").orderBy("ingested_at")
    counts_by_last_seen = (
        silver.withColumn("last_seen", lag("ingested_at").over(poi_window))
        .groupBy("place", "ingested_at", "last_seen")
        .agg(count("*").alias("names"))
    )
    runs = (
        counts_by_last_seen.groupBy("place", "ingested_at")
        .agg(
            F.sum("names").alias("pois"),
            F.sum(when(col("last_seen").isNull(), col("names")).otherwise(0)).alias(
                "first_seen"
            ),
            F.max(struct("last_seen", "names")).alias("latest"),
        )
        .withColumn("previous_run", lag("ingested_at").over(place_window))
    )
    retained_count = when(
        col("latest.last_seen") == col("previous_run"), col("latest.names")
    ).otherwise(0)
    return runs.select(
        "place",
        "ingested_at",
        "previous_run",
        "pois",
        (col("pois") - retained_count).alias("added"),
        (lag("pois", default=0).over(place_window) - retained_count).alias("removed"),
        "first_seen",
    )
