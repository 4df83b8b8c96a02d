"""Queries that replay the place pipeline over the responses captured in ``place_responses``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from waycairn.operators import curation, seeds
from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.relational import spread, union_all
from waycairn.plans.audit import AUDIT_EVENT
from waycairn.plans.places import (
    BRONZE,
    REFRESH_LOG,
    PlacePipeline,
    RefreshSummary,
    bootstrap,
    captured,
    make_extract_provider,
)
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import Warehouse

# Fallback run timestamp for when no responses have been captured yet.
_DEFAULT_RUN_TS = "1970-01-01T00:00:00"


def get_latest_run_ts(raw: RawTables) -> str:
    """Return the timestamp of the latest run with captured responses."""
    return (
        raw.read("place_responses").agg(F.max("ingested_at")).first()[0]
        or _DEFAULT_RUN_TS
    )


def gold_columns() -> tuple[Column, Column]:
    """Return the ``poi_count`` and ``doc_text`` column expressions for gold rows."""
    return size("pois").cast("bigint").alias(
        "poi_count"
    ), curation.place_document().alias("doc_text")


def _listed(raw: RawTables) -> DataFrame:
    return seeds.get_listed_places(raw.read("geo_features"))


def _get_places_to_refresh(raw: RawTables, run_ts: str) -> DataFrame:
    return seeds.get_places_to_refresh(
        _listed(raw), seeds.demand_events(raw.read("audit_log"), run_ts)
    )


def _pipeline_before(raw: RawTables, run_ts: str) -> PlacePipeline:
    """Create a pipeline with its bronze table restored from the runs before ``run_ts``."""
    pipeline = PlacePipeline(Warehouse.scratch(raw.spark))
    pipeline.restore_bronze(
        raw.read("place_responses").filter(col("ingested_at") < run_ts)
    )
    return pipeline


def _replay_refresh(raw: RawTables) -> tuple[PlacePipeline, RefreshSummary]:
    run_ts = get_latest_run_ts(raw)
    pipeline = _pipeline_before(raw, run_ts)
    pipeline.catch_up_silver()
    provider = captured(raw.read("place_responses"), run_ts)
    return pipeline, pipeline.refresh(
        _listed(raw), provider, run_ts, raw.read("audit_log")
    )


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap and load the core tables, rerun the bootstrap, and return each table's columns and row count."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse)
    warehouse.table(BRONZE).append(raw.read("place_responses"))
    warehouse.table(AUDIT_EVENT).append(raw.read("audit_log"))
    bootstrap(warehouse)

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"{warehouse.namespace}.{name}")
        return df.select(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    return union_all(map(describe_table, warehouse.table_names()))


def demand_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start locations requested from seven days before the latest run onward."""
    raw = RawTables(spark, data_dir)
    return seeds.demand_events(raw.read("audit_log"), get_latest_run_ts(raw))


def refresh_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the maintained place list with recently requested places."""
    raw = RawTables(spark, data_dir)
    return _get_places_to_refresh(raw, get_latest_run_ts(raw))


def refresh_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest refresh's bronze rows: one per place and source, including failed calls."""
    raw = RawTables(spark, data_dir)
    run_ts = get_latest_run_ts(raw)
    calls = seeds.build_service_calls(
        _get_places_to_refresh(raw, run_ts), curation.SOURCES
    )
    return captured(raw.read("place_responses"), run_ts)(calls).withColumn(
        "ingested_at", lit(run_ts)
    )


def refresh_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a refresh's silver rows from the map and wildlife extracts, without calling external services."""
    raw = RawTables(spark, data_dir)
    run_ts = get_latest_run_ts(raw)
    provider = make_extract_provider(raw.read("geo_features"), raw.read("sightings"))
    bronze = provider(
        seeds.build_service_calls(_get_places_to_refresh(raw, run_ts), curation.SOURCES)
    )
    return curation.curate_runs(bronze.withColumn("ingested_at", lit(run_ts)))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial ingest and return bronze, with one raw article response per listed place."""
    raw = RawTables(spark, data_dir)
    pipeline = PlacePipeline(Warehouse.scratch(spark))
    run_ts = get_latest_run_ts(raw)
    pipeline.ingest(
        _listed(raw),
        [curation.ARTICLES],
        captured(raw.read("place_responses"), run_ts),
        run_ts,
    )
    return pipeline.bronze.read()


def silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all raw responses and return each place's deduplicated article titles."""
    pipeline = PlacePipeline(Warehouse.scratch(spark))
    pipeline.rebuild_silver(spread(RawTables(spark, data_dir).read("place_responses")))
    return pipeline.silver.read()


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's (place, name) pairs from articles, observations and occurrences."""
    return curation.curate_runs(
        spread(RawTables(spark, data_dir).read("place_responses"))
    )


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the full history and return each stored place with its vector metadata."""
    pipeline = PlacePipeline(Warehouse.scratch(spark))
    pipeline.publish_gold(
        silver_history(spark, data_dir), get_latest_run_ts(RawTables(spark, data_dir))
    )
    return pipeline.vectors.read().select(
        *PLACE_KEY,
        *gold_columns(),
        col("id").alias("vector_id"),
        size("vector").alias("vector_dim"),
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest run as a full load on top of the earlier raw responses and return gold."""
    raw = RawTables(spark, data_dir)
    run_ts = get_latest_run_ts(raw)
    pipeline = _pipeline_before(raw, run_ts)
    pipeline.full_load(
        _listed(raw), captured(raw.read("place_responses"), run_ts), run_ts
    )
    return pipeline.gold.read().select(*PLACE_KEY, *gold_columns())


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest run as a refresh and return the published places with their new POI counts."""
    pipeline, summary = _replay_refresh(RawTables(spark, data_dir))
    poi_count, doc_text = gold_columns()
    return (
        pipeline.vectors.read()
        .join(
            curation.count_new_names(pipeline.silver.read(), summary.run_ts),
            list(PLACE_KEY),
        )
        .select(*PLACE_KEY, poi_count, "new_pois", doc_text, "refreshed_at")
    )


def weekly_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest run as a refresh and return the counts of places, rows and vectors processed."""
    pipeline, _ = _replay_refresh(RawTables(spark, data_dir))
    return pipeline.warehouse.table(REFRESH_LOG).read()


def merge_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gold place to its canonical place, matching duplicates by name similarity and proximity."""
    gold = staged(curation.gold_places(silver_history(spark, data_dir)))
    canonical_key = (col("kept")[name].alias(f"kept_{name}") for name in PLACE_KEY)
    merged = PlacePipeline(Warehouse.scratch(spark)).merge_duplicates(gold)
    return merged.select(*PLACE_KEY, *canonical_key, "members", "merged_poi_count")


def source_health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable and empty responses per run and source."""
    return curation.summarize_source_health(
        spread(RawTables(spark, data_dir).read("place_responses"))
    )


def poi_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each place's points of interest and species between consecutive refreshes."""
    return curation.diff_consecutive_runs(silver_history(spark, data_dir))
