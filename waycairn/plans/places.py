"""The place pipeline: raw responses (bronze), POI names per place (silver), places (gold) and embeddings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, struct, zeroifnull

from waycairn.functions.text import content_uuid
from waycairn.operators import curation, duplicate_places, extracts, seeds
from waycairn.operators.relational import join_lookup
from waycairn.operators.vectors.embeddings import (
    DIMENSIONS,
    DOCUMENT_PREFIX,
    EncoderLoader,
    embed,
)
from waycairn.plans.audit import AUDIT_EVENT
from waycairn.schemas import HTTP_OK, RAW_SCHEMAS
from waycairn.sources.scratch import stage_with_metrics
from waycairn.sources.warehouse import Table, TableSpec, Warehouse

BRONZE = TableSpec(
    "bronze_place_raw", RAW_SCHEMAS["place_responses"], partition_by="ingested_at"
)
SILVER = TableSpec(
    "silver_place_poi",
    "place string, lat double, lon double, poi string, source string, ingested_at string",
    key=("poi", "place", "ingested_at"),
    partition_by="ingested_at",
)
GOLD = TableSpec(
    "gold_place", "place string, lat double, lon double, pois array<string>"
)
PLACE_VECTORS = TableSpec(
    "place_facts",
    """id string, vector array<float>, place string, lat double, lon double, pois array<string>,
    text string, refreshed_at string""",
    key=("id",),
    checks=(f"size(vector) = {DIMENSIONS}",),
)
PLACE_VECTOR_HISTORY = TableSpec(
    "place_facts_history",
    """vector array<double>, place string, lat double, lon double, pois array<string>, text string,
    refreshed_at string, superseded_at string""",
    checks=(f"size(vector) = {DIMENSIONS}",),
)
MERGED_PLACES = TableSpec("merged_place", GOLD.columns)
REFRESH_LOG = TableSpec(
    "refresh_run",
    """run_ts string, places bigint, demand_events bigint, bronze_rows bigint, failed_rows bigint,
    silver_rows bigint, gold_places bigint, vectors bigint""",
)

# Adds ``status`` and ``payload`` columns to service calls (place, lat, lon, source).
ResponseProvider = Callable[[DataFrame], DataFrame]


class RefreshSummary(NamedTuple):
    """Metrics for one refresh. A rerun appends no rows, which its counts reflect."""

    run_ts: str
    places: int
    demand_events: int
    bronze_rows: int
    failed_rows: int
    silver_rows: int
    gold_places: int
    vectors: int


def bootstrap(warehouse: Warehouse) -> list[Table]:
    """Return the five core tables, creating any that do not exist."""
    return [
        warehouse.table(spec)
        for spec in (BRONZE, SILVER, GOLD, PLACE_VECTORS, AUDIT_EVENT)
    ]


def captured(responses: DataFrame, run_ts: str) -> ResponseProvider:
    """Return a provider that replays the responses captured during the run at ``run_ts``."""
    return lambda calls: seeds.join_captured_responses(
        calls, responses.filter(col("ingested_at") == run_ts)
    )


def make_extract_provider(
    features: DataFrame,
    sightings: DataFrame,
    limits: extracts.SearchLimits = extracts.REFRESH_LIMITS,
) -> ResponseProvider:
    """Return a provider that builds responses from bulk extracts of the services' data."""
    return lambda calls: extracts.answer_from_extracts(
        calls, features, sightings, limits
    )


class PlacePipeline:
    """The jobs that maintain the place tables of one warehouse. Tables are created on first use."""

    def __init__(self, warehouse: Warehouse, encoder: EncoderLoader | None = None):
        self.warehouse = warehouse
        self.encoder = encoder

    @cached_property
    def bronze(self) -> Table:
        """One raw response per service call, partitioned by run."""
        return self.warehouse.table(BRONZE)

    @cached_property
    def silver(self) -> Table:
        """Place-POI pairs, where the POI is an article title or species name."""
        return self.warehouse.table(SILVER)

    @cached_property
    def gold(self) -> Table:
        """One row per place and position, with all its POI names."""
        return self.warehouse.table(GOLD)

    @cached_property
    def vectors(self) -> Table:
        """One unit vector per gold row, with its payload."""
        return self.warehouse.table(PLACE_VECTORS)

    def full_load(
        self, seed_places: DataFrame, provider: ResponseProvider, run_ts: str
    ) -> int:
        """Ingest articles for the seed places, and rebuild the downstream tables from all of bronze.

        Returns the number of gold places.
        """
        self.ingest(seed_places, [curation.ARTICLES], provider, run_ts)
        self.rebuild_silver(self.bronze.read())
        return self.publish_gold(self.silver.read(), run_ts)[0]

    def refresh(
        self,
        seed_places: DataFrame,
        provider: ResponseProvider,
        run_ts: str,
        audit: DataFrame | None = None,
    ) -> RefreshSummary:
        """Ingest all sources for seed places and recently requested places, and add the run to the history.

        Demand comes from ``audit``, by default the warehouse's audit table. If that is missing or
        empty, only the seed places are refreshed. The summary is also appended to ``REFRESH_LOG``.
        """
        audit = self.warehouse.table(AUDIT_EVENT).read() if audit is None else audit
        places, metrics = stage_with_metrics(
            seeds.get_places_to_refresh(
                seed_places, seeds.demand_events(audit, run_ts)
            ),
            places=F.count("*"),
            demand_events=zeroifnull(F.sum("demand_events")),
        )
        bronze_rows = self.ingest(places, curation.SOURCES, provider, run_ts)
        is_current_run = col("ingested_at") == run_ts
        ingested = self.bronze.read().filter(is_current_run)
        silver_rows = self.silver.insert_new(
            curation.curate_runs(ingested), among=is_current_run
        )
        gold_places, vectors = self.publish_gold(self.silver.read(), run_ts)
        summary = RefreshSummary(
            run_ts=run_ts,
            **metrics,
            bronze_rows=bronze_rows,
            failed_rows=ingested.filter(col("status") != HTTP_OK).count(),
            silver_rows=silver_rows,
            gold_places=gold_places,
            vectors=vectors,
        )
        log_columns = (
            lit(value).alias(name) for name, value in summary._asdict().items()
        )
        self.warehouse.table(REFRESH_LOG).append(
            self.warehouse.spark.range(0, 1, numPartitions=1).select(*log_columns)
        )
        return summary

    def backfill(self, archive: DataFrame) -> None:
        """Backfill bronze, silver and gold from every run in an archive of raw responses."""
        self.restore_bronze(archive)
        self.catch_up_silver()
        self.gold.replace(curation.gold_places(self.silver.read()))

    def ingest(
        self,
        places: DataFrame,
        sources: Sequence[str],
        provider: ResponseProvider,
        run_ts: str,
    ) -> int:
        """Append one raw row per place and source, skipping calls already ingested in this run. Return the count."""
        calls = seeds.build_service_calls(places, sources)
        if self.bronze.has_files():
            ingested = self.bronze.read().filter(col("ingested_at") == run_ts)
            calls = calls.join(ingested, ["place", "source"], "left_anti")
        return self.bronze.append(
            provider(calls).withColumn("ingested_at", lit(run_ts))
        )

    def restore_bronze(self, archive: DataFrame) -> int:
        """Append archive rows missing from bronze, preserving duplicates, and return the number added.

        Row counts identify complete runs. Only partially committed runs are compared
        row by row.
        """
        if not self.bronze.has_files():
            return self.bronze.append(archive)
        existing = self.bronze.read()
        archive = archive.select(*existing.columns)
        bronze_counts = existing.groupBy("ingested_at").agg(
            F.count("*").alias("landed")
        )
        is_missing = col("landed").isNull()
        is_partial = col("landed") < col("count")
        runs, metrics = stage_with_metrics(
            archive.groupBy("ingested_at")
            .count()
            .join(bronze_counts, "ingested_at", "left"),
            partial=count_if(is_partial),
        )

        def filter_by_runs(df: DataFrame, condition: Column) -> DataFrame:
            return df.join(runs.filter(condition), "ingested_at", "left_semi")

        missing_rows = filter_by_runs(archive, is_missing)
        if metrics["partial"]:
            missing_rows = missing_rows.union(
                filter_by_runs(archive, is_partial).exceptAll(
                    filter_by_runs(existing, is_partial)
                )
            )
        return self.bronze.append(missing_rows)

    def catch_up_silver(self) -> int:
        """Insert missing place-POI pairs from all bronze runs into silver, and return the number added."""
        return self.silver.insert_new(
            curation.curate_runs(self.bronze.read()).hint("rebalance", "ingested_at")
        )

    def rebuild_silver(self, bronze: DataFrame) -> int:
        """Overwrite silver with the article titles in ``bronze``, unless there are none. Return the row count."""
        return self.silver.replace(curation.curate_articles(bronze), unless_empty=True)

    def publish_gold(self, silver: DataFrame, run_ts: str) -> tuple[int, int]:
        """Overwrite gold and upsert its vectors. Return the numbers of places and vectors written.

        Vector IDs are derived from the place key, so a refresh replaces a vector instead of duplicating it.
        """
        count = self.gold.replace(curation.gold_places(silver))
        documents = self.gold.read().withColumns(
            {
                "id": content_uuid(*map(col, curation.PLACE_KEY)),
                "text": curation.place_document(),
                "refreshed_at": lit(run_ts),
            }
        )
        embedded = embed(documents, col("text"), DOCUMENT_PREFIX, self.encoder)
        return count, self.vectors.upsert(embedded, keys=documents)

    def publish_history(self, silver: DataFrame) -> DataFrame:
        """Store and return a vector and payload for every historical version of each gold row.

        A place is re-embedded only for runs that added a new POI name to it.
        """
        documents = curation.build_gold_history(silver).withColumn(
            "text", curation.place_document()
        )
        history = self.warehouse.table(PLACE_VECTOR_HISTORY)
        history.replace(embed(documents, col("text"), DOCUMENT_PREFIX, self.encoder))
        return history.read()

    def merge_duplicates(self, gold: DataFrame) -> DataFrame:
        """Store one merged place per group of duplicates in ``gold``, combining their POI names.

        Returns each gold row with its group's ``kept`` row, ``members`` and ``merged_poi_count``.
        """
        groups = duplicate_places.group_duplicate_places(gold)
        merged = self.warehouse.table(MERGED_PLACES)
        merged.replace(duplicate_places.merge_duplicate_places(gold, groups))
        canonical_key = struct(*curation.PLACE_KEY).alias("kept")
        counts = merged.read().select(
            canonical_key, size("pois").cast("bigint").alias("merged_poi_count")
        )
        return join_lookup(groups, counts, {"kept": col("kept")})
