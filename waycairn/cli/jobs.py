"""CLI commands that run jobs against a warehouse."""

from __future__ import annotations

import textwrap
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from waycairn.operators import extracts, place_graph, seeds
from waycairn.operators.audit.verify import verify
from waycairn.operators.completions import Model
from waycairn.operators.dossiers import LookupTables
from waycairn.operators.intake import (
    extract_forms_from_descriptions,
    get_gazetteer_entries,
)
from waycairn.operators.spelling import NameIndex
from waycairn.operators.vectors.text_search import search_places
from waycairn.operators.vectors.word_search import search_word_history, search_words
from waycairn.plans import (
    audit,
    graph,
    intake,
    places,
    planning,
    review,
    vector_store,
    vectors,
    word_index,
)
from waycairn.plans.checkpoints import CheckpointStore
from waycairn.plans.lookup_store import LookupStore
from waycairn.plans.name_store import NameStore
from waycairn.queries.places import get_latest_run_ts
from waycairn.schemas import DESCRIPTIONS_SCHEMA
from waycairn.sources.audit_jsonl import write_audit_jsonl
from waycairn.sources.chat import ChatModel
from waycairn.sources.gpx import read_gpx_folder
from waycairn.sources.onnx_model import OnnxEncoder
from waycairn.sources.open_data import OpenDataClient
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Warehouse
from waycairn.streaming import audit as audit_streams
from waycairn.streaming import events as event_streams
from waycairn.streaming import places as place_streams
from waycairn.streaming.composer import DossierComposer
from waycairn.streaming.governance import GovernanceAgent
from waycairn.streaming.stalls import StallMonitor
from waycairn.streaming.submissions import plan_submissions


@dataclass(frozen=True)
class Jobs:
    """Each public method is a CLI command. Its result is printed, or awaited if it is a streaming query."""

    raw: RawTables
    warehouse: Warehouse

    def bootstrap(self) -> list[str]:
        """Create the core tables if they do not exist."""
        places.bootstrap(self.warehouse)
        return self.warehouse.table_names()

    def full_load(
        self,
        answers: str,
        run_ts: str | None,
        user_agent: str | None,
        encoder: str | None,
    ) -> str:
        """Ingest the listed places and rebuild the silver, gold and vector tables."""
        provider_and_run_ts = self._answerer(
            answers, run_ts, user_agent, extracts.INITIAL_LOAD_LIMITS
        )
        return f"{self._pipeline(encoder).full_load(self._listed(), *provider_and_run_ts)} gold places"

    def refresh(
        self,
        answers: str,
        run_ts: str | None,
        user_agent: str | None,
        encoder: str | None,
    ) -> str:
        """Refresh the listed and recently requested places."""
        provider_and_run_ts = self._answerer(
            answers, run_ts, user_agent, extracts.REFRESH_LIMITS
        )
        return str(
            self._pipeline(encoder).refresh(self._listed(), *provider_and_run_ts)
        )

    def backfill(self) -> None:
        """Load all captured runs into bronze, silver and gold."""
        self._pipeline().backfill(self.raw.read("place_responses"))

    def search(self, text: str, encoder: str | None) -> str:
        """Search places by vector similarity, using the same encoder that embedded them."""
        pipeline = self._pipeline(encoder)
        query_df = self.raw.spark.range(1).select(lit(text).alias("query_text"))
        results = (
            search_places(query_df, pipeline.vectors.read(), encoder=pipeline.encoder)
            .orderBy("ord")
            .collect()
        )
        hits = (f"{row.score:.3f} ({row.lat}, {row.lon}) {row.text}" for row in results)
        return "\n".join(textwrap.shorten(hit, 200) for hit in hits)

    def index_words(self) -> str:
        """Build and store the inverted index of the gold places."""
        return f"{word_index.publish_word_index(self.warehouse, self._pipeline().gold.read())} places indexed"

    def search_words(self, text: str) -> str:
        """Search the stored inverted index for the places most similar to the query text."""
        query_df = self.raw.spark.range(1).select(lit(text).alias("query_text"))
        results = (
            search_words(query_df, word_index.read_word_index(self.warehouse))
            .orderBy("ord")
            .collect()
        )
        return "\n".join(
            f"{row.score:.3f} ({row.lat}, {row.lon}) {row.place!r}" for row in results
        )

    def index_word_history(self) -> str:
        """Build and store the inverted index of every historical version of the gold places."""
        return f"{word_index.publish_word_history(self.warehouse, self._pipeline().silver.read())} versions indexed"

    def replay_searches(self, destination: str) -> None:
        """Replay logged searches against the historical inverted index and write their point-in-time results."""
        search_calls = self.raw.read("vector_calls").filter(col("kind") == "search")
        queries = search_calls.select(
            "call_id", "query_text", col("refreshed_at").alias("asked_at")
        )
        runs = (
            self._pipeline()
            .bronze.read()
            .select(col("ingested_at").alias("run_ts"))
            .distinct()
        )
        search_word_history(
            queries, word_index.read_word_history(self.warehouse), runs
        ).write.parquet(destination)

    def merge_places(self) -> str:
        """Deduplicate gold places by name similarity and proximity."""
        pipeline = self._pipeline()
        return f"{pipeline.merge_duplicates(pipeline.gold.read()).select('kept').distinct().count()} merged places"

    def publish_history(self) -> str:
        """Embed every historical version of the gold places so that past searches can be replayed."""
        pipeline = self._pipeline()
        return f"{pipeline.publish_history(pipeline.silver.read()).count()} versions of places"

    def merge_graph(self) -> None:
        """Merge the bronze and silver tables into the place graph."""
        pipeline = self._pipeline()
        graph.merge_facts(
            self.warehouse, pipeline.bronze.read(), pipeline.silver.read()
        )

    def related_pois(self, place: str) -> str:
        """List the first points of interest linked to a place in the stored graph."""
        links = place_graph.get_poi_links(
            self.warehouse.table(graph.EDGES).read().filter(col("place") == place)
        )
        return "\n".join(
            row.poi for row in place_graph.related_pois(links).orderBy("ord").collect()
        )

    def upsert_vectors(self) -> None:
        """Apply the upsert calls to the vector collection."""
        vectors.apply_upserts(self.warehouse, self.raw.read("vector_calls"))

    def compact_vectors(self) -> None:
        """Keep only the latest vector for each place."""
        vectors.compact(self.warehouse)

    def serve_vectors(self) -> str:
        """Apply the vector calls to the indexed store and persist the search results."""
        return f"{vector_store.serve_calls(self.warehouse, self.raw.read('vector_calls')).count()} stored answers"

    def load_lookups(self, load_no: int) -> str:
        """Load new features and sightings into the spatial lookup store."""
        source_dfs = self.raw.read("geo_features"), self.raw.read("sightings")
        return f"{LookupStore(self.warehouse).load(*source_dfs, load_no)} new records"

    def load_names(self, load_no: int) -> str:
        """Load new gazetteer entries into the name store used for fuzzy matching."""
        entries = get_gazetteer_entries(self.raw.read("geo_features"))
        return f"{NameStore(self.warehouse).load(entries, load_no)} new entries"

    def locate(self, text: str) -> str:
        """Find the best fuzzy match for a place name in the stored gazetteer."""
        query_df = self.raw.spark.range(1).select(lit(text).alias("name"))
        match = (
            NameStore(self.warehouse)
            .locate(query_df, col("name"), "found")
            .first()
            .found
        )
        if match.feature_id is None:
            return "no entry is close"
        return f"feature {match.feature_id} at ({match.lat}, {match.lon}), edits: {match.edits}"

    def export_holdings(self, destination: str, load_no: int) -> None:
        """Export lookup store coverage around each plan's start, both in total and from the given load onward."""
        LookupStore(self.warehouse).holdings(self._requests(), load_no).write.parquet(
            destination
        )

    def import_tracks(self, folder: str | None) -> str:
        """Import GPX files."""
        files = (
            read_gpx_folder(self.raw.spark, folder)
            if folder
            else self.raw.read("gpx_files")
        )
        return f"{intake.import_tracks(self.warehouse, files).filter('NOT readable').count()} unreadable files"

    def accept_forms(self, forgive_typos: bool) -> str:
        """Convert intake forms to plan requests, using the imported tracks."""
        return self._accept(self.raw.read("intake_forms"), forgive_typos)

    def accept_descriptions(self, source: str, models: Sequence[Sequence[str]]) -> str:
        """Extract plan requests from free-text descriptions with a language model."""
        descriptions = self.raw.spark.read.schema(DESCRIPTIONS_SCHEMA).parquet(source)
        return self._accept(
            extract_forms_from_descriptions(descriptions, _build_chat_models(models))
        )

    def plan(self, whole_shapes: bool) -> str:
        """Plan the raw and the accepted requests that have no dossier yet."""
        pending = self._requests().join(
            self.warehouse.table(planning.DOSSIERS).read(), "plan_id", "left_anti"
        )
        dossiers = planning.plan_requests(
            self.warehouse,
            pending,
            self._lookups(whole_shapes),
            self.raw.read("phrases"),
        )
        return f"{dossiers.count()} dossiers"

    def write_narratives(self, models: Sequence[Sequence[str]]) -> str:
        """Generate the missing narratives with a language model."""
        dossiers = planning.write_narratives(self.warehouse, _build_chat_models(models))
        return f"{dossiers.filter(col('narrative') == '').count()} dossiers without a narrative"

    def apply_decisions(self) -> None:
        """Apply review decisions from the stage events to the stored dossiers."""
        dossiers = self.warehouse.table(planning.DOSSIERS).read()
        review.apply_decisions(self.warehouse, dossiers, self.raw.read("stage_events"))

    def write_reports(self) -> None:
        """Write a report for each queued approval."""
        review.write_reports(self.warehouse, self.raw.read("phrases"))

    def rebuild_modified(self, whole_shapes: bool) -> str:
        """Replan the request as a new draft for each applied modify decision."""
        decisions = self.warehouse.table(review.DECISION_LOG).read()
        phrases = self.raw.read("phrases")
        lookups = self._lookups(whole_shapes)
        revisions = planning.rebuild_modified(
            self.warehouse, self._requests(), decisions, lookups, phrases
        )
        return f"{revisions.count()} revisions"

    def show_report(self, plan_id: str) -> str:
        """Print the latest report for a plan."""
        return "\n".join(
            line.printed
            for line in review.read_report(self.warehouse, plan_id).collect()
        )

    def export_dossiers(self, destination: str) -> None:
        """Export all dossiers as JSON Lines, with their current status and report path."""
        review.reviewed_dossiers(self.warehouse).write.json(destination)

    def seal_audit(self) -> str:
        """Import the raw audit log, then seal its pending events and any new outbox events."""
        trail = audit.AuditTrail(self.warehouse)
        audit_log = self.raw.read("audit_log")
        trail.adopt(audit_log)
        count = trail.seal(audit_log.filter(col("hash").isNull())) + trail.seal(
            trail.unsealed()
        )
        return f"{count + audit_streams.drain_outbox(trail)} events sealed"

    def extend_ledger(self) -> str:
        """Append the raw audit log and the outbox to the ledger of per-plan hash chains, then verify it."""
        ledger = audit.PlanLedger(self.warehouse)
        outbox = self.warehouse.table(audit.AUDIT_OUTBOX).read()
        count = ledger.append(
            self.raw.read("audit_log").unionByName(outbox, allowMissingColumns=True)
        )
        ledger.verify()
        return f"{count} events appended"

    def recover_plans(self) -> str:
        """Recover every plan's request, status and report path from the stored audit trail."""
        recovered = audit.recover_plans(
            self.warehouse, audit.AuditTrail(self.warehouse).table.read()
        )
        issue_counts = count_if(~col("complete")), count_if("edited")
        total, incomplete, edited = recovered.agg(F.count("*"), *issue_counts).first()
        return f"{total} plans: {incomplete} incomplete, {edited} edited"

    def verify_audit(self) -> str:
        """Check the sealed audit trail for edited events, missing predecessors and forks."""
        results = verify(audit.AuditTrail(self.warehouse).table.read())
        violations = (~col("hash_ok"), ~col("link_ok"), col("forked"))
        total, edited, orphaned, forked = results.agg(
            F.count("*"), *map(count_if, violations)
        ).first()
        return f"{total} events: {edited} edited, {orphaned} without their predecessor, {forked} on a fork"

    def take_checkpoint(self) -> str | None:
        """Checkpoint the stored audit trail and print the root hash."""
        return CheckpointStore(self.warehouse).take(
            audit.AuditTrail(self.warehouse).table.read()
        )

    def check_checkpoint(self, root: str) -> str:
        """Verify the stored audit trail against a checkpoint."""
        results = CheckpointStore(self.warehouse).check(
            root, audit.AuditTrail(self.warehouse).table.read()
        )
        status = when(col("continued"), "continued").otherwise(col("verdict"))
        return ", ".join(
            f"{count} {name}"
            for name, count in sorted(results.groupBy(status).count().collect())
        )

    def export_audit(self, destination: str) -> None:
        """Export the sealed audit trail as JSON Lines."""
        write_audit_jsonl(audit.AuditTrail(self.warehouse).table.read(), destination)

    def stream_gold(self, every: str | None) -> StreamingQuery:
        """Merge raw place responses into gold as they arrive."""
        return place_streams.merge_into_gold(
            self.warehouse, self.raw.stream("place_responses"), every
        )

    def stream_progress(self, every: str | None) -> StreamingQuery:
        """Plan requests as they arrive and publish their stage events."""
        return event_streams.publish_progress(
            self.warehouse, self.raw.stream("plan_requests"), self._lookups(), every
        )

    def stream_submissions(
        self, every: str | None, forgive_typos: bool, whole_shapes: bool
    ) -> StreamingQuery:
        """Convert incoming intake forms to requests and plan them."""
        forms = self.raw.stream("intake_forms")
        phrases = self.raw.read("phrases")
        return plan_submissions(
            self.warehouse,
            forms,
            self._lookups(whole_shapes),
            phrases,
            every,
            forgive_typos,
        )

    def stream_deliveries(self, every: str | None) -> StreamingQuery:
        """Route stage events to subscribed agents."""
        return event_streams.route_to_agents(
            self.warehouse, self.raw.stream("stage_events"), every=every
        )

    def stream_readiness(self, every: str | None) -> StreamingQuery:
        """Track which plans are ready for their next step."""
        return event_streams.track_readiness(
            self.warehouse, self.raw.stream("stage_events"), every=every
        )

    def stream_stalls(self, seconds: int, every: str | None, finish: bool) -> str:
        """Report plans that are not composed within the timeout."""
        monitor = StallMonitor(self.warehouse, seconds)
        monitor.watch(self.raw.stream("stage_events"), every).awaitTermination()
        if finish:
            monitor.finish()
        return f"{monitor.stalled().count()} stalled plans"

    def stream_drafts(self, seconds: int, every: str | None, finish: bool) -> str:
        """Compose drafts from the parts that agents publish, with a timeout for each."""
        composer = DossierComposer(self.warehouse, seconds)
        composer.compose(self.raw.stream("stage_events"), every).awaitTermination()
        if finish:
            composer.finish()
        return f"{composer.drafts().count()} drafts"

    def stream_decisions(self, every: str | None) -> StreamingQuery:
        """Append review decisions to their plans' hash chains as they arrive."""
        return GovernanceAgent(self.warehouse, self._requests()).follow(
            self.raw.stream("stage_events"), every
        )

    def stream_health(self, every: str | None) -> StreamingQuery:
        """Count stage events per hour."""
        return event_streams.monitor_stages(
            self.warehouse, self.raw.stream("stage_events"), every
        )

    def stream_status(self, every: str | None) -> StreamingQuery:
        """Track each plan's status from the audit log."""
        return audit_streams.track_status(
            self.warehouse, self.raw.stream("audit_log"), every
        )

    def stream_seal(self, every: str | None) -> StreamingQuery:
        """Seal pending audit events into the hash chain as they arrive."""
        return audit_streams.start_audit_chain_stream(
            self.warehouse, self.raw.stream("audit_log"), every
        )

    def _pipeline(self, encoder: str | None = None) -> places.PlacePipeline:
        return places.PlacePipeline(
            self.warehouse, OnnxEncoder(encoder) if encoder else None
        )

    def _listed(self) -> DataFrame:
        return seeds.get_listed_places(self.raw.read("geo_features"))

    def _requests(self) -> DataFrame:
        return self.raw.read("plan_requests").unionByName(
            self.warehouse.table(intake.REQUESTS).read()
        )

    def _lookups(self, whole_shapes: bool = False) -> LookupTables:
        tables = map(
            self.raw.read,
            ("service_replies", "weather_days", "geo_features", "sightings"),
        )
        return LookupTables(
            self.warehouse.table(intake.TRACK_SUMMARIES).read(),
            *tables,
            whole_shapes=whole_shapes,
        )

    def _accept(self, forms: DataFrame, forgive_typos: bool = False) -> str:
        features = self.raw.read("geo_features")
        summaries = self.warehouse.table(intake.TRACK_SUMMARIES).read()
        name_index = (
            NameIndex(get_gazetteer_entries(features)) if forgive_typos else None
        )
        accepted = intake.accept_forms(
            self.warehouse, forms, features, summaries, name_index
        )
        return f"{accepted.count()} accepted requests"

    def _answerer(
        self,
        response_source: str,
        run_ts: str | None,
        user_agent: str | None,
        limits: extracts.SearchLimits,
    ) -> tuple[places.ResponseProvider, str]:
        """Return the response provider and timestamp for a run."""
        if response_source == "captured":
            run_ts = run_ts or get_latest_run_ts(self.raw)
            return places.captured(self.raw.read("place_responses"), run_ts), run_ts
        run_ts = run_ts or datetime.now(UTC).replace(tzinfo=None).isoformat()
        if response_source == "extracts":
            return (
                places.make_extract_provider(
                    self.raw.read("geo_features"), self.raw.read("sightings"), limits
                ),
                run_ts,
            )
        if not user_agent:
            raise SystemExit("--answers live needs --user-agent")
        return OpenDataClient(user_agent, limits), run_ts


def _build_chat_models(model_specs: Sequence[Sequence[str]]) -> dict[str, Model]:
    if any(len(spec) not in (2, 3) for spec in model_specs):
        raise SystemExit("--model takes a URL, a name and optionally a key variable")
    return {
        f"{name} at {url}": ChatModel(url, name, *key_env_var)
        for url, name, *key_env_var in model_specs
    }
