"""Place retrieval queries: vector search, text search, and graph traversal over shared points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline_outer,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from waycairn.functions.arrays import joined
from waycairn.operators import curation, place_graph, seeds
from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.relational import spread
from waycairn.operators.similar_places import find_similar_places
from waycairn.operators.vectors import (
    clustering,
    collection,
    embeddings,
    search,
    text_search,
    word_search,
)
from waycairn.plans import graph, vector_store, vectors, word_index
from waycairn.plans.places import PlacePipeline
from waycairn.queries.places import get_latest_run_ts, silver_history
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import Warehouse

NUM_THEMES = 16


def _read_vector_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("vector_calls")


def _read_text_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_vector_calls(spark, data_dir)
        .filter(col("kind") == "search")
        .select("call_id", "query_text", "refreshed_at")
    )


def _read_logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_text_searches(spark, data_dir).withColumnRenamed(
        "refreshed_at", "asked_at"
    )


def _read_run_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        RawTables(spark, data_dir)
        .read("place_responses")
        .select(col("ingested_at").alias("run_ts"))
        .distinct()
    )


def _select_result_columns(hits: DataFrame) -> DataFrame:
    payload_columns = col("text").alias("doc_text"), joined(col("pois")).alias("pois")
    return hits.select(
        "call_id", "ord", "score", *PLACE_KEY, *payload_columns, "run_ts"
    )


def _read_place_names(raw: RawTables) -> DataFrame:
    return raw.read("place_responses").select("place").distinct()


def _poi_links(raw: RawTables) -> DataFrame:
    """Return distinct place-POI pairs. Only article responses are needed, as they take precedence in silver."""
    articles = raw.read("place_responses").filter(col("source") == curation.ARTICLES)
    return staged(
        curation.extract_mentions(articles)
        .filter(col("poi") != "")
        .select("place", "poi")
        .distinct()
    )


def embed_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each gold place with the default encoder and return the non-zero vector elements."""
    gold = curation.gold_places(silver_history(spark, data_dir))
    weighted = embeddings.with_word_weights(
        gold, curation.place_document(), embeddings.DOCUMENT_PREFIX
    )
    return weighted.select(*PLACE_KEY, inline_outer("weights"))


def search_places_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five gold places most similar to each search call's query text."""
    gold = curation.gold_places(silver_history(spark, data_dir))
    places = embeddings.embed(
        gold, curation.place_document(), embeddings.DOCUMENT_PREFIX
    )
    hits = text_search.search_places(
        _read_text_searches(spark, data_dir), places.drop("pois")
    )
    return hits.select("call_id", "ord", *PLACE_KEY, "score")


def search_places_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same results as ``search_places_by_text``, using a stored inverted index instead of dense vectors."""
    warehouse = Warehouse.scratch(spark)
    word_index.publish_word_index(
        warehouse, curation.gold_places(silver_history(spark, data_dir))
    )
    hits = word_search.search_words(
        _read_text_searches(spark, data_dir), word_index.read_word_index(warehouse)
    )
    return hits.select("call_id", "ord", *PLACE_KEY, "score")


def serve_place_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each search against the collection as of its query time, and return the hits with full payloads."""
    history = PlacePipeline(Warehouse.scratch(spark)).publish_history(
        silver_history(spark, data_dir)
    )
    hits = text_search.search_history(
        _read_logged_searches(spark, data_dir),
        history,
        _read_run_timestamps(spark, data_dir),
    )
    return _select_result_columns(hits)


def serve_place_facts_from_inverted_index(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the same results as ``serve_place_facts``, using an inverted index of all versions instead of dense vectors."""
    warehouse = Warehouse.scratch(spark)
    word_index.publish_word_history(warehouse, silver_history(spark, data_dir))
    index = word_index.read_word_history(warehouse)
    return _select_result_columns(
        word_search.search_word_history(
            _read_logged_searches(spark, data_dir),
            index,
            _read_run_timestamps(spark, data_dir),
        )
    )


def upsert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upserts from earlier refreshes, then those from the latest, and return the stored collection."""
    calls = _read_vector_calls(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    latest_micros = calls.agg(F.max(unix_micros("refreshed_at"))).first()[0] or 0
    is_earlier_refresh = col("refreshed_at") < timestamp_micros(lit(latest_micros))
    vectors.apply_upserts(warehouse, calls.filter(is_earlier_refresh))
    points = vectors.apply_upserts(warehouse, calls.filter(~is_earlier_refresh))
    return points.withColumn("vector_dim", size("vector")).drop("vector")


def serve_vector_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all refreshes into an indexed store, and return five points per search as of its query time."""
    return vector_store.serve_calls(
        Warehouse.scratch(spark), _read_vector_calls(spark, data_dir)
    )


def compact_vector_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the collection, and report whether each point is retained and its similarity to the retained point."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(vectors.COLLECTION).replace(
        collection.current_points(_read_vector_calls(spark, data_dir))
    )
    return vectors.compact(warehouse).select(
        "point_id", "place", "kept", "kept_id", "similarity"
    )


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five stored points by cosine similarity, with payloads, for each search call."""
    calls = _read_vector_calls(spark, data_dir)
    points = collection.current_points(calls).select("point_id", *PLACE_KEY, "vector")
    matches = search.exact_search(
        collection.filter_valid_searches(calls).select("call_id", "vector"),
        points,
        ["point_id"],
    )
    return matches.select("call_id", "ord", "point_id", *PLACE_KEY, "score")


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each search call, using a vector index."""
    calls = _read_vector_calls(spark, data_dir)
    points = collection.current_points(calls).select("point_id", "vector")
    matches = search.indexed_search(
        collection.filter_valid_searches(calls).select("call_id", "vector"),
        points,
        ["point_id"],
    )
    return matches.select("call_id", "ord", "point_id", "score")


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored points into 16 themes, and return each point's cluster and similarity to it."""
    points = staged(
        collection.current_points(_read_vector_calls(spark, data_dir)).select(
            "point_id", "place", "vector"
        )
    )
    return clustering.assign_clusters(
        points, clustering.fit_clusters(points, NUM_THEMES)
    ).drop("vector")


def merge_place_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier runs into the graph, then the latest run, and return the stored nodes and edges."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_earlier_run = col("ingested_at") < get_latest_run_ts(raw)
    for run_filter in (is_earlier_run, ~is_earlier_run):
        responses = raw.read("place_responses").filter(run_filter)
        graph.merge_facts(warehouse, responses, curation.curate_runs(spread(responses)))
    nodes = warehouse.table(graph.NODES).read().select("label", "name", lit(""))
    edges = warehouse.table(graph.EDGES).read().select("rel", "place", "target")
    return nodes.union(edges).toDF("element", "name", "target")


def related_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten points of interest one hop from each place."""
    return place_graph.related_pois(_poi_links(RawTables(spark, data_dir)))


def places_sharing_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place, return the five places that share the most points of interest with it."""
    return find_similar_places(_poi_links(RawTables(spark, data_dir)))


def place_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into outing areas: connected components linked by shared points of interest."""
    raw = RawTables(spark, data_dir)
    return place_graph.find_connected_areas(_read_place_names(raw), _poi_links(raw))


def place_graph_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's hop distance to the nearest listed place, via shared points of interest."""
    raw = RawTables(spark, data_dir)
    hops = place_graph.compute_hop_distances(
        seeds.get_listed_places(raw.read("geo_features")),
        _read_place_names(raw),
        _poi_links(raw),
    )
    return hops.withColumnRenamed("origin", "listed_place")
