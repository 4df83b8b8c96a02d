"""Spatially indexed storage for map features and sightings, deduplicated across overlapping batches.

Each load is sorted along a space-filling curve and split into equal-sized segments, so dense areas span
many segments and sparse areas share one. Queries read only segments that overlap their key ranges, and
skip pages within them. Loads read only segments whose Bloom filter may contain an incoming ID.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

from waycairn.operators import surroundings
from waycairn.operators.relational import join_lookup, union_all
from waycairn.operators.spatial import Crowding, Region, curve, summarize_nearby
from waycairn.operators.spatial.grid import POINT_KEY
from waycairn.schemas import RAW_SCHEMAS
from waycairn.sources.key_filters import (
    SEGMENT_COLUMN,
    BloomFilteredTable,
    get_segment_id,
    get_segment_count,
)
from waycairn.sources.scratch import staged, stage_and_split, stage_with_metrics
from waycairn.sources.warehouse import TableSpec, Warehouse

_METADATA_COLUMNS = "load_no int, curve_key bigint"
FEATURES = TableSpec(
    "lookup_feature",
    f"{RAW_SCHEMAS['geo_features']}, {_METADATA_COLUMNS}",
    key=("feature_id",),
)
SIGHTINGS = TableSpec(
    "lookup_sighting",
    f"{RAW_SCHEMAS['sightings']}, {_METADATA_COLUMNS}",
    key=("sighting_id",),
)
HOLDINGS = ("articles", "heritage", "observations", "occurrences", "new_sightings")
# A double can exactly represent a 48-bit key plus five fractional bits.
_PARTS_PER_SPOT = 32
# This sample size keeps segment sizes within a few percent of each other.
_SAMPLES_PER_SEGMENT = 1000


class SpatialTable:
    """Full records tagged with their load number. ``curve_key`` gives each one's space-filling curve position."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, curve_key: Column):
        self.records = BloomFilteredTable(warehouse, spec)
        self.extents = warehouse.table(
            TableSpec(
                f"{spec.name}_extent",
                f"{SEGMENT_COLUMN} bigint, first_key bigint, last_key bigint",
            )
        )
        self._curve_key = curve_key

    def load(self, incoming: DataFrame, load_no: int) -> int:
        """Deduplicate and append records with new IDs, and return the number added. Existing files are unchanged."""
        new_rows = self.records.unseen(incoming, few_copies=True)
        new_rows = new_rows.withColumns(
            {"load_no": lit(load_no), "curve_key": self._curve_key}
        )
        new_rows, metrics = stage_with_metrics(
            new_rows,
            count=count("*"),
            first_key=F.min("curve_key"),
            last_key=F.max("curve_key"),
        )
        if not metrics["count"]:
            return 0
        # Salt by ID so that records at the same location can be split across segments.
        salt = pmod(F.hash(*self.records.table.spec.key), lit(_PARTS_PER_SPOT))
        salted = new_rows.withColumn("along", col("curve_key") + salt / _PARTS_PER_SPOT)
        lower_bounds = sorted(
            {
                metrics["first_key"],
                *_quantile_boundaries(salted, "along", metrics["count"]),
            }
        )
        bucketed = Bucketizer(
            splits=[-math.inf, *lower_bounds, math.inf],
            inputCol="along",
            outputCol="bucket",
        ).transform(salted)
        segment_id = get_segment_id(load_no, col("bucket") - 1)

        # Write extents first so that an interrupted load leaves no records that queries would miss.
        bounds = [*map(math.floor, lower_bounds), metrics["last_key"]]
        extents = pa.table(
            {
                "bucket": range(1, len(bounds)),
                "first_key": bounds[:-1],
                "last_key": bounds[1:],
            }
        )
        self.extents.append(
            new_rows.sparkSession.createDataFrame(extents)
            .withColumn(SEGMENT_COLUMN, segment_id)
            .coalesce(1)
        )
        return self.records.append_segments(
            bucketed.withColumn(SEGMENT_COLUMN, segment_id), "curve_key"
        )

    def within(self, ranges: curve.KeyRanges) -> DataFrame:
        """Return the records in the given curve key ranges, possibly including a few between the ranges."""
        segments, first_keys, last_keys = (
            column.to_numpy() for column in self.extents.read().toArrow().columns
        )
        return self.records.read(
            segments[ranges.overlap(first_keys, last_keys)].tolist()
        ).filter(ranges.may_hold("curve_key"))


class LookupStore:
    """The feature and sighting tables of a warehouse. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse):
        self.features = SpatialTable(warehouse, FEATURES, curve.feature_key())
        self.sightings = SpatialTable(
            warehouse, SIGHTINGS, curve.curve_key(col("lat"), col("lon"))
        )

    def load(self, features: DataFrame, sightings: DataFrame, load_no: int) -> int:
        """Insert a batch's new records and return the number added. Reloading the same batch is a no-op."""
        return self.features.load(features, load_no) + self.sightings.load(
            sightings, load_no
        )

    def holdings(
        self, requests: DataFrame, new_from_load: int, crowding: Crowding = Crowding()
    ) -> DataFrame:
        """Return the uncapped candidate count for each lookup around each plan's start point.

        ``new_sightings`` counts the observations and occurrences added in load ``new_from_load``
        or later. Dense areas are aggregated once and reused for all start points that cover them.
        """
        starts = surroundings.distinct_starts(requests)
        articles = surroundings.articles()
        heritage = surroundings.heritage()
        observations = surroundings.observations()
        occurrences = surroundings.occurrences()
        ranges = curve.compute_covering_ranges(
            starts,
            max(layer.reach_km for layer in (articles, observations, occurrences)),
        )
        features = self.features.within(ranges)
        sightings = self.sightings.within(ranges)

        def count_nearby(
            df: DataFrame, region: Region, **conditions: Column
        ) -> DataFrame:
            flagged = df.select(
                "lat",
                "lon",
                *(condition.alias(name) for name, condition in conditions.items()),
            )
            counts, totals = (
                [agg_fn(name).alias(name) for name in conditions]
                for agg_fn in (count_if, F.sum)
            )
            return summarize_nearby(starts, flagged, region, counts, totals, crowding)

        map_features = features.select(
            "lat",
            "lon",
            articles.where.alias("is_article"),
            heritage.where.alias("is_heritage"),
        )
        map_features = staged(map_features.filter("is_article OR is_heritage"))
        # The two lookups use disjoint sources, so a single scan can split the sightings between them.
        lookup = (
            when(observations.where, observations.name)
            .when(occurrences.where, occurrences.name)
            .alias("lookup")
        )
        wildlife = sightings.filter(observations.where | occurrences.where)
        wildlife = wildlife.select(
            "lat", "lon", (col("load_no") >= new_from_load).alias("is_new"), lookup
        )
        observations_df, occurrences_df = stage_and_split(
            wildlife, "lookup", observations.name, occurrences.name
        )

        is_article = col("is_article")
        is_heritage = col("is_heritage")
        is_new = col("is_new")
        partial_counts = [
            count_nearby(
                map_features,
                Region.circle(articles.radius_km),
                articles=is_article,
                heritage=is_heritage,
            ),
            count_nearby(
                observations_df,
                Region.circle(observations.radius_km),
                observations=lit(True),
                new_sightings=is_new,
            ),
            count_nearby(
                occurrences_df,
                Region.box(occurrences.box_deg),
                occurrences=lit(True),
                new_sightings=is_new,
            ),
        ]
        per_start = (
            union_all(partial_counts)
            .groupBy(*POINT_KEY)
            .agg(*(F.sum(name).alias(name) for name in HOLDINGS))
        )
        per_plan = join_lookup(
            requests, per_start, surroundings.at(col("activity_start"))
        )
        return per_plan.select("plan_id", *HOLDINGS).fillna(0)


def _quantile_boundaries(df: DataFrame, column: str, row_count: int) -> list[float]:
    """Return the quantiles of ``column`` that split ``row_count`` rows into roughly equal segments.

    A single task merges all quantile summaries, so the input is sampled to keep that task small.
    """
    segment_count = get_segment_count(row_count)
    probabilities = [i / segment_count for i in range(1, segment_count)]
    sample = df.select(column).sample(
        min(1.0, _SAMPLES_PER_SEGMENT * segment_count / row_count), seed=0
    )
    return (
        sample.approxQuantile(column, probabilities, relativeError=0.05 / segment_count)
        if probabilities
        else []
    )
