"""Deduplicate gold places that have the same normalized name and nearby coordinates.

Links are followed transitively, so duplicate groups are connected components. One hot name may account
for a third of all rows, so row pairs are never materialized. Instead, space is divided into cubes small
enough that all same-name rows in a cube are linked, and edges are built only between cubes. Most
neighboring cube pairs are resolved by their bounding boxes or one representative row each. The rest are
compared in bounded-size blocks, short-circuiting on the first match.
"""

from __future__ import annotations

import math
import unicodedata
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    cos,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    radians,
    sin,
    size,
    sqrt,
    struct,
    xxhash64,
)

from waycairn.functions.arrays import index_range
from waycairn.functions.geo import EARTH_RADIUS_KM, distance_km, to_millimetres
from waycairn.functions.text import strip
from waycairn.operators.components import find_connected_components, with_component
from waycairn.operators.curation import PLACE_KEY, gold_places
from waycairn.operators.relational import salted_join
from waycairn.operators.tiles import block_count
from waycairn.sources.scratch import with_staging_cleanup, staged

# Cube diagonal as a fraction of the link distance. Linked rows are at most two cubes apart on any axis.
_CUBE_DIAGONAL_RATIO = 0.99
_FORWARD_NEIGHBOR_OFFSETS = [
    list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


@with_staging_cleanup
def group_duplicate_places(
    gold: DataFrame, link_km: float = 8, block_rows: int = 256
) -> DataFrame:
    """Return each gold row's key with its duplicate group's size (``members``) and canonical key (``kept``).

    Names are compared after trimming, lowercasing and Unicode NFC normalization. The canonical row is
    the one with the most POIs, with ties broken by the smallest key.
    """
    lat, lon = radians("lat"), radians("lon")
    coords = [
        EARTH_RADIUS_KM * unit_coord
        for unit_coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]
    corner = array(
        *(
            floor(coord * math.sqrt(3) / (link_km * _CUBE_DIAGONAL_RATIO))
            for coord in coords
        )
    )
    cube_key = struct(
        _normalize_unicode(lower(strip(col("place")))).alias("name"),
        corner.alias("corner"),
    )
    places = staged(
        gold.select(
            *PLACE_KEY,
            size("pois").alias("n"),
            array(*coords).alias("xyz"),
            cube_key.alias("cube"),
        )
    )
    cubes = staged(
        places.groupBy("cube").agg(
            count("*").alias("size"),
            F.min(struct(-col("n"), struct(*PLACE_KEY).alias("key"))).alias("best"),
            array(*(F.min(col("xyz")[axis]) for axis in range(3))).alias("low"),
            array(*(F.max(col("xyz")[axis]) for axis in range(3))).alias("high"),
        )
    )

    labeled_cubes = with_component(
        cubes,
        "cube",
        find_connected_components(_find_cube_links(places, cubes, link_km, block_rows)),
    )
    groups = labeled_cubes.groupBy("component").agg(
        count("*").alias("size"),
        F.sum("size").alias("members"),
        F.min("best")["key"].alias("kept"),
    )
    cube_groups = salted_join(
        labeled_cubes.select("cube", "component"),
        staged(groups),
        ["component"],
        spread_by="cube",
    )
    return salted_join(
        places, cube_groups, ["cube"], spread_by="xyz", sizes=cubes
    ).select(*PLACE_KEY, "kept", "members")


def merge_duplicate_places(gold: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each group from ``group_duplicate_places`` into one gold row with the union of its POIs."""
    return gold_places(
        gold.join(groups, list(PLACE_KEY)).select(
            "kept.*", explode("pois").alias("poi")
        )
    )


def _normalize_unicode(text: Column) -> Column:
    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [name and unicodedata.normalize("NFC", name) for name in texts.to_pylist()],
            pa.string(),
        )

    return normalize_nfc(text)


def _find_cube_links(
    places: DataFrame, cubes: DataFrame, link_km: float, block_rows: int
) -> DataFrame:
    """Return ``cube, other`` edges between same-name cubes that have a pair of rows within ``link_km``."""

    def is_linked(left: Column, right: Column) -> Column:
        return to_millimetres(distance_km(left, right)) <= to_millimetres(lit(link_km))

    def bbox_gap(axis: int) -> Column:
        forward_gap = col("near.low")[axis] - col("high")[axis]
        backward_gap = col("low")[axis] - col("near.high")[axis]
        return greatest(forward_gap, backward_gap, lit(0.0))

    multi_cube_names = (
        cubes.groupBy(col("cube.name").alias("name"))
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    multi_cube_names = staged(multi_cube_names)
    candidate_cubes = salted_join(
        cubes.withColumn("name", col("cube.name")),
        multi_cube_names,
        ["name"],
        "cube",
        "left_semi",
    )
    neighbor_corner = array(
        *(col("cube.corner")[axis] + col("step")[axis] for axis in range(3))
    )
    candidate_pairs = staged(
        candidate_cubes.withColumn("step", explode(lit(_FORWARD_NEIGHBOR_OFFSETS)))
        .withColumn("other", col("cube").withField("corner", neighbor_corner))
        .join(
            cubes.select(col("cube").alias("other"), struct("*").alias("near")), "other"
        )
        # Euclidean distance is a lower bound on great-circle distance, so this filter drops no links.
        .filter(
            sqrt(bbox_gap(0) ** 2 + bbox_gap(1) ** 2 + bbox_gap(2) ** 2)
            <= link_km / _CUBE_DIAGONAL_RATIO
        )
        .select(
            "cube",
            "other",
            is_linked(col("best.key"), col("near.best.key")).alias("settled"),
            block_count(col("size"), block_rows).alias("blocks"),
            block_count(col("near.size"), block_rows).alias("other_blocks"),
        )
    )

    block_id = pmod(xxhash64(*PLACE_KEY), block_count(col("size"), block_rows))
    blocks = salted_join(
        places, cubes.select("cube", "size"), ["cube"], spread_by="xyz"
    )
    blocks = blocks.groupBy("cube", block_id.alias("block")).agg(
        collect_set(struct("lat", "lon")).alias("spots")
    )
    block_matches = (
        candidate_pairs.filter(~col("settled"))
        .withColumn("block", explode(index_range(col("blocks"))))
        .join(blocks, ["cube", "block"])
        .withColumn("other_block", explode(index_range(col("other_blocks"))))
        .join(
            blocks.toDF("other", "other_block", "other_spots"), ["other", "other_block"]
        )
        .filter(
            exists(
                "spots",
                lambda left: exists(
                    "other_spots", lambda right: is_linked(left, right)
                ),
            )
        )
    )
    return (
        candidate_pairs.filter("settled")
        .select("cube", "other")
        .union(block_matches.select("cube", "other"))
    )
