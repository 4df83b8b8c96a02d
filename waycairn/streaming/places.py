"""Incrementally update the gold layer from incoming raw responses between weekly rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, greatest, least, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from waycairn.functions.arrays import coalesce_array
from waycairn.operators import curation
from waycairn.plans.places import GOLD
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.sinks import LiveTable

LIVE_GOLD = TableSpec(
    "gold_place_live",
    f"{GOLD.columns}, first_run string, last_run string",
    key=curation.PLACE_KEY,
)


def merge_into_gold(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch's POI names into the ``LIVE_GOLD`` live table.

    The table itself holds the state, and only the places in the batch are written. The merge is a set
    union, so duplicates, replays and arrival order do not affect the result.
    """
    gold = LiveTable(warehouse, LIVE_GOLD)

    def merge_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        incoming_df = curation.build_gold_places_with_runs(
            curation.extract_mentions(batch)
        )
        if not gold.table.has_files():
            return incoming_df
        existing_df = gold.read(batch.select(*gold.key).distinct()).select(
            *gold.key, struct("*").alias("stored")
        )
        return incoming_df.join(existing_df, gold.key, "left").withColumns(
            {
                "pois": sort_array(
                    array_union("pois", coalesce_array(col("stored.pois")))
                ),
                "first_run": least("first_run", "stored.first_run"),
                "last_run": greatest("last_run", "stored.last_run"),
            }
        )

    return gold.follow(bronze, every, merge_batch)
