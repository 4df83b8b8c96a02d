"""User-facing streaming planner that turns each submitted form into a draft dossier as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waycairn.operators.dossiers import LookupTables
from waycairn.operators.gazetteers import SortedGazetteer
from waycairn.operators.intake import get_gazetteer_entries
from waycairn.plans.intake import ACCEPTED_FORMS, accept_forms
from waycairn.plans.name_store import NameStore
from waycairn.plans.planning import plan_requests
from waycairn.sources.warehouse import Warehouse
from waycairn.streaming.sinks import for_each_batch


def plan_submissions(
    warehouse: Warehouse,
    forms: DataFrame,
    lookups: LookupTables,
    catalogue: DataFrame,
    every: str | None = None,
    forgive_typos: bool = False,
) -> StreamingQuery:
    """Quarantine malformed forms, and store and audit a request and a dossier for each valid form.

    All IDs are derived from the form ID and every write is keyed by one, so replaying a batch interrupted at
    any point causes no data loss or duplicates. With ``forgive_typos``, a place name missing from the gazetteer
    is fuzzy-matched to its closest spelling in an index. Each batch reads only the parts of the index it needs.
    """
    name_store = None
    if forgive_typos:
        name_store = NameStore(Warehouse.scratch(warehouse.spark))
        name_store.load(get_gazetteer_entries(lookups.geo_features), load_no=1)
    gazetteer, lookups = SortedGazetteer(lookups.geo_features), lookups.prepared()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        accepted_df = accept_forms(
            warehouse, batch_df, gazetteer, lookups.tracks, name_store
        )
        plan_requests(warehouse, accepted_df, lookups, catalogue)

    return for_each_batch(
        forms, process_batch, warehouse.table(ACCEPTED_FORMS).home, every
    )
