"""Distributed running sums and row numbers for ordered data that is too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    zeroifnull,
)

from waycairn.operators.relational import join_lookup
from waycairn.sources.scratch import staged

_RANGE_COLUMN = "order_range"


def with_preceding_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each of ``values`` within each group. ``order`` must have no ties.

    The rows are range-partitioned, so a large group can span multiple tasks. Only the first group in a
    partition can have started in an earlier one, so the broadcast table of offsets has at most one row
    per partition.
    """
    partitioned = staged(
        rows.repartitionByRange(*by, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(value).over(window)

    totals = partitioned.groupBy(*by, _RANGE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_cols = {
        f"carried_{name}": sum_preceding(col(name), by, [_RANGE_COLUMN])
        for name in values
    }
    offsets = staged(
        totals.withColumns(offset_cols)
        .drop(*values)
        .dropna(how="all", subset=list(offset_cols))
    )
    key_cols = [*by, _RANGE_COLUMN]
    prefix_sums = {
        name: zeroifnull(f"carried_{name}")
        + coalesce(sum_preceding(value, key_cols, order), lit(0))
        for name, value in values.items()
    }
    with_offsets = join_lookup(
        partitioned, broadcast(offsets), {name: col(name) for name in key_cols}
    )
    return with_offsets.withColumns(prefix_sums).drop(_RANGE_COLUMN, *offset_cols)


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's zero-based global index according to ``order``."""
    return with_preceding_sums(rows, (), order, **{output_col: lit(1)})
