"""Join and ranking helpers that handle data skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    rank,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from waycairn.sources.files import input_bytes, input_file_count
from waycairn.sources.scratch import staged, stage_with_metrics

# A salt bucket needs roughly this many rows to justify replicating the other side of the join.
_MIN_ROWS_PER_SALT = 64
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48
MAX_BROADCAST_BYTES = 32 << 20
_ROW_GROUP_BYTES = 128 << 20
_MICROS_PER_DAY = 86_400_000_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``lookup`` to ``rows``; ``on`` maps each lookup key column to an expression on ``rows``.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides are shuffled for the
    join itself. ``lookup`` usually comes straight from an aggregation on the same key, whose shuffle
    Spark would reuse, leaving the hot key in one task. Joining on a struct of the keys forces a
    separate shuffle. Null keys match each other.
    """
    value_cols = [name for name in lookup.columns if name not in on]
    keyed_lookup = lookup.select(struct(*on).alias("entry_key"), *value_cols)
    join_key = struct(*(value.alias(name) for name, value in on.items()))
    return (
        rows.withColumn("entry_key", join_key)
        .join(keyed_lookup, "entry_key", "left")
        .drop("entry_key")
    )


def join_nullable_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, value: Column, spread_by: Column
) -> DataFrame:
    """Apply ``join_lookup`` on a frequently null ``value``. Null keys never match and are salted to avoid skew."""
    null_salt = when(value.isNull(), xxhash64(spread_by))
    lookup = lookup.withColumn("scattered", lit(None).cast("long"))
    return join_lookup(rows, lookup, {key: value, "scattered": null_salt})


def join_marks_asof(rows: DataFrame, marks: DataFrame, as_of: Column) -> DataFrame:
    """As-of join ``marks`` (``micros, mark``), adding the latest ``mark`` at or before each row's ``as_of``.

    Ties resolve to the greatest mark. Distinct timestamps are sorted within each day, so the global
    window sorts only one row per day.
    """
    timeline = union_all(
        [rows.select(unix_micros(as_of).alias("micros")), marks]
    ).groupBy("micros")
    timeline = timeline.agg(F.max("mark").alias("mark")).withColumn(
        "day", floor(col("micros") / _MICROS_PER_DAY)
    )
    timestamped_mark = when(col("mark").isNotNull(), struct("micros", "mark"))
    daily_latest = timeline.groupBy("day").agg(F.max(timestamped_mark).alias("last"))
    prior_days_latest = F.max("last").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = coalesce(
        F.max(timestamped_mark).over(Window.partitionBy("day").orderBy("micros")),
        "carried",
    )
    joined = timeline.join(
        staged(daily_latest.select("day", prior_days_latest.alias("carried"))), "day"
    )
    return join_lookup(
        rows,
        joined.select("micros", latest["mark"].alias("mark")),
        {"micros": unix_micros(as_of)},
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows``, salting hot keys with a hash of the ``spread_by`` column.

    ``sizes`` holds each key's row count in ``size`` and defaults to ``lookup``. It is read more than
    once, so callers should stage it. A key is hot if it exceeds a quarter of an average partition. There
    are thus at most four hot keys per shuffle partition, and only their hashes are inlined in the query plan.
    """
    sizes = lookup if sizes is None else sizes
    total_rows, max_key_rows = sizes.agg(F.sum("size"), F.max("size")).first()
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, (total_rows or 0) // (4 * shuffle_partitions(rows))
    )
    if (max_key_rows or 0) <= rows_per_salt:
        return rows.join(lookup, list(on), how)

    hot_keys = sizes.filter(col("size") > rows_per_salt).select(
        xxhash64(*on), ceil(log2(col("size") / rows_per_salt))
    )
    hashes_by_exponent = defaultdict(list)
    for key_hash, exponent in hot_keys.collect():
        hashes_by_exponent[exponent].append(f"{key_hash}L")
    cases = (
        f"WHEN key_hash IN ({', '.join(hashes)}) THEN {1 << n}"
        for n, hashes in hashes_by_exponent.items()
    )
    num_salts = expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.withColumn("key_hash", xxhash64(*on)).select(
            *side.columns, salt.alias("key_salt")
        )

    salted_rows = with_salt(rows, pmod(F.hash(spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*on, "key_salt"], how).drop("key_salt")


def stage_and_estimate_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame of numeric and string columns, and return it with its estimated broadcast size in bytes."""
    value_bytes = sum(
        zeroifnull(octet_length(rows[name].cast("string"))) + 8 for name in rows.columns
    )
    staged_rows, metrics = stage_with_metrics(
        rows, size=F.sum(value_bytes + _ROW_OVERHEAD_BYTES)
    )
    return staged_rows, metrics["size"] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Stage one side of a join and add a broadcast hint if it is small enough. Otherwise the join shuffles."""
    staged_rows, size_bytes = stage_and_estimate_size(rows)
    return broadcast(staged_rows) if size_bytes <= MAX_BROADCAST_BYTES else staged_rows


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``ord``.

    Spark applies this limit within each input partition before the shuffle, so a skewed group shuffles
    at most ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("ord", row_number).filter(col("ord") <= count)


def top_distinct_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Like ``top_per_group``, but deduplicate rows that tie on ``order``."""
    window = Window.partitionBy(*by).orderBy(*order)
    is_first_occurrence = rank().over(window) == F.row_number().over(window)
    ranked = rows.withColumns(
        {"ord": dense_rank().over(window), "is_first_copy": is_first_occurrence}
    )
    return ranked.filter((col("ord") <= count) & col("is_first_copy")).drop(
        "is_first_copy"
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, by, order, 1).drop("ord")


def explode_with_position(
    rows: DataFrame, keys: Sequence[str], array_col: Column | str
) -> DataFrame:
    """Explode an array of structs into rows containing the keys, a 1-based ``ord`` and the struct's fields."""
    exploded = rows.select(*keys, posexplode(array_col).alias("position", "item"))
    return exploded.select(*keys, (col("position") + 1).alias("ord"), "item.*")


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is computed exactly once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter and lambda
    that references it. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition rows read from a few small files before expensive parsing. Spark splits large files itself."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not 0 < input_file_count(rows) < cores
        or input_bytes(rows) > cores * _ROW_GROUP_BYTES
    ):
        return rows
    return rows.repartition(cores)


def repartition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before work that is expensive relative to the input size.

    AQE would coalesce such small partitions, but it respects an explicit partition count.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
