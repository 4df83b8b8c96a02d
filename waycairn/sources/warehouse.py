"""A namespace of Parquet tables with declared schemas and restartable writes."""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waycairn.sources import files
from waycairn.sources.scratch import (
    new_scratch_path,
    stage_with_metrics,
    stage_with_count,
)

_log = logging.getLogger(__name__)

_NAMESPACE_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)
# Commit markers, written once a version folder holds a full snapshot or all rows of the patched buckets.
_COMPLETE, _PATCH = "_COMPLETE", "_PATCH"
_BUCKET_COLUMN = "key_bucket"
# Up to this many keys, a full rewrite is faster than maintaining multiple buckets.
_SINGLE_BUCKET_MAX_KEYS = 5_000
_MAX_BUCKETS = 20_000
KEY_BUCKETS_SETTING = "spark.waycairn.keyBuckets"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``NOT NULL`` constraints and SQL ``checks`` are enforced on every write.

    A ``bucketed`` table is partitioned by a hash of its key, so an upsert rewrites only the affected
    buckets. The bucket count grows with the square root of the table size, unless it is set by
    ``KEY_BUCKETS_SETTING``. A key stays in the bucket it was first written to.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    checks: tuple[str, ...] = ()
    bucketed: bool = False

    @property
    def partition(self) -> str | None:
        """The physical partition column, if any."""
        return _BUCKET_COLUMN if self.bucketed else self.partition_by


class Warehouse:
    """A catalog namespace, created if it does not exist at ``location`` or the catalog's default location."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not _NAMESPACE_PATTERN.fullmatch(namespace):
            raise ValueError(f"not a namespace name: {namespace!r}")
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")
        self.spark = spark
        self.namespace = namespace
        self.location = (
            location or spark.catalog.getDatabase(namespace).locationUri
        ).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace in scratch storage for trial runs."""
        return cls(
            spark, f"waycairn_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table. Existing rows are never modified."""
        return Table(self, spec)

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables in the namespace."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)


class Table:
    """A versioned external table that supports one writer at a time.

    An overwrite writes a new version folder and then updates the table location in the catalog. A failed
    job therefore leaves the old rows intact, the new rows can be derived from the old ones, and
    no data is ever deleted. If the catalog entry is lost, the table is recovered from the latest
    complete version.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace}.{spec.name}"
        self.home = f"{warehouse.location}/{spec.name}"
        self.schema = StructType.fromDDL(spec.columns)
        if self.spark.catalog.tableExists(self.name):
            self._add_missing_columns()
        else:
            self._create(max(self._versions(_COMPLETE), default=0))

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._stored().drop(_BUCKET_COLUMN)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` by column name and return the row count. Any invalid row fails the whole write."""
        df = self._in_buckets(df, keys=df)
        # Micro-batches run in their own session, which may have cached an older version of the table.
        session = df.sparkSession
        observation = Observation()
        session.catalog.refreshTable(self.name)
        self._conform(
            df, session.table(self.name).columns, observation
        ).write.insertInto(self.name)
        count = observation.get["rows"]
        _log.info("%s: appended %d rows", self.name, count)
        return count

    def insert_new(self, df: DataFrame, among: Column | None = None) -> int:
        """Append only the rows whose key is not in the table yet, making reruns idempotent.

        ``among`` filters the existing rows to those that could have a matching key, to avoid a full scan.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        if self.has_files():
            df = df.join(
                existing_df.select(*self.spec.key), list(self.spec.key), "left_anti"
            )
        return self.append(df)

    def replace(self, df: DataFrame, unless_empty: bool = False) -> int:
        """Overwrite the table with ``df`` using the declared schema, and return the row count."""
        version, count = self._write_version(
            self._in_buckets(df, keys=df, beside_stored=False)
        )
        if count or not unless_empty:
            self._publish(version)
            _log.info(
                "%s: replaced by version %d with %d rows", self.name, version, count
            )
        return count

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> int:
        """Insert rows with new keys, replace rows with existing keys, and return the upserted row count.

        Data is rewritten only if a key already exists, and a bucketed table rewrites only the affected
        buckets. If ``df`` is expensive to compute, pass ``keys`` as a cheaper source of its keys.
        """
        key_columns = list(self.spec.key)
        keys = (df if keys is None else keys).select(*key_columns)
        if (
            not self.has_files()
            or (
                matched_df := self._stored().join(keys, key_columns, "left_semi")
            ).isEmpty()
        ):
            return self.append(self._in_buckets(df, keys))

        df, count = stage_with_count(df.select(*self.schema.names))
        unmatched_df = self._stored().join(keys, key_columns, "left_anti")
        if not self.spec.bucketed:
            self.replace(df.union(unmatched_df.select(*df.columns)))
            return count
        key_buckets, metrics = stage_with_metrics(
            matched_df.select(*key_columns, _BUCKET_COLUMN).distinct(),
            buckets=collect_set(_BUCKET_COLUMN),
        )
        updated_df = df.join(
            key_buckets.groupBy(*key_columns).agg(
                F.min(_BUCKET_COLUMN).alias(_BUCKET_COLUMN)
            ),
            key_columns,
        )
        unchanged_df = unmatched_df.filter(
            col(_BUCKET_COLUMN).isin(metrics["buckets"])
        ).select(*updated_df.columns)
        self._patch(
            updated_df.union(unchanged_df).hint("rebalance", _BUCKET_COLUMN),
            metrics["buckets"],
        )
        self.append(df.join(key_buckets, key_columns, "left_anti"))
        return count

    def has_files(self) -> bool:
        """Return whether anything has been written to the table, without running a Spark job."""
        if self.spec.partition:
            return bool(self.spark.sql(f"SHOW PARTITIONS {self.name}").take(1))
        return files.input_file_count(self.read()) > 0

    def superseded_folders(self) -> list[str]:
        """Return the folders the table no longer references, for a retention job to expire."""
        current_version = max(self._versions(_COMPLETE), default=0)
        old_folders = [
            self._folder(version)
            for version in self._versions()
            if version < current_version
        ]
        return old_folders + [
            folder
            for folders in self._bucket_history(current_version).values()
            for folder in folders[:-1]
        ]

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _in_buckets(
        self, df: DataFrame, keys: DataFrame, beside_stored: bool = True
    ) -> DataFrame:
        """Assign buckets to new rows. A small write to a large table uses only a few, to limit the file count."""
        if not self.spec.bucketed or _BUCKET_COLUMN in df.columns:
            return df
        configured_buckets = int(self.spark.conf.get(KEY_BUCKETS_SETTING, "0"))
        new_count = keys.count()
        stored_count = self.read().count() if beside_stored and self.has_files() else 0
        write_buckets, total_buckets = (
            configured_buckets or _get_bucket_count(count)
            for count in (new_count, stored_count + new_count)
        )
        bucket_index = pmod(xxhash64(*self.spec.key), lit(write_buckets)) + F.hash(
            lit(stored_count)
        )
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, pmod(bucket_index, lit(total_buckets)).cast("int")
        )
        # Without rebalancing, every task would write a small file to every bucket.
        return (
            bucketed_df.hint("rebalance", _BUCKET_COLUMN)
            if write_buckets > 1
            else bucketed_df
        )

    def _write_version(self, df: DataFrame) -> tuple[int, int]:
        """Write ``df`` to a new, unpublished version folder and return the version number and row count."""
        version = max(self._versions(), default=0) + 1
        observation = Observation()
        columns = self.schema.names + [_BUCKET_COLUMN] * self.spec.bucketed
        self._conform(df, columns, observation).write.parquet(
            self._folder(version), partitionBy=self.spec.partition
        )
        return version, observation.get["rows"]

    def _patch(self, df: DataFrame, buckets: list[int]) -> None:
        """Overwrite ``buckets`` with ``df``, leaving the files of other buckets unchanged."""
        version, count = self._write_version(df)
        for bucket in buckets:
            files.create_folder(
                self.spark, f"{self._folder(version)}/{_BUCKET_COLUMN}={bucket}"
            )
        files.create_marker_file(self.spark, f"{self._folder(version)}/{_PATCH}")
        for bucket in buckets:
            self._point_at(f"{self._folder(version)}/{_BUCKET_COLUMN}={bucket}")
        _log.info(
            "%s: rewrote %d buckets with %d rows as version %d",
            self.name,
            len(buckets),
            count,
            version,
        )

    def _point_at(self, bucket_folder: str) -> None:
        partition = bucket_folder.rpartition("/")[2]
        self.spark.sql(
            f"ALTER TABLE {self.name} PARTITION ({partition}) SET LOCATION {_quote_sql_string(bucket_folder)}"
        )

    def _bucket_history(self, base_version: int) -> dict[str, list[str]]:
        """Return each bucket's folders from the complete ``base_version`` and later patches, oldest first."""
        history = defaultdict(list)
        for version in [
            base_version,
            *(patch for patch in self._versions(_PATCH) if patch > base_version),
        ]:
            for folder in files.matching(
                self.spark, f"{self._folder(version)}/{_BUCKET_COLUMN}=*"
            ):
                history[folder.rpartition("/")[2]].append(folder)
        return history

    def _conform(
        self, df: DataFrame, target_columns: list[str], observation: Observation
    ) -> DataFrame:
        input_types = dict(df.dtypes)

        def cast_column(name: str) -> Column:
            if name == _BUCKET_COLUMN:
                return col(name)
            if name not in self.schema.names:
                return lit(None)
            target_type = self.schema[name].dataType
            # Even a cast that only changes nullability would rebuild a nested value field by field.
            return (
                col(name)
                if input_types.get(name) == target_type.simpleString()
                else col(name).cast(target_type)
            )

        df = df.select([cast_column(name).alias(name) for name in target_columns])
        not_null_checks = [
            f"{field.name} IS NOT NULL" for field in self.schema if not field.nullable
        ]
        first_column = col(target_columns[0])
        for check in (*not_null_checks, *self.spec.checks):
            constraint_error = raise_error(
                f"{self.spec.name} refuses a row that fails: {check}"
            )
            first_column = when(expr(check), first_column).otherwise(constraint_error)
        return df.withColumn(target_columns[0], first_column).observe(
            observation, F.count("*").alias("rows")
        )

    def _create(self, version: int) -> None:
        partition = self.spec.partition
        folder = self._folder(version)
        columns = (
            f"{self.spec.columns}, {_BUCKET_COLUMN} int"
            if self.spec.bucketed
            else self.spec.columns
        )
        if partition and files.matching(self.spark, f"{folder}/part-*"):
            raise RuntimeError(
                f"{folder} was written without partitions; load its rows into a new warehouse"
            )
        files.create_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"{f'PARTITIONED BY ({partition})' if partition else ''} "
            f"LOCATION {_quote_sql_string(folder)}"
        )
        if partition and files.matching(self.spark, f"{folder}/{partition}=*"):
            self.spark.catalog.recoverPartitions(self.name)
            for folders in self._bucket_history(version).values():
                if len(folders) > 1:
                    self._point_at(folders[-1])

    def _add_missing_columns(self) -> None:
        existing_columns = self.read().columns
        missing_fields = StructType(
            [field for field in self.schema if field.name not in existing_columns]
        )
        if len(missing_fields):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing_fields.toNullable().toDDL()})"
            )

    def _publish(self, version: int) -> None:
        files.create_marker_file(self.spark, f"{self._folder(version)}/{_COMPLETE}")
        same_schema = self.read().schema.simpleString() == self.schema.simpleString()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self._folder(version))}"
        )
        if self.spec.partition or not same_schema:
            self._redeclare(version)

    def _redeclare(self, version: int) -> None:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{self.name} is a managed table; dropping it would delete its files"
            )
        self.spark.sql(f"DROP TABLE {self.name}")
        self._create(version)

    def _versions(self, marker: str | None = None) -> list[int]:
        suffix = f"/{marker}" if marker else ""
        paths = files.matching(self.spark, f"{self.home}/v[0-9]*{suffix}")
        return sorted(
            int(path.removesuffix(suffix).rpartition("/v")[2]) for path in paths
        )

    def _folder(self, version: int) -> str:
        return f"{self.home}/v{version:06d}"


def _get_bucket_count(key_count: int) -> int:
    return (
        1
        if key_count <= _SINGLE_BUCKET_MAX_KEYS
        else min(math.isqrt(key_count), _MAX_BUCKETS)
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
