"""Stage intermediate results on shared storage so that completed work survives executor loss."""

from __future__ import annotations

import atexit
import functools
import inspect
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from waycairn.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="waycairn-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_folder}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _new_staging_folder(spark: SparkSession) -> str:
    """Return a new folder that is deleted when the active ``staging_scope`` ends, or otherwise on application exit."""
    folder = new_scratch_path(spark, "staged")
    if (scoped_folders := _staged_in_scope.get()) is not None:
        scoped_folders.append(folder)
    else:
        fs, path = files.locate(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{folder}/rows"


def _write_and_read(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def staged(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage and computes the rows once. Unlike ``checkpoint()``, it also gives the
    optimizer accurate size statistics and enables column and partition pruning on later reads.
    """
    return _write_and_read(df, _new_staging_folder(df.sparkSession), *partition_by)


def stage_and_split(df: DataFrame, split_column: str, *values: str) -> list[DataFrame]:
    """Stage ``df`` in one pass and return a DataFrame for each of the ``values`` of a low-cardinality column.

    Each task keeps one file open per value. Spark would otherwise sort the rows to write one file at a time.
    """
    conf = df.sparkSession.conf
    previous_max_writers = conf.get(_MAX_FILE_WRITERS_SETTING)
    conf.set(_MAX_FILE_WRITERS_SETTING, len(values) + 1)
    try:
        staged_df = staged(df, split_column)
    finally:
        conf.set(_MAX_FILE_WRITERS_SETTING, previous_max_writers)
    return [
        staged_df.filter(col(split_column) == value).drop(split_column)
        for value in values
    ]


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` as a bucketed table so that grouping or joining on ``key`` does not shuffle it.

    The write does not shuffle either, so it creates one file per task and bucket. Use a key with few values per task.
    """
    spark = df.sparkSession
    name = f"staged_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=_new_staging_folder(spark), compression="zstd"
    )
    staged_df = spark.table(name)
    # Dropping an external table keeps its files, and the DataFrame has already resolved their bucketing.
    spark.sql(f"DROP TABLE {name}")
    return staged_df


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``df`` and return it with aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = staged(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged_df, observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with its row count."""
    staged_df, metrics = stage_with_metrics(df, count=count("*"))
    return staged_df, metrics["count"]


class StagedIterations:
    """Stages same-schema results of loop iterations in one folder so that they can be read in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _new_staging_folder(spark)
        self._schema = None
        self.sizes: list[int] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Stage and return the next iteration's result, recording its row count in ``sizes``."""
        observation = Observation()
        staged_df = _write_and_read(
            df.observe(observation, count("*").alias("rows")),
            f"{self._folder}/{len(self.sizes)}",
        )
        self._schema = staged_df.schema
        self.sizes.append(observation.get["rows"])
        return staged_df

    def read(self) -> DataFrame:
        """Read the rows of all iterations staged so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``staged`` created inside the block.

    This keeps a long-running stream from filling up scratch storage. DataFrames staged inside the block
    must not be read after it ends.
    """
    scoped_folders: list[str] = []
    token = _staged_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in scoped_folders:
            fs, path = files.locate(spark, folder)
            fs.delete(path, True)


def with_staging_cleanup[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to stage its result and delete its intermediate staged data.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        first_arg = next(
            iter(inspect.signature(job).bind(*args, **kwargs).arguments.values())
        )
        spark = (
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        result_folder = _new_staging_folder(spark)
        with staging_scope(spark):
            return _write_and_read(job(*args, **kwargs), result_folder)

    return wrapper
