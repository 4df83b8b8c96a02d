"""Hadoop file system helpers for operations that Spark's reader and writer do not expose."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def input_file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring potentially millions of paths from the JVM."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` in bytes from plan statistics, without running a job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def input_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, using Spark's existing file listing."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = locate(spark, location)
    fs.mkdirs(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = locate(spark, location)
    fs.create(path, False).close()
