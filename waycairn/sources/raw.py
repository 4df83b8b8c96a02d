"""Batch and streaming readers for the planner's raw tables, using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waycairn.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """Reads raw tables from a folder with one Parquet file or directory, ``<table>.parquet``, per table."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        # The file stream source rejects a plain file path, but accepts a glob that matches one.
        return (
            self.spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{self.folder}/{{{table}.parquet}}")
        )
