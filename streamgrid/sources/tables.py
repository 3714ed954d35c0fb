"""Readers for the package's Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgrid import schemas
from streamgrid.session import ship_package


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the package's declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ride_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RIDE_EVENT).parquet(path)


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, with the table's declared schema.

    Files are taken in modification-time order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    # Stream jobs run Python state functions on the executors; the package must be
    # shipped before they are defined, since each captures the session's Python files.
    ship_package(spark)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
