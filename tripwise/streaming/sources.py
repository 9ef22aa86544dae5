"""Streaming reads of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwise.schemas import DOCK_EVENT_SCHEMA, TRIP_LINE_SCHEMA


def table_source(tables_dir: str, name: str) -> str:
    """The path of one table for a stream, be it a single file or a folder of part files.

    A stream can't start from the plain path of a single file, but from a pattern for it.
    """
    return f"{tables_dir}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, source_path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def trip_line_stream(spark: SparkSession, source_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source_path, TRIP_LINE_SCHEMA, max_files_per_trigger)


def dock_event_stream(spark: SparkSession, source_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source_path, DOCK_EVENT_SCHEMA, max_files_per_trigger)


def run_available(writer) -> None:
    """Process everything available now, then stop (a resumable batch-style run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
