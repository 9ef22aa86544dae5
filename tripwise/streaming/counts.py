"""Running counts over arriving trip lines and dock events.

Counts are Structured Streaming aggregations whose state lives in the checkpoint;
each micro-batch writes the complete, current table as a new snapshot folder
``batch_id=<n>`` and readers take the newest one. A snapshot is bounded by the number
of groups (routes, outcomes, station-days), not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.sources.trip_lines import checked_lines, outcome_frame
from tripwise.streaming.sources import dock_event_stream, run_available, trip_line_stream

LATENESS = "10 days"


def _snapshot_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def read_latest_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    snapshots = spark.read.parquet(table_path)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(newest, "batch_id", "left_semi").drop("batch_id")


def _run_complete(counts: DataFrame, table_path: str, checkpoint: str) -> None:
    writer = counts.writeStream.outputMode("complete") \
        .foreachBatch(_snapshot_writer(table_path)).option("checkpointLocation", checkpoint)
    run_available(writer)


def stream_route_counts(spark: SparkSession, source_path: str, table_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Trips per route over every valid line seen so far (repeated lines count)."""
    lines = trip_line_stream(spark, source_path, max_files_per_trigger)
    valid = checked_lines(lines).where(F.col("reject_reason").isNull())
    counts = valid.groupBy("start_station_id", "end_station_id") \
        .agg(F.count(F.lit(1)).alias("trips"))
    _run_complete(counts, table_path, checkpoint)


def stream_ingest_stats(spark: SparkSession, source_path: str, table_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Lines per validation outcome over every line seen so far."""
    lines = trip_line_stream(spark, source_path, max_files_per_trigger)
    checked = checked_lines(lines)
    counts = checked.groupBy(F.coalesce("reject_reason", F.lit("valid")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    _run_complete(counts, table_path, checkpoint)


def read_ingest_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The five outcomes with their running counts, zero when none was seen."""
    seen = read_latest_snapshot(spark, table_path)
    return outcome_frame(spark).join(seen, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def stream_returns_by_station_day(spark: SparkSession, source_path: str, table_path: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Distinct returns per dock and calendar day of the event.

    Redelivered events are dropped by ``dropDuplicatesWithinWatermark`` on
    ``event_id`` within each dock and day (an id counts once there); the event-time watermark allows events up to 10 days late, and a
    late event counts in the day it happened.
    """
    events = dock_event_stream(spark, source_path, max_files_per_trigger)
    # Watermarks need a zoned time stamp; the wall-clock value is read as UTC, so that no
    # zone's daylight saving can move the limit.
    returns = events.where(F.col("kind") == "return") \
        .withColumn("event_time", F.to_timestamp_ltz(F.concat(F.col("ts").cast("string"), F.lit("Z")))) \
        .withColumn("day", F.to_date("ts")) \
        .withWatermark("event_time", LATENESS) \
        .dropDuplicatesWithinWatermark(["event_id", "station_id", "day"])
    counts = returns.groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("returns"))
    _run_complete(counts, table_path, checkpoint)
