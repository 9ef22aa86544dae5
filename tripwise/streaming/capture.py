"""Capture: append each valid trip line arriving on a stream to the trip table.

Validation is stateless. Each micro-batch writes its valid trips partitioned by
``trip_date`` (then by ``capture_batch``) and its rejected lines to the quarantine.
Both writes replace only the partitions of their own batch, so a batch that is run
again after a failure replaces what its first attempt wrote. The trip table is plain
partitioned Parquet that batch jobs read directly; a late trip, found in a later
month's file, lands in the partition of its own trip date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.schemas import QUARANTINE_COLUMNS, STORED_TRIP_COLUMNS
from tripwise.sources.store import cluster_for_write
from tripwise.sources.trip_lines import checked_lines
from tripwise.streaming.sources import run_available, trip_line_stream


def _write_batch(table_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch).withColumn("trip_date", F.to_date("start_time")) \
            .withColumn("capture_batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            checked.where(F.col("reject_reason").isNull()) \
                .select(*STORED_TRIP_COLUMNS, "capture_batch") \
                .transform(lambda df: cluster_for_write(df, "trip_date")).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic") \
                .partitionBy("trip_date", "capture_batch").parquet(table_path)
            checked.where(F.col("reject_reason").isNotNull()) \
                .select(*QUARANTINE_COLUMNS, "capture_batch").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic") \
                .partitionBy("capture_batch").parquet(quarantine_path)
        finally:
            checked.unpersist()
    return write


def capture_trip_lines(spark: SparkSession, source_path: str, table_path: str,
                       quarantine_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the capture over all lines available now; call again to resume."""
    lines = trip_line_stream(spark, source_path, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(_write_batch(table_path, quarantine_path)) \
        .option("checkpointLocation", checkpoint)
    run_available(writer)


def read_captured_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*STORED_TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)
