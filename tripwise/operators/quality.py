"""Data quality reports over the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Trips delivered more than once: deliveries, distinct versions, first/last time.

    Rows are first grouped on all columns (nulls equal to nulls), which collapses exact
    repeats before the shuffle; the second aggregate sees one row per version.
    """
    versions = deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_trip = versions.groupBy("trip_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"))
    return per_trip.where(F.col("deliveries") > 1)


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows recorded over an hour after the stop, or a day after an unfinished start."""
    stop_late = F.col("recorded_at") > F.col("stop_time") + F.expr("INTERVAL 1 HOUR")
    open_late = F.col("stop_time").isNull() & \
        (F.col("recorded_at") > F.col("start_time") + F.expr("INTERVAL 1 DAY"))
    return deliveries.where(stop_late | open_late)


def late_arrivals_by_day(deliveries: DataFrame) -> DataFrame:
    late = late_deliveries(deliveries)
    return late.groupBy(F.to_date("start_time").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("trip_id").alias("late_trips"),
        F.max("recorded_at").alias("last_recorded_at"))
