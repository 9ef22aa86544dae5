"""Trips checked against the days on which their docks were in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(periods: DataFrame) -> DataFrame:
    """``station_id, opened_on, closed_on`` without overlaps; an open end stays null.

    Overlapping, repeated and adjoining periods become one; those that close before they open
    cover no day and go.
    """
    forever = F.lit("9999-12-31").cast("date")
    closed = periods.select("station_id", "opened_on", F.coalesce("closed_on", forever).alias("closed_on")).where(
        "opened_on <= closed_on")
    order = Window.partitionBy("station_id").orderBy("opened_on", "closed_on")
    reached = F.max("closed_on").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.when(F.datediff("opened_on", reached) <= 1, 0).otherwise(1)
    return closed.withColumn("gap", gap).withColumn("span", F.sum("gap").over(order)).groupBy("station_id", "span").agg(
        F.min("opened_on").alias("opened_on"), F.max("closed_on").alias("closed_on")).select(
        "station_id", "opened_on", F.when(F.col("closed_on") < forever, F.col("closed_on")).alias("closed_on"))


def visits(trips: DataFrame) -> DataFrame:
    """``trip_id, side, station_id, day``: where each trip began and, if it did, ended."""
    return trips.selectExpr("trip_id", """stack(2,
        'start', start_station_id, to_date(start_time),
        'end', end_station_id, to_date(stop_time)) AS (side, station_id, day)""").where(
        "station_id IS NOT NULL AND day IS NOT NULL")


def visits_outside_service(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Visits on days when the dock was not in service. Docks without any period aren't judged."""
    judged = visits(trips).join(periods.select("station_id").distinct(), "station_id", "left_semi")
    served = merged_periods(periods).select(F.col("station_id").alias("dock"), "opened_on", "closed_on")
    return judged.join(served, (F.col("station_id") == F.col("dock")) & (F.col("day") >= F.col("opened_on")) & (
        F.col("closed_on").isNull() | (F.col("day") <= F.col("closed_on"))), "left_anti").select(
        "trip_id", "side", "station_id", "day")
