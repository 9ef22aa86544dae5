"""Journeys: trips that a rider continues on another vehicle after a short stop.

A rider's trips are cut into days. The last trip of a day goes along to the rider's next day
with trips, to tell whether that one continues it, and so does the number of journeys begun
before. So even an account that rides all the time is spread over tasks by days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIP = ["start_time", "trip_id", "start_station_id", "end_station_id", "stop_time"]


def number_journeys(trips: DataFrame, longest_stop_minutes: int = 15) -> DataFrame:
    """Add ``journey``, the number of the rider's journey that a trip belongs to, from 1.

    ``trips`` has ``user_id`` and the columns of ``TRIP``, none of them null. A trip continues
    the rider's previous one (by start time, then trip id) if it starts where that ended, and
    not before its end nor more than ``longest_stop_minutes`` after it.
    """
    dated = trips.select("user_id", F.to_date("start_time").alias("day"), F.struct(*TRIP).alias("trip"))
    riders = Window.partitionBy("user_id").orderBy("day")
    last = dated.groupBy("user_id", "day").agg(F.max("trip").alias("last")).select(
        "user_id", "day", F.lag("last").over(riders).alias("last"))
    in_day = Window.partitionBy("user_id", "day").orderBy("trip")
    ordered = dated.withColumn("in_day", F.lag("trip").over(in_day)).join(last, ["user_id", "day"])
    before = F.coalesce("in_day", "last")
    stop = F.col("trip.start_time") - before["stop_time"]
    continues = (F.col("trip.start_station_id") == before["end_station_id"]) & stop.between(
        F.expr("INTERVAL 0 MINUTE"), F.make_dt_interval(mins=F.lit(longest_stop_minutes)))
    begun = ordered.select("user_id", "day", "trip", F.when(continues, 0).otherwise(1).alias("begins"))
    earlier = begun.groupBy("user_id", "day").agg(F.sum("begins").alias("n")).select(
        "user_id", "day", F.coalesce(F.sum("n").over(riders.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n"))
    so_far = F.sum("begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return begun.withColumn("so_far", so_far).join(earlier, ["user_id", "day"]).select(
        "user_id", "trip.*", (F.col("n") + F.col("so_far")).alias("journey"))


def journey_routes(trips: DataFrame, longest_stop_minutes: int = 15) -> DataFrame:
    """Journeys per first and last station: ``journeys``, their ``trips``, and ``changed``, those of several trips.

    Trips without a rider, an end station or a stop time are left out.
    """
    usable = trips.where("user_id IS NOT NULL AND end_station_id IS NOT NULL AND stop_time IS NOT NULL")
    order = F.struct("start_time", "trip_id")
    journeys = number_journeys(usable, longest_stop_minutes).groupBy("user_id", "journey").agg(
        F.min_by("start_station_id", order).alias("start_station_id"),
        F.max_by("end_station_id", order).alias("end_station_id"), F.count("*").alias("trips"))
    return journeys.groupBy("start_station_id", "end_station_id").agg(
        F.count("*").alias("journeys"), F.sum("trips").alias("trips"), F.count_if(F.col("trips") > 1).alias("changed"))
