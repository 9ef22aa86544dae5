"""Counting trips per station, route, rider, day and month.

Every count is a hash aggregate with a map-side partial count, so a busy station or
rider is reduced to one row per task before the shuffle. Groups without trips
produce no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.periods import Period
from tripwise.operators.filters import finished, for_user, from_station, in_period, to_station

ROUTE = ["start_station_id", "end_station_id"]


def count_by(trips: DataFrame, *keys: str, name: str = "trips") -> DataFrame:
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def arrivals_by_station(trips: DataFrame, period: Period, inclusive: bool = False) -> DataFrame:
    """Trips per end station from any origin; the period is open by default."""
    return count_by(finished(in_period(trips, period, inclusive)), "end_station_id")


def departures_by_station(trips: DataFrame, period: Period, inclusive: bool = True) -> DataFrame:
    return count_by(in_period(trips, period, inclusive), "start_station_id")


def destinations_from(trips: DataFrame, station_id: str, period: Period) -> DataFrame:
    """Start-station histogram: where the trips leaving one station ended."""
    return count_by(finished(from_station(in_period(trips, period), station_id)),
                    "end_station_id")


def origins_to(trips: DataFrame, station_id: str, period: Period) -> DataFrame:
    """End-station histogram: where the trips arriving at one station began."""
    return count_by(to_station(in_period(trips, period), station_id), "start_station_id")


def route_counts(trips: DataFrame, period: Period | None = None) -> DataFrame:
    """Trips per directed route; every station's histogram at once."""
    scoped = trips if period is None else in_period(trips, period)
    return count_by(finished(scoped), *ROUTE)


def user_route_counts(trips: DataFrame, period: Period, user_id: str | None = None
                      ) -> DataFrame:
    """Trips per rider and route; casual riders (null user) are skipped."""
    scoped = finished(in_period(trips, period))
    if user_id is not None:
        return count_by(for_user(scoped, user_id), *ROUTE)
    return count_by(scoped.where(F.col("user_id").isNotNull()), "user_id", *ROUTE)


def round_trip_counts(trips: DataFrame, period: Period) -> DataFrame:
    """Per station: trips that came back to it, and their share of its departures."""
    scoped = in_period(trips, period)
    is_round = F.col("end_station_id") == F.col("start_station_id")
    per_station = scoped.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count_if(is_round).alias("round_trips"), F.count(F.lit(1)).alias("departures"))
    return per_station.where(F.col("round_trips") > 0).select(
        "station_id", "round_trips",
        (F.col("round_trips") / F.col("departures")).cast("double").alias("share"))


def month_of(col: str = "start_time"):
    return F.trunc(F.to_date(F.col(col)), "month").alias("month")


def monthly_route_counts(trips: DataFrame) -> DataFrame:
    """Route counts per calendar month of ``start_time``."""
    return finished(trips).groupBy(month_of(), *ROUTE).agg(F.count(F.lit(1)).alias("trips"))


def station_flows(trips: DataFrame, departure_day: str | None = None,
                  arrival_day: str | None = None) -> DataFrame:
    """Departure and arrival rows, one per trip end, for per-station sums.

    ``departure_day``/``arrival_day`` name the time stamps whose dates key the rows;
    without them the rows are keyed by station only. An arrival needs a known end
    station (and a known arrival time when keyed by its day).
    """
    dep_keys = [F.col("start_station_id").alias("station_id")]
    arr_keys = [F.col("end_station_id").alias("station_id")]
    arrived = F.col("end_station_id").isNotNull()
    if departure_day is not None:
        dep_keys.append(F.to_date(departure_day).alias("day"))
        arr_keys.append(F.to_date(arrival_day).alias("day"))
        arrived = arrived & F.col(arrival_day).isNotNull()
    departures = trips.select(*dep_keys, F.lit(1).alias("dep"), F.lit(0).alias("arr"))
    arrivals = trips.where(arrived).select(*arr_keys, F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    return departures.unionByName(arrivals)


def daily_station_activity(trips: DataFrame) -> DataFrame:
    """Per station and day: departures (by start date) and arrivals (by stop date)."""
    flows = station_flows(trips, "start_time", "stop_time")
    return flows.groupBy("station_id", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"))


def station_net_flow(trips: DataFrame, period: Period) -> DataFrame:
    """Per station over a period: arrivals minus departures."""
    flows = station_flows(in_period(trips, period))
    agg = flows.groupBy("station_id").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))
