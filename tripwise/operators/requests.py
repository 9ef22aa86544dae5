"""Trips matched against report requests that are themselves data.

A request gives a station, an optional side and two bounds on the trip's time key
(``yyyyMMddHHmmss``). Each trip offers three keys, its start station, its end station and
its start date. A request with a side asks for a station, one without (time only) for
every calendar day it covers, so that one equi-join over one pass of the trips answers
them all. Spark broadcasts the request table when its size check allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.time_keys import canonical_time_key


def _keyed(trips: DataFrame) -> DataFrame:
    return trips.withColumn("time_key", canonical_time_key(F.col("start_time")))


def _in_bounds() -> F.Column:
    return F.col("time_key").between(F.col("time_start"), F.col("time_end"))


def match_requests(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, trip_id, side`` for each trip matching each valid request.

    ``requests`` holds ``request_id, station_id, time_start, time_end, side, ts_start,
    ts_end`` as made by ``sources.requests.valid_requests``.
    """
    keyed = _keyed(trips.select("trip_id", "start_time", "start_station_id", "end_station_id"))
    by_key = keyed.select("trip_id", "time_key", F.inline(F.array(
        F.struct(F.lit("start").alias("kind"), F.col("start_station_id").alias("key")),
        F.struct(F.lit("end").alias("kind"), F.col("end_station_id").alias("key")),
        F.struct(F.lit("day").alias("kind"), F.to_date("start_time").cast("string").alias("key")))))
    days = F.transform(F.sequence(F.to_date("ts_start"), F.to_date("ts_end")), lambda d: d.cast("string"))
    asked = requests.select(
        "request_id", "time_start", "time_end", "side", F.coalesce("side", F.lit("day")).alias("kind"),
        F.explode(F.when(F.col("side").isNull(), days).otherwise(F.array("station_id"))).alias("key"))
    return by_key.join(asked, ["kind", "key"]).where(_in_bounds()).select("request_id", "trip_id", "side")


def counts_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, station_id, end_station_id, trips``: trips leaving each request's
    station within its numeric bounds (both included), per end station.

    Requests without a station or a bound give no rows; reversed bounds match nothing.
    """
    reqs = (
        requests.where(F.col("station_id").isNotNull() & F.col("time_start").isNotNull()
                       & F.col("time_end").isNotNull())
        .select("request_id", F.col("station_id").alias("start_station_id"),
                "time_start", "time_end"))
    keyed = _keyed(trips.where(F.col("end_station_id").isNotNull())
                   .select("start_time", "start_station_id", "end_station_id"))
    hits = keyed.join(reqs, "start_station_id").where(_in_bounds())
    return hits.groupBy("request_id", F.col("start_station_id").alias("station_id"),
                        "end_station_id").agg(F.count(F.lit(1)).alias("trips"))
