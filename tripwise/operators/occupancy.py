"""How full docks are: vehicles docked at each station, hour by hour.

A vehicle is docked from its return until just before its next event. Every stay adds one to
its station at its start and takes one away at its end, and the sum of these steps is the
number docked. Steps are summed within a station and day and carried on from day to day, so
that no task holds the whole history of a dock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.periods import Period, ntz_lit
from tripwise.operators.pairing import distinct_moves, last_event_per_board, previous_events


def docked_steps(events: DataFrame) -> DataFrame:
    """``station_id, ts, step``: by how much the number docked changes at each moment."""
    moves = distinct_moves(events)
    left = previous_events(moves).where("prev.kind = 'return'")
    stays = left.selectExpr("stack(2, prev.station_id, prev.ts, 1, prev.station_id, ts, -1) AS (station_id, ts, step)")
    parked = last_event_per_board(moves).where("kind = 'return'").select("station_id", "ts", F.lit(1).alias("step"))
    return stays.union(parked).groupBy("station_id", "ts").agg(F.sum("step").alias("step"))


def docked_by_hour(events: DataFrame, period: Period) -> DataFrame:
    """``station_id, hour, least_docked, most_docked`` of every hour in which a vehicle was docked.

    Hours without an event go on with the number left by the last event before them. A
    station has at most one row an hour there, however many events it has.
    """
    by_day = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    steps = docked_steps(events).withColumn("day", F.to_date("ts"))
    carried = steps.groupBy("station_id", "day").agg(F.sum("step").alias("net")).select(
        "station_id", "day", F.coalesce(F.sum("net").over(by_day), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("station_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    docked = steps.withColumn("moved", F.sum("step").over(in_day)).join(carried, ["station_id", "day"]).select(
        "station_id", "ts", (F.col("carried") + F.col("moved")).alias("docked"),
        F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
    hours = docked.groupBy("station_id", "hour").agg(
        F.min("docked").alias("least"), F.max("docked").alias("most"), F.min("ts").alias("first"),
        F.max_by("docked", "ts").alias("final"))

    station = Window.partitionBy("station_id").orderBy("hour")
    before = F.when(F.col("first") > F.col("hour"), F.coalesce(F.lag("final").over(station), F.lit(0)))
    one_hour = F.expr("INTERVAL 1 HOUR")
    quiet_from = F.greatest(F.col("hour") + one_hour, ntz_lit(period.start))
    quiet_to = F.least(F.lead("hour").over(station) - one_hour, F.date_trunc("hour", ntz_lit(period.end)).cast("timestamp_ntz"))
    spans = hours.select("station_id", "hour", F.least("least", before).alias("least"), F.greatest("most", before).alias("most"),
                         "final", quiet_from.alias("quiet_from"), quiet_to.alias("quiet_to"))
    busy = F.array(F.struct("hour", F.col("least").alias("least_docked"), F.col("most").alias("most_docked")))
    quiet = F.when((F.col("final") > 0) & (F.col("quiet_from") <= F.col("quiet_to")), F.transform(
        F.sequence("quiet_from", "quiet_to", one_hour), lambda h: F.struct(
            h.alias("hour"), F.col("final").alias("least_docked"), F.col("final").alias("most_docked"))))
    return spans.select("station_id", F.inline(F.concat(busy, F.coalesce(quiet, F.array())))).where(
        (F.col("most_docked") > 0) & F.col("hour").between(ntz_lit(period.start), ntz_lit(period.end)))


def capacity_pressure(events: DataFrame, docks: DataFrame, period: Period) -> DataFrame:
    """``docked_by_hour`` with each dock's ``capacity`` and ``pressure``, the share of it in use at most.

    ``pressure`` is null where the capacity is unknown or 0, and over 1 where more vehicles
    were recorded than fit.
    """
    capacity = docks.select("station_id", "capacity")
    return docked_by_hour(events, period).join(capacity, "station_id", "left").withColumn(
        "pressure", F.when(F.col("capacity") != 0, F.col("most_docked") / F.col("capacity")))
