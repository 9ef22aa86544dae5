"""Alerts for vehicles that were picked up and not seen again in time.

Events come late, up to ``lateness`` after they happened, but an alert doesn't wait for them: each
micro-batch judges every pick-up by the events that have arrived. The alert table is a log of
what changed: ``raised``, ``changed`` (the vehicle was seen after all, too late) and ``withdrawn``
(a late event shows that it was seen in time). The last entry of a pick-up counts.

No event older than ``max(ts seen) - lateness`` can still arrive. What is left to judge are the
events after that moment and the last one of each board before it; they are the state, saved as
a version per batch together with the alerts that may still change. A progress row written last
completes a version. A batch that runs again starts from the version before it and replaces its
own files, so that restarts neither lose nor repeat alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.periods import ntz_lit
from tripwise.operators.pairing import EVENT_COLUMNS, distinct_moves, last_event_per_board, previous_events
from tripwise.schemas import DOCK_EVENT_SCHEMA
from tripwise.streaming.sources import dock_event_stream, run_available
from tripwise.streaming.state import latest_progress, read_or_empty

LATENESS, LONGEST_TRIP = dt.timedelta(days=10), dt.timedelta(hours=24)
PICKUP = ["event_id", "board_id", "station_id", "picked_up_at"]
ALERT_SCHEMA = "event_id bigint, board_id string, station_id string, picked_up_at timestamp_ntz, seen_again_at timestamp_ntz"
EVENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DOCK_EVENT_SCHEMA if f.name in EVENT_COLUMNS)


def overdue_pickups(events: DataFrame, before: DataFrame, latest: dt.datetime, longest: dt.timedelta) -> DataFrame:
    """Pick-ups whose next event is more than ``longest`` later, or still missing after that time.

    ``before`` has the last earlier event of each board and ``latest`` is the time of the newest event.
    """
    longest_trip = F.make_dt_interval(secs=F.lit(longest.total_seconds()))
    followed = previous_events(events, before).select("board_id", F.col("prev").alias("e"), F.col("ts").alias("seen_again_at"))
    final = last_event_per_board(before.unionByName(events)).select(
        "board_id", F.struct("ts", "event_id", "kind", "station_id", "user_id").alias("e"),
        F.lit(None).cast("timestamp_ntz").alias("seen_again_at"))
    return followed.union(final).where(
        (F.col("e.kind") == "pickup") & (F.coalesce("seen_again_at", ntz_lit(latest)) > F.col("e.ts") + longest_trip)).select(
        "e.event_id", "board_id", "e.station_id", F.col("e.ts").alias("picked_up_at"), "seen_again_at")


def alert_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the alerts ``old`` into ``new``: ``change`` and the alert's columns."""
    was = old.select(*PICKUP, F.struct("seen_again_at").alias("was"))
    now = new.select(*PICKUP, F.struct("seen_again_at").alias("now"))
    change = (F.when(F.col("was").isNull(), "raised").when(F.col("now").isNull(), "withdrawn")
              .when(~F.col("was").eqNullSafe(F.col("now")), "changed"))
    return was.join(now, PICKUP, "full").withColumn("change", change).where("change IS NOT NULL").select(
        "change", *PICKUP, "now.seen_again_at")


def _watch_batch(alerts_path: str, state_path: str, lateness: dt.timedelta, longest: dt.timedelta):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = latest_progress(spark, state_path, batch_id)
        version = -1 if prior is None else prior.batch

        def saved(name: str, schema: str) -> DataFrame:
            return read_or_empty(spark, f"{state_path}/{name}/batch={version}", schema)

        arrived = distinct_moves(batch)
        if prior is not None:
            arrived = arrived.where(F.col("ts") >= ntz_lit(prior.latest - lateness))
        events = arrived.unionByName(saved("pending", EVENTS)).dropDuplicates(EVENT_COLUMNS).persist()
        try:
            times = [t for t in (events.agg(F.max("ts")).first()[0], prior and prior.latest) if t is not None]
            if not times:
                return
            latest = max(times)
            settled = ntz_lit(latest - lateness)
            before, open_alerts = saved("boards", EVENTS), saved("open", ALERT_SCHEMA)
            overdue = overdue_pickups(events, before, latest, longest).checkpoint()
            alert_changes(open_alerts, overdue).write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
            overdue.where(F.col("seen_again_at").isNull() | (F.col("seen_again_at") >= settled)).write.mode(
                "overwrite").parquet(f"{state_path}/open/batch={batch_id}")
            events.where(F.col("ts") >= settled).write.mode("overwrite").parquet(f"{state_path}/pending/batch={batch_id}")
            last_event_per_board(before.unionByName(events.where(F.col("ts") < settled))).write.mode("overwrite").parquet(
                f"{state_path}/boards/batch={batch_id}")
            spark.createDataFrame([(batch_id, latest)], "batch bigint, latest timestamp_ntz").write.mode(
                "overwrite").parquet(f"{state_path}/progress/batch={batch_id}")
        finally:
            events.unpersist()
    return run


def watch_overdue_vehicles(spark: SparkSession, source_path: str, alerts_path: str, state_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, lateness: dt.timedelta = LATENESS,
                           longest: dt.timedelta = LONGEST_TRIP) -> None:
    """Judge all dock events available now; call again to resume."""
    events = dock_event_stream(spark, source_path, max_files_per_trigger)
    run_available(events.writeStream.foreachBatch(_watch_batch(alerts_path, state_path, lateness, longest))
                  .option("checkpointLocation", checkpoint))


def read_alert_log(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every change of an alert, with the ``batch`` that made it."""
    return read_or_empty(spark, alerts_path, f"change string, {ALERT_SCHEMA}, batch bigint")


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold now."""
    final = F.max_by(F.struct("change", "seen_again_at"), "batch").alias("final")
    return read_alert_log(spark, alerts_path).groupBy(*PICKUP).agg(final).where("final.change <> 'withdrawn'").select(
        *PICKUP, "final.seen_again_at")
