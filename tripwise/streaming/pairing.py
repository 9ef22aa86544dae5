"""Dock events to trips on a stream, written once and never revised.

Events arrive up to ``lateness`` after they happen, and some are delivered twice. A
return can only be paired once no earlier event of its board can still arrive, that
is once its time stamp is below the horizon ``max(ts seen) - lateness``. Each
micro-batch therefore:

1. drops events below the horizon (copies of finished events, or events later than
   allowed) and copies of events already pending;
2. adds the rest to the pending events and moves the horizon forward;
3. pairs the pending events below the new horizon, using the last finished event of
   each board as context, and appends those trips;
4. keeps the other events pending and the new last event per board.

Pending events and board tails are versioned by batch id under ``state_path``; a
progress row written last marks a version complete. Re-running a batch rebuilds its
own version from the previous one, so restarts neither repeat nor lose trips. The
pairing itself is the bucketed, skew-safe ``operators.pairing.pair_dock_events``.
``close_dock_pairs`` declares the stream finished and pairs what is still pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.periods import ntz_lit
from pyspark.sql import types as T

from tripwise.operators.pairing import (
    EVENT_COLUMNS,
    distinct_events,
    last_event_per_board,
    pair_dock_events,
)
from tripwise.schemas import DOCK_EVENT_SCHEMA, PAIRED_TRIP_COLUMNS
from tripwise.streaming.sources import dock_event_stream, run_available
from tripwise.streaming.state import latest_progress

LATENESS = dt.timedelta(days=10)
EVENT_SCHEMA = T.StructType([f for f in DOCK_EVENT_SCHEMA.fields if f.name in EVENT_COLUMNS])
PROGRESS_SCHEMA = "batch bigint, horizon timestamp_ntz, max_ts timestamp_ntz, closed boolean"


def _state(spark: SparkSession, state_path: str, version) -> tuple[DataFrame, DataFrame]:
    if version is None:
        empty = spark.createDataFrame([], EVENT_SCHEMA)
        return empty, empty
    pending = spark.read.schema(EVENT_SCHEMA).parquet(f"{state_path}/pending/batch={version}")
    tails = spark.read.schema(EVENT_SCHEMA).parquet(f"{state_path}/tails/batch={version}")
    return pending, tails


def _advance(spark: SparkSession, pending: DataFrame, tails: DataFrame, horizon, max_ts,
             version: int, out_path: str, state_path: str, closed: bool) -> None:
    if closed:
        done, keep = pending, pending.limit(0)
    else:
        done = pending.where(F.col("ts") < ntz_lit(horizon))
        keep = pending.where(F.col("ts") >= ntz_lit(horizon))
    pairs = pair_dock_events(done, context=tails)
    pairs.write.mode("overwrite").parquet(f"{out_path}/batch={version}")
    keep.select(*EVENT_COLUMNS).write.mode("overwrite") \
        .parquet(f"{state_path}/pending/batch={version}")
    last_event_per_board(tails.unionByName(done.select(*EVENT_COLUMNS))).write \
        .mode("overwrite").parquet(f"{state_path}/tails/batch={version}")
    spark.createDataFrame([(version, horizon, max_ts, closed)], PROGRESS_SCHEMA) \
        .write.mode("overwrite").parquet(f"{state_path}/progress/batch={version}")


def _pair_batch(out_path: str, state_path: str, lateness: dt.timedelta):
    def run(batch: DataFrame, batch_id: int) -> None:
        seen = distinct_events(batch).persist()
        try:
            pair(seen, batch_id)
        finally:
            seen.unpersist()

    def pair(new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        prior = latest_progress(spark, state_path, batch_id)
        if prior is not None and prior.closed:
            raise RuntimeError("the dock pairing stream was closed; start a new one")
        pending, tails = _state(spark, state_path, None if prior is None else prior.batch)
        horizon = None if prior is None else prior.horizon
        max_ts = None if prior is None else prior.max_ts
        batch_max = new.agg(F.max("ts")).first()[0]
        if horizon is not None:
            new = new.where(F.col("ts") >= ntz_lit(horizon))
        if batch_max is not None and (max_ts is None or batch_max > max_ts):
            max_ts = batch_max
        if max_ts is not None:
            moved = max_ts - lateness
            horizon = moved if horizon is None or moved > horizon else horizon
        if horizon is None:
            # No event seen yet: nothing can be finished.
            horizon = dt.datetime.min
        _advance(spark, pending.unionByName(new).dropDuplicates(EVENT_COLUMNS), tails,
                 horizon, max_ts, batch_id,
                 out_path, state_path, closed=False)
    return run


def stream_dock_pairs(spark: SparkSession, source_path: str, out_path: str, state_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      lateness: dt.timedelta = LATENESS) -> None:
    """Pair all dock events available now; call again to resume."""
    events = dock_event_stream(spark, source_path, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(_pair_batch(out_path, state_path, lateness)) \
        .option("checkpointLocation", checkpoint)
    run_available(writer)


def close_dock_pairs(spark: SparkSession, out_path: str, state_path: str) -> None:
    """Declare that no more events will arrive and pair everything still pending."""
    prior = latest_progress(spark, state_path, None)
    if prior is None or prior.closed:
        return
    pending, tails = _state(spark, state_path, prior.batch)
    _advance(spark, pending, tails, None, prior.max_ts, prior.batch + 1, out_path,
             state_path, closed=True)


def read_dock_pairs(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*PAIRED_TRIP_COLUMNS)
