"""Trips from dock events: each return paired with the vehicle's preceding pick-up.

For each board, events are ordered by ``ts`` then ``event_id``. A return whose
immediately preceding event (faults included) is a pick-up makes one trip; any other
event makes none.

A window over a whole board would put all of one vehicle's history in one task. The
events are therefore cut into time buckets per board: "previous event" is a ``lag``
within a (board, bucket) partition, and the first event of a bucket takes as its
predecessor the last event of the board's previous non-empty bucket, which is added
to the bucket as a context row. The per-bucket tails are a small aggregate (one row
per board and bucket), so no task ever holds more than one bucket of one board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.schemas import PAIRED_TRIP_COLUMNS

EVENT_COLUMNS = ["event_id", "board_id", "station_id", "kind", "ts", "user_id"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once: redeliveries are equal in everything but ``received_at``.

    Copies are recognised by their whole content, not by ``event_id`` alone, so two
    different events that happen to share an id are both kept. A partial aggregate
    runs before the shuffle, so even an event delivered very many times reaches the
    shuffle at most once per task.
    """
    return events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)


def distinct_moves(events: DataFrame) -> DataFrame:
    """Each pick-up and return once; the rider doesn't tell events apart and is left null."""
    moves = events.where(F.col("kind").isin("pickup", "return"))
    return distinct_events(moves.withColumn("user_id", F.lit(None).cast("string")))


def with_bucket(events: DataFrame, bucket_hours: int) -> DataFrame:
    hours = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("ts")
    return events.withColumn("bucket", F.floor(hours / F.lit(bucket_hours)).cast("bigint"))


# Events of a board in time order; the further columns only settle ties between
# different events sharing a time stamp and an id.
EVENT_ORDER = ["ts", "event_id", "kind", "station_id", "user_id"]


def _order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def _event_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ("ts", "event_id", "kind", "station_id", "user_id")])


def previous_events(events: DataFrame, context: DataFrame | None = None,
                    bucket_hours: int = 24) -> DataFrame:
    """Each event with ``prev``, the struct of its board's preceding event (or null).

    ``context`` optionally holds earlier events (same columns) that may precede the
    first event of a board but are not themselves reported, such as the last event of
    each board already processed by a stream.
    """
    ev = with_bucket(events.select(*EVENT_COLUMNS), bucket_hours).withColumn("_ctx", F.lit(False))
    if context is not None:
        ctx = with_bucket(context.select(*EVENT_COLUMNS), bucket_hours) \
            .withColumn("_ctx", F.lit(True))
        ev = ev.unionByName(ctx)
    order = _order_struct()
    tails = ev.groupBy("board_id", "bucket").agg(F.max_by(_event_struct(), order).alias("tail"))
    by_board = Window.partitionBy("board_id").orderBy("bucket")
    carried = tails.withColumn("bucket", F.lead("bucket").over(by_board)) \
        .where(F.col("bucket").isNotNull()) \
        .select("board_id", "bucket", "tail.*", F.lit(None).cast("boolean").alias("_ctx"))
    rows = ev.unionByName(carried.select(*ev.columns))
    in_bucket = Window.partitionBy("board_id", "bucket").orderBy(*EVENT_ORDER)
    with_prev = rows.withColumn("prev", F.lag(_event_struct()).over(in_bucket))
    # Carried rows (null _ctx) and context rows (true) are predecessors only.
    return with_prev.where(~F.coalesce(F.col("_ctx"), F.lit(True))).drop("_ctx", "bucket")


def pair_dock_events(events: DataFrame, context: DataFrame | None = None,
                     bucket_hours: int = 24) -> DataFrame:
    """Paired trips: ``return_event_id, board_id, user_id, start_time,
    start_station_id, stop_time, end_station_id``."""
    prev = previous_events(events, context, bucket_hours)
    pairs = prev.where((F.col("kind") == "return") & (F.col("prev.kind") == "pickup"))
    return pairs.select(
        F.col("event_id").alias("return_event_id"), "board_id",
        F.col("prev.user_id").alias("user_id"), F.col("prev.ts").alias("start_time"),
        F.col("prev.station_id").alias("start_station_id"), F.col("ts").alias("stop_time"),
        F.col("station_id").alias("end_station_id")).select(*PAIRED_TRIP_COLUMNS)


def last_event_per_board(events: DataFrame) -> DataFrame:
    """The latest event of each board (by ts, event_id), as event rows."""
    last = events.groupBy("board_id").agg(
        F.max_by(_event_struct(), _order_struct()).alias("e"))
    return last.select("board_id", "e.*").select(*EVENT_COLUMNS)
