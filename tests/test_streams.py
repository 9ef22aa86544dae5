"""Streams fed file by file, stopped and restarted, against the batch answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import multiset
from tripwise.operators.pairing import distinct_events, pair_dock_events
from tripwise.schemas import STORED_TRIP_COLUMNS
from tripwise.sources.trip_lines import checked_lines, ingest_stats, read_trip_lines
from tripwise.streaming.capture import capture_trip_lines, read_captured_trips, read_quarantine
from tripwise.streaming.counts import (
    read_ingest_stats,
    read_latest_snapshot,
    stream_ingest_stats,
    stream_returns_by_station_day,
    stream_route_counts,
)
from tripwise.streaming.pairing import close_dock_pairs, read_dock_pairs, stream_dock_pairs


def land(df, folder: str, order_col: str, parts: int, first: int, last: int) -> None:
    """Write rows of chunks first..last-1 (by ``order_col``) as one file each."""
    chunk = F.ntile(parts).over(Window.orderBy(order_col))
    tagged = df.withColumn("_chunk", chunk)
    for i in range(first, last):
        tagged.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def lines(spark, tables):
    return read_trip_lines(spark, f"{tables}/trip_csv.parquet")


def test_capture_restart_neither_loses_nor_repeats(spark, tables_tiny, workdir):
    src, ck = f"{workdir}/landing", f"{workdir}/ck"
    raw = lines(spark, tables_tiny).withColumn("_o", F.concat("file_name", F.lpad(
        F.col("line_no").cast("string"), 8, "0")))
    raw_lines = raw.drop("_o")
    land(raw, src, "_o", 4, 0, 2)
    args = (f"{workdir}/trips", f"{workdir}/quarantine", ck)
    capture_trip_lines(spark, src + "/*", *args, max_files_per_trigger=1)
    land(raw, src, "_o", 4, 2, 4)
    capture_trip_lines(spark, src + "/*", *args, max_files_per_trigger=1)
    capture_trip_lines(spark, src + "/*", *args, max_files_per_trigger=1)
    checked = checked_lines(raw_lines).withColumn("trip_date", F.to_date("start_time"))
    want = checked.where(F.col("reject_reason").isNull()).select(*STORED_TRIP_COLUMNS)
    got = read_captured_trips(spark, f"{workdir}/trips")
    assert multiset(got.collect()) == multiset(want.collect())
    assert read_quarantine(spark, f"{workdir}/quarantine").count() + got.count() \
        == raw_lines.count()


def test_route_counts_and_stats_streams(spark, tables_tiny, workdir):
    src = f"{workdir}/landing"
    raw = lines(spark, tables_tiny)
    land(raw, src, "line_no", 3, 0, 1)
    stream_route_counts(spark, src + "/*", f"{workdir}/rc", f"{workdir}/ck1",
                        max_files_per_trigger=1)
    stream_ingest_stats(spark, src + "/*", f"{workdir}/st", f"{workdir}/ck2",
                        max_files_per_trigger=1)
    land(raw, src, "line_no", 3, 1, 3)
    stream_route_counts(spark, src + "/*", f"{workdir}/rc", f"{workdir}/ck1",
                        max_files_per_trigger=1)
    stream_ingest_stats(spark, src + "/*", f"{workdir}/st", f"{workdir}/ck2",
                        max_files_per_trigger=1)
    checked = checked_lines(raw)
    want = checked.where(F.col("reject_reason").isNull()) \
        .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))
    assert multiset(read_latest_snapshot(spark, f"{workdir}/rc").collect()) \
        == multiset(want.collect())
    assert multiset(read_ingest_stats(spark, f"{workdir}/st").collect()) \
        == multiset(ingest_stats(checked).collect())


def test_returns_stream_counts_late_and_repeated_events(spark, tables_small, workdir):
    src = f"{workdir}/landing"
    events = spark.read.parquet(f"{tables_small}/dock_events.parquet")
    land(events, src, "received_at", 6, 0, 6)
    stream_returns_by_station_day(spark, src + "/*", f"{workdir}/r", f"{workdir}/ck",
                                  max_files_per_trigger=1)
    want = events.where(F.col("kind") == "return").groupBy(
        "station_id", F.to_date("ts").alias("day")).agg(
        F.count_distinct("event_id").alias("returns"))
    assert multiset(read_latest_snapshot(spark, f"{workdir}/r").collect()) \
        == multiset(want.collect())


def test_dock_pairing_stream_equals_batch_pairing(spark, tables_small, workdir):
    src = f"{workdir}/landing"
    events = spark.read.parquet(f"{tables_small}/dock_events.parquet")
    land(events, src, "received_at", 8, 0, 5)
    args = (f"{workdir}/out", f"{workdir}/state", f"{workdir}/ck")
    stream_dock_pairs(spark, src + "/*", *args, max_files_per_trigger=2)
    land(events, src, "received_at", 8, 5, 8)
    stream_dock_pairs(spark, src + "/*", *args, max_files_per_trigger=2)
    close_dock_pairs(spark, f"{workdir}/out", f"{workdir}/state")
    got = read_dock_pairs(spark, f"{workdir}/out")
    want = pair_dock_events(distinct_events(events))
    assert multiset(got.collect()) == multiset(want.collect())
