"""Trip store upserts, partition-pruned loads, backfills and saved top lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import multiset
from tripwise.functions.periods import month_period
from tripwise.operators.counts import route_counts
from tripwise.operators.ranking import top_routes, top_routes_from_saved, top_routes_per_station
from tripwise.plans.backfill import (
    backfill_daily_route_counts,
    daily_route_counts,
    save_daily_route_counts,
)
from tripwise.sources import reports
from tripwise.sources.feed import current_trips, read_trip_feed


def feed(spark, tables):
    return read_trip_feed(spark, f"{tables}/trip_feed.parquet")


def test_backfill_equals_full_recount(spark, tables_small, workdir):
    deliveries = feed(spark, tables_small)
    cutoff = dt.datetime(2025, 7, 1)
    path = f"{workdir}/daily"
    save_daily_route_counts(deliveries.where(F.col("recorded_at") < F.lit(cutoff)), path)
    before = spark.read.parquet(path).where(F.col("trip_date") < dt.date(2025, 6, 1)).collect()
    backfill_daily_route_counts(spark, deliveries, path, cutoff)
    got = spark.read.parquet(path).select("trip_date", "start_station_id", "end_station_id",
                                          "trips")
    assert multiset(got.collect()) == multiset(daily_route_counts(current_trips(deliveries))
                                               .collect())
    assert len(before) > 0


def test_saved_lists_answer_equals_direct_ranking(spark, tables_small, workdir):
    trips = current_trips(feed(spark, tables_small))
    for month in (3, 6, 11):
        when = month_period(2025, month)
        counts = route_counts(trips, when)
        root = f"{workdir}/saved-{month}"
        for side in ("start", "end"):
            reports.save_top_routes(top_routes_per_station(counts, side, 10), root, when, side, 10)
        saved = reports.load_saved_top_routes(spark, root, when)
        assert top_routes_from_saved(saved, 10).collect() == top_routes(counts, 10).collect()


def test_saved_lists_rerun_replaces_own_period_and_side(spark, tables_small, workdir):
    trips = current_trips(feed(spark, tables_small))
    root = f"{workdir}/saved"
    june, july = month_period(2025, 6), month_period(2025, 7)
    for when, side in [(june, "start"), (july, "start"), (june, "end"), (june, "start")]:
        reports.save_top_routes(top_routes_per_station(route_counts(trips, when), side, 10),
                                root, when, side, 10)
    saved = reports.load_saved_top_routes(spark, root)
    counts = saved.groupBy("period_start", "side").count().collect()
    assert len(counts) == 3
    once = saved.groupBy("period_start", "side", "station_id", "rank").count() \
        .where(F.col("count") > 1).count()
    assert once == 0
