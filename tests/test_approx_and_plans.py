"""Approximate reports within their stated error, and the shape of key plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripwise.functions.periods import period
from tripwise.operators.approx import approx_distinct_routes_per_user, approx_top_routes
from tripwise.operators.counts import route_counts
from tripwise.operators.requests import match_requests
from tripwise.plans import catalog
from tripwise.sources.feed import load_current_trips
from tripwise.sources.requests import read_requests, valid_requests

YEAR = period("2025-01-01 00:00:00", "2025-12-31 23:59:59")


def trips(spark, tables, cols):
    return load_current_trips(spark, f"{tables}/trip_feed.parquet", cols)


def test_approx_top_routes_error_bounds(spark, tables_small):
    t = trips(spark, tables_small, ["start_time", "start_station_id", "end_station_id"])
    exact = {(r.start_station_id, r.end_station_id): r.trips
             for r in route_counts(t, YEAR).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = approx_top_routes(t.repartition(8).where(F.col("start_time").between(
        YEAR.start, YEAR.end)), 10).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    listed = set()
    for r in got:
        key = (r.start_station_id, r.end_station_id)
        listed.add(key)
        assert abs(r.trips - exact[key]) <= 0.001 * n
        assert exact[key] >= c10 - 0.002 * n
    for key, count in exact.items():
        if count > c10 + 0.002 * n:
            assert key in listed


def test_approx_top_routes_of_even_trips(spark):
    even = spark.range(200_000).selectExpr(
        "CAST(id % 400 AS STRING) AS start_station_id", "CAST(id DIV 400 AS STRING) AS end_station_id")
    assert len(approx_top_routes(even, 10).collect()) == 10


def test_approx_distinct_routes_within_five_percent(spark, tables_large):
    t = trips(spark, tables_large, ["start_time", "user_id", "start_station_id",
                                    "end_station_id"]).where(
        F.col("start_time").between(YEAR.start, YEAR.end))
    exact = {r.user_id: r.n for r in t.where(F.col("user_id").isNotNull()
                                             & F.col("end_station_id").isNotNull())
             .groupBy("user_id").agg(F.count_distinct("start_station_id", "end_station_id")
                                     .alias("n")).collect()}
    got = {r.user_id: r.routes for r in approx_distinct_routes_per_user(t).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[u] - exact[u]) <= 0.05 * exact[u] for u in exact)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_trips_limit_before_shuffle_and_prune_columns(spark, tables_small):
    plan = plan_of(catalog.route_counts(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "start_station_name" not in plan.split("FileScan")[-1].split("ReadSchema")[-1]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_request_matching_broadcasts_requests(spark, tables_small):
    reqs = valid_requests(read_requests(spark, f"{tables_small}/route_requests.parquet"))
    t = trips(spark, tables_small, ["start_time", "start_station_id", "end_station_id"])
    matches = match_requests(t, reqs)
    matches.collect()  # Spark chooses by the sizes it meets
    plan = plan_of(matches)
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_csv_validation_stays_in_the_jvm(spark, tables_small):
    plan = plan_of(catalog.valid_trips(spark, tables_small))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_global_top_k_is_take_ordered(spark, tables_small):
    plan = plan_of(catalog.top_routes_overall(spark, tables_small))
    assert "TakeOrderedAndProject" in plan
