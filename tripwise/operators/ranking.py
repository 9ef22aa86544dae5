"""Top-k reports.

All rankings use one total order: ``trips`` descending, then the station ids ascending
as strings, so ranks never tie. Per-group top-k is ``row_number() <= k`` over the
group, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle; a global
top-k is ``orderBy().limit(k)``, planned as ``TakeOrderedAndProject``.
Ranking always runs on counted rows, so a group holds at most one row per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.periods import Period
from tripwise.operators.counts import ROUTE, route_counts

def route_order() -> list:
    """The total order of routes: trips descending, then both ids ascending."""
    return [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]


def top_stations(histogram: DataFrame, station_col: str, k: int | None = 10) -> DataFrame:
    """Rank one station's histogram: ``rank, <station_col>, trips``; ``k=None`` keeps all."""
    w = Window.orderBy(F.col("trips").desc(), F.col(station_col).asc())
    ordered = histogram.orderBy(F.col("trips").desc(), F.col(station_col).asc())
    if k is not None:
        ordered = ordered.limit(k)
    return ordered.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", station_col, "trips")


def top_routes(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used routes of a route-count table: ``rank, start, end, trips``."""
    top = counts.orderBy(*route_order()).limit(k)
    w = Window.orderBy(*route_order())
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", *ROUTE, "trips")


def top_routes_in(trips: DataFrame, period: Period, k: int = 10) -> DataFrame:
    return top_routes(route_counts(trips, period), k)


def top_routes_per_station(counts: DataFrame, side: str, k: int = 10) -> DataFrame:
    """Top k routes of every start station (``side='start'``) or end station."""
    if side not in ("start", "end"):
        raise ValueError(f"side must be 'start' or 'end', not {side!r}")
    group, other = (("start_station_id", "end_station_id") if side == "start"
                    else ("end_station_id", "start_station_id"))
    w = Window.partitionBy(group).orderBy(F.col("trips").desc(), F.col(other).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, other, "trips", "rank")


def top_per_group(counts: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (no shared ranks)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def top_routes_from_saved(saved: DataFrame, k: int = 10) -> DataFrame:
    """Overall top k from saved per-station lists, without recounting.

    Exact when the lists come from one period, were saved with at least k rows per
    station under the same order, and cover every station of a side: a route in the
    overall top k has fewer than k routes ahead of it, so it is in its station's list.
    A route saved under both sides carries the same count, so it is kept once, never
    summed.
    """
    routes = saved.select(*ROUTE, "trips").dropDuplicates(ROUTE)
    return top_routes(routes, k)
