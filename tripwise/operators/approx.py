"""Approximate summaries for very large trip tables, with Spark's own sketches.

* Heavy routes: ``approx_top_k`` keeps a bounded number of counters a task; an estimate is
  off by a small share of all trips.
* Distinct routes per rider: HyperLogLog sketches, which stay small for riders with few
  routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.counts import ROUTE
from tripwise.operators.filters import finished
from tripwise.operators.ranking import top_routes

SEPARATOR = "\x1f"


def route_name() -> Column:
    """Both station ids as one string; sketches take plain values only."""
    return F.concat_ws(SEPARATOR, *ROUTE)


def approx_top_routes(trips: DataFrame, k: int = 10, counters: int = 100_000) -> DataFrame:
    """Top k routes by estimated count.

    Where trips are spread so evenly that fewer than k routes stand out, other routes fill
    the free ranks with 0 trips: their share is below what the sketch can tell.
    """
    routes = finished(trips).select(*ROUTE, route_name().alias("route"))
    heavy = routes.agg(F.expr(f"approx_top_k(route, {k}, {counters})").alias("top")).select(F.inline("top")).select(
        F.split_part("item", F.lit(SEPARATOR), F.lit(1)).alias(ROUTE[0]),
        F.split_part("item", F.lit(SEPARATOR), F.lit(2)).alias(ROUTE[1]), F.col("count").alias("trips"))
    others = routes.select(*ROUTE).distinct().orderBy(*ROUTE).limit(2 * k).withColumn("trips", F.lit(0).cast("bigint"))
    return top_routes(heavy.union(others).groupBy(*ROUTE).agg(F.max("trips").alias("trips")), k)


def approx_distinct_routes_per_user(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct routes per rider; ``precision`` 14 errs by less than 1% as a rule."""
    riders = finished(trips).where(F.col("user_id").isNotNull())
    return riders.groupBy("user_id").agg(F.hll_sketch_estimate(
        F.hll_sketch_agg(route_name(), precision)).cast("double").alias("routes"))
