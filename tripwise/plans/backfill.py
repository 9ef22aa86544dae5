"""Saved daily route counts and their repair after late deliveries.

The saved table holds trips per (trip_date, start_station_id, end_station_id) over
current trips, partitioned by ``trip_date``. When deliveries arrive after it was
built, only the trip dates they touch are recounted and rewritten: the dates of the
late rows and the dates of the earlier versions of the trips they correct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.periods import ntz_lit

from tripwise.operators.filters import finished
from tripwise.sources.feed import current_trips
from tripwise.sources.store import cluster_for_write

ROUTE = ["start_station_id", "end_station_id"]


def daily_route_counts(current: DataFrame) -> DataFrame:
    return finished(current).groupBy(F.to_date("start_time").alias("trip_date"), *ROUTE) \
        .agg(F.count(F.lit(1)).alias("trips"))


def save_daily_route_counts(deliveries: DataFrame, path: str) -> None:
    counts = daily_route_counts(current_trips(deliveries))
    cluster_for_write(counts, "trip_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("trip_date").parquet(path)


def touched_dates(deliveries: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Trip dates whose counts late deliveries (recorded at or after ``cutoff``) may change."""
    late = deliveries.where(F.col("recorded_at") >= ntz_lit(cutoff))
    late_ids = late.select("trip_id").distinct()
    before = current_trips(deliveries.where(F.col("recorded_at") < ntz_lit(cutoff)))
    replaced = before.join(late_ids, "trip_id", "left_semi")
    return late.select(F.to_date("start_time").alias("trip_date")) \
        .union(replaced.select(F.to_date("start_time").alias("trip_date"))).distinct()


def backfill_daily_route_counts(spark: SparkSession, deliveries: DataFrame, path: str,
                                cutoff: dt.datetime) -> None:
    """Rewrite only the touched dates of the saved counts at ``path``."""
    touched = touched_dates(deliveries, cutoff).checkpoint()
    recount = daily_route_counts(current_trips(deliveries)).join(touched, "trip_date",
                                                                 "left_semi").checkpoint()
    cluster_for_write(recount, "trip_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(path)
    # A touched date left without any route is emptied; dynamic overwrite skips it.
    emptied = touched.join(recount.select("trip_date").distinct(), "trip_date", "left_anti")
    schema = recount.drop("trip_date").schema
    for row in emptied.toLocalIterator():
        spark.createDataFrame([], schema).write.mode("overwrite") \
            .parquet(f"{path}/trip_date={row.trip_date}")
