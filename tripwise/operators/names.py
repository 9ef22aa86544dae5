"""Station names as the trips show them.

Each trip offers two (station id, name) pairs, dated by its start time. Offers with a
null id or name are ignored; names are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def name_offers(trips: DataFrame) -> DataFrame:
    start = trips.select(F.col("start_station_id").alias("station_id"),
                         F.col("start_station_name").alias("station_name"), "start_time")
    end = trips.select(F.col("end_station_id").alias("station_id"),
                       F.col("end_station_name").alias("station_name"), "start_time")
    return start.unionByName(end) \
        .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())


def name_stats(trips: DataFrame) -> DataFrame:
    """Per (station id, name): offers, first and last seen. One partial aggregate."""
    return name_offers(trips).groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))


def station_directory(trips: DataFrame) -> DataFrame:
    """One name per station: the latest offer's name, then the greatest name.

    Offers are first reduced to one row per (id, name), so the second aggregate sees
    at most one row per name however busy the station is.
    """
    stats = name_stats(trips)
    return stats.groupBy("station_id").agg(
        F.max_by("station_name", F.struct("last_seen", "station_name")).alias("station_name"),
        F.count(F.lit(1)).alias("name_count"))


def station_name_conflicts(trips: DataFrame) -> DataFrame:
    """Every (id, name) of the stations offered two or more distinct names."""
    stats = name_stats(trips)
    multi = stats.groupBy("station_id").agg(F.count(F.lit(1)).alias("_names")) \
        .where(F.col("_names") >= 2).select("station_id")
    return stats.join(multi, "station_id", "left_semi") \
        .select("station_id", "station_name", "offers", "first_seen", "last_seen")


def with_station_names(counts: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``name_start`` and ``name_end``; unknown ids keep a null name.

    The directory has one row per station, so it is small; Spark's adaptive planner
    broadcasts it once its real size is known, and joins by shuffle otherwise.
    """
    names = directory.select("station_id", "station_name")
    start = names.select(F.col("station_id").alias("start_station_id"),
                         F.col("station_name").alias("name_start"))
    end = names.select(F.col("station_id").alias("end_station_id"),
                       F.col("station_name").alias("name_end"))
    return counts.join(start, "start_station_id", "left").join(end, "end_station_id", "left")


def unknown_station_trips(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Trips whose start or end id is not in the station directory ``docks``."""
    ids = docks.select("station_id").distinct()
    known_start = ids.select(F.col("station_id").alias("start_station_id"),
                             F.lit(True).alias("_ks"))
    known_end = ids.select(F.col("station_id").alias("end_station_id"), F.lit(True).alias("_ke"))
    tagged = trips.select("trip_id", "start_station_id", "end_station_id") \
        .join(known_start, "start_station_id", "left") \
        .join(known_end, "end_station_id", "left")
    bad_start = F.col("start_station_id").isNotNull() & F.col("_ks").isNull()
    bad_end = F.col("end_station_id").isNotNull() & F.col("_ke").isNull()
    side = (F.when(bad_start & bad_end, "both").when(bad_start, "start")
            .when(bad_end, "end"))
    return tagged.select("trip_id", "start_station_id", "end_station_id",
                         side.alias("unknown_side")).where(F.col("unknown_side").isNotNull())
