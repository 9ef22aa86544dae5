"""Trip deliveries and the current version of each trip.

Every ``trip_feed`` row is a delivery; a trip may be delivered more than once, as an
exact repeat or as a corrected version. The current trip is the delivery with the
latest ``recorded_at``; ties go to the greatest value of the other columns in
``VERSION_COLUMNS``, one after another, nulls lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.schemas import TRIP_FEED_COLUMNS

VERSION_COLUMNS = ["recorded_at", "stop_time", "end_station_id", "user_id", "start_time", "start_station_id", "board_id"]


def read_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TRIP_FEED_COLUMNS)


def current_trips(deliveries: DataFrame) -> DataFrame:
    """One row per ``trip_id``: its current delivery, columns unchanged.

    Planned as a ``row_number() = 1`` window, which Spark runs as a partial
    ``WindowGroupLimit`` before the shuffle on ``trip_id`` and a final one after it:
    however many copies one trip has, each map task ships at most one of them.
    Column pruning reaches the scan, so callers select only what they need, and the
    ``VERSION_COLUMNS``, so that every report picks the same delivery. Columns beyond
    those settle only what is equal in all of them.
    """
    rest = [c for c in TRIP_FEED_COLUMNS if c in deliveries.columns]
    rest += [c for c in deliveries.columns if c not in rest]
    order = [c for c in VERSION_COLUMNS if c in rest] + [c for c in rest if c not in ("trip_id", *VERSION_COLUMNS)]
    w = Window.partitionBy("trip_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return deliveries.withColumn("_version", F.row_number().over(w)) \
        .where(F.col("_version") == 1).drop("_version")


def load_current_trips(spark: SparkSession, feed_path: str, columns: list[str] | None = None
                       ) -> DataFrame:
    """Current trips of a feed table, restricted to ``columns`` (plus ``trip_id``).

    The scan reads these and the few columns that decide which delivery is current.
    """
    feed = read_trip_feed(spark, feed_path)
    if columns is None:
        return current_trips(feed)
    keep = list(dict.fromkeys(["trip_id", *columns]))
    return current_trips(feed.select(*dict.fromkeys(keep + VERSION_COLUMNS))).select(*keep)
