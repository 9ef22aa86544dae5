"""Row filters on trips. All are simple predicates that Spark pushes to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.periods import Period, ntz_lit


def in_period(trips: DataFrame, period: Period, inclusive: bool = True,
              column: str = "start_time") -> DataFrame:
    """Trips that start in the period: both bounds kept, or both left out."""
    t = F.col(column)
    lo, hi = ntz_lit(period.start), ntz_lit(period.end)
    cond = t.between(lo, hi) if inclusive else (t > lo) & (t < hi)
    return trips.where(cond)


def from_station(trips: DataFrame, station_id: str) -> DataFrame:
    return trips.where(F.col("start_station_id") == F.lit(station_id))


def to_station(trips: DataFrame, station_id: str) -> DataFrame:
    return trips.where(F.col("end_station_id") == F.lit(station_id))


def for_user(trips: DataFrame, user_id: str) -> DataFrame:
    return trips.where(F.col("user_id") == F.lit(user_id))


def finished(trips: DataFrame) -> DataFrame:
    """Trips with a known end station."""
    return trips.where(F.col("end_station_id").isNotNull())
