"""Report sinks: count lines, chart JSON and saved top lists.

Every writer replaces its own output, so a rerun gives the same files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.periods import Period, ntz_lit


def count_lines(counts: DataFrame, key: str, count: str = "trips", sep: str = ": ") -> DataFrame:
    """``line``: key, separator, count in plain decimal. ``sep=':'`` is the compact form."""
    return counts.select(F.concat(F.col(key), F.lit(sep), F.col(count).cast("string"))
                         .alias("line"))


def write_count_report(counts: DataFrame, key: str, path: str, count: str = "trips",
                       sep: str = ": ") -> None:
    """One ``key: count`` text line per group, unordered, no header."""
    count_lines(counts, key, count, sep).withColumnRenamed("line", "value") \
        .write.mode("overwrite").text(path)


def read_count_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_count_lines(lines: DataFrame, key: str, count: str = "trips", sep: str = ": "
                      ) -> DataFrame:
    """Back from report lines to ``key, count, line``."""
    pattern = "^([\\s\\S]*)" + re.escape(sep) + "(-?\\d+)$"
    return lines.select(F.regexp_extract("line", pattern, 1).alias(key),
                        F.regexp_extract("line", pattern, 2).cast("bigint").alias(count),
                        "line")


def sorted_bars(bar_fields: list[str], count: str = "trips", ties: list[str] | None = None
                ) -> Column:
    """Collect bars as structs of ``bar_fields`` ordered by count desc, then ``ties`` asc.

    Used after counting, so a group collects at most one element per bar.
    """
    ties = ties or [f for f in bar_fields if f != count]
    key = F.struct((-F.col(count)).alias("_neg"), *[F.col(t).alias(f"_t{i}")
                                                    for i, t in enumerate(ties)],
                   *[F.col(f) for f in bar_fields])
    collected = F.sort_array(F.collect_list(key))
    return F.transform(collected, lambda s: F.struct(*[s[f].alias(f) for f in bar_fields]))


def chart_data(counts: DataFrame, by: str, bar_fields: list[str], count: str = "trips"
               ) -> DataFrame:
    """One row per ``by`` value: ``bars`` sorted by count, and their ``total``."""
    return counts.groupBy(by).agg(sorted_bars(bar_fields, count).alias("bars"),
                                  F.sum(count).cast("bigint").alias("total"))


def export_chart_data(chart: DataFrame, path: str) -> None:
    """Write one JSON object per row (station or rider)."""
    chart.write.mode("overwrite").json(path)


def read_chart_data(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def save_top_routes(top: DataFrame, root: str, period: Period, side: str, k: int) -> None:
    """Save per-station top lists under their period and side.

    ``top`` is the output of ``top_routes_per_station`` for ``side``. The lists go to
    the partition ``period=<label>/side=<side>`` of the table at ``root``, which is
    replaced as a whole: a rerun changes only its own period and side.
    """
    station = "start_station_id" if side == "start" else "end_station_id"
    rows = top.select(
        ntz_lit(period.start).alias("period_start"),
        ntz_lit(period.end).alias("period_end"),
        F.col(station).alias("station_id"), "start_station_id", "end_station_id",
        F.col("trips").cast("bigint").alias("trips"), F.col("rank").cast("int").alias("rank"),
        F.lit(k).cast("int").alias("k"))
    rows.write.mode("overwrite").parquet(f"{root}/period={period.label()}/side={side}")


SAVED_TOP_COLUMNS = ["period_start", "period_end", "side", "station_id", "start_station_id",
                     "end_station_id", "trips", "rank", "k"]


def load_saved_top_routes(spark: SparkSession, root: str, period: Period | None = None,
                          side: str | None = None) -> DataFrame:
    """Saved lists, optionally of one period and side (read by partition pruning)."""
    saved = spark.read.option("basePath", root).parquet(root)
    if period is not None:
        saved = saved.where(F.col("period") == period.label())
    if side is not None:
        saved = saved.where(F.col("side") == side)
    return saved.select(*SAVED_TOP_COLUMNS)
