"""Report requests: one raw line ``station id,start,end`` per request.

Values are split at commas, trimmed and stripped of enclosing double quotes. Bounds are
14-digit ``yyyyMMddHHmmss`` keys; further values are kept under their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.csv_fields import BLANK_LINE, trim_space
from tripwise.functions.time_keys import key_to_timestamp
from tripwise.sources.trip_lines import read_text_lines

DIGITS = r"^\d+$"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("request_id", "line")


def read_request_text(spark: SparkSession, path: str) -> DataFrame:
    """Requests from text files, one a line; ``request_id`` is the line number."""
    return read_text_lines(spark, path).select(F.col("line_no").alias("request_id"), "line")


def request_values(line: Column) -> Column:
    def clean(v: Column) -> Column:
        unq = F.when(v.rlike(r'^"[\s\S]*"$'), F.regexp_extract(v, r'^"([\s\S]*)"$', 1)) \
            .otherwise(v)
        return trim_space(unq)

    return F.transform(F.split(line, ",", -1), lambda v: clean(trim_space(v)))


def _whole(v: Column) -> Column:
    return F.when(v.rlike(DIGITS), v.try_cast("bigint"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, station_id, time_start, time_end, extras`` per request row."""
    vals = request_values(F.col("line"))
    blank = F.col("line").rlike(BLANK_LINE)
    extras = F.map_from_entries(F.transform(
        F.slice(F.col("_v"), 4, F.greatest(F.size("_v") - 3, F.lit(0))),
        lambda v, i: F.struct((i + 3).cast("string").alias("k"), v.alias("v"))))
    station = F.get(F.col("_v"), 0)
    return requests.withColumn("_v", vals).select(
        "request_id",
        F.when(~blank & (station != ""), station).alias("station_id"),
        _whole(F.get(F.col("_v"), 1)).alias("time_start"),
        _whole(F.get(F.col("_v"), 2)).alias("time_end"),
        F.when(F.size("_v") > 3, extras)
         .otherwise(F.create_map().cast("map<string,string>")).alias("extras"),
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """``request_id, outcome`` with the first problem that makes a line unusable.

    Outcomes in test order: ``blank``, ``missing_value``, ``bad_bound``, ``reversed``,
    ``valid``. Stations are not checked against any list.
    """
    vals = F.col("_v")
    v0, v1, v2 = F.get(vals, 0), F.get(vals, 1), F.get(vals, 2)

    def real_key(v: Column) -> Column:
        return v.rlike(r"^\d{14}$") & key_to_timestamp(v.try_cast("bigint")).isNotNull()

    outcome = (F.when(F.col("line").rlike(BLANK_LINE), "blank")
               .when((F.size(vals) < 3) | (v0 == "") | (v1 == "") | (v2 == ""), "missing_value")
               .when(~real_key(v1) | ~real_key(v2), "bad_bound")
               .when(v1.cast("bigint") > v2.cast("bigint"), "reversed")
               .otherwise("valid"))
    return requests.withColumn("_v", request_values(F.col("line"))) \
        .select("request_id", outcome.alias("outcome"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests whose line passes every check, with ``side`` from value 3.

    ``side`` is ``'start'`` or ``'end'`` when value 3 is exactly that, else null; the
    bounds are also given as time stamps.
    """
    parsed = parse_requests(requests)
    ok = check_requests(requests).where(F.col("outcome") == "valid").select("request_id")
    side = F.col("extras").getItem("3")
    return parsed.join(ok, "request_id", "left_semi").select(
        "request_id", "station_id", "time_start", "time_end",
        F.when(side.isin("start", "end"), side).alias("side"),
        key_to_timestamp(F.col("time_start")).alias("ts_start"),
        key_to_timestamp(F.col("time_end")).alias("ts_end"),
    )
