"""Forecast of daily departures per station.

Demand is the product of two parts that are fitted apart. How many trips a day brings in all
follows the season and the weekday: a Poisson regression on the daily totals. Where they start
is each station's share of all trips so far. Both parts are saved for later forecasts.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.periods import Period, ntz_lit
from tripwise.operators.filters import in_period

YEAR_ANGLE = 2 * math.pi / 365.25


def departures_by_day(trips: DataFrame) -> DataFrame:
    """``station_id, day, departures`` for the days on which trips started there."""
    return trips.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("departures"))


def days_between(spark: SparkSession, first: Column, last: Column) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))


def season_model() -> Pipeline:
    """Log of a day's trips as a yearly wave plus a step for each weekday."""
    weekdays = [f"weekday_{n}" for n in range(6)]
    steps = ", ".join(f"CAST(weekday(day) = {n} AS DOUBLE) AS weekday_{n}" for n in range(6))
    waves = f"cos(dayofyear(day) * {YEAR_ANGLE}) AS wave_cos, sin(dayofyear(day) * {YEAR_ANGLE}) AS wave_sin"
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {waves}, {steps} FROM __THIS__"),
        VectorAssembler(inputCols=["wave_cos", "wave_sin", *weekdays], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="departures", predictionCol="expected",
                                    regParam=1e-3)])


def fit_demand(trips: DataFrame, until: dt.datetime, model_path: str) -> None:
    """Fit the model on trips that start before ``until`` and save it at ``model_path``.

    Days without any trip count as zero, from the first trip on. Raises ValueError without trips.
    """
    spark = trips.sparkSession
    past = departures_by_day(trips.where(F.col("start_time") < ntz_lit(until))).checkpoint()
    first = past.agg(F.min("day")).first()[0]
    if first is None:
        raise ValueError(f"no trip starts before {until}")
    days = days_between(spark, F.lit(first), F.lit(until.date() - dt.timedelta(days=1)))
    totals = days.join(past.groupBy("day").agg(F.sum("departures").alias("departures")), "day", "left").select(
        "day", F.coalesce("departures", F.lit(0)).cast("double").alias("departures"))
    season_model().fit(totals).write().overwrite().save(f"{model_path}/season")
    whole = past.agg(F.sum("departures").alias("whole")).first().whole
    past.groupBy("station_id").agg((F.sum("departures") / whole).alias("share")).write.mode("overwrite").parquet(
        f"{model_path}/shares")


def forecast_demand(spark: SparkSession, model_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """``station_id, day, forecast`` for every station of the saved model and every day."""
    days = PipelineModel.load(f"{model_path}/season").transform(days_between(spark, F.lit(first), F.lit(last)))
    expected = days.select("day", "expected").collect()  # one row a day of the period
    listed = F.array(*[F.struct(F.lit(d.day).alias("day"), F.lit(d.expected).alias("expected")) for d in expected])
    return spark.read.parquet(f"{model_path}/shares").select("station_id", "share", F.inline(listed)).select(
        "station_id", "day", (F.col("share") * F.col("expected")).alias("forecast"))


def demand_forecast_job(trips: DataFrame, month: Period, model_path: str, report_path: str) -> DataFrame:
    """Fit on all trips before ``month``, forecast its days and compare with what happened.

    Returns ``station_id, day, forecast, departures``. The report holds one row: the root mean
    squared error of the forecast and, for comparison, of each station's daily mean over
    the last 30 days before the month.
    """
    spark, first, last = trips.sparkSession, month.start.date(), month.end.date()
    fit_demand(trips, month.start, model_path)
    happened = departures_by_day(in_period(trips, month))
    rows = forecast_demand(spark, model_path, first, last).join(happened, ["station_id", "day"], "left").select(
        "station_id", "day", "forecast", F.coalesce("departures", F.lit(0)).alias("departures")).checkpoint()
    recent = departures_by_day(trips.where(F.to_date("start_time").between(
        F.lit(first - dt.timedelta(days=30)), F.lit(first - dt.timedelta(days=1)))))
    means = recent.groupBy("station_id").agg((F.sum("departures") / 30).alias("mean"))

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(guess - F.col("departures"), 2)))

    rows.join(means, "station_id", "left").agg(
        error(F.col("forecast")).alias("forecast_error"), error(F.coalesce("mean", F.lit(0.0))).alias("mean_error"),
        F.sum("departures").alias("departures")).write.mode("overwrite").parquet(report_path)
    return rows
