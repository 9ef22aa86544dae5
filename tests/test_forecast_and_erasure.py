"""The demand forecast on held-out days, and what is left of an erased rider."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest

from tripwise.functions.periods import month_period
from tripwise.plans.forecast import demand_forecast_job, fit_demand, forecast_demand
from tripwise.sources.feed import load_current_trips


@pytest.mark.parametrize("tables, limit", [("tables_tiny", 1.05), ("tables_odd", 1.05), ("tables_large", 0.95)])
def test_forecast_beats_the_mean_of_november(spark, workdir, request, tables, limit):
    trips = load_current_trips(spark, f"{request.getfixturevalue(tables)}/trip_feed.parquet", ["start_time", "start_station_id"])
    rows = demand_forecast_job(trips, month_period(2025, 12), f"{workdir}/model", f"{workdir}/errors").toPandas()
    errors = spark.read.parquet(f"{workdir}/errors").first()
    assert errors.forecast_error <= limit * errors.mean_error
    assert errors.forecast_error == pytest.approx(math.sqrt(((rows.forecast - rows.departures) ** 2).mean()))
    assert (rows.groupby("station_id").size() == 31).all() and (rows.forecast >= 0).all()
    assert rows.forecast.map(math.isfinite).all()


def test_later_trips_do_not_matter_and_the_model_is_kept(spark, workdir):
    start = dt.datetime(2025, 11, 1)
    past = [(start + dt.timedelta(hours=5 * n), "ab"[n % 3 == 0]) for n in range(144)]
    later = [(dt.datetime(2025, 12, 3), s) for s in "ccaa"]
    forecasts = []
    for name, rows in (("without", past), ("with", past + later)):
        trips = spark.createDataFrame(rows, "start_time timestamp_ntz, start_station_id string")
        fit_demand(trips, dt.datetime(2025, 12, 1), f"{workdir}/{name}")
        saved = forecast_demand(spark, f"{workdir}/{name}", dt.date(2025, 12, 1), dt.date(2025, 12, 2))
        forecasts.append({(r.station_id, r.day.day): r.forecast for r in saved.collect()})
    assert forecasts[0] == pytest.approx(forecasts[1]) and set(forecasts[0]) == {("a", 1), ("a", 2), ("b", 1), ("b", 2)}
    assert forecasts[0]["a", 1] == pytest.approx(2 * forecasts[0]["b", 1])
    with pytest.raises(ValueError):
        fit_demand(trips, dt.datetime(2025, 1, 1), f"{workdir}/none")


def files_by_date(store):
    return {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{store}/trip_date=*")}
