"""Occupancy, long-run shares, journeys and service days against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tripwise.functions.periods import period
from tripwise.operators import graph, journeys, occupancy, service_days
from tripwise.plans import catalog

HOUR = dt.timedelta(hours=1)


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet")).astype(object).replace({np.nan: None, pd.NaT: None})


def slow_current_trips(tables_dir):
    order = ["recorded_at", "stop_time", "end_station_id", "user_id", "start_time", "start_station_id", "board_id"]
    best = {}
    for r in table(tables_dir, "trip_feed").to_dict("records"):
        key = [(r[c] is not None, r[c]) if r[c] is not None else (False, "") for c in order]
        rank = [(known, str(v)) for known, v in key]
        if r["trip_id"] not in best or rank > best[r["trip_id"]][0]:
            best[r["trip_id"]] = rank, r
    return [r for _, r in best.values()]


def slow_docked(events, first, last):
    """Walks through every station's changes and looks at the level in each hour."""
    boards = defaultdict(set)
    for e in events:
        if e["kind"] in ("pickup", "return"):
            boards[e["board_id"]].add((e["ts"], e["event_id"], e["kind"], e["station_id"]))
    steps = defaultdict(Counter)
    for moves in boards.values():
        moves = sorted(moves)
        for i, (ts, _, kind, station) in enumerate(moves):
            if kind == "return":
                steps[station][ts] += 1
                if i + 1 < len(moves):
                    steps[station][moves[i + 1][0]] -= 1
    out = {}
    for station, changes in steps.items():
        times, level, place, hour = sorted(changes), 0, 0, first
        while place < len(times) and times[place] < first:
            level += changes[times[place]]
            place += 1
        while hour <= last:
            levels = [level] if not (place < len(times) and times[place] == hour) else []
            while place < len(times) and times[place] < hour + HOUR:
                level += changes[times[place]]
                levels.append(level)
                place += 1
            if max(levels) > 0:
                out[station, hour] = min(levels), max(levels)
            hour += HOUR
    return out


def test_docked_by_hour_on_random_events(spark):
    draw, start = random.Random(3), dt.datetime(2025, 3, 1)
    rows = []
    for i in range(900):
        ts = start + dt.timedelta(minutes=draw.randrange(0, 12 * 24 * 60, 20))
        row = (i, f"B{draw.randrange(12)}", str(draw.randrange(4)), draw.choice(["pickup", "return", "return", "dock_fault"]),
               ts, draw.choice([None, "u"]))
        rows += [row] * draw.choice([1, 1, 2])
    names = ["event_id", "board_id", "station_id", "kind", "ts", "user_id"]
    events = spark.createDataFrame(rows, "event_id long, board_id string, station_id string, kind string, ts timestamp_ntz, user_id string")
    window = period("2025-03-03 00:00:00", "2025-03-20 23:59:59")
    got = {(r.station_id, r.hour): (r.least_docked, r.most_docked) for r in occupancy.docked_by_hour(events, window).collect()}
    want = slow_docked([dict(zip(names, r)) for r in rows], window.start, dt.datetime(2025, 3, 20, 23))
    assert got == want and len(got) > 500


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_capacity_pressure(spark, tables, tables_tiny):
    folder = os.path.join(os.path.dirname(tables_tiny), tables)
    got = catalog.station_capacity_pressure(spark, folder).toPandas()
    want = slow_docked(table(folder, "dock_events").to_dict("records"), dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 31, 23))
    assert {(s, h.to_pydatetime()): (a, b) for s, h, a, b in got[["station_id", "hour", "least_docked", "most_docked"]].values} == want
    size = {r["station_id"]: r["capacity"] for r in table(folder, "docks").to_dict("records")}
    for r in got.astype(object).replace({np.nan: None}).to_dict("records"):
        capacity = size.get(r["station_id"])
        assert r["capacity"] == capacity
        assert r["pressure"] == (r["most_docked"] / capacity if capacity else None)


def exact_shares(routes):
    stations = sorted({s for route in routes for s in route})
    place, n = {s: i for i, s in enumerate(stations)}, len(stations)
    moves = np.zeros((n, n))
    for (a, b), trips in Counter(routes).items():
        moves[place[a], place[b]] += trips
    leaving = moves.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    return dict(zip(stations, np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("routes", [
    [("a", "b"), ("b", "a"), ("b", "c"), ("b", "c"), ("d", "a"), ("e", "e")],  # c is a dead end, nothing reaches d
    [("a", "b"), ("b", "a")] * 3 + [("c", "d"), ("d", "c"), ("x", "c")],  # moves to and fro for ever
    [("a", None)],
])
def test_long_run_shares(spark, routes):
    trips = spark.createDataFrame(routes, "start_station_id string, end_station_id string")
    got = {r.station_id: r.share for r in graph.long_run_shares(trips).collect()}
    want = exact_shares([r for r in routes if r[1]]) if routes[0][1] else {}
    assert got == pytest.approx(want, rel=1e-3)


def test_long_run_shares_of_the_table(spark, tables_odd):
    got = {r.station_id: r.share for r in catalog.long_run_vehicle_shares(spark, tables_odd).collect()}
    want = exact_shares([(r["start_station_id"], r["end_station_id"]) for r in slow_current_trips(tables_odd) if r["end_station_id"]])
    assert got == pytest.approx(want, rel=1e-3) and sum(got.values()) == pytest.approx(1)


def slow_journeys(trips):
    riders, out = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in trips:
        if r["user_id"] is not None and r["end_station_id"] is not None and r["stop_time"] is not None:
            riders[r["user_id"]].append(r)
    for rides in riders.values():
        chains = []
        for r in sorted(rides, key=lambda r: (r["start_time"], r["trip_id"])):
            last = chains[-1][-1] if chains else None
            if last and last["end_station_id"] == r["start_station_id"] and \
                    dt.timedelta(0) <= r["start_time"] - last["stop_time"] <= dt.timedelta(minutes=15):
                chains[-1].append(r)
            else:
                chains.append([r])
        for chain in chains:
            counts = out[chain[0]["start_station_id"], chain[-1]["end_station_id"]]
            counts[0] += 1
            counts[1] += len(chain)
            counts[2] += len(chain) > 1
    return {k: tuple(v) for k, v in out.items()}


def test_journeys_over_midnight_and_of_many_trips(spark):
    draw, at, rows = random.Random(4), dt.datetime(2025, 5, 1, 20), []
    for i in range(600):
        stop = at + dt.timedelta(minutes=draw.randrange(1, 300))
        rows.append((i, draw.choice(["u", "u", "v", None]), at, stop, draw.choice("ab"), draw.choice(["a", "a", "b", None])))
        at = stop + dt.timedelta(minutes=draw.choice([0, 0, 15, 15, 16, -1]))
    trips = spark.createDataFrame(rows, "trip_id long, user_id string, start_time timestamp_ntz, stop_time timestamp_ntz, "
                                        "start_station_id string, end_station_id string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in journeys.journey_routes(trips).collect()}
    names = ["trip_id", "user_id", "start_time", "stop_time", "start_station_id", "end_station_id"]
    assert got == slow_journeys([dict(zip(names, r)) for r in rows])
    assert sum(changed for _, _, changed in got.values()) > 20


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_journeys_of_the_table(spark, tables, tables_tiny):
    folder = os.path.join(os.path.dirname(tables_tiny), tables)
    got = {(r[0], r[1]): tuple(r)[2:] for r in catalog.rider_journey_routes(spark, folder).collect()}
    assert got == slow_journeys(slow_current_trips(folder))


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_merged_periods(spark):
    rows = [("a", day(0), day(5)), ("a", day(3), day(4)), ("a", day(5), day(9)), ("a", day(10), day(11)), ("a", day(20), None),
            ("a", day(25), day(30)), ("b", day(9), day(2)), ("c", day(1), day(1)), ("c", day(1), day(1)), ("c", day(3), day(3))]
    periods = spark.createDataFrame(rows, "station_id string, opened_on date, closed_on date")
    assert {tuple(r) for r in service_days.merged_periods(periods).collect()} == {
        ("a", day(0), day(11)), ("a", day(20), None), ("c", day(1), day(1)), ("c", day(3), day(3))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_trips_outside_service_days(spark, tables, tables_tiny):
    folder = os.path.join(os.path.dirname(tables_tiny), tables)
    served = defaultdict(list)
    for r in table(folder, "dock_periods").to_dict("records"):
        served[r["station_id"]].append((r["opened_on"], r["closed_on"] or dt.date.max))
    want = Counter()
    for r in slow_current_trips(folder):
        for side, station, at in (("start", r["start_station_id"], r["start_time"]), ("end", r["end_station_id"], r["stop_time"])):
            if station in served and at is not None and not any(a <= at.date() <= b for a, b in served[station]):
                want[r["trip_id"], side, station, at.date()] += 1
    got = Counter(tuple(r) for r in catalog.trips_outside_service_days(spark, folder).collect())
    assert got == want and len(want) > 10
