"""Dock-event pairing against a brute-force pairing, and the reachability search."""

from __future__ import annotations

import datetime as dt
import random

from tripwise.operators.graph import reachable_from
from tripwise.operators.pairing import distinct_events, pair_dock_events

KINDS = ["pickup", "return", "dock_fault"]


def made_up_events(n: int = 400, seed: int = 7):
    """Random events of three boards over a few days, with copies and tied times."""
    rnd = random.Random(seed)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n):
        ts = start + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60, 7))
        rows.append((1000 + i, f"B{rnd.randrange(3)}", str(rnd.randrange(5)),
                     rnd.choice(KINDS), ts, rnd.choice([None, "u1", "u2"]),
                     ts + dt.timedelta(seconds=30)))
    copies = [r[:6] + (r[6] + dt.timedelta(days=2),) for r in rows[::9]]
    return rows + copies


SCHEMA = ("event_id bigint, board_id string, station_id string, kind string, "
          "ts timestamp_ntz, user_id string, received_at timestamp_ntz")


def brute_force(rows):
    events = sorted({r[:6] for r in rows}, key=lambda r: (r[1], r[4], r[0]))
    out = set()
    for prev, cur in zip(events, events[1:]):
        if prev[1] == cur[1] and cur[3] == "return" and prev[3] == "pickup":
            out.add((cur[0], cur[1], prev[5], prev[4], prev[2], cur[4], cur[2]))
    return out


def test_pairing_matches_brute_force_across_buckets(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, SCHEMA)
    for hours in (1, 24, 24 * 30):
        got = {tuple(r) for r in pair_dock_events(distinct_events(df), bucket_hours=hours)
               .collect()}
        assert got == brute_force(rows), hours


def test_pairing_with_context_event(spark):
    t = dt.datetime(2025, 3, 1, 8)
    context = spark.createDataFrame([(1, "B", "s1", "pickup", t, "u")], SCHEMA.rsplit(",", 1)[0])
    later = spark.createDataFrame([(2, "B", "s2", "return", t + dt.timedelta(days=3), None)],
                                  SCHEMA.rsplit(",", 1)[0])
    got = pair_dock_events(later, context=context).collect()
    assert [(r.return_event_id, r.start_station_id, r.end_station_id, r.user_id)
            for r in got] == [(2, "s1", "s2", "u")]


def test_reachability_hops(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "c"), ("x", "a"), ("c", "c")],
        "start_station_id string, end_station_id string")
    got = {r.station_id: r.hops for r in reachable_from(spark, edges, "a").collect()}
    assert got == {"a": 0, "b": 1, "d": 1, "c": 2}
    alone = {r.station_id: r.hops for r in reachable_from(spark, edges, "zz").collect()}
    assert alone == {"zz": 0}
