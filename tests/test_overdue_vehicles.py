"""Alerts of the overdue-vehicle stream: raised at once, withdrawn by late events, kept over restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from tripwise.schemas import DOCK_EVENT_SCHEMA
from tripwise.streaming.overdue import read_alert_log, read_alerts, watch_overdue_vehicles

DAY = dt.timedelta(days=1)


def slow_alerts(events):
    boards = defaultdict(set)
    for e in events:
        if e["kind"] in ("pickup", "return"):
            boards[e["board_id"]].add((e["ts"], e["event_id"], e["kind"], e["station_id"]))
    latest = max((m[0] for moves in boards.values() for m in moves), default=None)
    out = set()
    for board, moves in boards.items():
        moves = sorted(moves)
        for (ts, event_id, kind, station), after in zip(moves, [m[0] for m in moves[1:]] + [None]):
            if kind == "pickup" and (after or latest) > ts + DAY:
                out.add((event_id, board, station, ts, after))
    return out


def test_alerts_batch_by_batch(spark, workdir):
    def at(day, hour=8):
        return dt.datetime(2025, 4, day, hour)

    # Made-up events of three vehicles; each inner list arrives together.
    arrivals = [
        [(1, "A", "s1", "pickup", at(1)), (2, "B", "s2", "pickup", at(1)), (2, "B", "s2", "pickup", at(1))],
        [(3, "C", "s3", "return", at(3))],
        [(4, "A", "s4", "return", at(1, 9)), (5, "B", "s5", "dock_fault", at(1, 9))],  # A was back in time
        [(6, "B", "s5", "return", at(4)), (3, "C", "s3", "return", at(3))],
        [(7, "C", "s3", "pickup", at(20)), (8, "A", "s1", "pickup", at(20, 9))],
        [(9, "C", "s1", "return", at(22))],
        [(10, "A", "s1", "return", at(21, 9))],
    ]
    changes = []
    for n, rows in enumerate(arrivals):
        full = [(*r, None, r[4]) for r in rows]
        spark.createDataFrame(full, "event_id long, board_id string, station_id string, kind string, ts timestamp_ntz, "
                                    "user_id string, received_at timestamp_ntz").coalesce(1).write.parquet(f"{workdir}/in/{n}")
        for _ in range(2):  # the second run has nothing new to read
            watch_overdue_vehicles(spark, f"{workdir}/in/*", f"{workdir}/alerts", f"{workdir}/state", f"{workdir}/checkpoint")
        log = read_alert_log(spark, f"{workdir}/alerts").where(f"batch = {n}").collect()
        changes.append({(r.change, r.event_id, r.seen_again_at) for r in log})
    assert changes == [set(), {("raised", 1, None), ("raised", 2, None)}, {("withdrawn", 1, None)}, {("changed", 2, at(4))},
                       set(), {("raised", 7, at(22)), ("raised", 8, None)}, {("withdrawn", 8, None)}]
    assert {(r.event_id, r.seen_again_at) for r in read_alerts(spark, f"{workdir}/alerts").collect()} == {(2, at(4)), (7, at(22))}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alerts_of_a_table_read_in_parts(spark, workdir, tables, tables_tiny):
    source = os.path.join(os.path.dirname(tables_tiny), tables, "dock_events.parquet")
    events = pd.read_parquet(source).sort_values("received_at", kind="stable")
    n = len(events)
    for k in range(4):
        part = events.iloc[k * n // 4:(k + 1) * n // 4]
        rows = part.astype(object).where(part.notna(), None).itertuples(index=False, name=None)
        spark.createDataFrame([tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in rows],
                              DOCK_EVENT_SCHEMA).coalesce(1).write.parquet(f"{workdir}/in/{k}")
        watch_overdue_vehicles(spark, f"{workdir}/in/*", f"{workdir}/alerts", f"{workdir}/state", f"{workdir}/checkpoint")
    got = read_alerts(spark, f"{workdir}/alerts").collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == slow_alerts(events.to_dict("records"))
