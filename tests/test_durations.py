"""Estimated duration quantiles against the exact ranks."""

from __future__ import annotations

from collections import defaultdict

from tripwise.plans import catalog


def test_duration_quantiles(spark, tables_small):
    durations = defaultdict(list)
    for r in catalog._current(spark, tables_small).where("end_station_id IS NOT NULL AND stop_time IS NOT NULL").collect():
        durations[r.start_station_id, r.end_station_id].append(int((r.stop_time - r.start_time).total_seconds()))
    got = catalog.trip_duration_quantiles(spark, tables_small).collect()
    assert len(got) == len(durations)
    for r in got:
        of_route = durations[r.start_station_id, r.end_station_id]
        assert r.trips == len(of_route) and r.median_s <= r.p90_s
        for p, value in ((0.5, r.median_s), (0.9, r.p90_s)):
            assert value in of_route
            assert sum(d < value for d in of_route) <= (p + 0.01) * r.trips
            assert sum(d <= value for d in of_route) >= (p - 0.01) * r.trips
