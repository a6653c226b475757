"""Runs of equal fleet size against the snapshots they stand for."""

from __future__ import annotations

from fleetflow.functions.grid import Grid
from fleetflow.operators.snapshots import fleet_size_two_ways, run_rollup, snapshot_runs, state_snapshots
from fleetflow.operators.states import vehicle_intervals
from tests.helpers import at, events_frame, ts

MINUTES = Grid("2020-05-01", "2020-06-30", 60)
DAYS = Grid("2020-05-01", "2020-06-30", 86_400)


def test_a_long_quiet_time_takes_few_rows(spark):
    """A made-up vehicle is put down, and picked up 20 days later."""
    rows = [
        {"id": 1, "device_id": "a", "event_type": "provider_drop_off", "timestamp": at(seconds=30)},
        {"id": 2, "device_id": "a", "event_type": "provider_pick_up", "timestamp": at(days=20, seconds=1)},
        {"id": 3, "device_id": None, "event_type": "provider_drop_off", "timestamp": at()},
        {"id": 4, "device_id": None, "event_type": "provider_drop_off", "timestamp": at(days=1)},
    ]
    intervals = vehicle_intervals(events_frame(spark, rows), chunk_seconds=3600)
    runs = snapshot_runs(intervals, MINUTES).collect()
    assert len(runs) == 4 and {r["count"] for r in runs} == {1}
    assert sum((r.last_s - r.first_s) // 60 + 1 for r in runs) == state_snapshots(intervals, MINUTES).count() == 20 * 1440 + 1
    found = {r.timebin: tuple(r[2:]) for r in fleet_size_two_ways(intervals, MINUTES, DAYS).collect()}
    # Of the day before only the snapshot at midnight counts; the second vehicle has no device id.
    assert found[ts(days=-1)] == (1, 1, 1, 0, 1)
    assert found[ts()] == (1, 1, 1, 2, -1) and found[ts(days=1)] == (1, 1, 1, 1, 0)
    assert found[ts(days=20)] == (1, 1, 1, 0, 1) and len(found) == 22


def test_runs_hold_every_snapshot(spark):
    rows = [
        {"id": i, "device_id": f"d{i % 7}", "event_type": kind, "timestamp": at(minutes=(i * i * 37) % 4000, seconds=i % 60)}
        for i, kind in enumerate(["trip_start", "trip_end", "reserve", "service_end"] * 40)
    ]
    intervals = vehicle_intervals(events_frame(spark, rows), chunk_seconds=3600)
    spread = snapshot_runs(intervals, MINUTES).selectExpr("explode(sequence(first_s, last_s, 60L)) as s", "state", "count")
    snapshots = state_snapshots(intervals, MINUTES).selectExpr("unix_seconds(timebin) as s", "state", "count")
    assert sorted(spread.collect()) == sorted(snapshots.collect())
    assert run_rollup(snapshot_runs(intervals.limit(0), MINUTES), 60, DAYS).count() == 0
