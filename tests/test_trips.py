"""The trip table against a plain walk along every vehicle's fixes."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from fleetflow.operators.trips import trip_table
from fleetflow.sources import schemas, tables

EPOCH_MS = 1_589_241_600_000


def metres(a, b) -> float:
    (p, x), (q, y) = (tuple(map(math.radians, c)) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def plain_trips(events, telemetry) -> dict:
    tracks, trips = defaultdict(set), defaultdict(lambda: [None, None])
    for r in telemetry:
        if r.gps and r.gps.lat is not None and r.gps.lng is not None and (r.gps.lat or r.gps.lng):
            tracks[r.device_id].add((r.timestamp, r.gps.lat, r.gps.lng))
    tracks = {d: sorted(t) for d, t in tracks.items()}
    for r in events:
        if None in (r.trip_id, r.device_id, r.timestamp):
            continue
        times, second = trips[r.trip_id, r.device_id], r.timestamp // 1000
        if r.event_type in ("trip_start", "trip_enter"):
            times[0] = min(second, times[0] if times[0] is not None else second)
        elif r.event_type in ("trip_end", "trip_leave"):
            times[1] = max(second, times[1] if times[1] is not None else second)
    found = {}
    for (trip, device), (start, end) in trips.items():
        if start is None and end is None:
            continue
        distance = None
        if start is not None and end is not None and start <= end:
            way = [f[1:] for f in tracks.get(device, []) if start <= f[0] // 1000 <= end]
            distance = sum(metres(a, b) for a, b in zip(way, way[1:]))
        found[trip, device] = (start, end, distance)
    return found


def check(result, expected) -> None:
    rows = result.selectExpr(
        "trip_id", "device_id", "unix_seconds(start_date) s", "unix_seconds(end_date) e", "duration_secs", "distance_m"
    ).collect()
    assert len(rows) == len(expected)
    for r in rows:
        start, end, distance = expected[r.trip_id, r.device_id]
        assert (r.s, r.e) == (start, end)
        assert r.duration_secs == (None if None in (start, end) else end - start)
        assert r.distance_m == (None if distance is None else pytest.approx(distance, rel=1e-9, abs=1e-6))


@pytest.mark.parametrize("chunk", [7, 60, 100_000])
def test_trips_over_any_chunks(spark, chunk):
    """Made-up tracks with gaps, ties, repeats and fixes without a position."""
    pick = random.Random(chunk)
    fixes, events = [], []
    for device in ("busy", "calm", "parked"):
        for _ in range({"busy": 300, "calm": 25, "parked": 0}[device]):
            ms = EPOCH_MS + pick.randrange(400) * 500
            lat = pick.choice([None, 0.0, 52 + pick.random(), 52.5, -90.0])
            fixes.append((device, "p", ms, None, (lat, pick.choice([0.0, 13.4, 13 + pick.random()]), *[None] * 5), None))
        for trip in range(40):
            kinds = pick.choices(["trip_start", "trip_enter", "trip_end", "trip_leave", "reserve", "TRIP_END"], k=3)
            for kind in kinds:
                ms = pick.choice([None] + [EPOCH_MS + pick.randrange(220_000)] * 15)
                events.append((0, "p", pick.choice([device] * 9 + [None]), f"t{trip}", kind, None, ms, None, None, None))
    fixes += fixes[:50] + [("busy", "p", EPOCH_MS, None, None, None)]
    fixes = spark.createDataFrame(fixes, schemas.TELEMETRY)
    events = spark.createDataFrame(events + events[:50], schemas.VEHICLE_EVENTS)
    check(trip_table(events, fixes, chunk), plain_trips(events.collect(), fixes.collect()))


def test_given_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    events, telemetry = tables.read_vehicle_events(spark, folder), tables.read_telemetry(spark, folder)
    check(trip_table(events, telemetry), plain_trips(events.collect(), telemetry.collect()))


def test_without_rows(spark):
    events, telemetry = (spark.createDataFrame([], s) for s in (schemas.VEHICLE_EVENTS, schemas.TELEMETRY))
    assert trip_table(events, telemetry).count() == 0
