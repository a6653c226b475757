"""The metrics table and the missing events, on small made-up logs with results worked out by hand."""

from __future__ import annotations

from itertools import product

from fleetflow.functions.grid import Grid
from fleetflow.functions.rules import FLEET_LIFECYCLE
from fleetflow.operators.missing_events import missing_events
from fleetflow.plans import reports
from fleetflow.sources import schemas
from tests.helpers import BASE_MS, at, events_frame, ts

QUARTER, HOUR, DAY = 900_000, 3_600_000, 86_400_000


def test_fewest_missing_steps():
    allowed = set(FLEET_LIFECYCLE.valid_pairs())
    kinds = list(FLEET_LIFECYCLE.event_states)
    found = FLEET_LIFECYCLE.missing_steps()
    for first, last in product(kinds, repeat=2):
        fits = lambda way: all(pair in allowed for pair in zip((first, *way), (*way, last)))
        fewest = next(n for n in range(4) if any(fits(way) for way in product(kinds, repeat=n)))
        assert found[FLEET_LIFECYCLE.event_states[first], last] == fewest


def test_missing_events(spark):
    rows = [
        {"id": 1, "provider_id": "P1 ", "device_id": "a", "event_type": "trip_end", "timestamp": at()},
        {"id": 1, "provider_id": "P1 ", "device_id": "a", "event_type": "trip_end", "timestamp": at()},
        {"id": 2, "provider_id": "p1", "device_id": "A", "event_type": " TRIP_END", "timestamp": at(minutes=5)},
        {"id": 3, "provider_id": "p1", "device_id": "a", "event_type": "battery_swap", "timestamp": at(minutes=6)},
        {"id": 4, "provider_id": "x", "device_id": "a", "event_type": "register", "timestamp": at(days=1)},
        {"id": 5, "provider_id": None, "device_id": "b", "event_type": "reserve", "timestamp": at(days=1)},
        {"id": 6, "provider_id": "p1", "device_id": None, "event_type": "reserve", "timestamp": at(days=1)},
    ]
    directory = spark.createDataFrame([("p1", "One")], schemas.PROVIDERS)
    found = missing_events(events_frame(spark, rows), directory, Grid("2020-05-01", "2020-06-01", 86_400))
    # A trip must start between two ends; a vehicle is deregistered before it is registered.
    assert sorted(tuple(r) for r in found.collect()) == [(ts(), "One", 2, 2), (ts(days=1), "unknown", 2, 0)]


def test_metrics_of_a_period(spark, scratch):
    rows = [
        {"id": 1, "device_id": "a", "trip_id": "t", "event_type": "trip_start", "timestamp": at(minutes=10), "recorded": at(minutes=10)},
        {"id": 2, "device_id": "a", "trip_id": "t", "event_type": "trip_end", "timestamp": at(minutes=20), "recorded": at(minutes=20)},
        {"id": 3, "device_id": "a", "event_type": "reserve", "timestamp": at(days=1), "recorded": at(days=3)},
    ]
    events_frame(spark, rows).write.parquet(f"{scratch}/vehicle_events.parquet")
    telemetry = [("a", "p", at(minutes=1), at(days=2), None, None), ("a", "p", at(minutes=1), at(minutes=2), None, None)]
    spark.createDataFrame(telemetry, schemas.TELEMETRY).write.parquet(f"{scratch}/telemetry.parquet")

    def period(start: str, end: str) -> dict:
        found = reports.metrics_table(spark, scratch, start, end).collect()
        kept = {(r.time_bin_start - BASE_MS, r.time_bin_size, r.name): r["count"] for r in found}
        assert len(kept) == len(found)
        return kept

    found = period("2020-05-12", "2020-05-13")
    assert {k[2]: v for k, v in found.items() if k[:2] == (0, DAY)} == {
        "events.trip_start": 1, "events.trip_end": 1, "trips": 1, "trips.duration": 600, "vehicles.telemetry": 1,
        "vehicles.telemetry.latency_sla": 0, "events.trip_start.latency_sla": 0, "events.trip_end.latency_sla": 0,
        "vehicles.trip.avg": 0, "vehicles.trip.max": 1, "vehicles.trip.min": 1,
        "vehicles.available.avg": 1, "vehicles.available.max": 1, "vehicles.available.min": 1,
    }
    assert found[0, QUARTER, "trips.duration"] == found[QUARTER, QUARTER, "trips.duration"] == 300
    assert (0, QUARTER, "trips") not in found and found[QUARTER, QUARTER, "trips"] == found[0, HOUR, "trips"] == 1
    assert sum(1 for k in found if k[1:] == (QUARTER, "vehicles.available.avg")) == 95

    period("2020-05-14", "2020-05-15")
    assert period("2020-05-12", "2020-05-13") == found
    location = reports.table_location(spark, scratch, "metrics")
    stored = reports.tables.read_latest(spark, location)
    assert stored.where(f"name = 'vehicles.telemetry.latency_sla' and time_bin_size = {DAY}").count() == 2
    assert stored.count() == stored.select("time_bin_start", "time_bin_size", "name").distinct().count()
