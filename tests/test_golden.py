"""Hand-checked fixture: twelve events of three devices on 2020-05-12.

Times are minutes:seconds after 00:00 UTC; ``days=1`` adds a day.  The rows
exercise millisecond truncation, edge bins, empty intervals, late and
negative storage delays, an unknown event type and a device's last event.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.functions.rules import LATENCY_TRIP_EVENT_TYPES_CORRECTED
from fleetflow.operators import counts, occupancy, reconcile, snapshots, states
from tests.helpers import BASE_S, at, events_frame, ts

PROVIDER = "6f1c2b7e-0000-4000-8000-000000000001"

GOLDEN = [
    dict(id=1, device_id="A", event_type="register", timestamp=at(0), recorded=at(0)),
    dict(id=2, device_id="A", event_type="provider_drop_off", timestamp=at(5, 0, 900), recorded=at(5, 2, 100)),
    dict(id=3, device_id="A", trip_id="t1", event_type="trip_start", timestamp=at(15), recorded=at(15)),
    dict(id=4, device_id="A", trip_id="t1", event_type="trip_end", timestamp=at(22, 30), recorded=at(22, 31)),
    dict(id=5, device_id="A", event_type="service_end", timestamp=at(40), recorded=at(46)),
    dict(id=6, device_id="B", trip_id="t2", event_type="trip_enter", timestamp=at(31), recorded=at(31, 1, days=1)),
    dict(id=7, device_id="B", trip_id="t2", event_type="trip_leave", timestamp=at(35), recorded=at(35, days=1)),
    dict(id=8, device_id="B", event_type="reserve", timestamp=at(35, 0, 400), recorded=at(35, 1)),
    dict(id=9, device_id="B", event_type="battery_swap", timestamp=at(44, 30), recorded=at(44, 20)),
    dict(id=10, device_id="B", trip_id="t3", event_type="trip_start", timestamp=at(50), recorded=at(55, days=1)),
    dict(id=11, device_id="C", event_type="service_start", timestamp=at(10), recorded=at(10)),
    dict(id=12, device_id="C", event_type="provider_pick_up", timestamp=at(30), recorded=at(30, 10)),
]
for row in GOLDEN:
    row["provider_id"] = PROVIDER

# id -> (state, valid, interval start, interval end (minutes, seconds) or None when empty, delay)
EXPECTED_STATE = {
    1: ("removed", 1, (0, 0), (5, 0), 0),
    2: ("available", 1, (5, 0), (15, 0), 2),
    3: ("trip", 1, (15, 0), (22, 30), 0),
    4: ("available", 1, (22, 30), (40, 0), 1),
    5: ("unavailable", 0, (40, 0), None, 360),
    6: ("trip", 1, (31, 0), (35, 0), 86401),
    7: ("elsewhere", 0, (35, 0), None, 86400),
    8: ("reserved", 0, (35, 0), (44, 30), 1),
    9: ("error_state", 0, (44, 30), (50, 0), -10),
    10: ("trip", 0, (50, 0), None, 86700),
    11: ("available", 1, (10, 0), (30, 0), 0),
    12: ("removed", 0, (30, 0), None, 10),
}

QUARTERS = Grid(BASE_S, BASE_S + 45 * 60, 900)
MINUTES = Grid(BASE_S, BASE_S + 45 * 60, 60)
TWO_DAYS = Grid(BASE_S, BASE_S + 86400 + 45 * 60, 900)


@pytest.fixture(scope="module")
def events(spark):
    return events_frame(spark, GOLDEN)


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame([(PROVIDER, "Known Co")], "provider_id string, provider_name string")


@pytest.fixture(scope="module")
def state_table(events, directory):
    return states.build_vehicle_state(events, directory).cache()


def test_state_table(state_table):
    got = {r["id"]: r for r in state_table.collect()}
    assert sorted(got) == list(range(1, 13))
    for event_id, (state, valid, start, end, delay) in EXPECTED_STATE.items():
        row = got[event_id]
        assert row["state"] == state, event_id
        assert row["is_state_valid"] == valid, event_id
        assert row["state_start"] == ts(*start), event_id
        expected_end = ts(*start) if end is None else ts(*end)
        assert row["state_end"] == expected_end, event_id
        assert row["recorded_delay"] == delay, event_id
        assert row["provider_name"] == "Known Co"
    # Neighbours of the reserve event that follows a trip_leave within the same second.
    assert got[8]["prev_event_type"] == "trip_leave"
    assert got[8]["next_event_type"] == "battery_swap"
    assert got[1]["prev_event_type"] is None and got[5]["next_event_type"] is None


def test_event_counts(events):
    rows = counts.event_counts(events, QUARTERS).collect()
    got = {(r["qa_time_bin_start"], r["qa_name"]): r["qa_count"] for r in rows}
    expected = {
        (ts(0), "events.register"): 1,
        (ts(0), "events.provider_drop_off"): 1,
        (ts(0), "events.service_start"): 1,
        (ts(0), "events.trip_start"): 1,
        (ts(15), "events.trip_start"): 1,
        (ts(15), "events.trip_end"): 1,
        (ts(30), "events.reserve"): 1,
        (ts(30), "events.battery_swap"): 1,
        (ts(30), "events.provider_pick_up"): 1,
    }
    assert got == expected


def test_trip_counts(events):
    rows = counts.trip_counts(events, QUARTERS).collect()
    assert [(r["qa_time_bin_start"], r["name"], r["qa_count"]) for r in rows] == [(ts(15), "trips", 1)]


def test_state_seconds_and_average(state_table):
    seconds = {
        (r["timebin"], r["state"]): r["vehicle_sum"]
        for r in occupancy.state_seconds(state_table, QUARTERS).collect()
    }
    assert seconds == {
        (ts(0), "removed"): 300,
        (ts(0), "available"): 900,
        (ts(15), "trip"): 450,
        (ts(15), "available"): 1350,
        (ts(30), "available"): 600,
        (ts(30), "trip"): 240,
        (ts(30), "reserved"): 570,
        (ts(30), "error_state"): 30,
        (ts(45), "error_state"): 300,
    }
    half_up = {
        (r["timebin"], r["state"]): r["avg_deployed_vehicles"]
        for r in occupancy.avg_vehicles(state_table, QUARTERS).collect()
    }
    half_even = {
        (r["timebin"], r["state"]): r["avg_deployed_vehicles"]
        for r in occupancy.avg_vehicles(state_table, QUARTERS, rounding="half_even").collect()
    }
    assert half_up[(ts(15), "trip")] == 1 and half_even[(ts(15), "trip")] == 0
    assert half_up[(ts(15), "available")] == 2 and half_even[(ts(15), "available")] == 2
    assert half_up[(ts(0), "removed")] == 0  # rows that round to 0 are kept
    assert half_up[(ts(30), "reserved")] == 1


def test_trip_duration(state_table):
    day = Grid(BASE_S, BASE_S, 86400)
    rows = occupancy.trip_duration(state_table, day).collect()
    assert [(r["timebin"], r["state"], r["duration_secs"]) for r in rows] == [(ts(0), "trip", 690)]


def test_snapshot_rollup(state_table):
    minute = snapshots.state_snapshots(state_table, MINUTES)
    rolled = snapshots.snapshot_rollup(minute, [QUARTERS])
    got = {(r["time_bin_start"], r["name"]): (r["max"], r["min"], r["avg"]) for r in rolled.collect()}
    assert got[(ts(0), "vehicles.removed")] == (1, 1, 1)
    assert got[(ts(0), "vehicles.available")] == (2, 1, 1)  # mean 16/11
    assert got[(ts(0), "vehicles.trip")] == (1, 1, 1)
    assert got[(ts(15), "vehicles.trip")] == (1, 1, 1)
    assert got[(ts(15), "vehicles.available")] == (2, 1, 2)  # mean 24/16
    assert got[(ts(30), "vehicles.error_state")] == (1, 1, 1)
    assert got[(ts(45), "vehicles.error_state")] == (1, 1, 1)
    assert all(v[1] >= 1 for v in got.values())


def test_volume_and_lateness(events):
    volume = {
        r["qa_time_bin_start"]: r["qa_count"]
        for r in counts.telemetry_counts(events, TWO_DAYS).collect()
    }
    assert volume == {
        ts(0): 4,
        ts(15): 2,
        ts(30): 3,
        ts(45): 1,
        ts(30, days=1): 2,
        ts(45, days=1): 1,
    }
    late = {
        r["qa_time_bin_start"]: r["qa_count"]
        for r in counts.telemetry_latency_sla(events, TWO_DAYS).collect()
    }
    assert late[ts(0)] == 0 and late[ts(30, days=1)] == 1 and late[ts(45, days=1)] == 1
    trip_late = {
        (r["qa_time_bin_start"], r["name"]): r["qa_count"]
        for r in counts.event_latency_sla(events, TWO_DAYS).collect()
    }
    assert trip_late == {
        (ts(0), "events.trip_start.latency_sla"): 0,
        (ts(15), "events.trip_start.latency_sla"): 0,
        (ts(15), "events.trip_end.latency_sla"): 0,
        (ts(30, days=1), "events.trip_leave.latency_sla"): 0,
        (ts(45, days=1), "events.trip_start.latency_sla"): 1,
    }
    corrected = {
        (r["qa_time_bin_start"], r["name"]): r["qa_count"]
        for r in counts.event_latency_sla(
            events, TWO_DAYS, event_types=LATENCY_TRIP_EVENT_TYPES_CORRECTED
        ).collect()
    }
    assert corrected[(ts(30, days=1), "events.trip_enter.latency_sla")] == 1


def test_reconcile(spark, events):
    def ms(minutes: int) -> int:
        return (BASE_S + minutes * 60) * 1000

    published = spark.createDataFrame(
        [
            (ms(0), 900000, "events.register", 1),
            (ms(0), 900000, "events.service_start", 2),
            (ms(15), 900000, "events.trip_start", 1),
            (ms(15), 900000, "events.trip_start", 1),
            (ms(15), 900000, "events.trip_end", None),
            (ms(30), 900000, "events.service_end", 1),
            (ms(0), 3600000, "events.register", 1),
        ],
        "time_bin_start long, time_bin_size long, name string, count long",
    )
    quarter = reconcile.select_metrics(published, 900)
    recomputed = counts.event_counts(events, QUARTERS)
    rows = reconcile.reconcile(recomputed, quarter).collect()
    got = sorted((r["time_bin_start"], r["name"], r["metric_count"], r["qa_count"], r["is_match"]) for r in rows)
    assert got == sorted(
        [
            (ts(0), "events.register", 1, 1, 1),
            (ts(0), "events.service_start", 2, 1, 0),
            (ts(15), "events.trip_start", 1, 1, 1),
            (ts(15), "events.trip_end", None, 1, 0),
        ]
    )
    mismatches = reconcile.reconcile(recomputed, quarter, mismatches_only=True).collect()
    assert [(r["name"], r["is_match"]) for r in mismatches] == [("events.service_start", 0)]
    full = reconcile.reconcile(recomputed, quarter, how="full").collect()
    only_published = [r for r in full if r["qa_count"] is None]
    assert [(r["name"], r["is_match"]) for r in only_published] == [("events.service_end", 0)]
    only_recomputed = [r for r in full if r["time_bin_size"] is None]
    assert sorted((r["time_bin_start"], r["name"]) for r in only_recomputed) == [
        (ts(0), "events.provider_drop_off"),
        (ts(0), "events.trip_start"),
        (ts(30), "events.battery_swap"),
        (ts(30), "events.provider_pick_up"),
        (ts(30), "events.reserve"),
    ]
    assert all(r["is_match"] == 0 for r in only_recomputed)


@pytest.mark.parametrize("max_broadcast_rows", [states.MAX_BROADCAST_PROVIDERS, 0])
def test_unknown_and_odd_providers(spark, max_broadcast_rows):
    directory = spark.createDataFrame(
        [("p-1", "One"), ("p-2", "Two")], "provider_id string, provider_name string"
    )
    rows = [
        dict(id=1, provider_id="p-1", device_id="D", event_type="register", timestamp=at(0), recorded=at(0)),
        dict(id=2, provider_id="P-1", device_id="D", event_type="register", timestamp=at(1), recorded=at(1)),
        dict(id=3, provider_id=None, device_id="D", event_type="register", timestamp=at(2), recorded=at(2)),
        dict(id=4, provider_id="p-9", device_id="D", event_type="register", timestamp=at(3), recorded=at(3)),
        dict(id=5, provider_id="p-2", device_id="D", event_type="register", timestamp=at(4), recorded=at(4)),
    ]
    labelled = states.label_providers(events_frame(spark, rows), directory, max_broadcast_rows)
    got = {r["id"]: r["provider_name"] for r in labelled.collect()}
    assert got == {1: "One", 2: "unknown", 3: "unknown", 4: "unknown", 5: "Two"}


def test_null_times_and_devices(spark):
    rows = [
        dict(id=1, device_id=None, event_type="register", timestamp=at(0), recorded=at(0)),
        dict(id=2, device_id=None, event_type="provider_drop_off", timestamp=at(5), recorded=None),
        dict(id=3, device_id="E", event_type="register", timestamp=at(1), recorded=at(1)),
        dict(id=4, device_id="E", event_type="provider_drop_off", timestamp=None, recorded=at(2)),
        dict(id=5, device_id="E", event_type=None, timestamp=None, recorded=None),
    ]
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    table = {r["id"]: r for r in states.build_vehicle_state(events_frame(spark, rows), directory).collect()}
    # NULL device ids form one device.
    assert table[1]["next_event_type"] == "provider_drop_off" and table[1]["state_end"] == ts(5)
    assert table[2]["recorded_delay"] is None and table[2]["this_recorded"] is None
    # A NULL event time sorts last; its predecessor gets an empty interval.
    assert table[3]["next_event_type"] == "provider_drop_off" and table[3]["next_date"] is None
    assert table[3]["state_end"] == table[3]["state_start"]
    assert table[4]["state_start"] is None and table[4]["state_end"] is None
    assert table[4]["next_event_type"] is None and table[5]["prev_event_type"] == "provider_drop_off"
    assert table[5]["state"] == "error_state" and table[5]["is_state_valid"] == 0
    counted = counts.event_counts(events_frame(spark, rows), QUARTERS).collect()
    assert sorted((r["qa_name"], r["qa_count"]) for r in counted) == [("events.register", 2)]


def test_empty_input(spark):
    empty = events_frame(spark, [])
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    table = states.build_vehicle_state(empty, directory)
    assert table.count() == 0
    assert occupancy.state_seconds(table, QUARTERS).count() == 0
    assert snapshots.state_snapshots(table, MINUTES).count() == 0
    assert counts.event_counts(empty, QUARTERS).count() == 0
    assert counts.trip_counts(empty, QUARTERS).count() == 0


def test_reentry_within_a_minute_counts_once(spark):
    rows = [
        dict(id=1, device_id="F", event_type="service_start", timestamp=at(0, 10), recorded=at(0, 10)),
        dict(id=2, device_id="F", event_type="reserve", timestamp=at(0, 20), recorded=at(0, 20)),
        dict(id=3, device_id="F", event_type="cancel_reservation", timestamp=at(0, 30), recorded=at(0, 30)),
        dict(id=4, device_id="F", event_type="service_end", timestamp=at(3, 0), recorded=at(3, 0)),
    ]
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    table = states.build_vehicle_state(events_frame(spark, rows), directory)
    got = {
        (r["timebin"], r["state"]): r["count"]
        for r in snapshots.state_snapshots(table, MINUTES).collect()
    }
    assert got == {
        (ts(0), "available"): 1,
        (ts(0), "reserved"): 1,
        (ts(1), "available"): 1,
        (ts(2), "available"): 1,
    }


def test_interval_before_grid_and_across_midnight(spark):
    rows = [
        dict(id=1, device_id="G", event_type="service_start", timestamp=at(-30), recorded=at(-30)),
        dict(id=2, device_id="G", event_type="service_end", timestamp=at(30), recorded=at(30)),
        dict(id=3, device_id="H", event_type="trip_start", timestamp=at(23 * 60 + 50), recorded=at(23 * 60 + 50)),
        dict(id=4, device_id="H", event_type="trip_end", timestamp=at(10, days=1), recorded=at(10, days=1)),
    ]
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    table = states.build_vehicle_state(events_frame(spark, rows), directory)
    days = Grid(BASE_S, BASE_S + 86400, 86400)
    slices = occupancy.slice_intervals(table, days).orderBy("timebin", "slice_start").collect()
    assert [(r["timebin"], r["slice_start"], r["slice_end"], r["state"]) for r in slices] == [
        (ts(0), ts(0), ts(30), "available"),
        (ts(0), ts(23 * 60 + 50), ts(0, days=1), "trip"),
        (ts(0, days=1), ts(0, days=1), ts(10, days=1), "trip"),
    ]
    seconds = occupancy.state_seconds(table, days).filter(F.col("state") == "trip").collect()
    assert sorted(r["vehicle_sum"] for r in seconds) == [600, 600]


def test_hourly_trips_are_counted_per_hour_not_summed_from_quarters(spark):
    rows = [
        dict(id=1, device_id="G", trip_id="T1", event_type="trip_leave", timestamp=at(5), recorded=at(5, 30)),
        dict(id=2, device_id="G", trip_id="T1", event_type="trip_end", timestamp=at(40), recorded=at(41)),
        # Recorded in the next hour: no bin holds both clocks.
        dict(id=3, device_id="H", trip_id="T2", event_type="trip_end", timestamp=at(50), recorded=at(75)),
        # Both clocks on the hour edge: counts in both closed bins.
        dict(id=4, device_id="J", trip_id="T3", event_type="trip_end", timestamp=at(60), recorded=at(60)),
        dict(id=5, device_id="K", trip_id=None, event_type="trip_end", timestamp=at(10), recorded=at(10)),
        dict(id=6, device_id="K", trip_id="T4", event_type="TRIP_END", timestamp=at(20), recorded=at(20)),
        dict(id=7, device_id="L", trip_id="T5", event_type="trip_start", timestamp=at(20), recorded=at(20)),
    ]
    events = events_frame(spark, rows)
    hours = Grid(BASE_S, BASE_S + 3600, 3600)
    hourly = {r["qa_time_bin_start"]: r["qa_count"] for r in counts.trip_counts(events, hours).collect()}
    assert hourly == {ts(0): 2, ts(60): 1}
    quarters = counts.trip_counts(events, Grid(BASE_S, BASE_S + 3600, 900)).collect()
    in_first_hour = sum(r["qa_count"] for r in quarters if r["qa_time_bin_start"] < ts(60))
    assert in_first_hour == 3  # T1 in two quarters, T3 on the edge


def test_daily_lateness_edges(spark):
    rows = [
        # Exactly 24 hours late is on time; one second more is late.
        dict(id=1, device_id="M", event_type="trip_start", timestamp=at(30, days=-1), recorded=at(30)),
        dict(id=2, device_id="M", event_type="trip_enter", timestamp=at(30, days=-1) - 1000, recorded=at(30)),
        # Stored at midnight: counts in both closed daily bins.
        dict(id=3, device_id="N", event_type="trip_end", timestamp=at(0, days=-2), recorded=at(0, days=1)),
        # Stored before it happened, and a type outside the list.
        dict(id=4, device_id="N", event_type="trip_leave", timestamp=at(90), recorded=at(60)),
        dict(id=5, device_id="N", event_type="reserve", timestamp=at(0, days=-3), recorded=at(60)),
    ]
    events = events_frame(spark, rows)
    days = Grid(BASE_S - 86400, BASE_S + 2 * 86400, 86400)
    got = {
        (r["qa_time_bin_start"], r["name"]): r["qa_count"]
        for r in counts.event_latency_sla(
            events, days, event_types=LATENCY_TRIP_EVENT_TYPES_CORRECTED
        ).collect()
    }
    assert got == {
        (ts(0), "events.trip_start.latency_sla"): 0,
        (ts(0), "events.trip_enter.latency_sla"): 1,
        (ts(0), "events.trip_end.latency_sla"): 1,
        (ts(0, days=1), "events.trip_end.latency_sla"): 1,
        (ts(0), "events.trip_leave.latency_sla"): 0,
    }


def test_provider_counts_keep_unlisted_providers_apart(spark):
    directory = spark.createDataFrame([("p-1", "One")], "provider_id string, provider_name string")

    def ev(i, provider):
        return dict(id=i, provider_id=provider, device_id=f"D{i}", event_type="trip_end",
                    timestamp=at(10), recorded=at(11))

    rows = [ev(1, "p-1"), ev(2, "p-1"), ev(3, "P-1"), ev(4, "p-8"), ev(5, "p-9"), ev(6, None), ev(7, None)]
    events = states.label_providers(events_frame(spark, rows), directory)
    day = Grid(BASE_S, BASE_S, 86400)
    got = {
        (r["provider_id"], r["provider_name"]): r["qa_count"]
        for r in counts.event_counts(events, day, by=["provider_id", "provider_name"]).collect()
    }
    assert got == {
        ("p-1", "One"): 2,
        ("P-1", "unknown"): 1,
        ("p-8", "unknown"): 1,
        ("p-9", "unknown"): 1,
        (None, "unknown"): 2,
    }
    plain = counts.event_counts(events, day).collect()
    assert [(r["qa_name"], r["qa_count"]) for r in plain] == [("events.trip_end", sum(got.values()))]


def test_late_arrivals_per_provider(spark):
    rows = [
        dict(id=1, provider_id="p-1", device_id="Q", event_type="reserve", timestamp=at(5, days=-1), recorded=at(5)),
        dict(id=2, provider_id="p-1", device_id="Q", event_type="reserve", timestamp=at(5, days=-1) - 1000, recorded=at(5)),
        dict(id=3, provider_id="p-1", device_id="Q", event_type="reserve", timestamp=None, recorded=at(6)),
        dict(id=4, provider_id="p-2", device_id="R", event_type="trip_end", timestamp=at(9), recorded=at(7)),
        dict(id=5, provider_id="p-2", device_id="R", event_type="trip_end", timestamp=at(9), recorded=None),
    ]
    day = Grid(BASE_S, BASE_S, 86400)
    got = {
        r["provider_id"]: (r["n_rows"], r["n_late"])
        for r in counts.late_arrivals(events_frame(spark, rows), day, by=["provider_id"]).collect()
    }
    # Exactly 24 h is on time; no event time is not late; stored early is not late.
    assert got == {"p-1": (3, 1), "p-2": (1, 0)}
