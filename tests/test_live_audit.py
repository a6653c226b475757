"""The live audit: late rows correct earlier verdicts, whichever feed comes first.  All rows are made up."""

from __future__ import annotations

import os

import pytest

from fleetflow.functions.grid import Grid
from fleetflow.sources import schemas, tables
from fleetflow.streaming.audit import maintain_audit
from fleetflow.streaming.intake import state_on_disk
from tests.helpers import BASE_MS, at, events_frame, ts

GRIDS = (Grid("2020-05-01", "2020-05-31", 900),)
FEEDS = ("vehicle_events", "telemetry", "published_metrics", "published_totals")


def trip_end(i, trip, minutes):
    return {"id": i, "device_id": "d", "trip_id": trip, "event_type": "trip_end", "timestamp": at(minutes), "recorded": at(minutes, 1)}


@pytest.fixture()
def feeds(spark, scratch):
    """Sends rows to a feed, and runs the audit over everything sent."""
    for name in FEEDS:
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")

    def send(name, rows):
        frame = events_frame(spark, rows) if name == "vehicle_events" else spark.createDataFrame(rows, schemas.TABLES[name])
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def run():
        events, telemetry, metrics, totals = (tables.stream_table(spark, scratch, name, max_files_per_trigger=1) for name in FEEDS)
        found = maintain_audit(events, telemetry, metrics.unionByName(totals), os.path.join(scratch, "audit"), GRIDS)
        return {(r.name, r.time_bin_start): (r.n_published, r.metric_count, r.qa_count, r.verdict) for r in found.collect()}

    return send, run


def published(name, count, size=900_000):
    return (BASE_MS, size, name, count)


def reading(minutes):
    return ("d", "p", at(minutes), at(minutes), None, None)


def test_verdicts_are_corrected(feeds):
    send, run = feeds
    events, trips, fixes = (("events.trip_end", ts()), ("trips", ts()), ("vehicles.telemetry", ts()))
    send("published_metrics", [published("events.trip_end", 2), published("events.trip_end", 9, size=60_000)])
    assert run() == {events: (1, 2, None, "only_published")}
    send("vehicle_events", [trip_end(1, "t1", 3)])
    assert run() == {events: (1, 2, 1, "differ"), trips: (0, None, 1, "only_recomputed")}
    # The event is sent again: it counts once more, its trip does not.
    send("vehicle_events", [trip_end(1, "t1", 3)])
    send("published_totals", [published("trips", 1), published("trips", 1)])
    send("telemetry", [reading(1), reading(1)])
    expected = {events: (1, 2, 2, "match"), trips: (1, 1, 1, "match"), fixes: (0, None, 2, "only_recomputed")}
    assert run() == expected
    assert run() == expected
    send("published_metrics", [published("events.trip_end", None)])
    send("published_totals", [published("vehicles.telemetry", None)])
    assert run() == expected | {events: (2, None, 2, "conflict"), fixes: (1, None, 2, "differ")}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_order_of_feeds_does_not_matter(feeds, order):
    send, run = feeds
    parts = [
        ("vehicle_events", [trip_end(1, "t1", 3), trip_end(2, None, 5)]),
        ("published_totals", [published("trips", 1)]),
        ("telemetry", [reading(2)]),
    ]
    for k in order:
        send(*parts[k])
        found = run()
    assert found == {
        ("events.trip_end", ts()): (0, None, 2, "only_recomputed"),
        ("trips", ts()): (1, 1, 1, "match"),
        ("vehicles.telemetry", ts()): (0, None, 1, "only_recomputed"),
    }


def test_small_state_stores_reserve_no_disk(spark):
    reserves = lambda: spark.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", None)
    before = reserves()
    with state_on_disk(spark):
        assert reserves() == "false"
    assert reserves() == before
