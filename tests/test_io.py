"""Writing the state table: fail if it exists, replace on request, never append;
reports read from the stored table agree with the named reports."""

from __future__ import annotations

import os

import pytest

from fleetflow.operators import occupancy, snapshots, states
from fleetflow.plans import grids as G
from fleetflow.plans import reports
from fleetflow.sources import tables
from tests.helpers import at, events_frame


def test_state_table_write_and_replace(spark, scratch):
    rows = [
        dict(id=1, device_id="A", event_type="register", timestamp=at(0), recorded=at(0)),
        dict(id=2, device_id="A", event_type="provider_drop_off", timestamp=at(5), recorded=at(5)),
    ]
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    table = states.build_vehicle_state(events_frame(spark, rows), directory)
    path = os.path.join(scratch, "vehicle_state")
    first = tables.write_table(table, path)
    with pytest.raises(tables.TableExistsError):
        tables.write_table(table, path)
    second = tables.write_table(table.limit(1), path, replace=True)
    stored = tables.read_latest(spark, path)
    assert stored.count() == 1
    assert stored.columns == states.STATE_TABLE_COLUMNS
    # The replaced version is left in place, untouched.
    assert tables.table_versions(spark, path) == sorted([os.path.basename(first), os.path.basename(second)])
    assert spark.read.parquet(first).count() == 2


def test_feeds_read_with_declared_schema(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    events = tables.read_vehicle_events(spark, folder)
    assert [f.name for f in events.schema.fields][:4] == ["id", "provider_id", "device_id", "trip_id"]
    assert tables.read_providers(spark, folder).count() >= 1


def test_reports_from_the_stored_state_table_match(spark, data_root):
    # Building the state table once and reading it for several reports gives
    # the same rows as the named reports, which pair the log themselves.
    folder = os.path.join(data_root, "sf0.001")
    table = reports.build_vehicle_state(spark, folder)
    pairs = [
        (occupancy.avg_vehicles(table, G.OCCUPANCY_1H), reports.avg_vehicles_1h(spark, folder)),
        (
            snapshots.snapshot_rollup(snapshots.state_snapshots(table, G.SNAPSHOT_MINUTES), G.SNAPSHOT_ROLLUPS),
            reports.snapshot_rollup(spark, folder),
        ),
    ]
    for from_table, named in pairs:
        assert from_table.count() > 0
        assert from_table.exceptAll(named).count() == 0
        assert named.exceptAll(from_table).count() == 0
