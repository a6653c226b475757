"""Physical plan checks: no pairwise joins or Python in the hot path, filters
and column pruning reaching the Parquet scan, and a skew-safe neighbour window."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from fleetflow.plans import reports

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]

BATCH_REPORTS = [
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
    and name not in {"state_table_location", "build_vehicle_state"}
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_pairwise_join_or_python(spark, small, name):
    plan = plan_of(getattr(reports, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_event_counts_push_time_bounds_to_scan(spark, small):
    plan = plan_of(reports.event_counts_15m(spark, small))
    assert "GreaterThanOrEqual(timestamp,1577836800000)" in plan
    assert "GreaterThanOrEqual(recorded,1577836800000)" in plan
    assert "ReadSchema: struct<event_type:string,timestamp:bigint,recorded:bigint>" in plan


def test_latency_reads_one_day_of_storage_times(spark, small):
    plan = plan_of(reports.telemetry_latency_sla_15m(spark, small))
    assert "GreaterThanOrEqual(recorded,1589328000000)" in plan
    assert "LessThan(recorded,1589415301000)" in plan
    assert "ReadSchema: struct<timestamp:bigint,recorded:bigint>" in plan


def test_neighbour_window_is_split_by_time_chunk(spark, small):
    plan = plan_of(reports.event_pairs(spark, small))
    # The per-event window is keyed by device and chunk, never by device alone.
    assert "hashpartitioning(_dev_key" in plan and "_chunk" in plan
    assert "hashpartitioning(device_id" not in plan


def test_peek_reads_only_what_it_needs(spark, small):
    plan = plan_of(reports.telemetry_peek(spark, small))
    assert "Exchange" not in plan
