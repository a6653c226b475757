"""Streaming reports: after each run the result equals the batch report over all
files seen so far; a rerun resumes from its checkpoint and counts nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.operators import counts
from fleetflow.operators.occupancy import state_seconds
from fleetflow.operators.states import vehicle_intervals
from fleetflow.plans import grids, reports
from fleetflow.sources import tables
from fleetflow.streaming import reports as stream_reports
from fleetflow.streaming.fleet_size import maintain_fleet_size
from fleetflow.streaming.sinks import listed_files
from tests.helpers import at, events_frame


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def feed(spark, data_root, scratch):
    """A data folder whose event and telemetry feeds are folders of files.

    The first file holds rows stored before a cut-off; the second, added
    later, holds the rest, so some events meet their successor only then.
    """
    source = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "feeds")
    events = tables.read_vehicle_events(spark, source)
    telemetry = tables.read_telemetry(spark, source)
    cut = events.select(F.percentile_approx("recorded", 0.5)).first()[0]
    early = F.coalesce(F.col("recorded") <= F.lit(cut), F.lit(True))
    events.filter(early).coalesce(1).write.parquet(os.path.join(target, "vehicle_events.parquet", "part=1"))
    telemetry.filter(early).coalesce(1).write.parquet(os.path.join(target, "telemetry.parquet", "part=1"))
    tables.read_providers(spark, source).write.parquet(os.path.join(target, "providers.parquet"))
    later = {
        "vehicle_events": events.filter(~early),
        "telemetry": telemetry.filter(~early),
    }
    return target, later


def _add_later_files(target, later):
    for name, df in later.items():
        df.coalesce(1).write.parquet(os.path.join(target, f"{name}.parquet", "part=2"))


STREAMS = [
    ("event_counts_stream_15m", "event_counts_15m"),
    ("telemetry_counts_stream_15m", "telemetry_counts_15m"),
    ("event_latency_sla_stream_15m", "event_latency_sla_15m"),
    ("telemetry_latency_sla_stream_15m", "late_telemetry"),
    ("vehicle_state_stream", "build_vehicle_state"),
]


def late_telemetry(spark, data_dir):
    """Late readings in every quarter of an hour, as the stream counts them."""
    return counts.telemetry_latency_sla(tables.read_telemetry(spark, data_dir), grids.ALWAYS_15M)


@pytest.mark.parametrize("stream_name,batch_name", STREAMS)
def test_stream_resumes_and_equals_batch(spark, feed, stream_name, batch_name):
    target, later = feed
    stream = getattr(stream_reports, stream_name)
    batch = getattr(reports, batch_name, late_telemetry)
    first = stream(spark, target)
    assert _same(first, batch(spark, target))
    before = first.count()

    _add_later_files(target, later)
    second = stream(spark, target)
    assert _same(second, batch(spark, target))
    assert second.count() >= before

    # Nothing new: the result stays, and nothing is counted twice.
    third = stream(spark, target)
    assert _same(third, batch(spark, target))


def test_change_log_absorbs_replayed_batches(spark, scratch):
    from pyspark.sql import types as T

    from fleetflow.streaming.sinks import latest_per_key

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    path = os.path.join(scratch, "changes")
    rows = [
        ("a", 1, 0),
        ("b", 5, 0),
        ("a", 3, 1),
        ("a", 3, 1),  # the same batch appended again after a failed attempt
        ("c", 2, 1),
    ]
    spark.createDataFrame(rows, "k string, n long, _batch long").write.parquet(path)
    got = sorted(tuple(r) for r in latest_per_key(spark, path, schema, ["k"]).collect())
    assert got == [("a", 3), ("b", 5), ("c", 2)]
    assert latest_per_key(spark, os.path.join(scratch, "missing"), schema, ["k"]).count() == 0


def test_state_stream_with_events_arriving_in_any_order(spark, data_root, scratch):
    from fleetflow.operators import states
    from fleetflow.streaming.state import maintain_vehicle_state

    source = os.path.join(data_root, "odd")
    events = tables.read_vehicle_events(spark, source)
    directory = tables.read_providers(spark, source)
    feed = os.path.join(scratch, "feed", "vehicle_events.parquet")
    # Four files in hash order, so every batch lands between stored events.
    part = F.pmod(F.xxhash64("id", "timestamp", "event_type"), F.lit(4))
    for k in range(4):
        events.filter(part == k).coalesce(1).write.parquet(os.path.join(feed, f"part={k}"))
    stream = tables.stream_table(spark, os.path.dirname(feed), "vehicle_events", max_files_per_trigger=1)
    location = os.path.join(scratch, "state")
    got = maintain_vehicle_state(stream, directory, location, buckets=4)
    expected = states.build_vehicle_state(events, directory)
    assert _same(got, expected)
    # Each batch writes one file for each slot that it touches, and only current ones are read.
    written = listed_files(spark, os.path.join(location, "state"))
    slots = {os.path.dirname(name) for name in written}
    assert len(written) == len(slots) > len(got.inputFiles())


def test_fleet_size_is_corrected_by_late_events(spark, scratch):
    """Made-up events, the later ones of a vehicle first, with a run after each file and one file sent twice."""
    grids = (Grid("2020-05-12", "2020-05-14", 900), Grid("2020-05-12", "2020-05-14", 86_400))
    kinds = ["trip_start", "trip_end", "reserve", "service_end", "provider_pick_up"]
    rows = [
        {"id": i, "device_id": f"d{i % 3}", "event_type": kinds[i % 5], "timestamp": at(minutes=(i * 997) % 4000)} for i in range(60)
    ]
    feed, sent = os.path.join(scratch, "feed", "vehicle_events.parquet"), []
    for part in (rows[40:], rows[:20], rows[:20], rows[20:40]):
        events_frame(spark, part).coalesce(1).write.mode("append").parquet(feed)
        sent += part
        stream = tables.stream_table(spark, os.path.dirname(feed), "vehicle_events")
        got = maintain_fleet_size(stream, os.path.join(scratch, "live"), grids)
        states = vehicle_intervals(events_frame(spark, sent), chunk_seconds=3600)
        for grid in grids:
            expected = state_seconds(states, grid)
            found = got.where(F.col("time_bin_size") == grid.step).select("time_bin_start", "state", "vehicle_sum")
            assert sorted(found.collect()) == sorted(expected.collect())
