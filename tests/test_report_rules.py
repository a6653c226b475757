"""Rules of single reports and tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetflow.functions import grid
from fleetflow.operators import counts, reconcile, states, status, transitions
from fleetflow.plans import grids
from fleetflow.sources import tables
from fleetflow.streaming import sinks
from tests.helpers import at, events_frame

DAY_MS = 86_400_000


def test_invalid_transitions_keep_successors_without_a_type(spark):
    rows = [
        dict(id=1, device_id="a", event_type="trip_start", timestamp=at(0)),
        dict(id=2, device_id="a", event_type=None, timestamp=at(1)),
        dict(id=3, device_id="a", event_type="trip_end", timestamp=None),
        dict(id=4, device_id="b", event_type="trip_start", timestamp=at(0)),
    ]
    pairs = states.pair_events(events_frame(spark, rows), mark_successor=True)
    assert {r.id: r.has_next for r in pairs.collect()} == {1: True, 2: True, 3: False, 4: False}
    found = transitions.invalid_transitions(states.validate_transitions(pairs))
    assert {r.id for r in found.collect()} == {1, 2}


def test_successors_are_marked_across_chunks(spark):
    rows = [dict(id=i, device_id="a", event_type="reserve", timestamp=at(i)) for i in range(6)]
    pairs = states.pair_events(events_frame(spark, rows), chunk_seconds=60, mark_successor=True)
    assert [r.has_next for r in pairs.orderBy("id").collect()] == [True] * 5 + [False]


def test_every_bin_counts_once_in_the_summary(spark):
    schema = "time_bin_start int, time_bin_size long, name string, metric_count long, qa_count long, is_match int"
    rows = [
        (1, 900, "x", 5, 5, 1),
        (2, 900, "x", 5, 6, 0),
        (3, 900, "x", 5, 5, 1),  # published twice, with different counts
        (3, 900, "x", 7, 5, 0),
        (4, 900, "x", 5, None, 0),
        (5, None, "x", None, 5, 0),
    ]
    row = reconcile.reconcile_summary(spark.createDataFrame(rows, schema)).first()
    assert tuple(row) == ("x", 1, 1, 1, 1, 1)


def test_causes_of_a_published_count_that_differs(spark):
    start = DAY_MS * 18_400
    end = start + 900_000
    times = [(1, start, start), (1, start, start), (2, start + 5, None), (3, start + 5, end + 1000), (4, end, end), (5, end, end + 1000)]
    events = spark.createDataFrame([(i, "reserve", d, r) for i, d, r in times], "id long, event_type string, timestamp long, recorded long")
    rows = [(start, 900_000, "events.reserve", n) for n in (3, 9, 9, None)] + [(start + 1, 900_000, "events.reserve", 1), (start, 900_000, "events.x", 2)]
    published = spark.createDataFrame(rows, "time_bin_start long, time_bin_size long, name string, count long")
    found = {tuple(r)[2:] for r in reconcile.mismatch_causes(events, published, [900]).collect()}
    assert found == {("events.reserve", 9, 3, 4, 2, 1, 1), ("events.x", 2, 0, 0, 0, 0, 0)}


def test_audit_gives_each_bin_one_verdict(spark):
    start = dt.datetime(2021, 3, 1)
    ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    published = [("a", 5), ("a", 5), ("b", 5), ("b", None), ("c", 5), ("d", None), ("e", 4)]
    rows = spark.createDataFrame([(ms, 900_000, n, c) for n, c in published], "time_bin_start long, time_bin_size long, name string, count long")
    recounts = [(900, start, n, 5) for n in "abdef"]
    counted = spark.createDataFrame(recounts, "time_bin_size long, qa_time_bin_start timestamp, qa_name string, qa_count long")
    found = {r.name: (r.n_published, r.metric_count, r.qa_count, r.verdict) for r in reconcile.audit(counted, rows).collect()}
    assert found == {
        "a": (1, 5, 5, "match"),
        "b": (2, None, 5, "conflict"),
        "c": (1, 5, None, "only_published"),
        "d": (1, None, 5, "differ"),
        "e": (1, 4, 5, "differ"),
        "f": (0, None, 5, "only_recomputed"),
    }


def test_period_bins_start_inside_the_period():
    day = grid.Grid.starting_in("2021-03-01T06:00", "2021-03-03T06:00", grid.DAY)
    assert day.last_index + 1 == 2
    assert day.origin == grid.epoch_seconds("2021-03-02")


def test_last_events_and_positions(spark):
    rows = [
        dict(id=1, device_id="a", event_type="reserve", timestamp=at(5)),
        dict(id=2, device_id="a", event_type="trip_start", timestamp=at(5)),
        dict(id=3, device_id="a", event_type="trip_end", timestamp=None),
        dict(id=4, device_id=None, event_type="trip_end", timestamp=at(9)),
    ]
    assert [(r.device_id, r.event_type) for r in status.last_events(events_frame(spark, rows)).collect()] == [("a", "trip_start")]
    fixes = [("a", 1000, (1.0, 2.0)), ("a", 2000, (0.0, 3.0)), ("a", 3000, (0.0, 0.0)), ("a", 4000, None), ("b", 1, (None, 1.0))]
    telemetry = spark.createDataFrame(fixes, "device_id string, timestamp long, gps struct<lat:double,lng:double>")
    assert [(r.device_id, r.lat, r.lng) for r in status.last_positions(telemetry).collect()] == [("a", 0.0, 3.0)]


@pytest.mark.parametrize("year", [1969, 2019, 2021])
def test_whole_feed_reports_have_no_calendar(spark, year):
    noon = int(dt.datetime(year, 3, 1, 12, 7, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(noon, noon + 2 * DAY_MS), (noon, noon)]
    feed = spark.createDataFrame(rows, "timestamp long, recorded long")
    for grid, start in ((grids.ALWAYS_1D, (0, 0)), (grids.ALWAYS_15M, (12, 0)), (grids.ALWAYS_1H, (12, 0))):
        late = {r.qa_time_bin_start: r.qa_count for r in counts.telemetry_latency_sla(feed, grid).collect()}
        assert late == {dt.datetime(year, 3, 1, *start): 0, dt.datetime(year, 3, 3, *start): 1}


def test_busiest_day_sets_the_chunk_length(spark):
    busy = spark.range(400_000).select(F.lit("a").alias("device_id"), (F.col("id") * 200 + at(0)).alias("timestamp"))
    stray = spark.createDataFrame([("b", 0), ("a", None)], "device_id string, timestamp long")
    chosen = states.choose_chunk_seconds(busy.unionByName(stray), reuse=False)
    assert chosen == pytest.approx(86_400 * states.CHUNK_EVENTS / 400_000, rel=0.01)
    assert states.choose_chunk_seconds(stray, reuse=False) == states.MAX_CHUNK_SECONDS
    assert states.choose_chunk_seconds(stray.limit(0), reuse=False) == states.MAX_CHUNK_SECONDS


def test_half_written_versions_are_not_read(spark, scratch):
    path = f"{scratch}/table"
    tables.write_table(spark.range(10), path)
    spark.range(5).write.parquet(f"{path}/{tables.VERSION_PREFIX}99999999999999999999-left-behind")
    assert tables.read_latest(spark, path).count() == 10
    tables.write_table(spark.range(7), path, replace=True)
    assert tables.read_latest(spark, path).count() == 7


def test_only_a_missing_folder_counts_as_empty(spark, scratch, monkeypatch):
    assert sinks.listed_files(spark, f"{scratch}/none") == []

    class Broken:
        @property
        def read(self):
            raise OSError("listing failed")

    with pytest.raises(OSError):
        sinks.listed_files(Broken(), scratch)
