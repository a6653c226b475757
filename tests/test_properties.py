"""Properties checked against plain-Python brute force on random inputs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid, bin_indexes, interval_bin_range, point_bin_range, point_bins_of_grids
from fleetflow.functions.rules import FLEET_LIFECYCLE, EVENT_STATES
from fleetflow.operators import occupancy, snapshots, states
from fleetflow.operators.counts import event_counts_by_grain
from tests.helpers import BASE_S, events_frame

GRID = Grid(BASE_S, BASE_S + 10 * 900 + 123, 900)


def _closed_bins(grid: Grid, points: list[int]) -> list[int]:
    return [
        i
        for i in range(grid.last_index + 1)
        if all(grid.origin + i * grid.step <= p <= grid.origin + (i + 1) * grid.step for p in points)
    ]


def _left_bins(grid: Grid, points: list[int]) -> list[int]:
    return [
        i
        for i in range(grid.last_index + 1)
        if all(grid.origin + i * grid.step <= p < grid.origin + (i + 1) * grid.step for p in points)
    ]


def _interval_bins(grid: Grid, lo: int, hi: int) -> list[int]:
    return [
        i
        for i in range(grid.last_index + 1)
        if lo < grid.origin + (i + 1) * grid.step and hi > grid.origin + i * grid.step
    ]


def test_bin_arithmetic_matches_brute_force(spark):
    rng = random.Random(7)
    edges = [GRID.origin + k * 900 for k in range(-2, 14)]
    rows = []
    for _ in range(3000):
        a = rng.choice(edges) + rng.choice([-1, 0, 1, rng.randint(-900, 900)])
        b = a + rng.choice([0, 1, 899, 900, 901, rng.randint(0, 5000)])
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a long, b long")
    a, b = F.col("a"), F.col("b")
    got = df.select(
        "a",
        "b",
        bin_indexes(*point_bin_range(GRID, a, b, closed="both")).alias("both"),
        bin_indexes(*point_bin_range(GRID, a, b, closed="left")).alias("left"),
        bin_indexes(*interval_bin_range(GRID, a, b)).alias("interval"),
    ).collect()
    for r in got:
        assert r["both"] == _closed_bins(GRID, [r["a"], r["b"]]), (r["a"], r["b"])
        assert r["left"] == _left_bins(GRID, [r["a"], r["b"]]), (r["a"], r["b"])
        if r["a"] < r["b"]:
            assert r["interval"] == _interval_bins(GRID, r["a"], r["b"]), (r["a"], r["b"])


@pytest.mark.parametrize("closed", ["both", "left"])
def test_bins_of_several_grids(spark, closed):
    grids = (GRID, Grid(BASE_S, BASE_S + 7200, 3600))
    edges = [GRID.origin + k * 900 for k in range(-2, 14)]
    rng = random.Random(11)
    rows = [(i, rng.choice(edges) + rng.choice([-1, 0, 1]), rng.choice([0, 1, 900, 3600])) for i in range(300)]
    rows += [(300, BASE_S, 0), (300, BASE_S, 0)]
    df = spark.createDataFrame([(i, a, a + more) for i, a, more in rows], "id long, a long, b long")
    exploded = point_bins_of_grids(df, grids, F.col("a"), F.col("b"), closed=closed)
    inside = {"both": _closed_bins, "left": _left_bins}[closed]
    expected = [
        (i, g.step, g.origin + k * g.step) for i, a, more in rows for g in grids for k in inside(g, [a, a + more])
    ]
    assert sorted((r["id"], r["_bin"]["size"], r["_bin"]["start"]) for r in exploded.collect()) == sorted(expected)
    # All of it is compiled: functions with a lambda are interpreted for each row.
    assert "lambda" not in exploded._jdf.queryExecution().optimizedPlan().toString()


def test_rows_without_a_clock_are_in_no_bin(spark):
    ms = BASE_S * 1000 + 1000
    events = events_frame(spark, [{"id": i, "event_type": "trip_end", "timestamp": t, "recorded": r} for i, (t, r) in enumerate([(ms, ms), (None, ms), (ms, None), (None, None)])])
    assert [r.qa_count for r in event_counts_by_grain(events, [GRID]).collect()] == [1]


def test_forty_valid_pairs():
    pairs = FLEET_LIFECYCLE.valid_pairs()
    assert len(pairs) == 40
    assert len(EVENT_STATES) == 12


def _brute_pairs(rows: list[dict]) -> dict:
    """Neighbours per device in (timestamp NULLs last, id) order."""
    by_device = defaultdict(list)
    for r in rows:
        by_device[r["device_id"]].append(r)
    out = {}
    for seq in by_device.values():
        seq.sort(key=lambda r: (r["timestamp"] is None, r["timestamp"] or 0, r["id"]))
        for k, r in enumerate(seq):
            prev = seq[k - 1] if k > 0 else None
            nxt = seq[k + 1] if k + 1 < len(seq) else None

            def second(e):
                return None if e is None or e["timestamp"] is None else e["timestamp"] // 1000

            out[r["id"]] = (
                prev["event_type"] if prev else None,
                second(prev),
                nxt["event_type"] if nxt else None,
                second(nxt),
            )
    return out


event_rows = st.lists(
    st.fixed_dictionaries(
        {
            "device_id": st.sampled_from(["a", "b", None]),
            "timestamp": st.one_of(
                st.none(), st.integers(min_value=0, max_value=40).map(lambda k: BASE_S * 1000 + k * 700)
            ),
            "event_type": st.sampled_from(sorted(EVENT_STATES) + ["TRIP_END", None]),
        }
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows, chunk=st.sampled_from([1, 3, 10, 3600, None]), span=st.sampled_from([4, 100_000]))
def test_chunked_pairing_matches_brute_force(spark, rows, chunk, span):
    # Distinct ids, so every event has a unique place in the order.
    rows = [dict(r, id=i, recorded=r["timestamp"]) for i, r in enumerate(rows)]
    expected = _brute_pairs(rows)
    got = states.pair_events(
        events_frame(spark, rows), chunk_seconds=chunk, untimed_id_span=span
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        prev_s = None if r["prev_date"] is None else int(r["prev_date"].timestamp())
        next_s = None if r["next_date"] is None else int(r["next_date"].timestamp())
        assert (r["prev_event_type"], prev_s, r["next_event_type"], next_s) == expected[r["id"]]


def test_repeated_rows_at_chunk_edges(spark):
    # Exact copies fill whole chunks, so both edges of a chunk are copies.
    rows = []
    for k, event_type in enumerate(["register", "provider_drop_off", "reserve", "trip_start"]):
        for _ in range(2):
            rows.append(dict(id=k, device_id="r", event_type=event_type, timestamp=BASE_S * 1000 + k * 5000))
    got = states.pair_events(events_frame(spark, rows), chunk_seconds=5).collect()
    by_type = defaultdict(list)
    for r in got:
        by_type[r["event_type"]].append((r["prev_event_type"], r["next_event_type"]))
    assert sorted(by_type["register"], key=str) == sorted([(None, "register"), ("register", "provider_drop_off")], key=str)
    assert sorted(by_type["reserve"]) == [("provider_drop_off", "reserve"), ("reserve", "trip_start")]
    assert sorted(by_type["trip_start"], key=str) == sorted([("reserve", "trip_start"), ("trip_start", None)], key=str)


@pytest.mark.parametrize("chunk, span", [(1800, 100_000), (None, 4), (7, 13)])
def test_chunked_pairing_matches_single_window(spark, chunk, span):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        device = rng.choice(["busy"] * 6 + ["x", "y", "z", None])
        stamp = None if rng.random() < 0.05 else BASE_S * 1000 + rng.randint(0, 3 * 86400) * 1000
        # Exact copies and negative ids among the events without a time.
        event_id = -i if stamp is None and i % 3 == 0 else i
        event = dict(id=event_id, device_id=device, timestamp=stamp, event_type=rng.choice(sorted(EVENT_STATES)))
        rows.extend([event, dict(event)] if i % 50 == 0 else [event])
    events = events_frame(spark, rows)
    chunked = states.pair_events(events, chunk_seconds=chunk, untimed_id_span=span).select(
        "id", "prev_event_type", "prev_date", "next_event_type", "next_date"
    )
    w = Window.partitionBy("device_id").orderBy(F.col("timestamp").asc_nulls_last(), "id")
    date = F.timestamp_seconds(F.floor(F.col("timestamp") / 1000))
    single = events.select(
        "id",
        F.lag("event_type").over(w).alias("prev_event_type"),
        F.lag(date).over(w).alias("prev_date"),
        F.lead("event_type").over(w).alias("next_event_type"),
        F.lead(date).over(w).alias("next_date"),
    )
    assert chunked.exceptAll(single).count() == 0
    assert single.exceptAll(chunked).count() == 0


def _random_states(rng: random.Random, n_devices: int, n_events: int) -> list[dict]:
    rows = []
    for i in range(n_events):
        device = f"d{rng.randint(0, n_devices - 1)}" if rng.random() > 0.05 else None
        # Clustered times: many events share minutes, some share seconds.
        stamp = GRID.origin * 1000 + rng.randint(-600, 12 * 900) * rng.choice([1000, 1000, 60000 // 7])
        rows.append(
            dict(id=i, device_id=device, timestamp=stamp, recorded=stamp,
                 event_type=rng.choice(["trip_start", "trip_end", "reserve", "service_end", "oops"]))
        )
    return rows


def _brute_state_seconds(intervals, grid):
    out = defaultdict(int)
    for state, lo, hi, _ in intervals:
        for i in range(grid.last_index + 1):
            b = grid.origin + i * grid.step
            overlap = min(hi, b + grid.step) - max(lo, b)
            if overlap > 0:
                out[(b, state)] += overlap
    return dict(out)


def _brute_snapshots(intervals, grid):
    seen = defaultdict(set)
    for state, lo, hi, device in intervals:
        if device is None:
            continue
        for i in range(grid.last_index + 1):
            b = grid.origin + i * grid.step
            if lo < b + grid.step and hi > b:
                seen[(b, state)].add(device)
    return {k: len(v) for k, v in seen.items()}


def test_sweeps_match_brute_force(spark):
    rng = random.Random(11)
    events = events_frame(spark, _random_states(rng, n_devices=6, n_events=600))
    table = states.vehicle_intervals(events).cache()
    intervals = [
        (r["state"], int(r["state_start"].timestamp()), int(r["state_end"].timestamp()), r["device_id"])
        for r in table.collect()
        if r["state_start"] is not None and r["state_start"] < r["state_end"]
    ]
    got = {
        (int(r["timebin"].timestamp()), r["state"]): r["vehicle_sum"]
        for r in occupancy.state_seconds(table, GRID).collect()
    }
    assert got == _brute_state_seconds(intervals, GRID)

    minutes = Grid(GRID.origin, GRID.origin + 3 * 3600, 60)
    got = {
        (int(r["timebin"].timestamp()), r["state"]): r["count"]
        for r in snapshots.state_snapshots(table, minutes).collect()
    }
    assert got == _brute_snapshots(intervals, minutes)

    slices = occupancy.slice_intervals(table, GRID)
    total = slices.select(
        F.sum(F.unix_seconds("slice_end") - F.unix_seconds("slice_start"))
    ).first()[0]
    assert total == sum(_brute_state_seconds(intervals, GRID).values())
    table.unpersist()


def test_state_seconds_add_up_across_grains(spark):
    rng = random.Random(5)
    table = states.vehicle_intervals(events_frame(spark, _random_states(rng, 4, 300)))
    day = Grid(GRID.origin, GRID.origin, 86400)
    quarters = Grid(GRID.origin, GRID.origin + 86400 - 900, 900)
    fine = occupancy.state_seconds(table, quarters).groupBy("state").agg(F.sum("vehicle_sum").alias("s"))
    coarse = occupancy.state_seconds(table, day).select("state", F.col("vehicle_sum").alias("s"))
    assert sorted(fine.collect()) == sorted(coarse.collect())


def test_input_order_changes_nothing(spark):
    rng = random.Random(9)
    rows = _random_states(rng, 5, 200)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    directory = spark.createDataFrame([], "provider_id string, provider_name string")
    a = states.build_vehicle_state(events_frame(spark, rows), directory)
    b = states.build_vehicle_state(events_frame(spark, shuffled).repartition(7), directory)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_cut_gives_the_same_window_metrics(spark):
    rng = random.Random(21)
    rows = _random_states(rng, 6, 500)
    # Devices idle across the window: their only interval starts before it.
    rows.append(dict(id=10_000, device_id="idle", timestamp=(GRID.origin - 7200) * 1000,
                     recorded=0, event_type="reserve"))
    rows.append(dict(id=10_001, device_id="idle", timestamp=(GRID.origin + 9 * 3600) * 1000,
                     recorded=0, event_type="trip_start"))
    events = events_frame(spark, rows)
    window = Grid(GRID.origin + 1800, GRID.origin + 5400, 60)
    near = states.vehicle_intervals(
        states.events_near_window(events, window.origin, window.span_end)
    )
    full = states.vehicle_intervals(events)
    for metric in (snapshots.state_snapshots, occupancy.state_seconds):
        a, b = metric(near, window), metric(full, window)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert snapshots.state_snapshots(near, window).filter(F.col("state") == "reserved").count() > 0
