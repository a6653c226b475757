"""Silent vehicles: which state a reading speaks for, also across time chunks.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from fleetflow.functions.grid import Grid
from fleetflow.operators.silence import silent_vehicles
from fleetflow.sources import schemas
from tests.helpers import BASE_S, ts

DAYS = Grid("2020-05-01", "2020-06-30", 86_400)


def frames(spark, stays, readings):
    intervals = spark.createDataFrame(
        [(d, p, s, BASE_S + a, BASE_S + b) for d, p, s, a, b in stays], "device_id string, provider_name string, state string, a long, b long"
    ).selectExpr("device_id", "provider_name", "state", "timestamp_seconds(a) state_start", "timestamp_seconds(b) state_end")
    rows = [(d, "p", None if t is None else (BASE_S + t) * 1000 + 999, None, None, None) for d, t in readings]
    return intervals, spark.createDataFrame(rows, schemas.TELEMETRY)


def test_a_reading_speaks_for_the_state_it_lies_in(spark):
    day = 86_400
    stays = [
        ("a", "p", "trip", 100, 200),
        ("a", "p", "available", 200, 2 * day + 10),  # three days, heard on the second
        ("a", "p", "available", 200, 200),
        ("b", "p", "trip", 0, 50),
        (None, "p", "trip", 0, 50),
    ]
    readings = [("a", 200), ("a", 200), ("a", day + 5), ("a", 2 * day + 10), ("b", 50), ("b", None), ("c", 1), (" a", 150)]
    got = {tuple(r) for r in silent_vehicles(*frames(spark, stays, readings), DAYS, chunk_seconds=1000).collect()}
    assert got == {
        (ts(), "p", "trip", 2, 2),
        (ts(), "p", "available", 1, 0),
        (ts(days=1), "p", "available", 1, 0),
        (ts(days=2), "p", "available", 1, 1),
    }
    assert silent_vehicles(*frames(spark, [], readings), DAYS).count() == 0


@pytest.mark.parametrize("chunk_seconds", [7_000, 86_400])
def test_equals_comparing_all_readings_with_all_states(spark, chunk_seconds):
    rng, stays = random.Random(4), []
    for device in "abcdef":
        cuts = sorted(rng.sample(range(400_000), 12))
        # The last stretch and one in between have no state.
        stays += [(device, rng.choice("pq"), rng.choice("xyz"), a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if k != 5]
    readings = [(rng.choice("abcdef"), rng.randrange(420_000)) for _ in range(60)]
    judged = {}
    for device, provider, state, a, b in stays:
        for d in range(a // 86_400, (b - 1) // 86_400 + 1):
            heard = any(x == device and a <= t < b and t // 86_400 == d for x, t in readings)
            key = (ts(days=d), provider, state)
            judged.setdefault(key, {}).setdefault(device, []).append(heard)
    expected = {(*key, len(v), sum(not any(h) for h in v.values())) for key, v in judged.items()}
    got = silent_vehicles(*frames(spark, stays, readings), DAYS, chunk_seconds).collect()
    assert {tuple(r) for r in got} == expected
