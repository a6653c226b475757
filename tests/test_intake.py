"""Event intake: copies, odd spelling, misfits, and a stop between batches.  All events are made up."""

from __future__ import annotations

import pytest

from fleetflow.operators.intake import clean_events
from fleetflow.sources import schemas
from fleetflow.streaming import intake

WHERE = (52.5, 13.4)


def event(i, device="d1", kind="trip_end", ms=1_000, provider="p1", trip="t1"):
    return (i, provider, device, trip, kind, "Reason ", ms, None, 50, WHERE)


FIRST = [
    event(1),
    event(1),
    event(2, device=" D1 ", kind=" Trip_END", provider="P1"),
    event(3, kind="Été\t", trip=None),
    event(4, device=None),
    event(5, ms=None),
    event(None),
    event(None, ms=7),
]
SECOND = [event(1), event(4, device=None), event(6, kind=None), event(7, device=None, ms=None), event(None), event(5, ms=None)]

CLEAN = {
    1: ("p1", "d1", "t1", "trip_end"),
    2: ("p1", "d1", "t1", "trip_end"),
    3: ("p1", "d1", None, "Été\t"),
    6: ("p1", "d1", "t1", None),
}


@pytest.fixture()
def feed(spark, scratch):
    path = f"{scratch}/vehicle_events.parquet"

    def send(rows):
        spark.createDataFrame(rows, schemas.VEHICLE_EVENTS).repartition(2).write.mode("append").parquet(path)
        return spark.readStream.schema(schemas.VEHICLE_EVENTS).option("maxFilesPerTrigger", 1).parquet(path)

    return send


def stored(spark, location):
    log = intake.read_log(spark, location).collect()
    aside = intake.read_quarantine(spark, location).collect()
    assert all(r.event_type_reason == "Reason " and r.event_location == WHERE for r in log + aside)
    return {r.id: (r.provider_id, r.device_id, r.trip_id, r.event_type) for r in log}, len(log), sorted(
        (r.id or 0, r.reason) for r in aside
    )


def test_each_event_once_over_several_runs(spark, scratch, feed):
    location = f"{scratch}/intake"
    intake.take_in_events(feed(FIRST), location)
    log, n, aside = stored(spark, location)
    assert log == {i: CLEAN[i] for i in (1, 2, 3)} and n == 3
    assert aside == [(0, "no id"), (0, "no id"), (4, "no device_id"), (5, "no timestamp")]
    intake.take_in_events(feed(SECOND), location)
    log, n, aside = stored(spark, location)
    assert log == CLEAN and n == 4
    assert aside == [
        (0, "no id"), (0, "no id"), (4, "no device_id"), (5, "no timestamp"), (7, "no device_id, no timestamp"),
    ]
    intake.take_in_events(feed([event(2)]), location)
    assert stored(spark, location)[1] == 4


def test_a_run_cut_off_while_writing_is_made_up_for(spark, scratch, feed):
    location = f"{scratch}/intake"
    events = feed(FIRST)

    def fail(i):
        raise RuntimeError("stopped for the test")

    spark.udf.register("stop_here", fail, "long")
    broken = events.selectExpr("coalesce(if(id = 3, stop_here(id), id), id) as id", *schemas.VEHICLE_EVENTS.names[1:])
    with pytest.raises(Exception):
        intake.take_in_events(broken, location)
    intake.take_in_events(feed(SECOND), location)
    log, n, _ = stored(spark, location)
    assert log == CLEAN and n == 4


def test_batch_form_agrees_and_is_stable(spark):
    events = spark.createDataFrame(FIRST + SECOND, schemas.VEHICLE_EVENTS)
    once = clean_events(events)
    assert {r.id: tuple(r[1:5]) for r in once.collect()} == CLEAN
    assert sorted(clean_events(once).collect()) == sorted(once.collect())
    assert clean_events(events.limit(0)).count() == 0
