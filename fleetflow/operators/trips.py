"""The trip table: when each trip started and ended, how long it took and how far it went.

How far a trip went is the length of the vehicle's track between its start and
its end.  Comparing trips with position fixes would make a row for every fix
of every trip, overlapping and never-ended trips included.  Instead each track
is measured once, as a running distance, and each trip reads it off twice, at
its start and at its end.

A busy vehicle's track is cut into time chunks that different tasks measure.
One row per chunk then tells how far the vehicle had come before it, so a
trip may span any number of chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.rules import TRIP_FINISH_EVENT_TYPES, TRIP_START_EVENT_TYPES
from fleetflow.functions.time import floor_div, ms_to_seconds, seconds_to_timestamp
from fleetflow.operators.states import choose_chunk_seconds

EARTH_RADIUS_M = 6_371_000

# Order within one second: a trip's start, the fixes, a trip's end.
_START, _FIX, _END = 0, 1, 2


def great_circle_m(a: Column, b: Column) -> Column:
    """Metres between two points (``lat`` and ``lng`` in degrees) on a sphere; 0 if one is missing."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    d_lat, d_lng = lat_b - lat_a, F.radians(b["lng"] - a["lng"])
    h = F.pow(F.sin(d_lat / 2), F.lit(2)) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(d_lng / 2), F.lit(2))
    return F.coalesce(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h))), F.lit(0.0))


def trip_times(events: DataFrame) -> DataFrame:
    """First start and last finish, in epoch seconds, of each (trip_id, device_id)."""
    starting = F.col("event_type").isin(TRIP_START_EVENT_TYPES)
    finishing = F.col("event_type").isin(TRIP_FINISH_EVENT_TYPES)
    known = F.col("trip_id").isNotNull() & F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    second = ms_to_seconds(F.col("timestamp"))
    return (
        events.where(known & (starting | finishing))
        .groupBy("trip_id", "device_id")
        .agg(F.min(F.when(starting, second)).alias("start_s"), F.max(F.when(finishing, second)).alias("end_s"))
    )


def _fixes(telemetry: DataFrame) -> DataFrame:
    lat, lng = F.col("gps.lat"), F.col("gps.lng")
    known = F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & lat.isNotNull() & lng.isNotNull()
    placed = ~F.isnan(lat) & ~F.isnan(lng) & ((lat != 0) | (lng != 0))
    return telemetry.where(known & placed).select(
        "device_id",
        ms_to_seconds(F.col("timestamp")).alias("second"),
        F.lit(_FIX).alias("kind"),
        "timestamp",
        F.struct(lat.alias("lat"), lng.alias("lng")).alias("point"),
    )


def _measured(rows: DataFrame) -> DataFrame:
    """Add to each row of a chunk what the chunk's track shows up to there.

    ``run`` is the distance and ``seen`` the number of fixes so far, ``first``
    the chunk's first fix, ``behind`` and ``ahead`` the nearest fixes before and after the row.
    """
    order = "over (partition by device_id, chunk order by second, kind, timestamp, point)"
    near = rows.withColumns(
        {
            "behind": F.expr(f"lag(point) ignore nulls {order}"),
            "ahead": F.expr(f"lead(point) ignore nulls {order}"),
            "is_last": F.expr(f"lead(kind) {order} is null"),
        }
    )
    chunk = Window.partitionBy("device_id", "chunk").orderBy("second", "kind", "timestamp", "point")
    so_far = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leg = F.when(F.col("kind") == _FIX, great_circle_m(F.col("behind"), F.col("point"))).otherwise(0.0)
    return near.withColumns(
        {
            "run": F.sum(leg).over(so_far),
            "seen": F.count("point").over(so_far),
            "first": F.first("point", ignorenulls=True).over(so_far),
        }
    )


def _chunk_offsets(measured: DataFrame) -> DataFrame:
    """Per device and chunk: the track's length at the chunk's first fix and at the fixes next to the chunk."""
    chunks = measured.where("is_last").select(
        "device_id", "chunk", "run", "seen", "first", F.coalesce("point", "behind").alias("last")
    )
    order = "over (partition by device_id order by chunk)"
    linked = chunks.withColumns(
        {"left": F.expr(f"lag(last) ignore nulls {order}"), "next": F.expr(f"lead(first) ignore nulls {order}")}
    )
    device = Window.partitionBy("device_id").orderBy("chunk")
    up_to, before = (device.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    link = great_circle_m(F.col("left"), F.col("first"))
    return linked.select(
        "device_id",
        "chunk",
        (F.sum(link + F.col("run")).over(up_to) - F.col("run")).alias("at_first"),
        F.coalesce(F.sum(link + F.col("run")).over(before), F.lit(0.0)).alias("at_left"),
        (F.sum(link + F.col("run")).over(up_to) + great_circle_m(F.coalesce("last", "left"), F.col("next"))).alias("at_next"),
        F.coalesce(F.sum("seen").over(before), F.lit(0)).alias("seen_before"),
    )


def track_lengths(trips: DataFrame, telemetry: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Add ``distance_m`` to trips that have a start and a later or equal end."""
    if chunk_seconds is None:
        chunk_seconds = choose_chunk_seconds(telemetry)
    ends = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("second")) for k, c in ((_START, "start_s"), (_END, "end_s"))])
    )
    markers = trips.select("*", ends.alias("at")).select(*trips.columns, "at.kind", "at.second")
    rows = _fixes(telemetry).unionByName(markers, allowMissingColumns=True)
    measured = _measured(rows.withColumn("chunk", floor_div(F.col("second"), chunk_seconds)))

    # Distance in two parts, the chunk's and the way inside it: for a trip within one chunk the first cancels exactly.
    starting = F.col("kind") == _START
    inside = F.when(starting, F.col("ahead").isNotNull()).otherwise(F.col("behind").isNotNull())
    base = F.when(inside, F.col("at_first")).when(starting, F.col("at_next")).otherwise(F.col("at_left"))
    within = F.when(inside, F.col("run") + F.when(starting, great_circle_m(F.col("behind"), F.col("ahead"))).otherwise(0.0))
    read = measured.where(F.col("kind") != _FIX).join(_chunk_offsets(measured), ["device_id", "chunk"])
    read = read.select(
        *trips.columns,
        F.when(starting, -1).otherwise(1).alias("sign"),
        base.alias("base"),
        F.coalesce(within, F.lit(0.0)).alias("within"),
        (F.col("seen_before") + F.col("seen")).alias("fixes"),
    )
    difference = lambda c: F.sum(F.col("sign") * F.col(c))
    length = F.greatest(difference("base") + difference("within"), F.lit(0.0))
    return read.groupBy(*trips.columns).agg(F.when(difference("fixes") >= 2, length).otherwise(0.0).alias("distance_m"))


def trip_table(events: DataFrame, telemetry: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """One row per (trip_id, device_id) that started or finished.

    A trip without a start or an end has NULL there and no duration or
    distance; one that ends before it starts keeps its negative duration and
    has no distance.  Fewer than two fixes on the way give a distance of 0.
    """
    times = trip_times(events)
    measurable = F.coalesce(F.col("start_s") <= F.col("end_s"), F.lit(False))
    lengths = track_lengths(times.where(measurable), telemetry, chunk_seconds)
    return lengths.unionByName(times.where(~measurable), allowMissingColumns=True).select(
        "trip_id",
        "device_id",
        seconds_to_timestamp(F.col("start_s")).alias("start_date"),
        seconds_to_timestamp(F.col("end_s")).alias("end_date"),
        (F.col("end_s") - F.col("start_s")).alias("duration_secs"),
        "distance_m",
    )
