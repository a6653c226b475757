"""Where the fleet stands at the end of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import ms_to_timestamp


def last_events(events: DataFrame) -> DataFrame:
    """Each vehicle's last event by event time, then id: device_id, provider_id, event_type, timestamp.

    Events without a vehicle or an event time are left out.  The log is
    reduced to one row a vehicle before it is shuffled, so a vehicle with a
    large share of all events costs no more than others.
    """
    timed = events.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    last = F.max(F.struct("timestamp", "id", "event_type", "provider_id")).alias("last")
    return timed.groupBy("device_id").agg(last).select("device_id", "last.provider_id", "last.event_type", "last.timestamp")


def last_positions(telemetry: DataFrame) -> DataFrame:
    """Each vehicle's last known position: device_id, position_date, lat, lng.

    Readings without coordinates, or at 0, 0, where receivers report a lost
    fix, say nothing about the position.
    """
    lat, lng = F.col("gps.lat"), F.col("gps.lng")
    fixed = telemetry.where(lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0)))
    last = F.max(F.struct("timestamp", lat.alias("lat"), lng.alias("lng"))).alias("last")
    return fixed.groupBy("device_id").agg(last).select(
        "device_id", ms_to_timestamp(F.col("last.timestamp")).alias("position_date"), "last.lat", "last.lng"
    )
