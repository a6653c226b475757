"""Vehicles that count as part of the fleet but send no position readings.

A device's states follow each other, so a reading lies in one of them at most:
the one that began last.  Putting states and readings on one timeline finds it
without comparing every reading with every state.  A busy vehicle's timeline is
cut into time chunks that different tasks work on; readings before a chunk's
first state change need the state from an earlier chunk, and of those the first
one a day is enough to tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid, bin_indexes, interval_bin_range
from fleetflow.functions.time import floor_div, ms_to_seconds
from fleetflow.operators.states import choose_chunk_seconds

_STAY = ["provider_name", "state"]


def _stays(intervals: DataFrame) -> DataFrame:
    """Device, first second, and a struct of provider, state and end of each interval that lasts."""
    lasting = intervals.where("device_id is not null and state_start < state_end")
    stay = F.struct(*_STAY, F.unix_seconds("state_end").alias("end"))
    return lasting.select("device_id", F.unix_seconds("state_start").alias("second"), stay.alias("stay"))


def _heard(stays: DataFrame, telemetry: DataFrame, grid: Grid, chunk_seconds: int) -> DataFrame:
    """Device, bin, provider and state of stays with a reading inside (repeated rows possible)."""
    readings = telemetry.where("device_id is not null and timestamp is not null").select(
        "device_id", ms_to_seconds(F.col("timestamp")).alias("second"), F.lit(True).alias("is_reading")
    )
    timeline = stays.withColumn("is_reading", F.lit(False)).unionByName(readings, allowMissingColumns=True)
    timeline = timeline.withColumn("chunk", floor_div(F.col("second"), chunk_seconds))
    # A state holds from its first second on, so it comes before a reading of that second.
    so_far = Window.partitionBy("device_id", "chunk").orderBy("second", "is_reading")
    placed = timeline.withColumn("stay", F.last("stay", ignorenulls=True).over(so_far)).where("is_reading")
    placed = placed.withColumn("_bin", grid.index_of(F.col("second")))

    before_any = placed.where("stay is null").groupBy("device_id", "chunk", "_bin").agg(F.min("second").alias("second"))
    last_stays = (
        timeline.where("not is_reading").groupBy("device_id", "chunk")
        .agg(F.max("second").alias("second"), F.max_by("stay", "second").alias("stay"))
    )
    carried = before_any.unionByName(last_stays, allowMissingColumns=True).withColumn(
        "stay", F.last("stay", ignorenulls=True).over(Window.partitionBy("device_id").orderBy("second", F.col("_bin").isNotNull()))
    )
    columns = ["device_id", "_bin", "second", "stay"]
    found = placed.select(*columns).unionByName(carried.where("_bin is not null").select(*columns))
    return found.where("second < stay.end").select("device_id", "_bin", "stay.*").drop("end")


def silent_vehicles(
    intervals: DataFrame, telemetry: DataFrame, grid: Grid, chunk_seconds: int | None = None
) -> DataFrame:
    """Vehicles per bin, provider and state, and how many of them sent no reading while in it.

    ``intervals`` are state intervals with ``provider_name``.  Output
    ``timebin``, ``provider_name``, ``state``, ``vehicles``, ``silent_vehicles``.
    Intervals that are empty or have no device are left out; repeated rows
    change nothing.
    """
    if chunk_seconds is None:
        chunk_seconds = choose_chunk_seconds(telemetry)
    stays = _stays(intervals)
    bins = bin_indexes(*interval_bin_range(grid, F.col("second"), F.col("stay.end")))
    fleet = stays.select("device_id", F.explode(bins).alias("_bin"), "stay.*").drop("end").withColumn("heard", F.lit(False))
    heard = _heard(stays, telemetry, grid, chunk_seconds).withColumn("heard", F.lit(True))
    vehicles = fleet.unionByName(heard).groupBy("_bin", *_STAY, "device_id").agg(F.bool_or("heard").alias("heard"))
    return vehicles.groupBy("_bin", *_STAY).agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if(~F.col("heard")).alias("silent_vehicles")
    ).select(grid.bin_start(F.col("_bin")).alias("timebin"), *_STAY, "vehicles", "silent_vehicles")
