"""Time-weighted fleet size: how long vehicles spend in each state per bin.

These operators read a state table (or :func:`vehicle_intervals` output) with
columns ``state``, ``device_id``, ``state_start`` and ``state_end``.  Intervals
are half-open; empty and NULL intervals cover nothing.  Bins are half-open
``[B, B + step)`` on the grid, the last one reaching past the stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid, bin_indexes, interval_bin_range
from fleetflow.functions.metrics import div_round_half_even, div_round_half_up
from fleetflow.functions.time import seconds_to_timestamp
from fleetflow.operators.sweep import expand_coverage, struct_rows

ROUNDING = ("half_up", "half_even")


def _interval_seconds(states: DataFrame) -> tuple[DataFrame, Column, Column]:
    start, end = F.col("state_start"), F.col("state_end")
    lo, hi = F.unix_seconds(start), F.unix_seconds(end)
    live = states.filter(start.isNotNull() & end.isNotNull() & (start < end))
    return live, lo, hi


def _on_grid(df: DataFrame, grid: Grid, lo: Column, hi: Column) -> DataFrame:
    return df.filter((hi > F.lit(grid.origin)) & (lo < F.lit(grid.span_end)))


def slice_intervals(states: DataFrame, grid: Grid) -> DataFrame:
    """Cut each state interval at the grid's bin edges.

    One row per (interval, bin) it overlaps: ``timebin``, ``slice_start``,
    ``slice_end``, ``state``, ``device_id``.  Repeated events give repeated
    slices.
    """
    live, lo, hi = _interval_seconds(states)
    first, last = interval_bin_range(grid, lo, hi)
    exploded = _on_grid(live, grid, lo, hi).select(
        F.explode(bin_indexes(first, last)).alias("_bin"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        "state",
        "device_id",
    )
    bin_start = F.lit(grid.origin) + F.col("_bin") * F.lit(grid.step)
    return exploded.select(
        seconds_to_timestamp(bin_start).alias("timebin"),
        seconds_to_timestamp(F.greatest(F.col("_lo"), bin_start)).alias("slice_start"),
        seconds_to_timestamp(F.least(F.col("_hi"), bin_start + F.lit(grid.step))).alias(
            "slice_end"
        ),
        "state",
        "device_id",
    )


def second_changes(states: DataFrame, grid: Grid, keys: Sequence[str] = ("state",)) -> DataFrame:
    """What the intervals add to the keys' totals: ``bin``, seconds in that bin alone
    (``secs``) and the change in the number of vehicles that fill this and later bins (``delta``).

    These can be added up over any division of the intervals, and taken back.
    """
    live, lo, hi = _interval_seconds(states)
    o, w = F.lit(grid.origin), F.lit(grid.step)
    lo_c = F.greatest(lo, o)
    hi_c = F.least(hi, F.lit(grid.span_end))
    first = grid.index_of(lo_c)
    last = grid.index_of(hi_c - F.lit(1))
    first_end = o + (first + F.lit(1)) * w
    last_start = o + last * w
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    names = ("bin", "secs", "delta")
    parts = F.when(first == last, struct_rows((first, hi_c - lo_c, zero), names=names)).otherwise(
        struct_rows(
            (first, first_end - lo_c, zero),
            (first + one, zero, one),
            (last, hi_c - last_start, -one),
            names=names,
        )
    )
    return (
        _on_grid(live, grid, lo, hi)
        .select(*keys, F.inline(parts))
        .groupBy(*keys, "bin")
        .agg(F.sum("secs").alias("secs"), F.sum("delta").alias("delta"))
    )


def seconds_per_bin(per_bin: DataFrame, grid: Grid, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Totals (``timebin``, the keys, ``vehicle_sum``) from summed :func:`second_changes`."""
    seconds = expand_coverage(per_bin, list(keys), "bin", "secs", "delta", grid.step, "vehicle_sum")
    return seconds.select(grid.bin_start(F.col("bin")).alias("timebin"), *keys, "vehicle_sum")


def state_seconds(states: DataFrame, grid: Grid, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Total vehicle-seconds in each state per bin (``timebin``, the keys, ``vehicle_sum``).

    Further ``keys``, such as the provider, divide the total.  Counts every
    interval, repeats included; only bins with positive time give rows.
    """
    return seconds_per_bin(second_changes(states, grid, keys), grid, keys)


def avg_vehicles(states: DataFrame, grid: Grid, rounding: str = "half_up") -> DataFrame:
    """Time-weighted number of vehicles per state and bin.

    ``avg_deployed_vehicles`` = vehicle-seconds / bin length, rounded to a whole
    number (ties away from zero, or to even with ``rounding="half_even"``).
    Rows that round to 0 are kept.
    """
    if rounding not in ROUNDING:
        raise ValueError(f"rounding must be one of {ROUNDING}, not {rounding!r}")
    rounder = div_round_half_up if rounding == "half_up" else div_round_half_even
    return state_seconds(states, grid).select(
        "timebin",
        "state",
        rounder(F.col("vehicle_sum"), grid.step).cast("long").alias("avg_deployed_vehicles"),
    )


def trip_duration(states: DataFrame, grid: Grid, trip_state: str = "trip") -> DataFrame:
    """Total seconds the whole fleet spends in the trip state per bin.

    Trip ids play no part: this is time in state, over all devices.
    """
    return state_seconds(states.filter(F.col("state") == F.lit(trip_state)), grid).select(
        "timebin", "state", F.col("vehicle_sum").alias("duration_secs")
    )
