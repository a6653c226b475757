"""Fleet-size snapshots: distinct vehicles per state in each minute, and rollups.

A snapshot covers a whole grid bin (a minute), not an instant: a vehicle that
changes state within the minute counts once in each state it was in.

Intervals of one device never overlap (each lasts until the device's next
event), so two intervals of the same device and state can only share the
bins at their ends.  A bin strictly inside an interval is therefore covered by
that interval alone, and the distinct count of a bin is the number of
intervals covering it from the inside plus the number of distinct devices
whose intervals start or end in it.  The inside part is a running coverage
over bins; only the end bins need a distinct count.  Work grows with the
number of intervals, not with devices times minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid, bin_indexes, point_bin_range, point_bins_of_grids
from fleetflow.functions.metrics import div_round_half_up, metric_name
from fleetflow.functions.time import floor_div, seconds_to_timestamp
from fleetflow.operators.occupancy import avg_vehicles
from fleetflow.operators.sweep import coverage_runs, expand_coverage, struct_rows


def _snapshot_changes(states: DataFrame, grid: Grid) -> DataFrame:
    """Per state and bin where an interval starts or ends: the distinct devices of
    these intervals (``ends``) and the change in the number that cover a bin whole (``delta``)."""
    start, end = F.col("state_start"), F.col("state_end")
    lo, hi = F.unix_seconds(start), F.unix_seconds(end)
    live = states.filter(
        F.col("device_id").isNotNull()
        & start.isNotNull()
        & end.isNotNull()
        & (start < end)
        & (hi > F.lit(grid.origin))
        & (lo < F.lit(grid.span_end))
    )
    lo_c = F.greatest(lo, F.lit(grid.origin))
    hi_c = F.least(hi, F.lit(grid.span_end))
    first = grid.index_of(lo_c)
    last = grid.index_of(hi_c - F.lit(1))
    device = F.col("device_id")
    no_device = F.lit(None).cast("string")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    names = ("bin", "device", "delta")
    # End bins carry the device for a distinct count; inside bins carry +1/-1.
    records = (
        F.when(first == last, struct_rows((first, device, zero), names=names))
        .when(
            last == first + one,
            struct_rows((first, device, zero), (last, device, zero), names=names),
        )
        .otherwise(
            struct_rows(
                (first, device, zero),
                (last, device, zero),
                (first + one, no_device, one),
                (last, no_device, -one),
                names=names,
            )
        )
    )
    # One row per distinct (state, bin, device) at the ends, and one per
    # (state, bin) for the summed deltas (device NULL).
    per_device = (
        live.select("state", F.inline(records))
        .groupBy("state", "bin", "device")
        .agg(F.sum("delta").alias("delta"))
    )
    return per_device.groupBy("state", "bin").agg(
        F.count("device").alias("ends"), F.sum("delta").alias("delta")
    )


def state_snapshots(states: DataFrame, grid: Grid) -> DataFrame:
    """Distinct non-NULL devices per state with an interval overlapping each bin.

    Output ``timebin``, ``state``, ``count``; only positive counts give rows.
    """
    changes = _snapshot_changes(states, grid)
    counts = expand_coverage(changes, ["state"], "bin", "ends", "delta", 1, "count")
    return counts.select(grid.bin_start(F.col("bin")).alias("timebin"), "state", "count")


def snapshot_rollup(snapshots: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Maximum, minimum and rounded mean of snapshot counts per state and bin.

    Each snapshot at time ``T`` belongs to every bin ``[D, D + step]`` (closed
    at both ends) of every grid.  Output ``time_bin_start``,
    ``time_bin_size`` (seconds), ``name`` (``vehicles.<state>``), ``max``,
    ``min``, ``avg`` (mean rounded half away from zero).  Only snapshots that
    exist are summarised, so ``min`` is never 0.
    """
    t = F.unix_seconds(F.col("timebin"))
    exploded = point_bins_of_grids(snapshots.select("timebin", "state", "count"), grids, t)
    summary = exploded.groupBy(
        F.col("_bin.start").alias("start"), F.col("_bin.size").alias("size"), "state"
    ).agg(
        F.max("count").alias("max"),
        F.min("count").alias("min"),
        F.sum("count").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    return summary.select(
        seconds_to_timestamp(F.col("start")).alias("time_bin_start"),
        F.col("size").alias("time_bin_size"),
        metric_name("vehicles.", F.col("state")).alias("name"),
        F.col("max").cast("long").alias("max"),
        F.col("min").cast("long").alias("min"),
        div_round_half_up(F.col("_sum"), F.col("_n")).cast("long").alias("avg"),
    )


def snapshot_runs(states: DataFrame, grid: Grid) -> DataFrame:
    """The same counts as :func:`state_snapshots`, with neighbouring bins of equal count in one row.

    Output ``state``, ``count``, ``first_s`` and ``last_s``, the starts of the
    run's first and last bin in epoch seconds.  There are at most two runs for
    each bin in which a vehicle changes state, however long nothing happens.
    """
    runs = coverage_runs(_snapshot_changes(states, grid), ["state"], "bin", "ends", "delta", "count")
    start = lambda index: F.lit(grid.origin) + F.col(index) * F.lit(grid.step)
    return runs.select("state", "count", start("first").alias("first_s"), start("last").alias("last_s"))


def run_rollup(runs: DataFrame, step: int, grid: Grid) -> DataFrame:
    """Maximum, minimum and rounded mean of the snapshots in each bin of ``grid``, from runs.

    ``step`` is the length of a snapshot's own bin.  As in
    :func:`snapshot_rollup`, a snapshot on an edge belongs to both bins, and
    missing snapshots are skipped.  Output ``timebin``, ``state``, ``max``, ``min``, ``avg``.
    """
    first, last = F.col("first_s"), F.col("last_s")
    bins = bin_indexes(point_bin_range(grid, first)[0], point_bin_range(grid, last)[1])
    start = F.lit(grid.origin) + F.col("_bin") * F.lit(grid.step)
    cut_first, cut_last = F.greatest(first, start), F.least(last, start + F.lit(grid.step))
    parts = runs.select("*", F.explode(bins).alias("_bin")).select(
        "state", "count", "_bin", (floor_div(cut_last - cut_first, step) + F.lit(1)).alias("_n")
    )
    summary = parts.groupBy("_bin", "state").agg(
        F.max("count").alias("max"),
        F.min("count").alias("min"),
        div_round_half_up(F.sum(F.col("count") * F.col("_n")), F.sum("_n")).alias("avg"),
    )
    return summary.select(grid.bin_start(F.col("_bin")).alias("timebin"), "state", "max", "min", "avg")


def fleet_size_two_ways(states: DataFrame, minutes: Grid, grid: Grid) -> DataFrame:
    """Average fleet size per state and bin, from snapshots and weighted by time, and the difference.

    The two differ because a snapshot counts every vehicle that was in a state
    at any moment of the minute.  Bins without a snapshot are left out.
    """
    weighted = avg_vehicles(states, grid).withColumnRenamed("avg_deployed_vehicles", "weighted_avg")
    both = run_rollup(snapshot_runs(states, minutes), minutes.step, grid).join(weighted, ["timebin", "state"], "left")
    weighted_avg = F.coalesce("weighted_avg", F.lit(0).cast("long"))
    return both.select(
        "timebin", "state", "max", "min", F.col("avg").alias("snapshot_avg"), weighted_avg.alias("weighted_avg"),
        (F.col("avg") - weighted_avg).alias("difference"),
    )
