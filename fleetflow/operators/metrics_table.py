"""All metrics of a reporting period, in the long form in which they are published."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import MINUTE, Grid
from fleetflow.functions.metrics import div_round_half_up, metric_name
from fleetflow.functions.rules import LATENCY_TRIP_EVENT_TYPES_CORRECTED
from fleetflow.functions.time import MS_PER_SECOND
from fleetflow.operators import counts, occupancy, snapshots


def _long(rows: DataFrame, start: str, size: Column, name: Column, value: Column) -> DataFrame:
    return rows.select(
        (F.unix_seconds(start) * MS_PER_SECOND).alias("time_bin_start"),
        (size * MS_PER_SECOND).cast("long").alias("time_bin_size"),
        name.alias("name"),
        value.cast("long").alias("count"),
    )


def _fleet_metrics(states: DataFrame, runs: DataFrame, grid: Grid) -> list[DataFrame]:
    seconds, size, total = occupancy.state_seconds(states, grid), F.lit(grid.step), F.col("vehicle_sum")
    extremes = F.explode(F.create_map(F.lit(".max"), F.col("max"), F.lit(".min"), F.col("min"))).alias("kind", "value")
    rollup = snapshots.run_rollup(runs, MINUTE, grid).select("timebin", "state", extremes)
    return [
        _long(seconds, "timebin", size, metric_name("vehicles.", F.col("state"), ".avg"), div_round_half_up(total, grid.step)),
        _long(seconds.where(F.col("state") == "trip"), "timebin", size, F.lit("trips.duration"), total),
        _long(rollup, "timebin", size, metric_name("vehicles.", F.col("state"), F.col("kind")), F.col("value")),
    ]


def metrics_table(events: DataFrame, telemetry: DataFrame, states: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """``time_bin_start`` and ``time_bin_size`` in milliseconds, ``name`` and ``count``.

    Holds events per type, fleet size per state (``.avg`` weighted by time,
    ``.max`` and ``.min`` of minute snapshots), trips and their duration,
    telemetry and late arrivals.  ``states`` are the intervals of the whole
    log.  Every grid is counted from the rows, not from a finer grid.
    """
    minutes = Grid(min(g.origin for g in grids), max(g.span_end for g in grids), MINUTE)
    runs = snapshots.snapshot_runs(states, minutes)
    start, size = "qa_time_bin_start", F.col("time_bin_size")
    by_grain = [
        counts.event_counts_by_grain(events, grids),
        counts.trip_counts_by_grain(events, grids),
        counts.telemetry_counts_by_grain(telemetry, grids),
    ]
    parts = [_long(rows, start, size, F.col("qa_name"), F.col("qa_count")) for rows in by_grain]
    for grid in grids:
        late = [
            counts.telemetry_latency_sla(telemetry, grid),
            counts.event_latency_sla(events, grid, LATENCY_TRIP_EVENT_TYPES_CORRECTED),
        ]
        parts += [_long(rows, start, size, F.col("name"), F.col("qa_count")) for rows in late]
        parts += _fleet_metrics(states, runs, grid)
    return reduce(DataFrame.unionByName, parts)


def with_period_replaced(table: DataFrame, period: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """``table`` with the rows of bins that start in ``[start_s, end_s)`` replaced by those of ``period``."""
    start = F.col("time_bin_start")
    return table.where((start < start_s * MS_PER_SECOND) | (start >= end_s * MS_PER_SECOND)).unionByName(period)
