"""Binned counts over the event log and the telemetry feed.

Point membership is by bin arithmetic (see :mod:`fleetflow.functions.grid`):
each row is exploded into the 0-2 bins that hold it and counted with a
partial (map-side) aggregation, so no grid table is joined and no task sees
more than its share of rows.  Filters on the raw millisecond clocks bound the
rows to the grid's span and reach the Parquet scan.

Event and trip counts need both clocks -- when the event happened and when it
was stored -- inside the same bin, so an event stored after its bin ends is
counted nowhere.  Telemetry and latency counts bin on the storage clock only.
Clocks are whole seconds (milliseconds floored) before any comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid, bin_indexes, point_bin_range, point_bins_of_grids
from fleetflow.functions.metrics import metric_name
from fleetflow.functions.rules import (
    FLEET_LIFECYCLE,
    LATENCY_TRIP_EVENT_TYPES,
    TRIP_FINISH_EVENT_TYPES,
    Lifecycle,
)
from fleetflow.functions.time import MS_PER_SECOND, ms_to_seconds, seconds_to_timestamp
from fleetflow.operators.states import pair_events, validate_transitions

# Storage delays strictly above this many seconds are late.
LATENCY_THRESHOLD_SECONDS = 86400


def _ms_within(ms: Column, grid: Grid, closed: str) -> Column:
    """Raw-millisecond bound equivalent to the whole second lying on the grid's span."""
    end_s = grid.span_end + (1 if closed == "both" else 0)
    return (ms >= F.lit(grid.origin * MS_PER_SECOND)) & (ms < F.lit(end_s * MS_PER_SECOND))


def _two_clock_bins(df: DataFrame, grid: Grid, closed: str) -> tuple[DataFrame, Column]:
    """Rows with both clocks on the grid and the array of bins holding both."""
    happened = ms_to_seconds(F.col("timestamp"))
    stored = ms_to_seconds(F.col("recorded"))
    on_grid = df.filter(
        _ms_within(F.col("timestamp"), grid, closed) & _ms_within(F.col("recorded"), grid, closed)
    )
    first, last = point_bin_range(
        grid, F.least(happened, stored), F.greatest(happened, stored), closed=closed
    )
    return on_grid, bin_indexes(first, last)


def _stored_clock_bins(df: DataFrame, grid: Grid, closed: str) -> tuple[DataFrame, Column]:
    stored = ms_to_seconds(F.col("recorded"))
    on_grid = df.filter(_ms_within(F.col("recorded"), grid, closed))
    first, last = point_bin_range(grid, stored, closed=closed)
    return on_grid, bin_indexes(first, last)


def valid_events(
    events: DataFrame,
    rules: Lifecycle = FLEET_LIFECYCLE,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Events whose transition to the device's next event is allowed.

    Validity depends on the whole log, so it is computed before any time cut.
    """
    flagged = validate_transitions(pair_events(events, chunk_seconds), rules)
    return flagged.filter(F.col("is_state_valid") == 1)


def event_counts(
    events: DataFrame,
    grid: Grid,
    closed: str = "both",
    valid_only: bool = False,
    rules: Lifecycle = FLEET_LIFECYCLE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Events per bin and type, an event counting in every bin holding both clocks.

    Output ``qa_time_bin_start``, the ``by`` columns (further grouping, e.g.
    the provider), ``qa_name`` (``events.<type as written>``), ``qa_count``;
    only bins with a counted event give rows.  With ``valid_only`` only events
    with an allowed next transition count.
    """
    if valid_only:
        events = valid_events(events, rules)
    on_grid, bins = _two_clock_bins(events, grid, closed)
    exploded = on_grid.select(
        F.explode(bins).alias("_bin"),
        *by,
        metric_name("events.", F.col("event_type")).alias("qa_name"),
    )
    return (
        exploded.groupBy("_bin", *by, "qa_name")
        .agg(F.count(F.lit(1)).alias("qa_count"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"), *by, "qa_name", "qa_count"
        )
    )


def event_counts_by_grain(
    events: DataFrame, grids: Sequence[Grid], closed: str = "both"
) -> DataFrame:
    """:func:`event_counts` on several grids in one pass over the events.

    Each event is exploded into its bins of every grid and all grains are
    counted by one aggregation.  Output ``time_bin_size`` (seconds),
    ``qa_time_bin_start``, ``qa_name``, ``qa_count``.
    """
    name = metric_name("events.", F.col("event_type"))
    return _by_grain(events, ["timestamp", "recorded"], grids, closed, name, F.lit(1))


def trip_counts_by_grain(events: DataFrame, grids: Sequence[Grid], closed: str = "both") -> DataFrame:
    """:func:`trip_counts` on several grids in one pass; columns as :func:`event_counts_by_grain`."""
    finishing = events.filter(F.col("event_type").isin(TRIP_FINISH_EVENT_TYPES))
    clocks = ["timestamp", "recorded"]
    return _by_grain(finishing, clocks, grids, closed, F.lit("trips"), F.col("trip_id"), distinct=True)


def telemetry_counts_by_grain(telemetry: DataFrame, grids: Sequence[Grid], closed: str = "both") -> DataFrame:
    """:func:`telemetry_counts` on several grids in one pass; columns as :func:`event_counts_by_grain`."""
    return _by_grain(telemetry, ["recorded"], grids, closed, F.lit("vehicles.telemetry"), F.lit(1))


def _by_grain(
    df: DataFrame,
    clocks: Sequence[str],
    grids: Sequence[Grid],
    closed: str,
    name: Column,
    value: Column,
    distinct: bool = False,
) -> DataFrame:
    """Non-NULL (``distinct``) values per name and bin that holds all ``clocks``, over every grid.

    Repeats are dropped before counting, which Spark can also do on a stream.
    """
    on_grid = [reduce(and_, (_ms_within(F.col(c), grid, closed) for c in clocks)) for grid in grids]
    seconds = [ms_to_seconds(F.col(c)) for c in clocks]
    lo, hi = (F.least(*seconds), F.greatest(*seconds)) if len(seconds) > 1 else (seconds[0], seconds[0])
    named = df.filter(reduce(or_, on_grid)).select(*clocks, name.alias("qa_name"), value.alias("_value"))
    exploded = point_bins_of_grids(named, grids, lo, hi, closed=closed).select("_bin", "qa_name", "_value")
    if distinct:
        exploded = exploded.dropDuplicates()
    return (
        exploded.groupBy(F.col("_bin.size").alias("size"), F.col("_bin.start").alias("start"), "qa_name")
        .agg(F.count("_value").alias("qa_count"))
        .select(
            F.col("size").alias("time_bin_size"),
            seconds_to_timestamp(F.col("start")).alias("qa_time_bin_start"),
            "qa_name",
            "qa_count",
        )
    )


def trip_counts(
    events: DataFrame,
    grid: Grid,
    closed: str = "both",
    valid_only: bool = False,
    event_types: Sequence[str] = TRIP_FINISH_EVENT_TYPES,
    rules: Lifecycle = FLEET_LIFECYCLE,
) -> DataFrame:
    """Distinct trips finishing (ending or leaving) per bin, both clocks in the bin.

    Output ``qa_time_bin_start``, ``name`` = ``trips``, ``qa_count`` = distinct
    non-NULL trip ids (0 when all are NULL).  A trip that leaves in one bin and
    ends in another counts in both.
    """
    if valid_only:
        events = valid_events(events, rules)
    finishing = events.filter(F.col("event_type").isin(list(event_types)))
    on_grid, bins = _two_clock_bins(finishing, grid, closed)
    exploded = on_grid.select(F.explode(bins).alias("_bin"), "trip_id")
    return (
        exploded.groupBy("_bin")
        .agg(F.count_distinct("trip_id").alias("qa_count"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"),
            F.lit("trips").alias("name"),
            F.col("qa_count").cast("long").alias("qa_count"),
        )
    )


def provider_trip_counts(
    events: DataFrame, grid: Grid, event_types: Sequence[str] = TRIP_FINISH_EVENT_TYPES
) -> DataFrame:
    """Distinct trips finishing per ``provider_name`` and bin, counted as in :func:`trip_counts`."""
    on_grid, bins = _two_clock_bins(events.filter(F.col("event_type").isin(list(event_types))), grid, "both")
    exploded = on_grid.select("provider_name", "trip_id", F.explode(bins).alias("_bin"))
    counts = exploded.groupBy("_bin", "provider_name").agg(F.count_distinct("trip_id").alias("trips"))
    return counts.select(grid.bin_start(F.col("_bin")).alias("timebin"), "provider_name", "trips")


def _late(threshold_seconds: int) -> Column:
    delay = ms_to_seconds(F.col("recorded")) - ms_to_seconds(F.col("timestamp"))
    return delay > F.lit(threshold_seconds)


def telemetry_counts(telemetry: DataFrame, grid: Grid, closed: str = "both") -> DataFrame:
    """Telemetry rows per bin of the storage clock (``vehicles.telemetry``)."""
    on_grid, bins = _stored_clock_bins(telemetry, grid, closed)
    return (
        on_grid.select(F.explode(bins).alias("_bin"))
        .groupBy("_bin")
        .agg(F.count(F.lit(1)).alias("qa_count"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"),
            F.lit(grid.step).cast("long").alias("time_bin_size"),
            F.lit("vehicles.telemetry").alias("name"),
            "qa_count",
        )
    )


def telemetry_latency_sla(
    telemetry: DataFrame,
    grid: Grid,
    threshold_seconds: int = LATENCY_THRESHOLD_SECONDS,
    closed: str = "both",
) -> DataFrame:
    """Telemetry rows stored more than ``threshold_seconds`` late, per storage bin.

    Every bin holding a row gives a row, with 0 when nothing in it is late.
    """
    on_grid, bins = _stored_clock_bins(telemetry, grid, closed)
    return (
        on_grid.select(F.explode(bins).alias("_bin"), _late(threshold_seconds).alias("_late"))
        .groupBy("_bin")
        .agg(F.count_if(F.col("_late")).alias("qa_count"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"),
            F.lit(grid.step).cast("long").alias("time_bin_size"),
            F.lit("vehicles.telemetry.latency_sla").alias("name"),
            F.col("qa_count").cast("long").alias("qa_count"),
        )
    )


def event_latency_sla(
    events: DataFrame,
    grid: Grid,
    event_types: Sequence[str] = LATENCY_TRIP_EVENT_TYPES,
    threshold_seconds: int = LATENCY_THRESHOLD_SECONDS,
    closed: str = "both",
) -> DataFrame:
    """Events of the listed types stored more than ``threshold_seconds`` late,
    per type and storage bin (``events.<type>.latency_sla``)."""
    listed = events.filter(F.col("event_type").isin(list(event_types)))
    on_grid, bins = _stored_clock_bins(listed, grid, closed)
    return (
        on_grid.select(
            F.explode(bins).alias("_bin"),
            metric_name("events.", F.col("event_type"), ".latency_sla").alias("name"),
            _late(threshold_seconds).alias("_late"),
        )
        .groupBy("_bin", "name")
        .agg(F.count_if(F.col("_late")).alias("qa_count"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"),
            F.lit(grid.step).cast("long").alias("time_bin_size"),
            "name",
            F.col("qa_count").cast("long").alias("qa_count"),
        )
    )


def late_arrivals(
    df: DataFrame,
    grid: Grid,
    by: Sequence[str] = (),
    threshold_seconds: int = LATENCY_THRESHOLD_SECONDS,
    closed: str = "both",
) -> DataFrame:
    """Rows stored per storage bin and how many of them came late.

    Output ``qa_time_bin_start``, the ``by`` columns, ``n_rows`` (rows stored
    in the bin) and ``n_late`` (of those, stored more than
    ``threshold_seconds`` after they happened; a row without an event time
    is not late).
    """
    on_grid, bins = _stored_clock_bins(df, grid, closed)
    return (
        on_grid.select(F.explode(bins).alias("_bin"), *by, _late(threshold_seconds).alias("_late"))
        .groupBy("_bin", *by)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_late")).alias("n_late"))
        .select(
            grid.bin_start(F.col("_bin")).alias("qa_time_bin_start"),
            *by,
            "n_rows",
            F.col("n_late").cast("long").alias("n_late"),
        )
    )


def metric_series(*parts: DataFrame, time_bin_size: int) -> DataFrame:
    """Stack count outputs into one long series (bin start, size, name, count).

    Accepts the outputs of the count operators above; those without a size
    column get ``time_bin_size`` and a ``qa_name`` column is read as ``name``.
    """
    stacked = None
    for part in parts:
        if "qa_name" in part.columns:
            part = part.withColumnRenamed("qa_name", "name")
        if "time_bin_size" not in part.columns:
            part = part.withColumn("time_bin_size", F.lit(time_bin_size).cast("long"))
        part = part.select("qa_time_bin_start", "time_bin_size", "name", "qa_count")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked
