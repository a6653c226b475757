"""The fleet acceptance reports, each a function of (session, data folder).

Every report reads the feeds from ``data_dir`` (``vehicle_events``,
``telemetry``, ``published_metrics``, ``published_totals``, ``providers`` as Parquet) and returns a
DataFrame; nothing is collected.  Grids are those of :mod:`fleetflow.plans.grids`.
State-based reports build the state intervals over the whole event log before
any time cut, so intervals crossing a report edge are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.grid import DAY, HOUR, QUARTER_HOUR, Grid, epoch_seconds
from fleetflow.functions.rules import LATENCY_TRIP_EVENT_TYPES_CORRECTED
from fleetflow.functions.time import MS_PER_SECOND, ms_to_timestamp
from fleetflow.operators import counts as C
from fleetflow.operators import inspection, metrics_table as M, missing_events as missing, occupancy, reconcile, silence, snapshots, states, status, transitions, trips, utilisation
from fleetflow.plans import grids as G
from fleetflow.session import checkpoint_root, use_utc
from fleetflow.sources import tables
from fleetflow.sources.tables import table_location

STATE_TABLE_NAME = "vehicle_state"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_vehicle_events(spark, data_dir)


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.vehicle_intervals(_events(spark, data_dir))


def _intervals_near(spark: SparkSession, data_dir: str, grid) -> DataFrame:
    """Intervals overlapping ``grid``'s span, paired from the events near it only."""
    events = _events(spark, data_dir)
    near = states.events_near_window(events, grid.origin, grid.span_end)
    return states.vehicle_intervals(near, chunk_seconds=states.choose_chunk_seconds(events))


# --- the vehicle state table -------------------------------------------------


def state_table_location(spark: SparkSession, data_dir: str) -> str:
    """Where the vehicle state table of a data folder is stored."""
    return table_location(spark, data_dir, STATE_TABLE_NAME)


def build_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle state table from the event log and store it.

    Each run stores a complete new version that replaces the previous one for
    readers (a rerun after a stop never appends to it), and the stored table
    is returned.
    """
    events = _events(spark, data_dir)
    directory = tables.read_providers(spark, data_dir)
    location = state_table_location(spark, data_dir)
    stored = tables.write_table(states.build_vehicle_state(events, directory), location, replace=True)
    return spark.read.parquet(stored)


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clocks of each event as whole-second UTC timestamps, and the delay."""
    timed = states.normalize_times(_events(spark, data_dir))
    return timed.select("id", "device_id", "this_date", "this_recorded", "recorded_delay")


def provider_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider name of each event from the directory, else 'unknown'."""
    events = _events(spark, data_dir).select("id", "provider_id")
    labelled = states.label_providers(events, tables.read_providers(spark, data_dir))
    return labelled.select("id", "provider_id", "provider_name")


def event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and time of each event's previous and next event on its device."""
    pairs = states.pair_events(_events(spark, data_dir))
    return pairs.select(
        "id",
        "device_id",
        F.col("event_type").alias("this_event_type"),
        "this_date",
        "prev_event_type",
        "prev_date",
        "next_event_type",
        "next_date",
    )


def state_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """State each event puts its vehicle in."""
    classified = states.classify_state(_events(spark, data_dir))
    return classified.select("id", F.col("event_type").alias("this_event_type"), "state")


def transition_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each event's successor is an allowed lifecycle transition."""
    flagged = states.validate_transitions(states.pair_events(_events(spark, data_dir)))
    return flagged.select(
        "id", F.col("event_type").alias("this_event_type"), "next_event_type", "is_state_valid"
    )


def state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open interval each event's state lasts."""
    intervals = states.state_intervals(states.pair_events(_events(spark, data_dir)))
    return intervals.select("id", "device_id", "state_start", "state_end")


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of consecutive event-type pairs per device, with validity."""
    return transitions.transition_matrix(states.pair_events(_events(spark, data_dir)))


def invalid_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events followed on their device by an event the lifecycle does not allow."""
    flagged = states.classify_state(
        states.validate_transitions(states.pair_events(_events(spark, data_dir), mark_successor=True))
    )
    return transitions.invalid_transitions(flagged).select(
        "id",
        "provider_id",
        "device_id",
        F.col("event_type").alias("this_event_type"),
        "this_date",
        "state",
        "next_event_type",
        "next_date",
    )


# --- event counts and reconciliation ----------------------------------------


def event_counts_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 15-minute bin and type, both clocks in the bin."""
    return C.event_counts(_events(spark, data_dir), G.EVENTS_15M)


def event_counts_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hourly bin and type, both clocks in the bin."""
    return C.event_counts(_events(spark, data_dir), G.EVENTS_1H)


def event_counts_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per daily bin and type, both clocks in the bin."""
    return C.event_counts(_events(spark, data_dir), G.EVENTS_1D)


def provider_event_counts_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, provider and type, both clocks in the day.

    Providers are kept apart by their id as the feed wrote it, with the
    directory's name (``unknown`` when not listed), so the daily counts that
    disagree with the published ones can be traced to a provider's feed.

    Events are counted per provider id first and the names attached to the
    counts, so the directory is joined to a few rows per day, never to the
    log: a provider holding a large share of events is never shuffled whole.
    """
    counted = C.event_counts(_events(spark, data_dir), G.ALWAYS_1D, by=["provider_id"])
    named = states.label_providers(counted, tables.read_providers(spark, data_dir))
    return named.select("qa_time_bin_start", "provider_id", "provider_name", "qa_name", "qa_count")


def provider_late_events_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day of storage: events stored and how many came over 24 hours late.

    The provider's data freshness day by day.  As in provider_event_counts_1d,
    providers are kept apart by id as written and named after counting.
    """
    counted = C.late_arrivals(_events(spark, data_dir), G.ALWAYS_1D, by=["provider_id"])
    named = states.label_providers(counted, tables.read_providers(spark, data_dir))
    return named.select("qa_time_bin_start", "provider_id", "provider_name", "n_rows", "n_late")


def event_counts_valid_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 15-minute bin and type, only those with a valid next transition."""
    return C.event_counts(_events(spark, data_dir), G.EVENTS_15M, valid_only=True)


def event_counts_left_closed_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per half-open 15-minute bin and type; no event counts twice."""
    return C.event_counts(_events(spark, data_dir), G.EVENTS_15M, closed="left")


def _published(spark: SparkSession, data_dir: str, step: int) -> DataFrame:
    use_utc(spark)
    return reconcile.select_metrics(tables.read_published_metrics(spark, data_dir), step)


def published_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published 15-minute metrics with decoded bin starts."""
    return _published(spark, data_dir, QUARTER_HOUR)


def published_metrics_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hourly metrics with decoded bin starts."""
    return _published(spark, data_dir, HOUR)


def published_metrics_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily metrics with decoded bin starts."""
    return _published(spark, data_dir, DAY)


_EVENT_GRIDS = {QUARTER_HOUR: G.EVENTS_15M, HOUR: G.EVENTS_1H, DAY: G.EVENTS_1D}


def _reconcile(
    spark: SparkSession, data_dir: str, step: int, how: str = "inner", mismatches_only: bool = False, grid=None
) -> DataFrame:
    counts = C.event_counts(_events(spark, data_dir), grid or _EVENT_GRIDS[step])
    published = _published(spark, data_dir, step)
    return reconcile.reconcile(counts, published, how=how, mismatches_only=mismatches_only)


def reconcile_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published vs recomputed 15-minute event counts, every matched pair."""
    return _reconcile(spark, data_dir, QUARTER_HOUR)


def mismatches_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published 15-minute event counts that differ from the recomputed ones."""
    return _reconcile(spark, data_dir, QUARTER_HOUR, mismatches_only=True)


def mismatches_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hourly event counts that differ from the recomputed ones."""
    return _reconcile(spark, data_dir, HOUR, mismatches_only=True)


def mismatches_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily event counts that differ from the recomputed ones."""
    return _reconcile(spark, data_dir, DAY, mismatches_only=True)


def reconcile_full_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published vs recomputed 15-minute counts, including bins only one side has."""
    return _reconcile(spark, data_dir, QUARTER_HOUR, how="full")


def reconcile_summary_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric name: 15-minute bins matched, differing, only published, only recomputed."""
    return reconcile.reconcile_summary(
        _reconcile(spark, data_dir, QUARTER_HOUR, how="full", grid=G.ALWAYS_15M)
    )


def reconcile_full_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published vs recomputed daily counts, including days only one side has."""
    return _reconcile(spark, data_dir, DAY, how="full", grid=G.ALWAYS_1D)


def reconcile_summary_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric name: daily bins matched, differing, only published, only recomputed.

    The daily scorecard of the published feed: a name whose days mostly
    differ, or that only one side reports, points at a publishing fault.
    """
    return reconcile.reconcile_summary(_reconcile(spark, data_dir, DAY, how="full", grid=G.ALWAYS_1D))


def reconcile_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched reconciliation rows at 15 minutes, 1 hour and 1 day, stacked.

    One pass over the events counts all three grains, and one join matches
    them with the published rows of those grains.
    """
    counts = C.event_counts_by_grain(_events(spark, data_dir), list(_EVENT_GRIDS.values()))
    sizes_ms = [step * 1000 for step in _EVENT_GRIDS]
    published = tables.read_published_metrics(spark, data_dir).filter(
        F.col("time_bin_size").isin(sizes_ms)
    )
    return reconcile.reconcile_by_grain(counts, published)


def reconcile_trips_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published vs recomputed 15-minute trip counts, including bins only one side has.

    A published row without a count matches nothing.
    """
    counts = C.trip_counts(_events(spark, data_dir), G.ALWAYS_15M).withColumnRenamed("name", "qa_name")
    published = reconcile.select_metrics(tables.read_published_totals(spark, data_dir), QUARTER_HOUR)
    compared = reconcile.reconcile(counts, published.where(F.col("name") == "trips"), how="full")
    equal = F.col("metric_count") == F.col("qa_count")
    return compared.withColumn("is_match", F.when(equal, F.lit(1)).otherwise(F.lit(0)))


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why published event counts differ from the recount, at 15 minutes, 1 hour and 1 day."""
    events = _events(spark, data_dir)
    return reconcile.mismatch_causes(events, tables.read_published_metrics(spark, data_dir), list(_EVENT_GRIDS))


def metric_audit(
    spark: SparkSession, data_dir: str, start: str = "2020-06-01", end: str = "2020-07-01"
) -> DataFrame:
    """Verdict on every published event, trip and telemetry count of a reporting period.

    Covers the bins of 15 minutes, 1 hour and 1 day that start in ``[start, end)`` (UTC).
    """
    grids = [Grid.starting_in(start, end, step) for step in (QUARTER_HOUR, HOUR, DAY)]
    events = _events(spark, data_dir)
    counts = (
        C.event_counts_by_grain(events, grids)
        .unionByName(C.trip_counts_by_grain(events, grids))
        .unionByName(C.telemetry_counts_by_grain(_telemetry(spark, data_dir), grids))
    )
    published = tables.read_published_metrics(spark, data_dir).unionByName(tables.read_published_totals(spark, data_dir))
    in_period = published.where(
        F.col("time_bin_size").isin([grid.step * MS_PER_SECOND for grid in grids])
        & (F.col("time_bin_start") >= epoch_seconds(start) * MS_PER_SECOND)
        & (F.col("time_bin_start") < epoch_seconds(end) * MS_PER_SECOND)
    )
    return reconcile.audit(counts, in_period)


def metrics_table(
    spark: SparkSession, data_dir: str, start: str = "2020-06-01", end: str = "2020-07-01"
) -> DataFrame:
    """All metrics of a reporting period, stored in the metrics table and returned.

    Covers the bins of 15 minutes, 1 hour and 1 day that start in ``[start, end)``
    (UTC).  A rerun replaces the period's rows; those of other periods stay.
    """
    grids = [Grid.starting_in(start, end, step) for step in (QUARTER_HOUR, HOUR, DAY)]
    checkpoint_root(spark)
    intervals = _intervals(spark, data_dir).select("device_id", "state", "state_start", "state_end").checkpoint()
    found = M.metrics_table(_events(spark, data_dir), _telemetry(spark, data_dir), intervals, grids)
    location, first, after = table_location(spark, data_dir, "metrics"), epoch_seconds(start), epoch_seconds(end)
    if tables.table_versions(spark, location):
        found = M.with_period_replaced(tables.read_latest(spark, location), found, first, after)
    written = spark.read.parquet(tables.write_table(found, location, replace=True))
    return written.where(
        (F.col("time_bin_start") >= first * MS_PER_SECOND) & (F.col("time_bin_start") < after * MS_PER_SECOND)
    )


def missing_events_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each provider and day, and how many are missing in its vehicles' timelines."""
    return missing.missing_events(_events(spark, data_dir), tables.read_providers(spark, data_dir), G.ALWAYS_1D)


# --- fleet size --------------------------------------------------------------


def interval_slices_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """State intervals cut at daily bin edges."""
    return occupancy.slice_intervals(_intervals(spark, data_dir), G.OCCUPANCY_1D)


def state_seconds_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-seconds per state and 15-minute bin."""
    return occupancy.state_seconds(_intervals(spark, data_dir), G.OCCUPANCY_15M)


def state_seconds_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-seconds per state and hourly bin."""
    return occupancy.state_seconds(_intervals(spark, data_dir), G.OCCUPANCY_1H)


def state_seconds_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-seconds per state and daily bin."""
    return occupancy.state_seconds(_intervals(spark, data_dir), G.OCCUPANCY_1D)


def avg_vehicles_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted vehicles per state and 15-minute bin."""
    return occupancy.avg_vehicles(_intervals(spark, data_dir), G.OCCUPANCY_15M)


def avg_vehicles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted vehicles per state and hourly bin."""
    return occupancy.avg_vehicles(_intervals(spark, data_dir), G.OCCUPANCY_1H)


def avg_vehicles_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted vehicles per state and day (86,400 s)."""
    return occupancy.avg_vehicles(_intervals(spark, data_dir), G.OCCUPANCY_1D)


def avg_vehicles_half_even_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted vehicles per state and 15-minute bin, ties rounded to even."""
    return occupancy.avg_vehicles(
        _intervals(spark, data_dir), G.OCCUPANCY_15M, rounding="half_even"
    )


def trip_duration_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds the whole fleet spends in state trip per day."""
    return occupancy.trip_duration(_intervals(spark, data_dir), G.OCCUPANCY_1D)


def state_snapshots_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles per state in each minute of the snapshot day."""
    intervals = _intervals_near(spark, data_dir, G.SNAPSHOT_MINUTES)
    return snapshots.state_snapshots(intervals, G.SNAPSHOT_MINUTES)


def snapshot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and mean minute snapshots per state at 15 minutes, 1 hour and 1 day."""
    intervals = _intervals_near(spark, data_dir, G.SNAPSHOT_MINUTES)
    minute = snapshots.state_snapshots(intervals, G.SNAPSHOT_MINUTES)
    return snapshots.snapshot_rollup(minute, G.SNAPSHOT_ROLLUPS)


# --- trips, telemetry and lateness ------------------------------------------


def fleet_size_two_ways_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fleet size per state over the whole log, from minute snapshots and weighted by time."""
    return snapshots.fleet_size_two_ways(_intervals(spark, data_dir), G.ALWAYS_1M, G.ALWAYS_1D)


def provider_utilisation_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per state, trips and trips per vehicle of each provider and day."""
    return utilisation.provider_utilisation(
        _events(spark, data_dir), tables.read_providers(spark, data_dir), G.ALWAYS_1D
    )


def silent_vehicles_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of each provider, state and day, and how many of them sent no position reading while in it."""
    labelled = states.label_providers(_events(spark, data_dir), tables.read_providers(spark, data_dir))
    checkpoint_root(spark)
    intervals = states.vehicle_intervals(labelled).select("device_id", "provider_name", "state", "state_start", "state_end")
    return silence.silent_vehicles(intervals.checkpoint(), tables.read_telemetry(spark, data_dir), G.ALWAYS_1D)


def trip_counts_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips ending or leaving per 15-minute bin."""
    return C.trip_counts(_events(spark, data_dir), G.TRIPS_15M)


def trip_counts_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips ending or leaving per hourly bin, both clocks in the hour.

    Counted from the events of each hour, not summed from its quarters: a trip
    whose finishing events fall in two quarters of one hour counts once.
    """
    return C.trip_counts(_events(spark, data_dir), G.ALWAYS_1H)


def trip_counts_valid_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct finishing trips per 15-minute bin, valid transitions only."""
    return C.trip_counts(_events(spark, data_dir), G.TRIPS_15M, valid_only=True)


def trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, duration and distance of every trip."""
    return trips.trip_table(_events(spark, data_dir), tables.read_telemetry(spark, data_dir))


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_telemetry(spark, data_dir)


def telemetry_counts_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows per 15-minute bin of storage time."""
    return C.telemetry_counts(_telemetry(spark, data_dir), G.TELEMETRY_15M)


def telemetry_counts_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows per daily bin of storage time, to set against daily volume."""
    return C.telemetry_counts(_telemetry(spark, data_dir), G.ALWAYS_1D)


def telemetry_latency_sla_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows stored over 24 hours late per 15-minute storage bin."""
    return C.telemetry_latency_sla(_telemetry(spark, data_dir), G.LATENCY_15M)


def telemetry_latency_sla_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows stored over 24 hours late per daily storage bin, whole feed."""
    return C.telemetry_latency_sla(_telemetry(spark, data_dir), G.ALWAYS_1D)


def event_latency_sla_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip events stored over 24 hours late per type and 15-minute storage bin."""
    return C.event_latency_sla(_events(spark, data_dir), G.LATENCY_15M)


def event_latency_sla_corrected_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """As event_latency_sla_15m with trip_enter spelt correctly in the type list."""
    return C.event_latency_sla(
        _events(spark, data_dir), G.LATENCY_15M, event_types=LATENCY_TRIP_EVENT_TYPES_CORRECTED
    )


def event_latency_sla_corrected_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip events stored over 24 hours late per type and daily storage bin,
    whole feed, with trip_enter in the type list."""
    return C.event_latency_sla(
        _events(spark, data_dir), G.ALWAYS_1D, event_types=LATENCY_TRIP_EVENT_TYPES_CORRECTED
    )


def qa_metric_series_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recomputed 15-minute QA count as one long metric series."""
    events = _events(spark, data_dir)
    telemetry = _telemetry(spark, data_dir)
    return C.metric_series(
        C.event_counts(events, G.EVENTS_15M),
        C.trip_counts(events, G.TRIPS_15M),
        C.telemetry_counts(telemetry, G.TELEMETRY_15M),
        C.telemetry_latency_sla(telemetry, G.LATENCY_15M),
        C.event_latency_sla(events, G.LATENCY_15M),
        time_bin_size=QUARTER_HOUR,
    )


# --- inspection --------------------------------------------------------------


def vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's state at the end of the log, since when, and its last known position."""
    last = states.classify_state(status.last_events(_events(spark, data_dir)))
    named = states.label_providers(last, tables.read_providers(spark, data_dir))
    positions = status.last_positions(_telemetry(spark, data_dir))
    return named.join(positions, "device_id", "left").select(
        "device_id",
        "provider_name",
        "event_type",
        "state",
        ms_to_timestamp(F.col("timestamp")).alias("state_since"),
        "position_date",
        "lat",
        "lng",
    )


def telemetry_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """One telemetry row with all its columns."""
    return inspection.peek(_telemetry(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events with decoded clocks, newest event time first."""
    return inspection.recent_events(_events(spark, data_dir))


def latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first event in newest-first order."""
    return inspection.recent_events(_events(spark, data_dir), n=1)
