"""Streaming reports: the same results as their batch counterparts, kept up to
date as new feed files arrive.

Each report reads its feed as a stream, processes everything available, and
returns the current result.  Running it again later picks up only
files that arrived since, from the checkpoint under the shared checkpoint
folder.  No watermark drops late rows: count state is bounded by the report
grid instead, because rows off the grid are filtered before aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow.operators import counts as C
from fleetflow.plans import grids as G
from fleetflow.session import use_utc
from fleetflow.sources import tables
from fleetflow.streaming import intake
from fleetflow.streaming.audit import maintain_audit
from fleetflow.streaming.fleet_size import maintain_fleet_size
from fleetflow.streaming.sinks import run_aggregation, stream_location
from fleetflow.streaming.state import maintain_vehicle_state

#: Feed files that one micro-batch takes in at most, where batches do more than count.
FILES_PER_BATCH = 1_000


def event_counts_stream_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 15-minute bin and type (both clocks in the bin), from the event stream."""
    use_utc(spark)
    events = tables.stream_table(spark, data_dir, "vehicle_events")
    location = stream_location(spark, "event_counts_15m", data_dir)
    counts = C.event_counts(events, G.EVENTS_15M)
    return run_aggregation(counts, location, keys=["qa_time_bin_start", "qa_name"])


def telemetry_counts_stream_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows per 15-minute storage bin, from the telemetry stream."""
    use_utc(spark)
    telemetry = tables.stream_table(spark, data_dir, "telemetry")
    location = stream_location(spark, "telemetry_counts_15m", data_dir)
    counts = C.telemetry_counts(telemetry, G.TELEMETRY_15M)
    return run_aggregation(counts, location, keys=["qa_time_bin_start"])


def telemetry_latency_sla_stream_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows stored over 24 hours late per 15-minute storage bin, from
    the telemetry stream: data freshness watched as files arrive."""
    use_utc(spark)
    telemetry = tables.stream_table(spark, data_dir, "telemetry")
    location = stream_location(spark, "telemetry_latency_sla_always_15m", data_dir)
    late = C.telemetry_latency_sla(telemetry, G.ALWAYS_15M)
    return run_aggregation(late, location, keys=["qa_time_bin_start"])


def event_latency_sla_stream_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late trip events per type and 15-minute storage bin, from the event stream."""
    use_utc(spark)
    events = tables.stream_table(spark, data_dir, "vehicle_events")
    location = stream_location(spark, "event_latency_sla_15m", data_dir)
    late = C.event_latency_sla(events, G.LATENCY_15M)
    return run_aggregation(late, location, keys=["qa_time_bin_start", "name"])


def vehicle_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle state table, maintained from the event stream."""
    use_utc(spark)
    events = tables.stream_table(spark, data_dir, "vehicle_events", max_files_per_trigger=FILES_PER_BATCH)
    directory = tables.read_providers(spark, data_dir)
    location = stream_location(spark, "vehicle_state_files", data_dir)
    return maintain_vehicle_state(events, directory, location)


def event_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log in clean form, each event once, taken in from the feed as a stream."""
    events = tables.stream_table(spark, data_dir, "vehicle_events", max_files_per_trigger=FILES_PER_BATCH)
    location = stream_location(spark, "event_log_intake", data_dir)
    intake.take_in_events(events, location)
    return intake.read_log(spark, location)


def live_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per state and quarter-hour, hour and day, corrected as late events arrive."""
    use_utc(spark)
    events = tables.stream_table(spark, data_dir, "vehicle_events", max_files_per_trigger=FILES_PER_BATCH)
    location = stream_location(spark, "live_fleet_size", data_dir)
    return maintain_fleet_size(events, location, (G.OCCUPANCY_15M, G.OCCUPANCY_1H, G.OCCUPANCY_1D))


def live_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every published event, trip and telemetry count, corrected as any of the feeds arrives."""
    use_utc(spark)
    events, telemetry, metrics, totals = (
        tables.stream_table(spark, data_dir, name, max_files_per_trigger=FILES_PER_BATCH)
        for name in ("vehicle_events", "telemetry", "published_metrics", "published_totals")
    )
    location = stream_location(spark, "live_metric_audit", data_dir)
    return maintain_audit(events, telemetry, metrics.unionByName(totals), location, (G.ALWAYS_15M, G.ALWAYS_1H, G.ALWAYS_1D))
