"""The audit of published counts, kept up to date while all feeds arrive in any order.

Each feed is counted by its own stream, so none waits for another.  Counts per
bin live in Spark's keyed state without a time limit: a row that comes months
late still changes its bins.  The verdicts are drawn from the latest counts and
publications, a few rows per bin, whenever they are asked for; the feeds are
not read again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.functions.time import MS_PER_SECOND
from fleetflow.operators import counts as C
from fleetflow.operators.reconcile import audit
from fleetflow.streaming.intake import state_on_disk
from fleetflow.streaming.sinks import run_aggregation

_KEYS = ["time_bin_size", "qa_time_bin_start", "qa_name"]


def _publications(published: DataFrame, location: str) -> DataFrame:
    """Every different published row so far, each stored once."""
    rows = os.path.join(location, "rows")
    query = (
        published.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", rows)
        .option("checkpointLocation", os.path.join(location, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return published.sparkSession.read.schema(published.schema).parquet(rows)


def maintain_audit(
    events: DataFrame, telemetry: DataFrame, published: DataFrame, location: str, grids: Sequence[Grid]
) -> DataFrame:
    """Take in what the three streams have to offer and return the current :func:`~fleetflow.operators.reconcile.audit`.

    A later call with the same ``location`` goes on where this one stopped.
    Publications of other bin lengths than those of ``grids`` are left out.
    """
    recounts = {
        "events": C.event_counts_by_grain(events, grids),
        "trips": C.trip_counts_by_grain(events, grids),
        "telemetry": C.telemetry_counts_by_grain(telemetry, grids),
    }
    sizes = [grid.step * MS_PER_SECOND for grid in grids]
    with state_on_disk(events.sparkSession):
        events_now, trips_now, telemetry_now = (
            run_aggregation(counts, os.path.join(location, name), _KEYS) for name, counts in recounts.items()
        )
        publications = _publications(published.where(F.col("time_bin_size").isin(sizes)), os.path.join(location, "published"))
    return audit(events_now.unionByName(trips_now).unionByName(telemetry_now), publications)
