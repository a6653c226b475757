"""How many lifecycle events the providers failed to deliver.

A vehicle that ends a trip it never started has lost at least one event.  The
state machine tells how many events must have come between two that do not fit
together, which is the least number that went missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.functions.rules import FLEET_LIFECYCLE, Lifecycle
from fleetflow.operators.intake import clean_events, normalized
from fleetflow.operators.states import classify_state, label_providers, pair_events


def missing_events(events: DataFrame, directory: DataFrame, grid: Grid, rules: Lifecycle = FLEET_LIFECYCLE) -> DataFrame:
    """Events and the least number of missing ones after them, per provider and bin of event time.

    Works on clean events with a known type, each once.  The gap between two
    events belongs to the earlier one.
    """
    known = classify_state(clean_events(events), rules).where(F.col("state") != rules.error_state)
    pairs = pair_events(known.select("id", "provider_id", "device_id", "event_type", "timestamp", "state"))
    steps = F.create_map(*[F.lit(x) for (state, kind), n in rules.missing_steps().items() for x in (f"{state} {kind}", n)])
    gap = F.coalesce(steps[F.concat_ws(" ", "state", "next_event_type")], F.lit(0))
    names = directory.withColumn("provider_id", normalized(F.col("provider_id")))
    counted = (
        pairs.groupBy(grid.index_of(F.unix_seconds("this_date")).alias("_bin"), "provider_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(gap).alias("missing_events"))
    )
    return (
        label_providers(counted, names)
        .groupBy(grid.bin_start(F.col("_bin")).alias("timebin"), "provider_name")
        .agg(F.sum("events").alias("events"), F.sum("missing_events").alias("missing_events"))
    )
