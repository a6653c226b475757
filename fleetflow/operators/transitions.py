"""Which lifecycle transitions the fleet actually makes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.rules import FLEET_LIFECYCLE, Lifecycle


def transition_matrix(pairs: DataFrame, rules: Lifecycle = FLEET_LIFECYCLE) -> DataFrame:
    """Count events per (event type, next event type) pair, with the pair's validity.

    ``pairs`` is :func:`~fleetflow.operators.states.pair_events` output.  NULL
    types are values of their own (a device's last event pairs with NULL).
    The count is a partial aggregation, so busy devices or common pairs do
    not concentrate in one task.
    """
    counted = pairs.groupBy(
        F.col("event_type").alias("this_event_type"), "next_event_type"
    ).agg(F.count(F.lit(1)).alias("n_events"))
    return counted.select(
        "this_event_type",
        "next_event_type",
        rules.is_valid(F.col("this_event_type"), F.col("next_event_type")).alias("is_state_valid"),
        "n_events",
    )


def invalid_transitions(flagged: DataFrame) -> DataFrame:
    """Events whose next event on the same device is not an allowed transition.

    ``flagged`` is :func:`~fleetflow.operators.states.validate_transitions`
    output that keeps ``has_next``.  A device's last event has no successor
    and is left out; every other event flagged invalid is listed with its
    successor, whose type may be NULL.
    """
    return flagged.filter((F.col("is_state_valid") == 0) & F.col("has_next"))
