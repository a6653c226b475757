"""Looking at raw rows: one sample row, and the event log newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import ms_to_timestamp


def peek(df: DataFrame, n: int = 1) -> DataFrame:
    """Any ``n`` rows with all their columns, to see a table's shape.

    Reads only as much input as it takes to find them.
    """
    return df.limit(n)


def recent_events(events: DataFrame, n: int | None = None) -> DataFrame:
    """Events with decoded clocks, newest event time first.

    ``recorded_ts`` and ``event_ts`` are the whole-second storage and event
    times; then ``event_type`` and the remaining columns unchanged.  Rows are
    ordered by ``event_ts`` descending (NULL first), then ``id`` descending.
    With ``n`` only the first ``n`` rows are returned (a top-n, not a sort).
    """
    rest = [c for c in events.columns if c != "event_type"]
    decoded = events.select(
        ms_to_timestamp(F.col("recorded")).alias("recorded_ts"),
        ms_to_timestamp(F.col("timestamp")).alias("event_ts"),
        "event_type",
        *rest,
    )
    ordered = decoded.orderBy(F.col("event_ts").desc_nulls_first(), F.col("id").desc())
    return ordered if n is None else ordered.limit(n)
