"""The number of vehicles in each state, kept up to date while events arrive late.

A state lasts until the device's next event, so a late event shortens a state
whose time was already counted.  The streaming state table knows which rows a
micro-batch changes.  What these rows had added to the totals is taken back,
and what they add now is put in its place; the rest of the log is not read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.functions.metrics import div_round_half_up
from fleetflow.operators.occupancy import second_changes, seconds_per_bin
from fleetflow.sources import schemas
from fleetflow.streaming.sinks import BatchTable
from fleetflow.streaming.state import maintain_vehicle_state

_KEYS = ["size", "state", "bin"]


def _contributions(rows: DataFrame, grids: Sequence[Grid], sign: int) -> list[DataFrame]:
    return [
        second_changes(rows, grid).select(
            F.lit(grid.step).cast("long").alias("size"), "state", "bin",
            (F.col("secs") * sign).alias("secs"), (F.col("delta") * sign).alias("delta"),
        )
        for grid in grids
    ]


def maintain_fleet_size(events: DataFrame, location: str, grids: Sequence[Grid]) -> DataFrame:
    """Run the streaming ``events`` into the totals at ``location`` and return them.

    Output ``time_bin_start``, ``time_bin_size``, ``state``, ``vehicle_sum``
    (vehicle-seconds) and ``avg_deployed_vehicles``, equal to the batch
    metrics over every event seen so far.  The grids must differ in their step.
    """
    spark = events.sparkSession
    schema = "size bigint, state string, bin bigint, secs bigint, delta bigint"
    totals = BatchTable(spark, os.path.join(location, "totals"), schema)

    def replace(before: DataFrame | None, after: DataFrame, batch_id: int) -> None:
        parts = [totals.read(batch_id - 1), *_contributions(after, grids, 1)]
        if before is not None:
            parts += _contributions(before, grids, -1)
        now = reduce(DataFrame.unionByName, parts).groupBy(*_KEYS).agg(F.sum("secs").alias("secs"), F.sum("delta").alias("delta"))
        totals.write(now.where("secs <> 0 or delta <> 0"), batch_id)

    nobody = spark.createDataFrame([], schemas.PROVIDERS)
    maintain_vehicle_state(events, nobody, os.path.join(location, "states"), on_change=replace)
    last = totals.read_last()
    found = [
        seconds_per_bin(last.where(F.col("size") == grid.step), grid).select(
            F.col("timebin").alias("time_bin_start"),
            F.lit(grid.step).cast("long").alias("time_bin_size"),
            "state",
            "vehicle_sum",
            div_round_half_up(F.col("vehicle_sum"), grid.step).cast("long").alias("avg_deployed_vehicles"),
        )
        for grid in grids
    ]
    return reduce(DataFrame.unionByName, found)
