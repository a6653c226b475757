"""How well each provider's fleet is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.grid import Grid
from fleetflow.operators.counts import provider_trip_counts
from fleetflow.operators.occupancy import state_seconds
from fleetflow.operators.states import label_providers, vehicle_intervals

#: States in which a vehicle is in service for the public.
STATES = ("available", "reserved", "trip")


def provider_utilisation(events: DataFrame, directory: DataFrame, grid: Grid) -> DataFrame:
    """Vehicles per state, trips, and trips per vehicle, for each provider and bin.

    Vehicles are averages over the bin, weighted by time.  A state counts for
    the provider of the event that began it.  Bins in which a provider had
    neither a vehicle in service nor a trip are left out.
    """
    labelled = label_providers(events, directory)
    intervals = vehicle_intervals(labelled).where(F.col("state").isin(list(STATES)))
    seconds = state_seconds(intervals, grid, ("provider_name", "state"))
    vehicles = [
        F.coalesce(F.sum(F.when(F.col("state") == s, F.col("vehicle_sum"))) / F.lit(grid.step), F.lit(0.0)).alias(f"{s}_vehicles")
        for s in STATES
    ]
    trips = provider_trip_counts(labelled, grid).withColumn("state", F.lit(None).cast("string"))
    both = seconds.unionByName(trips, allowMissingColumns=True)
    found = both.groupBy("timebin", "provider_name").agg(*vehicles, F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    fleet = F.col("available_vehicles") + F.col("reserved_vehicles") + F.col("trip_vehicles")
    return found.where((fleet > 0) | (F.col("trips") > 0)).withColumn(
        "trips_per_vehicle", F.when(fleet > 0, F.col("trips") / fleet)
    )
