"""fleetflow: shared-vehicle fleet analytics on Spark.

Turns vehicle lifecycle event logs into per-device state intervals, checks each
transition against the lifecycle state machine, and computes time-binned fleet
metrics (event and trip counts, time-weighted and snapshot fleet sizes, trip
duration, telemetry volume and late-arrival counts).  Recomputed counts can be
reconciled against metrics published by another system.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-in expressions, so Catalyst plans, prunes and pushes filters down.
"""

__version__ = "0.1.0"
