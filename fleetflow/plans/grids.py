"""Report grids of the fleet acceptance checks (UTC, stop included)."""

from fleetflow.functions.grid import DAY, HOUR, MINUTE, QUARTER_HOUR, Grid

# Event counts and their reconciliation, per grain.
EVENTS_15M = Grid("2020-01-01", "2020-12-31", QUARTER_HOUR)
EVENTS_1H = Grid("2020-01-01", "2020-12-31", HOUR)
EVENTS_1D = Grid("2020-01-01", "2020-12-30", DAY)

# Time-weighted fleet size and trip duration.
OCCUPANCY_15M = Grid("2020-01-01", "2020-12-30", QUARTER_HOUR)
OCCUPANCY_1H = Grid("2020-01-01", "2020-12-30", HOUR)
OCCUPANCY_1D = Grid("2020-01-01", "2020-12-30", DAY)

# Minute snapshots of one day and their rollups.
SNAPSHOT_MINUTES = Grid("2020-05-12", "2020-05-13", MINUTE)
SNAPSHOT_ROLLUPS = (
    Grid("2020-05-12", "2020-05-13", QUARTER_HOUR),
    Grid("2020-05-12", "2020-05-13", HOUR),
    Grid("2020-05-12", "2020-05-13", DAY),
)

# Trip and telemetry volume.
TRIPS_15M = Grid("2020-04-20", "2020-12-31", QUARTER_HOUR)
TELEMETRY_15M = Grid("2020-04-20", "2020-12-31", QUARTER_HOUR)

# Late-arrival counts for one day.
LATENCY_15M = Grid("2020-05-13", "2020-05-14", QUARTER_HOUR)

# Every bin there is, for reports over whole feeds of any period.  Bins are found
# by arithmetic, so a long grid costs nothing.
ALWAYS_1M = Grid("0001-01-01", "9998-12-31", MINUTE)
ALWAYS_15M = Grid("0001-01-01", "9998-12-31", QUARTER_HOUR)
ALWAYS_1H = Grid("0001-01-01", "9998-12-31", HOUR)
ALWAYS_1D = Grid("0001-01-01", "9998-12-31", DAY)
