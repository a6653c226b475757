"""Reference SQL of the fleet reports, for checking them against DuckDB.

Each constant is a DuckDB query over the feeds registered as views named
``vehicle_events``, ``telemetry``, ``published_metrics``, ``published_totals`` and ``providers``,
and returns what the report of the same (lower-case) name returns.  They are
written as plain grid joins -- every row compared with every bin of a
generated series -- so they share none of the bin arithmetic the Spark
reports use, and are meant for small data only.
"""

from __future__ import annotations


def _ts(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def _grid(start: str, stop: str, step: str) -> str:
    """Bin starts in whole epoch seconds, stop included."""
    return (
        "(SELECT CAST(epoch(generate_series) AS BIGINT) AS b FROM generate_series("
        f"TIMESTAMP '{start}', TIMESTAMP '{stop}', INTERVAL {step}))"
    )


# Whole-second clocks of every event (milliseconds floored).
_EVENTS = """
ev AS (
    SELECT *,
           CAST(floor("timestamp" / 1000.0) AS BIGINT) AS d_s,
           CAST(floor(recorded / 1000.0) AS BIGINT) AS r_s
    FROM vehicle_events
)"""

# Lifecycle: event type -> state, and the next event types each state allows.
_LIFECYCLE = """
type_state(t, s) AS (
    VALUES ('trip_end', 'available'), ('provider_drop_off', 'available'),
           ('service_start', 'available'), ('cancel_reservation', 'available'),
           ('service_end', 'unavailable'), ('reserve', 'reserved'),
           ('trip_enter', 'trip'), ('trip_start', 'trip'),
           ('provider_pick_up', 'removed'), ('register', 'removed'),
           ('trip_leave', 'elsewhere'), ('deregister', 'inactive')
),
allowed(s, nxt) AS (
    VALUES ('available', 'deregister'), ('available', 'service_end'),
           ('available', 'provider_pick_up'), ('available', 'trip_start'),
           ('available', 'reserve'),
           ('unavailable', 'deregister'), ('unavailable', 'service_start'),
           ('unavailable', 'provider_pick_up'),
           ('reserved', 'cancel_reservation'), ('reserved', 'trip_start'),
           ('trip', 'trip_end'), ('trip', 'trip_leave'),
           ('removed', 'deregister'), ('removed', 'provider_drop_off'),
           ('removed', 'trip_enter'),
           ('elsewhere', 'deregister'), ('elsewhere', 'provider_pick_up'),
           ('elsewhere', 'trip_enter'), ('elsewhere', 'provider_drop_off'),
           ('inactive', 'register')
)"""

# Neighbours per device in (timestamp, id) order, state, validity, interval.
_STATES = (
    "WITH"
    + _EVENTS
    + ","
    + _LIFECYCLE
    + """,
paired AS (
    SELECT *,
           lag(event_type) OVER w AS prev_event_type,
           lag(d_s) OVER w AS prev_s,
           lead(event_type) OVER w AS next_event_type,
           lead(id) OVER w AS next_id,
           lead(d_s) OVER w AS next_s
    FROM ev
    WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp" ASC NULLS LAST, id ASC)
),
st AS (
    SELECT p.*,
           coalesce((SELECT s FROM type_state WHERE t = p.event_type), 'error_state') AS state,
           CASE WHEN EXISTS (
                    SELECT 1 FROM type_state ts JOIN allowed a ON a.s = ts.s
                    WHERE ts.t = p.event_type AND a.nxt = p.next_event_type)
                THEN 1 ELSE 0 END AS is_state_valid,
           d_s AS start_s,
           CASE WHEN d_s IS NULL THEN NULL ELSE coalesce(next_s, d_s) END AS end_s
    FROM paired p
)"""
)


def _interval_seconds(stop: str, step_sql: str, step_s: int, where: str = "") -> str:
    return (
        _STATES
        + f""",
bins AS {_grid('2020-01-01', stop, step_sql)},
cut AS (
    SELECT b, state, least(end_s, b + {step_s}) - greatest(start_s, b) AS secs
    FROM st JOIN bins ON st.start_s < bins.b + {step_s} AND st.end_s > bins.b
    WHERE st.start_s < st.end_s {where}
)
SELECT {_ts('b')} AS timebin, state, CAST(sum(secs) AS BIGINT) AS vehicle_sum
FROM cut GROUP BY b, state HAVING sum(secs) > 0"""
    )


def _avg_vehicles(step_sql: str, step_s: int, rounder: str = "round") -> str:
    inner = _interval_seconds("2020-12-30", step_sql, step_s)
    return f"""
SELECT timebin, state, CAST({rounder}(vehicle_sum / {step_s}.0, 0) AS BIGINT) AS avg_deployed_vehicles
FROM ({inner})"""


def _event_counts(stop: str, step_sql: str, step_s: int, valid_only: bool = False, left: bool = False) -> str:
    source = "st" if valid_only else "ev"
    prefix = _STATES if valid_only else "WITH" + _EVENTS
    hi = f"< bins.b + {step_s}" if left else f"<= bins.b + {step_s}"
    valid = "AND is_state_valid = 1" if valid_only else ""
    return (
        prefix
        + f""",
bins AS {_grid('2020-01-01', stop, step_sql)}
SELECT {_ts('b')} AS qa_time_bin_start, concat('events.', event_type) AS qa_name,
       count(*) AS qa_count
FROM {source} JOIN bins
  ON {source}.d_s >= bins.b AND {source}.d_s {hi}
 AND {source}.r_s >= bins.b AND {source}.r_s {hi}
WHERE TRUE {valid}
GROUP BY 1, 2"""
    )


def _published(size_ms: int) -> str:
    return f"""
SELECT {_ts('CAST(floor(time_bin_start / 1000.0) AS BIGINT)')} AS time_bin_start,
       time_bin_size, name, "count" AS metric_count
FROM published_metrics WHERE time_bin_size = {size_ms}"""


def _reconcile(stop: str, step_sql: str, step_s: int, mismatches_only: bool = False) -> str:
    counts = _event_counts(stop, step_sql, step_s)
    where = (
        "WHERE m.metric_count IS NOT NULL AND q.qa_count IS NOT NULL AND m.metric_count <> q.qa_count"
        if mismatches_only
        else ""
    )
    return f"""
SELECT DISTINCT m.time_bin_start, m.time_bin_size, m.name, m.metric_count, q.qa_count,
       CASE WHEN m.metric_count = q.qa_count THEN 1 ELSE 0 END AS is_match
FROM ({_published(step_s * 1000)}) m
JOIN ({counts}) q ON q.qa_time_bin_start = m.time_bin_start AND q.qa_name = m.name
{where}"""


def _trip_counts(valid_only: bool = False, step: str = "15 MINUTE", step_s: int = 900) -> str:
    source = "st" if valid_only else "ev"
    prefix = _STATES if valid_only else "WITH" + _EVENTS
    valid = "AND is_state_valid = 1" if valid_only else ""
    return (
        prefix
        + f""",
bins AS {_grid('2020-04-20', '2020-12-31', step)}
SELECT {_ts('b')} AS qa_time_bin_start, 'trips' AS name, count(DISTINCT trip_id) AS qa_count
FROM {source} JOIN bins
  ON {source}.d_s BETWEEN bins.b AND bins.b + {step_s}
 AND {source}.r_s BETWEEN bins.b AND bins.b + {step_s}
WHERE event_type IN ('trip_end', 'trip_leave') {valid}
GROUP BY 1"""
    )


def _event_latency(
    types: str,
    start: str = "2020-05-13",
    stop: str = "2020-05-14",
    step: str = "15 MINUTE",
    step_s: int = 900,
) -> str:
    return (
        "WITH"
        + _EVENTS
        + f""",
bins AS {_grid(start, stop, step)}
SELECT {_ts('b')} AS qa_time_bin_start, CAST({step_s} AS BIGINT) AS time_bin_size,
       concat('events.', event_type, '.latency_sla') AS name,
       CAST(count(*) FILTER (WHERE r_s - d_s > 86400) AS BIGINT) AS qa_count
FROM ev JOIN bins ON ev.r_s BETWEEN bins.b AND bins.b + {step_s}
WHERE event_type IN ({types})
GROUP BY 1, 2, 3"""
    )


_TELEMETRY = """
tm AS (
    SELECT CAST(floor("timestamp" / 1000.0) AS BIGINT) AS d_s,
           CAST(floor(recorded / 1000.0) AS BIGINT) AS r_s
    FROM telemetry
)"""

def _telemetry_counts(step: str, step_s: int) -> str:
    return (
        "WITH"
        + _TELEMETRY
        + f""",
bins AS {_grid('2020-04-20', '2020-12-31', step)}
SELECT {_ts('b')} AS qa_time_bin_start, CAST({step_s} AS BIGINT) AS time_bin_size,
       'vehicles.telemetry' AS name, count(*) AS qa_count
FROM tm JOIN bins ON tm.r_s BETWEEN bins.b AND bins.b + {step_s}
GROUP BY 1"""
    )


TELEMETRY_COUNTS_15M = _telemetry_counts("15 MINUTE", 900)
TELEMETRY_COUNTS_1D = _telemetry_counts("1 DAY", 86400)

def _telemetry_latency(start: str, stop: str, step: str, step_s: int) -> str:
    return (
        "WITH"
        + _TELEMETRY
        + f""",
bins AS {_grid(start, stop, step)}
SELECT {_ts('b')} AS qa_time_bin_start, CAST({step_s} AS BIGINT) AS time_bin_size,
       'vehicles.telemetry.latency_sla' AS name,
       CAST(count(*) FILTER (WHERE r_s - d_s > 86400) AS BIGINT) AS qa_count
FROM tm JOIN bins ON tm.r_s BETWEEN bins.b AND bins.b + {step_s}
GROUP BY 1"""
    )


TELEMETRY_LATENCY_SLA_15M = _telemetry_latency("2020-05-13", "2020-05-14", "15 MINUTE", 900)
TELEMETRY_LATENCY_SLA_1D = _telemetry_latency("2020-04-20", "2020-12-31", "1 DAY", 86400)

EVENT_TIMES = (
    "WITH"
    + _EVENTS
    + f"""
SELECT id, device_id, {_ts('d_s')} AS this_date, {_ts('r_s')} AS this_recorded,
       r_s - d_s AS recorded_delay
FROM ev"""
)

PROVIDER_LABELS = """
SELECT e.id, e.provider_id, coalesce(p.provider_name, 'unknown') AS provider_name
FROM vehicle_events e
LEFT JOIN (SELECT provider_id, min(provider_name) AS provider_name
           FROM providers GROUP BY provider_id) p ON p.provider_id = e.provider_id"""

EVENT_PAIRS = (
    _STATES
    + f"""
SELECT id, device_id, event_type AS this_event_type, {_ts('d_s')} AS this_date,
       prev_event_type, {_ts('prev_s')} AS prev_date,
       next_event_type, {_ts('next_s')} AS next_date
FROM st"""
)

STATE_CLASSIFICATION = (
    _STATES
    + """
SELECT id, event_type AS this_event_type, state FROM st"""
)

TRANSITION_VALIDITY = (
    _STATES
    + """
SELECT id, event_type AS this_event_type, next_event_type, is_state_valid FROM st"""
)

STATE_INTERVALS = (
    _STATES
    + f"""
SELECT id, device_id, {_ts('start_s')} AS state_start, {_ts('end_s')} AS state_end FROM st"""
)

TRANSITION_MATRIX = (
    _STATES
    + """
SELECT event_type AS this_event_type, next_event_type, max(is_state_valid) AS is_state_valid,
       count(*) AS n_events
FROM st GROUP BY 1, 2"""
)

BUILD_VEHICLE_STATE = (
    _STATES
    + f"""
SELECT st.id, st.provider_id, coalesce(p.provider_name, 'unknown') AS provider_name,
       st.device_id, st.trip_id, st.prev_event_type, {_ts('st.prev_s')} AS prev_date,
       st.event_type AS this_event_type, {_ts('st.d_s')} AS this_date,
       {_ts('st.r_s')} AS this_recorded, st.r_s - st.d_s AS recorded_delay,
       st.next_event_type, {_ts('st.next_s')} AS next_date, st.state, st.is_state_valid,
       {_ts('st.start_s')} AS state_start, {_ts('st.end_s')} AS state_end
FROM st
LEFT JOIN (SELECT provider_id, min(provider_name) AS provider_name
           FROM providers GROUP BY provider_id) p ON p.provider_id = st.provider_id"""
)

EVENT_COUNTS_15M = _event_counts("2020-12-31", "15 MINUTE", 900)
EVENT_COUNTS_1H = _event_counts("2020-12-31", "1 HOUR", 3600)
EVENT_COUNTS_1D = _event_counts("2020-12-30", "1 DAY", 86400)
EVENT_COUNTS_VALID_15M = _event_counts("2020-12-31", "15 MINUTE", 900, valid_only=True)
EVENT_COUNTS_LEFT_CLOSED_15M = _event_counts("2020-12-31", "15 MINUTE", 900, left=True)

PROVIDER_EVENT_COUNTS_1D = (
    "WITH"
    + _EVENTS
    + f""",
bins AS {_grid('2020-01-01', '2020-12-30', '1 DAY')},
names AS (SELECT provider_id, min(provider_name) AS provider_name FROM providers GROUP BY provider_id)
SELECT {_ts('b')} AS qa_time_bin_start, ev.provider_id,
       coalesce(names.provider_name, 'unknown') AS provider_name,
       concat('events.', event_type) AS qa_name, count(*) AS qa_count
FROM ev LEFT JOIN names ON names.provider_id = ev.provider_id
JOIN bins
  ON ev.d_s >= bins.b AND ev.d_s <= bins.b + 86400
 AND ev.r_s >= bins.b AND ev.r_s <= bins.b + 86400
GROUP BY 1, 2, 3, 4"""
)

PROVIDER_LATE_EVENTS_1D = (
    "WITH"
    + _EVENTS
    + f""",
bins AS {_grid('2020-04-20', '2020-12-31', '1 DAY')},
names AS (SELECT provider_id, min(provider_name) AS provider_name FROM providers GROUP BY provider_id)
SELECT {_ts('b')} AS qa_time_bin_start, ev.provider_id,
       coalesce(names.provider_name, 'unknown') AS provider_name,
       count(*) AS n_rows, count(*) FILTER (WHERE r_s - d_s > 86400) AS n_late
FROM ev LEFT JOIN names ON names.provider_id = ev.provider_id
JOIN bins ON ev.r_s BETWEEN bins.b AND bins.b + 86400
GROUP BY 1, 2, 3"""
)

PUBLISHED_METRICS_15M = _published(900000)
PUBLISHED_METRICS_1H = _published(3600000)
PUBLISHED_METRICS_1D = _published(86400000)

RECONCILE_15M = _reconcile("2020-12-31", "15 MINUTE", 900)
MISMATCHES_15M = _reconcile("2020-12-31", "15 MINUTE", 900, mismatches_only=True)
MISMATCHES_1H = _reconcile("2020-12-31", "1 HOUR", 3600, mismatches_only=True)
MISMATCHES_1D = _reconcile("2020-12-30", "1 DAY", 86400, mismatches_only=True)
RECONCILE_ALL_GRAINS = f"""
{_reconcile("2020-12-31", "15 MINUTE", 900)}
UNION ALL
{_reconcile("2020-12-31", "1 HOUR", 3600)}
UNION ALL
{_reconcile("2020-12-30", "1 DAY", 86400)}"""

def _reconcile_full(published_ms: int, counts: str) -> str:
    return f"""
SELECT DISTINCT coalesce(m.time_bin_start, q.qa_time_bin_start) AS time_bin_start,
       m.time_bin_size, coalesce(m.name, q.qa_name) AS name, m.metric_count, q.qa_count,
       CASE WHEN m.metric_count IS NOT DISTINCT FROM q.qa_count THEN 1 ELSE 0 END AS is_match
FROM ({_published(published_ms)}) m
FULL OUTER JOIN ({counts}) q
  ON q.qa_time_bin_start = m.time_bin_start AND q.qa_name = m.name"""


def _reconcile_summary(full: str) -> str:
    return f"""
SELECT name,
       count(*) FILTER (WHERE n = 1 AND published AND recomputed AND is_match = 1) AS n_match,
       count(*) FILTER (WHERE n = 1 AND published AND recomputed AND is_match = 0) AS n_mismatch,
       count(*) FILTER (WHERE n = 1 AND published AND NOT recomputed) AS n_published_only,
       count(*) FILTER (WHERE n = 1 AND NOT published) AS n_recomputed_only,
       count(*) FILTER (WHERE n > 1) AS n_conflicting
FROM (SELECT name, time_bin_start, count(*) AS n, count(time_bin_size) > 0 AS published,
             count(qa_count) > 0 AS recomputed, min(is_match) AS is_match
      FROM ({full}) GROUP BY name, time_bin_start)
GROUP BY name"""


RECONCILE_FULL_15M = _reconcile_full(900000, EVENT_COUNTS_15M)
RECONCILE_FULL_1D = _reconcile_full(86400000, EVENT_COUNTS_1D)
RECONCILE_SUMMARY_15M = _reconcile_summary(RECONCILE_FULL_15M)
RECONCILE_SUMMARY_1D = _reconcile_summary(RECONCILE_FULL_1D)

RECONCILE_TRIPS_15M = f"""
SELECT DISTINCT coalesce(m.time_bin_start, q.qa_time_bin_start) AS time_bin_start,
       m.time_bin_size, 'trips' AS name, m.metric_count, q.qa_count,
       CASE WHEN m.metric_count = q.qa_count THEN 1 ELSE 0 END AS is_match
FROM ({_published(900000).replace('published_metrics', 'published_totals')} AND name = 'trips') m
FULL OUTER JOIN ({_trip_counts()}) q ON q.qa_time_bin_start = m.time_bin_start"""

MISMATCH_CAUSES = (
    "WITH"
    + _EVENTS
    + f""",
p AS (
    SELECT DISTINCT time_bin_start // 1000 AS b, time_bin_size // 1000 AS w, time_bin_size, name,
           "count" AS metric_count
    FROM published_metrics
    WHERE "count" IS NOT NULL AND starts_with(name, 'events.')
      AND time_bin_size IN (900000, 3600000, 86400000) AND time_bin_start % time_bin_size = 0
)
SELECT {_ts('b')} AS time_bin_start, time_bin_size, name, metric_count,
       count(*) FILTER (WHERE r_s BETWEEN b AND b + w) AS qa_count,
       count(*) FILTER (WHERE d_s < b + w) AS happened,
       count(*) FILTER (WHERE d_s < b + w AND (r_s IS NULL OR r_s NOT BETWEEN b AND b + w)) AS stored_outside,
       count(*) FILTER (WHERE d_s = b + w AND r_s BETWEEN b AND b + w) AS on_end_edge,
       count(*) FILTER (WHERE d_s < b + w) - count(DISTINCT id) FILTER (WHERE d_s < b + w) AS repeats
FROM p LEFT JOIN ev ON concat('events.', event_type) = name AND d_s BETWEEN b AND b + w
GROUP BY b, time_bin_size, name, metric_count
HAVING metric_count <> count(*) FILTER (WHERE r_s BETWEEN b AND b + w)"""
)

VEHICLE_STATUS = (
    _STATES
    + f""",
last AS (
    SELECT * FROM st WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) = 1
),
fix AS (
    SELECT device_id, CAST(floor("timestamp" / 1000.0) AS BIGINT) AS p_s, gps.lat AS lat, gps.lng AS lng
    FROM telemetry WHERE gps.lat IS NOT NULL AND gps.lng IS NOT NULL AND NOT (gps.lat = 0 AND gps.lng = 0)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, gps.lat DESC, gps.lng DESC) = 1
)
SELECT last.device_id, coalesce(p.provider_name, 'unknown') AS provider_name, event_type, state,
       {_ts('d_s')} AS state_since, {_ts('p_s')} AS position_date, lat, lng
FROM last LEFT JOIN fix ON fix.device_id = last.device_id
LEFT JOIN (SELECT provider_id, min(provider_name) AS provider_name
           FROM providers GROUP BY provider_id) p ON p.provider_id = last.provider_id"""
)

INVALID_TRANSITIONS = (
    _STATES
    + f"""
SELECT id, provider_id, device_id, event_type AS this_event_type, {_ts('d_s')} AS this_date,
       state, next_event_type, {_ts('next_s')} AS next_date
FROM st WHERE is_state_valid = 0 AND next_id IS NOT NULL"""
)

INTERVAL_SLICES_1D = (
    _STATES
    + f""",
bins AS {_grid('2020-01-01', '2020-12-30', '1 DAY')}
SELECT {_ts('b')} AS timebin, {_ts('greatest(start_s, b)')} AS slice_start,
       {_ts('least(end_s, b + 86400)')} AS slice_end, state, device_id
FROM st JOIN bins ON st.start_s < bins.b + 86400 AND st.end_s > bins.b
WHERE st.start_s < st.end_s"""
)

STATE_SECONDS_15M = _interval_seconds("2020-12-30", "15 MINUTE", 900)
STATE_SECONDS_1H = _interval_seconds("2020-12-30", "1 HOUR", 3600)
STATE_SECONDS_1D = _interval_seconds("2020-12-30", "1 DAY", 86400)

AVG_VEHICLES_15M = _avg_vehicles("15 MINUTE", 900)
AVG_VEHICLES_1H = _avg_vehicles("1 HOUR", 3600)
AVG_VEHICLES_1D = _avg_vehicles("1 DAY", 86400)
AVG_VEHICLES_HALF_EVEN_15M = _avg_vehicles("15 MINUTE", 900, rounder="round_even")

TRIP_DURATION_1D = f"""
SELECT timebin, state, vehicle_sum AS duration_secs
FROM ({_interval_seconds("2020-12-30", "1 DAY", 86400, where="AND state = 'trip'")})"""

_MINUTE_SNAPSHOTS = (
    _STATES
    + f""",
minutes AS {_grid('2020-05-12', '2020-05-13', '1 MINUTE')}
SELECT {_ts('b')} AS timebin, state, count(DISTINCT device_id) AS "count"
FROM st JOIN minutes ON st.start_s < minutes.b + 60 AND st.end_s > minutes.b
WHERE st.start_s < st.end_s AND device_id IS NOT NULL
GROUP BY 1, 2"""
)

STATE_SNAPSHOTS_1M = _MINUTE_SNAPSHOTS


def _rollup(step_sql: str, step_s: int) -> str:
    return f"""
SELECT {_ts('bins.b')} AS time_bin_start, CAST({step_s} AS BIGINT) AS time_bin_size,
       concat('vehicles.', snap.state) AS name, max(snap."count") AS "max",
       min(snap."count") AS "min", CAST(round(avg(snap."count")) AS BIGINT) AS "avg"
FROM snap JOIN {_grid('2020-05-12', '2020-05-13', step_sql)} bins
  ON CAST(epoch(snap.timebin) AS BIGINT) BETWEEN bins.b AND bins.b + {step_s}
GROUP BY 1, 2, 3"""


SNAPSHOT_ROLLUP = f"""
WITH snap AS ({_MINUTE_SNAPSHOTS})
{_rollup('15 MINUTE', 900)}
UNION ALL
{_rollup('1 HOUR', 3600)}
UNION ALL
{_rollup('1 DAY', 86400)}"""

# Non-empty intervals, and the days and minutes that each overlaps.
_OVERLAPS = """,
live AS (SELECT * FROM st WHERE start_s < end_s),
by_day AS (
    SELECT live.*, d, least(end_s, (d + 1) * 86400) - greatest(start_s, d * 86400) AS secs
    FROM live, unnest(generate_series(start_s // 86400, (end_s - 1) // 86400)) AS days(d)
),
by_minute AS (
    SELECT state, m, count(DISTINCT device_id) AS c
    FROM live, unnest(generate_series(start_s // 60, (end_s - 1) // 60)) AS minutes(m)
    WHERE device_id IS NOT NULL GROUP BY ALL
)"""

FLEET_SIZE_TWO_WAYS_1D = (
    _STATES
    + _OVERLAPS
    + f""",
snapshots AS (
    SELECT m // 1440 AS d, state, c FROM by_minute
    UNION ALL SELECT m // 1440 - 1, state, c FROM by_minute WHERE m % 1440 = 0
),
sampled AS (
    SELECT d, state, max(c) AS most, min(c) AS least, CAST(round(avg(c)) AS BIGINT) AS mean FROM snapshots GROUP BY ALL
),
weighted AS (SELECT d, state, CAST(round(sum(secs) / 86400.0, 0) AS BIGINT) AS mean FROM by_day GROUP BY ALL)
SELECT {_ts('s.d * 86400')} AS timebin, s.state, most AS "max", least AS "min", s.mean AS snapshot_avg,
       coalesce(w.mean, 0) AS weighted_avg, s.mean - coalesce(w.mean, 0) AS difference
FROM sampled s LEFT JOIN weighted w USING (d, state)"""
)

PROVIDER_UTILISATION_1D = (
    _STATES
    + _OVERLAPS
    + f""",
named AS (SELECT provider_id, min(provider_name) AS provider_name FROM providers GROUP BY ALL),
vehicles AS (
    SELECT d, coalesce(provider_name, 'unknown') AS provider_name,
           coalesce(sum(secs) FILTER (state = 'available'), 0) / 86400.0::DOUBLE AS available_vehicles,
           coalesce(sum(secs) FILTER (state = 'reserved'), 0) / 86400.0::DOUBLE AS reserved_vehicles,
           coalesce(sum(secs) FILTER (state = 'trip'), 0) / 86400.0::DOUBLE AS trip_vehicles
    FROM by_day LEFT JOIN named USING (provider_id)
    WHERE state IN ('available', 'reserved', 'trip') GROUP BY 1, 2
),
finished AS (
    SELECT d, coalesce(provider_name, 'unknown') AS provider_name, count(DISTINCT trip_id) AS trips
    FROM (SELECT DISTINCT unnest([d_s // 86400, (d_s - 1) // 86400]) AS d, d_s, r_s, provider_id, trip_id
          FROM ev WHERE event_type IN ('trip_end', 'trip_leave')) e
    LEFT JOIN named USING (provider_id)
    WHERE r_s BETWEEN d * 86400 AND d * 86400 + 86400 GROUP BY 1, 2
),
found AS (
    SELECT d, provider_name, coalesce(available_vehicles, 0) AS available_vehicles,
           coalesce(reserved_vehicles, 0) AS reserved_vehicles, coalesce(trip_vehicles, 0) AS trip_vehicles,
           coalesce(trips, 0) AS trips
    FROM vehicles FULL JOIN finished USING (d, provider_name)
)
SELECT {_ts('d * 86400')} AS timebin, provider_name, available_vehicles, reserved_vehicles, trip_vehicles, trips,
       trips / nullif(available_vehicles + reserved_vehicles + trip_vehicles, 0) AS trips_per_vehicle
FROM found WHERE available_vehicles + reserved_vehicles + trip_vehicles > 0 OR trips > 0"""
)

_clean = lambda c: f"translate(trim({c}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS {c}"
EVENT_LOG_INTAKE = f"""
SELECT DISTINCT id, {_clean('provider_id')}, {_clean('device_id')}, {_clean('trip_id')}, {_clean('event_type')},
       event_type_reason, "timestamp", recorded, battery_pct, event_location
FROM vehicle_events WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL"""

TRIP_COUNTS_15M = _trip_counts()
TRIP_COUNTS_1H = _trip_counts(step="1 HOUR", step_s=3600)
TRIP_COUNTS_VALID_15M = _trip_counts(valid_only=True)

EVENT_LATENCY_SLA_15M = _event_latency("'trip_start', 'trip_end', 'tri_enter', 'trip_leave'")
EVENT_LATENCY_SLA_CORRECTED_15M = _event_latency(
    "'trip_start', 'trip_end', 'trip_enter', 'trip_leave'"
)
EVENT_LATENCY_SLA_CORRECTED_1D = _event_latency(
    "'trip_start', 'trip_end', 'trip_enter', 'trip_leave'", "2020-04-20", "2020-12-31", "1 DAY", 86400
)

QA_METRIC_SERIES_15M = f"""
SELECT qa_time_bin_start, CAST(900 AS BIGINT) AS time_bin_size, qa_name AS name, qa_count
FROM ({EVENT_COUNTS_15M})
UNION ALL
SELECT qa_time_bin_start, CAST(900 AS BIGINT), name, qa_count FROM ({TRIP_COUNTS_15M})
UNION ALL
SELECT * FROM ({TELEMETRY_COUNTS_15M})
UNION ALL
SELECT * FROM ({TELEMETRY_LATENCY_SLA_15M})
UNION ALL
SELECT * FROM ({EVENT_LATENCY_SLA_15M})"""

RECENT_EVENTS = f"""
SELECT {_ts('CAST(floor(recorded / 1000.0) AS BIGINT)')} AS recorded_ts,
       {_ts('CAST(floor("timestamp" / 1000.0) AS BIGINT)')} AS event_ts,
       event_type, id, provider_id, device_id, trip_id, event_type_reason,
       "timestamp", recorded, battery_pct, event_location
FROM vehicle_events
ORDER BY event_ts DESC NULLS FIRST, id DESC"""

LATEST_EVENT = RECENT_EVENTS + "\nLIMIT 1"

# Streaming reports finish with the same rows as their batch counterparts.
EVENT_COUNTS_STREAM_15M = EVENT_COUNTS_15M
TELEMETRY_COUNTS_STREAM_15M = TELEMETRY_COUNTS_15M
EVENT_LATENCY_SLA_STREAM_15M = EVENT_LATENCY_SLA_15M
TELEMETRY_LATENCY_SLA_STREAM_15M = _telemetry_latency("2020-04-20", "2020-12-31", "15 MINUTE", 900)
VEHICLE_STATE_STREAM = BUILD_VEHICLE_STATE
LIVE_FLEET_SIZE = " UNION ALL ".join(
    f"""
SELECT timebin AS time_bin_start, CAST({step} AS BIGINT) AS time_bin_size, state, vehicle_sum,
       CAST(round(vehicle_sum / {step}.0, 0) AS BIGINT) AS avg_deployed_vehicles
FROM ({seconds})"""
    for step, seconds in ((900, STATE_SECONDS_15M), (3600, STATE_SECONDS_1H), (86400, STATE_SECONDS_1D))
)


_AUDIT = f"""
WITH sizes(w) AS (VALUES (900), (3600), (86400)),
clocks AS (
    SELECT event_type, trip_id, CAST(floor("timestamp" / 1000.0) AS BIGINT) AS t,
           CAST(floor(recorded / 1000.0) AS BIGINT) AS r
    FROM vehicle_events
),
points AS (
    SELECT 'events.' || coalesce(event_type, '') AS name, NULL AS trip_id, t, r FROM clocks
    UNION ALL
    SELECT 'trips', trip_id, t, r FROM clocks WHERE event_type IN ('trip_end', 'trip_leave')
    UNION ALL
    SELECT 'vehicles.telemetry', NULL, r, r
    FROM (SELECT CAST(floor(recorded / 1000.0) AS BIGINT) AS r FROM telemetry)
),
placed AS (
    SELECT name, trip_id, t, r, w, (t // w - k) * w AS b
    FROM points, sizes, (VALUES (0), (1)) AS edges(k)
),
recount AS (
    SELECT b, w, name, CASE name WHEN 'trips' THEN count(DISTINCT trip_id) ELSE count(*) END AS qa_count
    FROM placed WHERE t BETWEEN b AND b + w AND r BETWEEN b AND b + w
    GROUP BY 1, 2, 3
),
published AS (
    SELECT CAST(floor(time_bin_start / 1000.0) AS BIGINT) AS b, time_bin_size // 1000 AS w, name,
           count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS n,
           max("count") AS c
    FROM (SELECT * FROM published_metrics UNION ALL SELECT * FROM published_totals)
    WHERE time_bin_size IN (900000, 3600000, 86400000)
    GROUP BY 1, 2, 3
)
SELECT {_ts('b')} AS time_bin_start, CAST(w * 1000 AS BIGINT) AS time_bin_size, name,
       coalesce(n, 0) AS n_published, CASE WHEN n = 1 THEN c END AS metric_count, qa_count,
       CASE WHEN n IS NULL THEN 'only_recomputed' WHEN n > 1 THEN 'conflict'
            WHEN qa_count IS NULL THEN 'only_published' WHEN c = qa_count THEN 'match' ELSE 'differ' END AS verdict
FROM published FULL JOIN recount USING (b, w, name)"""

LIVE_METRIC_AUDIT = _AUDIT

METRIC_AUDIT = _AUDIT + "\nWHERE b >= epoch(TIMESTAMP '2020-06-01') AND b < epoch(TIMESTAMP '2020-07-01')"

SILENT_VEHICLES_1D = (
    _STATES
    + _OVERLAPS
    + f""",
named AS (SELECT provider_id, min(provider_name) AS provider_name FROM providers GROUP BY ALL),
fixes AS (SELECT DISTINCT device_id, CAST(floor("timestamp" / 1000.0) AS BIGINT) AS t FROM telemetry),
judged AS (
    SELECT d, coalesce(provider_name, 'unknown') AS provider_name, state, by_day.device_id,
           max(CASE WHEN t IS NULL THEN 0 ELSE 1 END) AS heard
    FROM by_day LEFT JOIN named USING (provider_id)
    LEFT JOIN fixes ON fixes.device_id = by_day.device_id AND t // 86400 = d AND t >= start_s AND t < end_s
    WHERE by_day.device_id IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT {_ts('d * 86400')} AS timebin, provider_name, state, count(*) AS vehicles,
       count(*) FILTER (heard = 0) AS silent_vehicles
FROM judged GROUP BY 1, 2, 3"""
)


def by_report() -> dict[str, str]:
    """Reference SQL keyed by report name."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str)
    }
