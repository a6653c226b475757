"""From the vehicle event log to the per-event vehicle state table.

The state table has one row per event (repeats included): both clocks decoded
to whole seconds, the provider's name, the previous and next event of the
same device, the state the event puts the vehicle in, whether the next event
is an allowed transition, and the half-open interval ``[state_start,
state_end)`` the state lasts.

Neighbours are found per device in event-time order.  A single window
partitioned by device would put every event of a busy vehicle into one task,
so :func:`pair_events` orders events within (device, time chunk) groups and
then stitches neighbouring chunks together through their first and last
events only.  Work per task is bounded by one device's events in one chunk,
and the stitching window holds at most two rows per device and chunk.  The
chunk length is chosen from the data (:func:`choose_chunk_seconds`) so that
both windows stay near ``sqrt(2n)`` rows for a device with ``n`` events.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.rules import FLEET_LIFECYCLE, Lifecycle
from fleetflow.functions.time import floor_div, ms_to_seconds, seconds_to_timestamp

UNKNOWN_PROVIDER = "unknown"

# Chunk length for callers that fix it instead of measuring the log, seconds.
DEFAULT_CHUNK_SECONDS = 3600

# Events of one device that a pairing window should hold at most.
CHUNK_EVENTS = 100_000

# Bounds of a chunk length chosen from the data, seconds.
MIN_CHUNK_SECONDS = 1
MAX_CHUNK_SECONDS = 86_400

# Chunk lengths already measured in this process, by (application, plan of
# the measured columns, bounds); a stale entry only affects task balance.
_MEASURED_CHUNKS: dict[tuple, int] = {}
_MAX_MEASURED_CHUNKS = 256

# Events without a time are chunked by ranges of this many ids.  Ids repeat
# only on exact copies, so a chunk holds at most this many distinct events.
DEFAULT_UNTIMED_ID_SPAN = 100_000

# Directories up to this many providers are broadcast to the event scan.
MAX_BROADCAST_PROVIDERS = 100_000

# Chunk numbers of events without a time, ordered after every timed chunk
# (epoch milliseconds divided by at least 1,000 stay far below 2**60).  The
# id ranges are numbered around 2**62; a NULL id sorts first, at 2**60.
_UNTIMED_CHUNKS = 2**62
_UNTIMED_NULL_ID_CHUNK = 2**60

STATE_TABLE_COLUMNS = [
    "id",
    "provider_id",
    "provider_name",
    "device_id",
    "trip_id",
    "prev_event_type",
    "prev_date",
    "this_event_type",
    "this_date",
    "this_recorded",
    "recorded_delay",
    "next_event_type",
    "next_date",
    "state",
    "is_state_valid",
    "state_start",
    "state_end",
]


def normalize_times(events: DataFrame) -> DataFrame:
    """Decode both clocks to whole-second UTC timestamps and their difference.

    Adds ``this_date`` (from ``timestamp``), ``this_recorded`` (from
    ``recorded``) and ``recorded_delay`` in seconds, which is negative when an
    event was stored before it happened and NULL when either clock is missing.
    """
    happened = ms_to_seconds(F.col("timestamp"))
    stored = ms_to_seconds(F.col("recorded"))
    return events.withColumns(
        {
            "this_date": seconds_to_timestamp(happened),
            "this_recorded": seconds_to_timestamp(stored),
            "recorded_delay": stored - happened,
        }
    )


def label_providers(
    events: DataFrame,
    directory: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_PROVIDERS,
) -> DataFrame:
    """Add ``provider_name`` from the provider directory, else ``'unknown'``.

    Ids match exactly (an upper-case copy of a known id is unknown).  The
    directory is reduced to one name per id so no event is duplicated.  It is
    broadcast only after checking that it holds at most ``max_broadcast_rows``
    ids; a larger directory is joined with a shuffle.
    """
    names = directory.groupBy("provider_id").agg(F.min("provider_name").alias("_provider_name"))
    if names.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        names = F.broadcast(names)
    labelled = events.join(
        names.withColumnRenamed("provider_id", "_directory_id"),
        F.col("provider_id") == F.col("_directory_id"),
        "left",
    )
    return labelled.withColumn(
        "provider_name", F.coalesce(F.col("_provider_name"), F.lit(UNKNOWN_PROVIDER))
    ).drop("_directory_id", "_provider_name")


def choose_chunk_seconds(
    events: DataFrame,
    min_seconds: int = MIN_CHUNK_SECONDS,
    max_seconds: int = MAX_CHUNK_SECONDS,
    reuse: bool = True,
) -> int:
    """Chunk length that keeps a chunk of the busiest device near ``CHUNK_EVENTS``.

    The busiest day of any device sets the length, so neither a single event
    with a wrong date nor a vehicle that sends everything in one day leaves a
    task with far more.  The result is clamped to ``[min_seconds, max_seconds]``.

    One partial aggregation over two columns counts events per device and day;
    only the largest count reaches the driver.  With ``reuse``, a log already measured in this application (the
    same plan over the same files) is not measured again: the chunk length
    only balances tasks, so a stale value never changes a result.
    """
    ts = F.col("timestamp")
    measured = events.select("device_id", "timestamp")
    key = (
        events.sparkSession.conf.get("spark.app.id", ""),
        measured.semanticHash(),
        min_seconds,
        max_seconds,
    )
    if reuse and key in _MEASURED_CHUNKS:
        return _MEASURED_CHUNKS[key]
    per_device = (
        measured.filter(ts.isNotNull())
        .groupBy("device_id", floor_div(ts, 86_400_000).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    busiest = per_device.agg(F.max("_n")).first()[0] or 1
    chosen = min(max(86_400 * CHUNK_EVENTS // busiest, min_seconds), max_seconds)
    if len(_MEASURED_CHUNKS) >= _MAX_MEASURED_CHUNKS:
        _MEASURED_CHUNKS.pop(next(iter(_MEASURED_CHUNKS)))
    _MEASURED_CHUNKS[key] = chosen
    return chosen


def pair_events(
    events: DataFrame,
    chunk_seconds: int | None = None,
    untimed_id_span: int = DEFAULT_UNTIMED_ID_SPAN,
    mark_successor: bool = False,
) -> DataFrame:
    """Add the type and whole-second time of each event's neighbours on its device.

    Events of a device (all NULL device ids form one group) are ordered by
    ``timestamp`` ascending with NULLs last, then ``id``.  Adds ``this_date``,
    ``prev_event_type``, ``prev_date``, ``next_event_type`` and ``next_date``;
    the previous/next columns are NULL at either end of a device's sequence.
    They can be NULL elsewhere too, so ``mark_successor`` adds ``has_next``,
    which tells whether the device has a later event.

    The order is cut into time chunks of ``chunk_seconds`` (chosen from the
    data by :func:`choose_chunk_seconds` when not given).  Events without a
    time come after all others in chunks of ``untimed_id_span`` consecutive
    ids, which keeps their id order.  A window per (device, chunk) finds the
    neighbours inside each chunk.  Only the first and last event of a chunk
    can have a neighbour in another chunk; those edge rows, at most two per
    device and chunk, are ordered per device by a second window that supplies
    the missing neighbour, and joined back by a union.
    """
    if untimed_id_span < 4:
        raise ValueError("untimed_id_span must be at least 4")
    if chunk_seconds is None:
        chunk_seconds = choose_chunk_seconds(events)
    ts, event_id = F.col("timestamp"), F.col("id")
    keys = ["_dev_key", "_dev_null", "_chunk"]
    tagged = events.withColumns(
        {
            "this_date": seconds_to_timestamp(ms_to_seconds(ts)),
            "_dev_key": F.coalesce(F.col("device_id"), F.lit("")),
            "_dev_null": F.col("device_id").isNull(),
            "_chunk": F.coalesce(
                floor_div(ts, chunk_seconds * 1000),
                F.lit(_UNTIMED_CHUNKS) + floor_div(event_id, untimed_id_span),
                F.lit(_UNTIMED_NULL_ID_CHUNK),
            ),
        }
    )
    within = Window.partitionBy(*keys).orderBy(ts.asc_nulls_last(), event_id.asc())
    ordered = tagged.withColumns(
        {
            "prev_event_type": F.lag("event_type").over(within),
            "prev_date": F.lag("this_date").over(within),
            "next_event_type": F.lead("event_type").over(within),
            "next_date": F.lead("this_date").over(within),
            "_pos": F.row_number().over(within),
            "_is_tail": F.lead(F.lit(True)).over(within).isNull(),
            "has_next": F.lead(F.lit(True)).over(within).isNotNull(),
        }
    )
    head, tail = F.col("_pos") == 1, F.col("_is_tail")
    inside = ordered.filter(~(head | tail))

    # Position within the chunk keeps exact repeats in the same order as above.
    across = Window.partitionBy(*keys[:2]).orderBy(F.col("_chunk").asc(), F.col("_pos").asc())
    edges = ordered.filter(head | tail).withColumns(
        {
            "prev_event_type": F.when(head, F.lag("event_type").over(across)).otherwise(
                F.col("prev_event_type")
            ),
            "prev_date": F.when(head, F.lag("this_date").over(across)).otherwise(F.col("prev_date")),
            "next_event_type": F.when(tail, F.lead("event_type").over(across)).otherwise(
                F.col("next_event_type")
            ),
            "next_date": F.when(tail, F.lead("this_date").over(across)).otherwise(F.col("next_date")),
            "has_next": ~tail | F.lead(F.lit(True)).over(across).isNotNull(),
        }
    )
    extra = [] if mark_successor else ["has_next"]
    return inside.unionByName(edges).drop(*keys, "_pos", "_is_tail", *extra)


def events_near_window(events: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """The events needed for the state intervals that overlap ``[start_s, end_s)``.

    An interval overlapping the window either starts inside it, or belongs to
    a device's last event before it; its end is the device's next event,
    inside the window or the first one after it.  So the events inside the
    window, with each device's last event before it and first event after it,
    give exactly the same intervals over the window as the whole log.  (Only
    the intervals and states of events overlapping the window are meant to be
    read from the result: boundary events lack their outer neighbours.)

    One partial aggregation carries the two boundary events of each device
    whole, so nothing is joined back to the log.  Only the columns that make
    intervals are kept.
    """
    columns = ["timestamp", "id", "event_type"]
    ts, event = F.col("timestamp"), F.struct(*columns)
    lo_ms, hi_ms = F.lit(start_s * 1000), F.lit(end_s * 1000)
    around = events.filter((ts < lo_ms) | (ts >= hi_ms)).groupBy("device_id").agg(
        F.array_compact(F.array(F.max(F.when(ts < lo_ms, event)), F.min(F.when(ts >= hi_ms, event)))).alias("_edges")
    )
    inside = events.filter((ts >= lo_ms) & (ts < hi_ms)).select("device_id", *columns)
    return inside.unionByName(around.select("device_id", F.inline("_edges")))


def classify_state(pairs: DataFrame, rules: Lifecycle = FLEET_LIFECYCLE) -> DataFrame:
    """Add ``state``: the state an event's exact type puts the vehicle in."""
    return pairs.withColumn("state", rules.state_of(F.col("event_type")))


def validate_transitions(pairs: DataFrame, rules: Lifecycle = FLEET_LIFECYCLE) -> DataFrame:
    """Add ``is_state_valid``: 1 if the next event may follow this one, else 0.

    A device's last event has no successor and is always 0.
    """
    return pairs.withColumn(
        "is_state_valid", rules.is_valid(F.col("event_type"), F.col("next_event_type"))
    )


def state_intervals(pairs: DataFrame) -> DataFrame:
    """Add the half-open interval ``[state_start, state_end)`` each state lasts.

    The interval runs to the device's next event; for its last event (or a
    successor without a time) it is empty.  Events without a time get NULL
    bounds and cover no time.
    """
    this_date = F.col("this_date")
    return pairs.withColumns(
        {
            "state_start": this_date,
            "state_end": F.when(this_date.isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("next_date"), this_date)
            ),
        }
    )


def vehicle_intervals(
    events: DataFrame,
    rules: Lifecycle = FLEET_LIFECYCLE,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """State, validity and interval per event, without provider names.

    The lighter form of :func:`build_vehicle_state` that the interval metrics
    read; built over the whole log so intervals crossing any report edge are
    complete.
    """
    pairs = pair_events(events, chunk_seconds)
    return state_intervals(validate_transitions(classify_state(pairs, rules), rules))


def build_vehicle_state(
    events: DataFrame,
    directory: DataFrame,
    rules: Lifecycle = FLEET_LIFECYCLE,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """The vehicle state table: one row per event with neighbours, provider
    name, state, transition validity and state interval."""
    timed = normalize_times(events).drop("this_date")
    states = vehicle_intervals(label_providers(timed, directory), rules, chunk_seconds)
    return states.withColumnRenamed("event_type", "this_event_type").select(*STATE_TABLE_COLUMNS)
