"""Declared schemas of the fleet feeds and of the vehicle state table.

Reading with a declared schema keeps the plan independent of file footers and
fails fast when a feed changes shape.  Times arrive as epoch milliseconds.
"""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

GPS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("satellites", T.IntegerType()),
    ]
)

VEHICLE_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_type_reason", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("recorded", T.LongType()),
        T.StructField("battery_pct", T.IntegerType()),
        T.StructField("event_location", LOCATION),
    ]
)

TELEMETRY = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("recorded", T.LongType()),
        T.StructField("gps", GPS),
        T.StructField("charge", T.DoubleType()),
    ]
)

PUBLISHED_METRICS = T.StructType(
    [
        T.StructField("time_bin_start", T.LongType()),
        T.StructField("time_bin_size", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
    ]
)

VEHICLE_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("prev_event_type", T.StringType()),
        T.StructField("prev_date", T.TimestampType()),
        T.StructField("this_event_type", T.StringType()),
        T.StructField("this_date", T.TimestampType()),
        T.StructField("this_recorded", T.TimestampType()),
        T.StructField("recorded_delay", T.LongType()),
        T.StructField("next_event_type", T.StringType()),
        T.StructField("next_date", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("is_state_valid", T.IntegerType()),
        T.StructField("state_start", T.TimestampType()),
        T.StructField("state_end", T.TimestampType()),
    ]
)

TABLES = {
    "vehicle_events": VEHICLE_EVENTS,
    "telemetry": TELEMETRY,
    "published_metrics": PUBLISHED_METRICS,
    "published_totals": PUBLISHED_METRICS,
    "providers": PROVIDERS,
}
