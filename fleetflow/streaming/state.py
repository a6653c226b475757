"""Maintaining the vehicle state table from the event log read as a stream.

A new event changes only the rows around it: its neighbours on the same
device get a new successor or predecessor (and so new validity flags and
interval ends).  For each device a micro-batch touches, every row that can
change lies between the device's last stored event before the batch's
earliest new event (``P``) and its first stored event after the batch's
latest new event (``S``).  Each micro-batch therefore

1. finds ``P`` and ``S`` per touched device from the current table,
2. re-pairs just the stored rows between them together with the new events
   (the first row of that range keeps the predecessor stored at ``P`` and the
   last row the successor stored at ``S``, since neither can change), and
3. writes a new version of only the (device bucket, day) slots holding those
   rows: the recomputed rows plus the slot's unchanged rows.

The table keeps each event's raw millisecond time, so rows can be re-paired
without the original feed.  Each batch stores a list of the current version of
every slot, and readers open just these files: superseded versions are neither
read nor listed.  Nothing is overwritten or deleted; a batch replayed after a
failure starts from the list of the batch before it, so a restart resumes from
the checkpoint without losing or repeating events.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.rules import FLEET_LIFECYCLE, Lifecycle
from fleetflow.operators.states import (
    STATE_TABLE_COLUMNS,
    classify_state,
    label_providers,
    normalize_times,
    pair_events,
    state_intervals,
    validate_transitions,
)
from fleetflow.sources import schemas
from fleetflow.streaming.sinks import BatchTable

# Number of device buckets the state table is split into (times days).
DEFAULT_BUCKETS = 64

_LAST = 2**63 - 1  # order position of events without a time: after all others
_DAY_MS = 86_400_000
_SLOT = ["_bucket", "_day"]
_DEVICE = ["_dev_key", "_dev_null"]

_STATE_SCHEMA = T.StructType(
    schemas.VEHICLE_STATE.fields
    + [
        T.StructField("_timestamp_ms", T.LongType()),
        T.StructField("_bucket", T.IntegerType()),
        T.StructField("_day", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)


def device_bucket(buckets: int):
    """Bucket of an event's device; NULL device ids share one bucket."""
    return F.pmod(F.xxhash64(F.col("device_id")), F.lit(buckets)).cast("int")


def _order(ts):
    return F.coalesce(ts, F.lit(_LAST))


def _device_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_dev_key": F.coalesce(F.col("device_id"), F.lit("")),
            "_dev_null": F.col("device_id").isNull(),
        }
    )


def _read_slots(spark: SparkSession, state: str, slots: list) -> DataFrame | None:
    """The rows of the given (bucket, day, version) slots; no other file is listed."""
    if not slots:
        return None
    paths = [f"{state}/_bucket={b}/_day={d}/version={v}" for b, d, v in slots]
    return spark.read.schema(_STATE_SCHEMA).option("basePath", state).parquet(*paths)


def _recompute(
    rows: DataFrame, directory: DataFrame, rules: Lifecycle, chunk_seconds: int | None
) -> DataFrame:
    """State rows of ``rows``: raw event columns, the ``_at_p`` / ``_at_s`` flags
    and the device's outer neighbours (``_outer_*``).

    Rows at ``P`` and ``S`` have dated events around them inside the range, so
    the row that comes first (last) in the re-paired range is the one whose
    re-paired predecessor (successor) time is NULL; it gets the outer one.
    """
    timed = normalize_times(rows).drop("this_date")
    paired = pair_events(label_providers(timed, directory), chunk_seconds)
    first = F.col("_at_p") & F.col("prev_date").isNull()
    last = F.col("_at_s") & F.col("next_date").isNull()
    patched = paired.withColumns(
        {
            "prev_event_type": F.when(first, F.col("_outer_prev_type")).otherwise(
                F.col("prev_event_type")
            ),
            "prev_date": F.when(first, F.col("_outer_prev_date")).otherwise(F.col("prev_date")),
            "next_event_type": F.when(last, F.col("_outer_next_type")).otherwise(
                F.col("next_event_type")
            ),
            "next_date": F.when(last, F.col("_outer_next_date")).otherwise(F.col("next_date")),
        }
    )
    built = state_intervals(validate_transitions(classify_state(patched, rules), rules))
    return built.withColumnRenamed("event_type", "this_event_type").select(
        *STATE_TABLE_COLUMNS, F.col("timestamp").alias("_timestamp_ms")
    )


def maintain_vehicle_state(
    events: DataFrame,
    directory: DataFrame,
    location: str,
    buckets: int = DEFAULT_BUCKETS,
    rules: Lifecycle = FLEET_LIFECYCLE,
    chunk_seconds: int | None = None,
    on_change: Callable[[DataFrame | None, DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run the streaming ``events`` into the state table at ``location`` and return it.

    Processes all input available now, then stops; the table then equals the
    batch state table over every event seen so far.

    ``on_change`` is called once in each micro-batch with the rows of the
    changed slots before (None if there were none) and after it, and the
    batch's number.  It must bear being called again for the same batch.
    """
    spark = events.sparkSession
    state = os.path.join(location, "state")
    files = BatchTable(spark, os.path.join(location, "files"), "_bucket int, _day long, version string")
    no_stored = {
        "_at_p": F.lit(False),
        "_at_s": F.lit(False),
        "_outer_prev_type": F.lit(None).cast("string"),
        "_outer_prev_date": F.lit(None).cast("timestamp"),
        "_outer_next_type": F.lit(None).cast("string"),
        "_outer_next_date": F.lit(None).cast("timestamp"),
    }

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}-{time.time_ns():020d}"
        new = _device_keys(
            batch.select("id", "provider_id", "device_id", "trip_id", "event_type", "timestamp", "recorded")
        ).withColumn("_order", _order(F.col("timestamp")))
        spans = new.groupBy(*_DEVICE).agg(F.min("_order").alias("_lo"), F.max("_order").alias("_hi"))
        # At most ``buckets`` ids: read only the touched buckets' slots.
        touched_buckets = {r[0] for r in new.select(device_bucket(buckets)).distinct().collect()}
        stored_slots = [tuple(r) for r in files.read(batch_id - 1).collect()]
        current = _read_slots(spark, state, [s for s in stored_slots if s[0] in touched_buckets])

        if current is None:
            changed = new.withColumns(no_stored)
            kept = None
        else:
            stored = _device_keys(current).withColumn("_order", _order(F.col("_timestamp_ms")))
            touched = stored.join(spans, _DEVICE)
            bounds = touched.groupBy(*_DEVICE).agg(
                F.max(F.when(F.col("_order") < F.col("_lo"), F.col("_order"))).alias("_p"),
                F.min(F.when(F.col("_order") > F.col("_hi"), F.col("_order"))).alias("_s"),
            )
            in_range = (F.col("_order") >= F.coalesce(F.col("_p"), F.lit(-_LAST))) & (
                F.col("_order") <= F.coalesce(F.col("_s"), F.lit(_LAST))
            )
            ranged = (
                stored.join(bounds, _DEVICE)
                .filter(in_range)
                .withColumns(
                    {
                        "_at_p": F.col("_order") == F.col("_p"),
                        # Undated events end a device's sequence: nothing follows them.
                        "_at_s": (F.col("_order") == F.col("_s")) & (F.col("_s") < F.lit(_LAST)),
                    }
                )
            )
            # The device's neighbours outside the range, read from the stored
            # rows at P and S.  Among exact copies there, the one whose stored
            # neighbour is not another copy carries the outer neighbour.
            own = F.struct(F.col("this_event_type"), F.col("this_date"))
            prev_outer = ~F.struct(F.col("prev_event_type"), F.col("prev_date")).eqNullSafe(own)
            next_outer = ~F.struct(F.col("next_event_type"), F.col("next_date")).eqNullSafe(own)
            outer_prev = (
                ranged.filter("_at_p")
                .groupBy(*_DEVICE)
                .agg(
                    F.min_by(
                        F.struct(
                            F.col("prev_event_type").alias("t"), F.col("prev_date").alias("d")
                        ),
                        F.struct(F.col("id"), (~prev_outer).alias("copy")),
                    ).alias("_op")
                )
            )
            outer_next = (
                ranged.filter("_at_s")
                .groupBy(*_DEVICE)
                .agg(
                    F.max_by(
                        F.struct(
                            F.col("next_event_type").alias("t"), F.col("next_date").alias("d")
                        ),
                        F.struct(F.col("id"), next_outer.alias("outer")),
                    ).alias("_on")
                )
            )
            outer = outer_prev.join(outer_next, _DEVICE, "full").select(
                *_DEVICE,
                F.col("_op.t").alias("_outer_prev_type"),
                F.col("_op.d").alias("_outer_prev_date"),
                F.col("_on.t").alias("_outer_next_type"),
                F.col("_on.d").alias("_outer_next_date"),
            )
            reopened = ranged.join(outer, _DEVICE, "left").select(
                "id",
                "provider_id",
                "device_id",
                "trip_id",
                F.col("this_event_type").alias("event_type"),
                F.col("_timestamp_ms").alias("timestamp"),
                (F.unix_seconds("this_recorded") * F.lit(1000)).alias("recorded"),
                *_DEVICE,
                "_order",
                "_at_p",
                "_at_s",
                "_outer_prev_type",
                "_outer_prev_date",
                "_outer_next_type",
                "_outer_next_date",
            )
            changed = reopened.unionByName(new.withColumns(no_stored))
            # Unchanged rows: everything outside the touched devices' ranges.
            kept = stored.join(
                bounds,
                (stored["_dev_key"] == bounds["_dev_key"])
                & (stored["_dev_null"] == bounds["_dev_null"])
                & (stored["_order"] >= F.coalesce(bounds["_p"], F.lit(-_LAST)))
                & (stored["_order"] <= F.coalesce(bounds["_s"], F.lit(_LAST))),
                "left_anti",
            )

        slot_day = F.call_function("div", F.col("_order"), F.lit(_DAY_MS))
        # Buckets times days at most, as in the table of files.
        slots = changed.select(device_bucket(buckets).alias("_bucket"), slot_day.alias("_day")).distinct().collect()
        written = {tuple(s) for s in slots}
        if not written:
            if on_change:
                on_change(None, spark.createDataFrame([], _STATE_SCHEMA), batch_id)
            files.write(spark.createDataFrame(stored_slots, files.schema).coalesce(1), batch_id)
            return
        slot_day = F.call_function("div", _order(F.col("_timestamp_ms")), F.lit(_DAY_MS))
        recomputed = _recompute(changed, directory, rules, chunk_seconds).withColumns(
            {
                "_bucket": device_bucket(buckets),
                "_day": slot_day,
            }
        )
        rows = recomputed
        if kept is not None:
            touched_slots = F.broadcast(spark.createDataFrame(slots, "_bucket int, _day long"))
            unchanged = kept.join(touched_slots, _SLOT, "left_semi").select(*recomputed.columns)
            rows = recomputed.unionByName(unchanged)
        # Each slot's rows go to one task, or to a few if they are many: a file for each slot touched.
        grouped = rows.withColumn("version", F.lit(version)).hint("rebalance", *_SLOT)
        grouped.write.mode("append").partitionBy(*_SLOT, "version").parquet(state)
        if on_change:
            before = _read_slots(spark, state, [s for s in stored_slots if s[:2] in written])
            on_change(before, _read_slots(spark, state, [(*s, version) for s in written]), batch_id)
        kept_slots = [s for s in stored_slots if s[:2] not in written]
        now = spark.createDataFrame([*kept_slots, *((*s, version) for s in written)], files.schema)
        files.write(now.coalesce(1), batch_id)

    query = (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(location, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = _read_slots(spark, state, [tuple(r) for r in files.read_last().collect()])
    if table is None:
        return spark.createDataFrame([], schemas.VEHICLE_STATE)
    return table.select(*STATE_TABLE_COLUMNS)
