"""Taking in the event feed: each event stored once, misfits set aside.

Two streams read the feed.  One stores the events that fit a vehicle's
timeline, the other those that do not, with the reason.  Each keeps the ids it
has seen in Spark's keyed state, so a copy is recognised however much later it
arrives, and writes through Spark's file sink, whose log lets readers see the
files of each micro-batch exactly once: a batch that is repeated after a stop
leaves nothing twice and nothing out.  As the two share no event, neither has
to wait for the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetflow.operators.intake import normalize_names, reject_reason
from fleetflow.sources import schemas

LOG, QUARANTINE = "log", "quarantine"
QUARANTINE_SCHEMA = T.StructType([*schemas.VEHICLE_EVENTS.fields, T.StructField("reason", T.StringType())])

#: There is a store for every partition, most of them small: without the second setting each reserves megabytes.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state in RocksDB, as billions of ids do not fit in memory.

    A stream that has a checkpoint goes on with the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def take_in_events(events: DataFrame, location: str) -> None:
    """Store everything that the stream ``events`` has to offer now, then return.

    ``location`` holds both tables and the streams' checkpoints; a later call
    with the same location goes on where this one stopped.
    """
    reason = reject_reason()
    accepted = normalize_names(events.where(reason.isNull())).dropDuplicates(["id"])
    # Without an id only equal rows are known to be copies.
    rejected = normalize_names(events.withColumn("reason", reason).where("reason is not null")).dropDuplicates()
    with state_on_disk(events.sparkSession):
        queries = [
            rows.writeStream.format("parquet")
            .option("path", os.path.join(location, table))
            .option("checkpointLocation", os.path.join(location, "checkpoints", table))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
            for table, rows in ((LOG, accepted), (QUARANTINE, rejected))
        ]
    for query in queries:
        query.awaitTermination()


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """The stored event log."""
    return spark.read.schema(schemas.VEHICLE_EVENTS).parquet(os.path.join(location, LOG))


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """The events that were set aside, with the reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(location, QUARANTINE))
