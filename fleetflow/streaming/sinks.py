"""Running streaming aggregations to a result that survives restarts.

Each stream keeps its checkpoint and its output under one location in the
shared checkpoint folder, keyed by report name and input, so a rerun resumes
where the last run stopped instead of recounting the input.

Output is an append-only change log: every micro-batch appends the keys whose
value changed, tagged with the batch id, and the current result is the value
of each key from its latest batch.  Nothing is ever deleted or overwritten,
and a batch replayed after a failure appends the same values again, which
the reader's per-key reduction absorbs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.session import checkpoint_root
from fleetflow.sources.tables import COMMITTED, read_latest, write_table

BATCH_COLUMN = "_batch"


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """Folder holding the checkpoint and output of stream ``name`` over ``source``."""
    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "fleetflow_stream_logs", name, key)


def listed_files(spark: SparkSession, path: str) -> list[str]:
    """Every file under ``path``, from the file listing only.

    Only a path that does not exist yet counts as empty.  Any other failure is
    raised, so that a micro-batch fails and is retried instead of taking
    stored rows for absent.
    """
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


class BatchTable:
    """A small table of which every micro-batch stores a complete new edition.

    A batch reads the edition of the batch before it, whatever a repeated or
    interrupted attempt has left behind, so repeating a batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_table(rows, self._folder(batch_id), replace=True)

    def read(self, batch_id: int) -> DataFrame:
        """The edition of a batch; empty if it stored none, as before the first one."""
        try:
            return read_latest(self.spark, self._folder(batch_id), self.schema)
        except FileNotFoundError:
            return self.spark.createDataFrame([], self.schema)

    def read_last(self) -> DataFrame:
        """The newest complete edition.  Only here are the batches listed."""
        complete = (re.search(rf"/batch-(\d+)/{COMMITTED}/", name) for name in listed_files(self.spark, self.path))
        return self.read(max((int(found[1]) for found in complete if found), default=-1))


def latest_per_key(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """Current values of a change log: per key, the row of its latest batch."""
    logged = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not listed_files(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(logged).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col("_latest")[v].alias(v) for v in values]).select(
        *schema.names
    )


def run_aggregation(aggregated: DataFrame, location: str, keys: Sequence[str]) -> DataFrame:
    """Process all available input of a streaming aggregation and return its result.

    Runs with ``availableNow`` (all input present at start, possibly in several
    micro-batches, then stop).  The aggregation keeps its state in the
    checkpoint, so input already counted by an earlier run is not counted
    again, and rows arriving late, in any order, still update their bins.
    ``keys`` are the result's key columns.
    """
    spark = aggregated.sparkSession
    changes = os.path.join(location, "changes")

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(
            changes
        )

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", os.path.join(location, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_per_key(spark, changes, aggregated.schema, keys)
