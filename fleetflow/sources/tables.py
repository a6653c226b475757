"""Readers for the fleet feeds and the writer for the vehicle state table.

Each feed is one Parquet dataset named after its table inside a data folder
(``<folder>/<table>.parquet``).  Readers apply the declared schema, so column
pruning and filters on the raw millisecond clocks reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetflow.sources import schemas


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table made from a data folder is stored, in the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    folder = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(warehouse, name, folder)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the known feeds with its declared schema."""
    return spark.read.schema(schemas.TABLES[table]).parquet(table_path(data_dir, table))


def read_vehicle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_events")


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def read_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_metrics")


def read_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_totals")


def read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "providers")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one of the known feeds as a stream of newly arriving Parquet files.

    A feed stored as a folder of files is streamed as is; a feed stored as a
    single file is streamed from its folder, restricted to that file name.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
        os.path.dirname(path) or "."
    )


VERSION_PREFIX = "version="
COMMITTED = "committed"


class TableExistsError(Exception):
    """The table already exists and replacing it was not asked for."""


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions stored under ``path``, oldest first.

    A version is recorded in a small table beside the versions once all of it
    is written, so what an interrupted write leaves behind is never read.
    """
    try:
        names = spark.read.schema("version string").parquet(f"{path.rstrip('/')}/{COMMITTED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row.version for row in names.distinct().collect())


def write_table(
    df: DataFrame,
    path: str,
    replace: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as a new version of the Parquet table at ``path``.

    Fails if the table exists unless ``replace`` is set.  A replacement writes
    a complete new version beside the old ones and readers switch to it once
    it is written, so a rerun after an interrupted write never appends to
    the table it replaces, and nothing already stored is deleted.  Returns
    the new version's folder.
    """
    spark = df.sparkSession
    if not replace and table_versions(spark, path):
        raise TableExistsError(f"table exists: {path}")
    version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    done = spark.createDataFrame([(version,)], "version string").coalesce(1)
    done.write.mode("append").parquet(f"{path.rstrip('/')}/{COMMITTED}")
    return target


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{versions[-1]}")
