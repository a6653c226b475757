"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetflow.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


#: Each bucket is a file and a task; Spark allows 100,000.
MOST_BUCKETS = 20_000

#: Spark removes the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, by: str | None = None, parts: int = 1) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    read the files instead of repeating the work before them.  What was shuffled
    to make the table is not needed any more and leaves the disks at once.

    With ``by``, rows are stored in ``parts`` buckets by that column.  Steps that
    group or join by it read them as they lie, so they are shuffled only once.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        if by is None:
            df.write.parquet(path)
        else:
            return _in_buckets(df, path, by, min(parts, MOST_BUCKETS))
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _in_buckets(df: DataFrame, path: str, by: str, parts: int) -> DataFrame:
    """Spark knows buckets only from its catalog, which the table leaves again; its files stay."""
    table = f"stored_{uuid.uuid4().hex}"
    df.repartition(parts, by).write.format("parquet").bucketBy(parts, by).option("path", path).saveAsTable(table)
    try:
        return df.sparkSession.table(table)
    finally:
        df.sparkSession.sql(f"DROP TABLE {table}")
