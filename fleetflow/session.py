"""Session helpers: settings the engine relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

UTC = "UTC"


def get_session(
    master: str | None = None,
    app_name: str = "fleetflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session configured for fleet metrics.

    The engine works in UTC (a day is 86,400 seconds) and relies on adaptive
    query execution to coalesce small shuffle partitions and split skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC, the zone all bins are defined in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialized intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    already set on the SparkContext).  Only when neither is set does it fall
    back to a folder under the session's warehouse directory, and it then
    registers that folder as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context adds a per-application sub-folder; streams need a
            # location that stays the same across applications.
            return os.path.dirname(current.rstrip("/"))
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = os.path.join(warehouse, "_fleetflow_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")
