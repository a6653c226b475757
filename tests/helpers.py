"""Shared test helpers: building event frames and comparing result sets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetflow.sources import schemas

# 2020-05-12 00:00:00 UTC in epoch milliseconds.
BASE_MS = 1589241600000
BASE_S = BASE_MS // 1000


def at(minutes: int = 0, seconds: int = 0, ms: int = 0, days: int = 0) -> int:
    """Epoch milliseconds ``days`` days, ``minutes``:``seconds``.``ms`` after BASE_MS."""
    return BASE_MS + days * 86_400_000 + (minutes * 60 + seconds) * 1000 + ms


def ts(minutes: int = 0, seconds: int = 0, days: int = 0) -> dt.datetime:
    """Naive UTC datetime of a whole-second offset from BASE_MS."""
    return dt.datetime(2020, 5, 12) + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def events_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Vehicle events with the declared schema; missing columns are NULL."""
    names = [f.name for f in schemas.VEHICLE_EVENTS.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.VEHICLE_EVENTS)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(rows) -> list[tuple]:
    """Rows as sortable tuples of plain values (timestamps as UTC text)."""
    out = [tuple(repr(_norm(v)) for v in row) for row in rows]
    return sorted(out)


def spark_rows(df: DataFrame) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def pandas_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return normalized_rows(pdf[columns].itertuples(index=False, name=None))
