"""Bringing feed events into clean form, and telling which fit a vehicle's timeline.

Providers resend events and write ids and types with odd case or outer spaces.
The rules here make equal things equal; everything else stays as delivered.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text columns whose case and outer spaces carry no meaning.
NAMING_COLUMNS = ("provider_id", "device_id", "trip_id", "event_type")


def normalized(name: Column) -> Column:
    """Without outer spaces and with A-Z in lower case; other letters and white space stay."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def normalize_names(events: DataFrame) -> DataFrame:
    """Ids and event types in one spelling."""
    return events.withColumns({c: normalized(F.col(c)) for c in NAMING_COLUMNS})


def reject_reason() -> Column:
    """Why an event fits no vehicle's timeline; NULL if it does."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in ("id", "device_id", "timestamp")]
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def clean_events(events: DataFrame) -> DataFrame:
    """The events that fit a timeline, in clean form and each id once.

    Rows with one id are copies of one event, so any of them will do.
    """
    return normalize_names(events.where(reject_reason().isNull())).dropDuplicates(["id"])
