"""Clock decoding and integer time arithmetic as Column expressions.

Feeds carry epoch milliseconds.  Milliseconds are dropped (floored to whole
seconds) before any ordering of bins, subtraction or comparison, so every
metric sees the same whole-second clocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000


def floor_div(x: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive integer.

    ``div`` truncates toward zero, which is wrong for negative values; removing
    the positive remainder first makes the quotient exact for all signs.
    """
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def ms_to_seconds(ms: Column) -> Column:
    """Whole epoch seconds of an epoch-millisecond column (floored)."""
    return floor_div(ms, MS_PER_SECOND)


def seconds_to_timestamp(seconds: Column) -> Column:
    """UTC timestamp of whole epoch seconds."""
    return F.timestamp_seconds(seconds)


def ms_to_timestamp(ms: Column) -> Column:
    """UTC timestamp of an epoch-millisecond column, floored to the second."""
    return seconds_to_timestamp(ms_to_seconds(ms))


def timestamp_to_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp column."""
    return F.unix_seconds(ts)
