"""Metric naming and exact integer rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_name(*parts: Column | str) -> Column:
    """Dotted metric name from literal and column parts; NULL parts are skipped.

    ``events.`` + a NULL event type gives ``events.`` rather than NULL.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


def div_round_half_up(num: Column, den: Column | int) -> Column:
    """``round(num / den)`` for ``num >= 0`` and ``den > 0``, ties away from zero, exact."""
    den = F.lit(den) if isinstance(den, int) else den
    return F.call_function("div", num * F.lit(2) + den, den * F.lit(2))


def div_round_half_even(num: Column, den: Column | int) -> Column:
    """``round(num / den)`` for ``num >= 0`` and ``den > 0``, ties to even, exact."""
    den = F.lit(den) if isinstance(den, int) else den
    q = F.call_function("div", num, den)
    twice_r = (num - q * den) * F.lit(2)
    return (
        F.when(twice_r > den, q + F.lit(1))
        .when((twice_r == den) & (F.pmod(q, F.lit(2)) == F.lit(1)), q + F.lit(1))
        .otherwise(q)
    )
