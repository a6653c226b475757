"""Time grids and the bin arithmetic that replaces range joins.

A grid is ``(start, stop, step)``: bin starts ``start + i * step`` for
``i = 0 .. N`` with ``N = floor((stop - start) / step)``, so the stop is
included when it falls on the grid and the last bin reaches past it.

Instead of joining facts against a table of bins (a nested-loop join in
Spark), each row computes the first and last index of the bins it belongs to
and is exploded into at most that many rows.  All arithmetic is on whole epoch
seconds and exact.

Three membership rules exist:

* points in closed bins ``[B, B + w]`` (``closed="both"``): a time on an edge
  belongs to two bins; with two clocks a row belongs to the bins holding both;
* points in half-open bins ``[B, B + w)`` (``closed="left"``);
* intervals ``[lo, hi)`` overlapping half-open bins.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import floor_div, seconds_to_timestamp

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400


def epoch_seconds(value: str | int | _dt.datetime) -> int:
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp())


@dataclass(frozen=True)
class Grid:
    """Evenly spaced bin starts from ``start`` through ``stop`` inclusive.

    ``start`` and ``stop`` are ISO dates/times (UTC) or epoch seconds; ``step``
    is the bin length in seconds.
    """

    start: str | int
    stop: str | int
    step: int

    @classmethod
    def starting_in(cls, start: str | int, end: str | int, step: int) -> Grid:
        """The bins at whole multiples of ``step`` since the epoch that start in ``[start, end)``."""
        first, after = (-(-epoch_seconds(t) // step) * step for t in (start, end))
        return cls(first, after - step, step)

    @property
    def origin(self) -> int:
        """First bin start, epoch seconds."""
        return epoch_seconds(self.start)

    @property
    def last_index(self) -> int:
        """Index ``N`` of the last bin."""
        return (epoch_seconds(self.stop) - self.origin) // self.step

    @property
    def span_end(self) -> int:
        """End of the last bin (exclusive for half-open bins), epoch seconds."""
        return self.origin + (self.last_index + 1) * self.step

    def bin_start(self, index: Column) -> Column:
        """Start timestamp of bin ``index``."""
        return seconds_to_timestamp(F.lit(self.origin) + index * F.lit(self.step))

    def index_of(self, seconds: Column) -> Column:
        """Index of the half-open bin holding ``seconds`` (may lie off the grid)."""
        return floor_div(seconds - F.lit(self.origin), self.step)


def _clamped(grid: Grid, first: Column, last: Column) -> tuple[Column, Column]:
    return F.greatest(first, F.lit(0)), F.least(last, F.lit(grid.last_index))


def point_bin_range(
    grid: Grid, lo: Column, hi: Column | None = None, closed: str = "both"
) -> tuple[Column, Column]:
    """First and last index of the bins holding every clock of a row.

    ``lo`` and ``hi`` are the smaller and larger clock in epoch seconds (pass
    one clock as ``lo`` alone).  The range is empty when ``first > last``.
    """
    if hi is None:
        hi = lo
    o, w = F.lit(grid.origin), grid.step
    if closed == "both":
        first = floor_div(hi - o - F.lit(1), w)
    elif closed == "left":
        first = floor_div(hi - o, w)
    else:
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    last = floor_div(lo - o, w)
    return _clamped(grid, first, last)


def interval_bin_range(grid: Grid, lo: Column, hi: Column) -> tuple[Column, Column]:
    """First and last index of the half-open bins that ``[lo, hi)`` overlaps.

    Only meaningful for non-empty intervals (``lo < hi``).
    """
    o, w = F.lit(grid.origin), grid.step
    first = floor_div(lo - o, w)
    last = floor_div(hi - o - F.lit(1), w)
    return _clamped(grid, first, last)


def bin_indexes(first: Column, last: Column) -> Column:
    """Array of indexes ``first .. last``; empty when ``first > last``.

    ``sequence`` counts down (or fails) for reversed bounds, so it is guarded.
    """
    return F.when(first <= last, F.sequence(first, last)).otherwise(
        F.array().cast("array<long>")
    )


def point_bins_of_grids(
    df: DataFrame, grids: Sequence[Grid], lo: Column, hi: Column | None = None, closed: str = "both"
) -> DataFrame:
    """A row of ``df`` for every bin, over several grids, that holds the row's clocks.

    The bin is in the new column ``_bin``, a ``struct<size: long, start: long>``
    (bin length and bin start in epoch seconds), so one aggregation grouped by
    (size, start) counts all grains at once.

    Clocks and index ranges are columns before the rows are exploded: an
    expression inside ``explode`` is computed again wherever it appears.
    """
    timed = df.select("*", lo.alias("_lo"), (lo if hi is None else hi).alias("_hi"))
    ranges = [point_bin_range(g, F.col("_lo"), F.col("_hi"), closed=closed) for g in grids]
    bounds = [c.alias(f"_{end}_{n}") for n, r in enumerate(ranges) for end, c in zip(("first", "last"), r)]
    bins = [
        F.struct(
            F.lit(g.step).cast("long").alias("size"),
            F.lit(g.origin).cast("long").alias("origin"),
            bin_indexes(F.col(f"_first_{n}"), F.col(f"_last_{n}")).alias("indexes"),
        )
        for n, g in enumerate(grids)
    ]
    by_grid = timed.select(*df.columns, *bounds).select(*df.columns, F.explode(F.array(*bins)).alias("_grid"))
    exploded = by_grid.select(*df.columns, "_grid", F.explode("_grid.indexes").alias("_index"))
    start = F.col("_grid.origin") + F.col("_index") * F.col("_grid.size")
    return exploded.select(*df.columns, F.struct(F.col("_grid.size").alias("size"), start.alias("start")).alias("_bin"))
