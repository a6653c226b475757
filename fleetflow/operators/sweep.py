"""Running coverage over grid bins, the building block of the interval metrics.

An interval that spans many bins touches its first and last bin partially and
every bin in between fully.  Rather than emitting a row per (interval, bin),
each interval emits its two partial contributions plus a +1 at the first
fully-covered bin and a -1 after the last one.  After aggregating by (key,
bin), a running sum of the deltas per key gives how many intervals fully cover
each bin.  Work grows with the number of intervals, and the running sum runs
over at most one row per key and bin, so no task holds more than one grid's
worth of rows per key, however large the fleet or busy a vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expand_coverage(
    agg: DataFrame,
    keys: list[str],
    bin_col: str,
    point_col: str,
    delta_col: str,
    full_value: int,
    value_name: str,
) -> DataFrame:
    """Turn per-bin point values and coverage deltas into a value per bin.

    ``agg`` holds one row per (keys, bin) with ``point_col`` (value added to
    that bin only) and ``delta_col`` (change in the number of intervals fully
    covering this and later bins).  The value of bin ``b`` is
    ``cover(b) * full_value + point(b)``; bins between rows inherit the
    coverage of the row before them.  Rows with a value of 0 are dropped.
    """
    order = Window.partitionBy(*keys).orderBy(bin_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = agg.withColumns(
        {
            "_cover": F.sum(delta_col).over(running),
            "_next_bin": F.lead(bin_col).over(order),
        }
    )
    own, cov = F.col(bin_col), F.col("_cover")
    last_covered = F.coalesce(F.col("_next_bin") - F.lit(1), own)
    bins = F.when(cov > 0, F.sequence(own, last_covered)).otherwise(F.array(own))
    expanded = cover.select(
        *keys,
        F.explode(bins).alias("_b"),
        own.alias("_own"),
        F.col(point_col).alias("_point"),
        cov,
    )
    value = cov * F.lit(full_value) + F.when(F.col("_b") == F.col("_own"), F.col("_point")).otherwise(
        F.lit(0)
    )
    return (
        expanded.select(*keys, F.col("_b").alias(bin_col), value.cast("long").alias(value_name))
        .filter(F.col(value_name) > 0)
    )


def coverage_runs(
    agg: DataFrame, keys: list[str], bin_col: str, point_col: str, delta_col: str, value_name: str
) -> DataFrame:
    """The values of :func:`expand_coverage` for a full value of 1, as runs of bins.

    Output the keys, ``value_name``, and the indexes ``first`` and ``last`` of
    the run's bins.  A bin with a row of its own is a run; the bins up to the
    next row, which all have the same value, are another.
    """
    order = Window.partitionBy(*keys).orderBy(bin_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = agg.withColumns({"_cover": F.sum(delta_col).over(running), "_next_bin": F.lead(bin_col).over(order)})
    own, cov, one = F.col(bin_col), F.col("_cover"), F.lit(1).cast("long")
    runs = struct_rows(
        (cov + F.col(point_col), own, own),
        (cov, own + one, F.col("_next_bin") - one),
        names=(value_name, "first", "last"),
    )
    return cover.select(*keys, F.inline(runs)).where((F.col(value_name) > 0) & (F.col("first") <= F.col("last")))


def struct_rows(*rows: tuple[Column, ...], names: tuple[str, ...]) -> Column:
    """Array of structs with the given field names, one per row tuple."""
    return F.array(*[F.struct(*[c.alias(n) for c, n in zip(row, names)]) for row in rows])
