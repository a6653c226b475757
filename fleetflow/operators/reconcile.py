"""Reconciliation of recomputed event counts with published metrics.

Published metrics arrive in long format (bin start in epoch ms, bin size in
ms, dotted name, count).  The publisher may bin differently, skip bins, repeat
rows or publish conflicting values, so the comparison reports per (bin, name)
whether both sides agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.metrics import metric_name
from fleetflow.functions.time import MS_PER_SECOND, ms_to_seconds, ms_to_timestamp, seconds_to_timestamp

PUBLISHED_COLUMNS = ["time_bin_start", "time_bin_size", "name", "metric_count"]
RECONCILE_COLUMNS = PUBLISHED_COLUMNS + ["qa_count", "is_match"]
JOIN_TYPES = ("inner", "full")
_CAUSES = ("happened", "stored_outside", "on_end_edge", "repeats")


def select_metrics(published: DataFrame, step_seconds: int) -> DataFrame:
    """Published rows of one grain, bin start decoded to a whole-second timestamp.

    Output ``time_bin_start``, ``time_bin_size`` (ms, as given), ``name``,
    ``metric_count`` (NULL kept).  Repeated rows are kept.
    """
    return published.filter(F.col("time_bin_size") == F.lit(step_seconds * MS_PER_SECOND)).select(
        ms_to_timestamp(F.col("time_bin_start")).alias("time_bin_start"),
        "time_bin_size",
        "name",
        F.col("count").alias("metric_count"),
    )


def reconcile(
    counts: DataFrame,
    published: DataFrame,
    how: str = "inner",
    mismatches_only: bool = False,
) -> DataFrame:
    """Compare recomputed counts with published rows on (bin start, exact name).

    ``counts`` has ``qa_time_bin_start``, ``qa_name``, ``qa_count``;
    ``published`` is :func:`select_metrics` output.  With ``how="inner"``
    only pairs present on both sides are kept and ``is_match`` is 1 when the
    counts are equal (0 when the published count is NULL).  With
    ``how="full"`` unmatched rows of either side are kept and two NULLs
    match.  ``mismatches_only`` keeps pairs whose counts are both present and
    differ.  Rows are distinct: identical published rows collapse, conflicting
    ones stay.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    on = (F.col("time_bin_start") == F.col("qa_time_bin_start")) & (
        F.col("name") == F.col("qa_name")
    )
    joined = published.join(counts, on, "inner" if how == "inner" else "full_outer")
    metric, qa = F.col("metric_count"), F.col("qa_count")
    if how == "inner":
        out = joined.select(
            *PUBLISHED_COLUMNS,
            qa,
            F.when(metric == qa, F.lit(1)).otherwise(F.lit(0)).alias("is_match"),
        )
    else:
        out = joined.select(
            F.coalesce(F.col("time_bin_start"), F.col("qa_time_bin_start")).alias("time_bin_start"),
            "time_bin_size",
            F.coalesce(F.col("name"), F.col("qa_name")).alias("name"),
            metric,
            qa,
            F.when(metric.eqNullSafe(qa), F.lit(1)).otherwise(F.lit(0)).alias("is_match"),
        )
    if mismatches_only:
        out = out.filter(metric.isNotNull() & qa.isNotNull() & (metric != qa))
    return out.distinct()


def reconcile_by_grain(counts: DataFrame, published: DataFrame) -> DataFrame:
    """Matched reconciliation rows of several grains in one join.

    ``counts`` is :func:`~fleetflow.operators.counts.event_counts_by_grain`
    output (``time_bin_size`` in seconds); ``published`` is the raw published
    metrics.  Published rows of the counted grains are matched on (grain, bin
    start, exact name); rows are as :func:`reconcile` with ``how="inner"``,
    distinct within each grain.
    """
    qa = counts.select(
        (F.col("time_bin_size") * F.lit(MS_PER_SECOND)).alias("_qa_size_ms"),
        "qa_time_bin_start",
        "qa_name",
        "qa_count",
    )
    decoded = published.select(
        ms_to_timestamp(F.col("time_bin_start")).alias("time_bin_start"),
        "time_bin_size",
        "name",
        F.col("count").alias("metric_count"),
    )
    on = (
        (F.col("time_bin_size") == F.col("_qa_size_ms"))
        & (F.col("time_bin_start") == F.col("qa_time_bin_start"))
        & (F.col("name") == F.col("qa_name"))
    )
    metric, qa_count = F.col("metric_count"), F.col("qa_count")
    return (
        decoded.join(qa, on, "inner")
        .select(
            *PUBLISHED_COLUMNS,
            qa_count,
            F.when(metric == qa_count, F.lit(1)).otherwise(F.lit(0)).alias("is_match"),
        )
        .distinct()
    )


def reconcile_summary(comparison: DataFrame) -> DataFrame:
    """Per metric name, how the published series and the recomputed one agree.

    ``comparison`` is :func:`reconcile` output with ``how="full"``.  Each bin
    counts once: as matching, as differing (including a NULL published count),
    as only published, as only recomputed, or, if it was published with
    different counts, as conflicting.
    """
    bins = comparison.groupBy("name", "time_bin_start").agg(
        (F.count(F.lit(1)) > 1).alias("conflicting"),
        (F.count("time_bin_size") > 0).alias("published"),
        (F.count("qa_count") > 0).alias("recomputed"),
        F.min("is_match").alias("is_match"),
    )
    one = ~F.col("conflicting")
    both = one & F.col("published") & F.col("recomputed")
    return bins.groupBy("name").agg(
        F.count_if(both & (F.col("is_match") == 1)).alias("n_match"),
        F.count_if(both & (F.col("is_match") == 0)).alias("n_mismatch"),
        F.count_if(one & F.col("published") & ~F.col("recomputed")).alias("n_published_only"),
        F.count_if(one & ~F.col("published")).alias("n_recomputed_only"),
        F.count_if(F.col("conflicting")).alias("n_conflicting"),
    )


def audit(counts: DataFrame, published: DataFrame) -> DataFrame:
    """One verdict per bin, grain and metric name that either side reports.

    ``counts`` are recounts by grain (``time_bin_size`` in seconds) and
    ``published`` the raw published rows.  ``n_published`` is the number of
    different published counts, a missing count being one of them; only a
    single one is shown as ``metric_count``.  ``verdict`` is only_recomputed,
    conflict, only_published, match or differ.
    """
    key = ["time_bin_start", "time_bin_size", "name"]
    reported = (
        published.withColumn("time_bin_start", ms_to_timestamp(F.col("time_bin_start")))
        .groupBy(*key)
        .agg(F.count_distinct(F.struct("count")).alias("n_published"), F.max("count").alias("metric_count"))
    )
    recounted = counts.select(
        F.col("qa_time_bin_start").alias("time_bin_start"),
        (F.col("time_bin_size") * F.lit(MS_PER_SECOND)).alias("time_bin_size"),
        F.col("qa_name").alias("name"),
        "qa_count",
    )
    n = F.coalesce("n_published", F.lit(0))
    verdict = (
        F.when(n == 0, "only_recomputed")
        .when(n > 1, "conflict")
        .when(F.col("qa_count").isNull(), "only_published")
        .when(F.col("metric_count") == F.col("qa_count"), "match")
        .otherwise("differ")
    )
    return reported.join(recounted, key, "full").select(
        *key,
        n.alias("n_published"),
        F.when(n == 1, F.col("metric_count")).alias("metric_count"),
        "qa_count",
        verdict.alias("verdict"),
    )


def mismatch_causes(events: DataFrame, published: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Published event counts that differ from the recount, with the events that explain it.

    ``steps`` are the grains in seconds.  Per published row: ``happened``, the
    events of its name in the half-open bin; of those ``stored_outside`` were
    not stored within the closed bin, and ``repeats`` were sent again.
    ``on_end_edge`` events happened exactly when the bin ends.  The recount
    ``qa_count`` is happened - stored_outside + on_end_edge.  Published rows
    without a count, or not on a bin edge, have nothing to explain.

    Repeats are merged first, with the id as key, so all later steps add up
    counts and no busy bin or event type gathers in one task.
    """
    sent = events.groupBy("id", "event_type", "timestamp", "recorded").agg(F.count(F.lit(1)).alias("n"))
    date, stored = ms_to_seconds(F.col("timestamp")), ms_to_seconds(F.col("recorded"))
    sent = sent.where("timestamp is not null").select("event_type", "n", date.alias("date"), stored.alias("stored"))

    def part(start: Column, step: int, at_end: bool) -> Column:
        inside = F.coalesce(F.col("stored").between(start, start + step), F.lit(False))
        none, n = F.lit(0).cast("long"), F.col("n")
        counted = (
            (none, none, F.when(inside, n).otherwise(none), none)
            if at_end
            else (n, F.when(inside, none).otherwise(n), none, n - 1)
        )
        named = (c.alias(name) for c, name in zip(counted, _CAUSES))
        return F.struct(F.lit(step * MS_PER_SECOND).cast("long").alias("size"), start.alias("start"), *named)

    parts = []
    for step in steps:
        since = F.pmod(F.col("date"), F.lit(step))
        parts.append(part(F.col("date") - since, step, at_end=False))
        parts.append(F.when(since == 0, part(F.col("date") - step, step, at_end=True)))
    counted = (
        sent.select(metric_name("events.", F.col("event_type")).alias("qa_name"), F.explode(F.array_compact(F.array(*parts))).alias("p"))
        .groupBy("qa_name", "p.size", "p.start")
        .agg(*(F.sum(f"p.{c}").alias(c) for c in _CAUSES))
    )
    rows = published.where(
        F.col("count").isNotNull()
        & F.col("name").startswith("events.")
        & F.col("time_bin_size").isin([s * MS_PER_SECOND for s in steps])
    )
    # The size is one of the steps here; nullif keeps the remainder defined if the filters are reordered.
    rows = rows.where(F.expr("pmod(time_bin_start, nullif(time_bin_size, 0)) = 0")).distinct()
    on = (
        (F.col("name") == F.col("qa_name"))
        & (F.col("time_bin_size") == F.col("size"))
        & (ms_to_seconds(F.col("time_bin_start")) == F.col("start"))
    )
    joined = rows.join(counted, on, "left").select(
        seconds_to_timestamp(ms_to_seconds(F.col("time_bin_start"))).alias("time_bin_start"),
        "time_bin_size",
        "name",
        F.col("count").alias("metric_count"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in _CAUSES),
    )
    qa_count = F.col("happened") - F.col("stored_outside") + F.col("on_end_edge")
    return joined.select(*PUBLISHED_COLUMNS, qa_count.alias("qa_count"), *_CAUSES).where("metric_count <> qa_count")
