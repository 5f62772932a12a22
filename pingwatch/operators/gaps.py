"""Silences ("gaps"): reporting intervals unusually long for their bus.

Per non-NULL bus, the threshold is ``mean + k * sample stddev`` of all its
intervals (k = 3 by default); an interval is a gap when strictly longer. With
one interval the deviation, and so the threshold, is NULL and nothing is a
gap. The threshold includes the gaps themselves, so a bus with ten or fewer
intervals can never have one at k = 3 (the largest z-score among n values is
(n - 1) / sqrt(n)).

The NULL pseudo-bus has intervals (see :mod:`pingwatch.operators.intervals`) but no gaps: gap
figures cover non-NULL buses only.

Thresholds are joined back to the intervals through ``(bus_id, bucket)``:
the intervals are already hash-partitioned on that key, so only the small
per-bus statistics table is shuffled, and a heavy bus never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import ratio
from pingwatch.operators.intervals import Intervals, interval_moments

GAP_MULTIPLIER = 3.0


def gap_thresholds(intervals: Intervals, k: float = GAP_MULTIPLIER, include_null_bus: bool = True) -> DataFrame:
    """Per bus: ``bus_id, avg_seconds, stddev_seconds, gap_threshold`` (plus the interval count)."""
    rows = intervals.rows
    if not include_null_bus:
        rows = rows.where(F.col("bus_id").isNotNull())
    m = interval_moments(rows, ["bus_id"])
    return m.select(
        "bus_id",
        "total_intervals",
        "avg_seconds",
        "stddev_seconds",
        (F.col("avg_seconds") + F.lit(float(k)) * F.col("stddev_seconds")).alias("gap_threshold"),
    )


def _thresholds_by_bucket(intervals: Intervals, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The statistics of each non-NULL bus, repeated for every one of its buckets."""
    return intervals.buckets.join(stats, "bus_id").select("bus_id", "bucket", *columns)


def flagged_intervals(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Weighted intervals of non-NULL buses with ``gap_threshold`` and ``is_gap``.

    Output: ``bus_id, bucket, updated_at, prev_time, time_diff, weight,
    repeat, gap_threshold, is_gap``. Repeated-time rows (``repeat``) are
    0-second intervals and are never gaps. Intervals summed up per length have
    no bucket and times; they are few, so their thresholds join by bus.
    """
    rows = intervals.rows.where(F.col("bus_id").isNotNull())
    stats = gap_thresholds(intervals, k, include_null_bus=False)
    if intervals.buckets is None:
        joined = rows.join(stats.select("bus_id", "gap_threshold"), "bus_id")
    else:
        joined = rows.join(_thresholds_by_bucket(intervals, stats, ["gap_threshold"]), ["bus_id", "bucket"])
    return joined.withColumn(
        "is_gap", F.when(F.col("time_diff") > F.col("gap_threshold"), F.lit(1)).otherwise(F.lit(0))
    )


def multi_flagged_intervals(intervals: Intervals, ks: Sequence[float]) -> DataFrame:
    """Like :func:`flagged_intervals` for several multipliers at once: ``is_gap_<i>`` per ``ks[i]``."""
    rows = intervals.rows.where(F.col("bus_id").isNotNull())
    stats = gap_thresholds(intervals, 0.0, include_null_bus=False)
    per_bucket = _thresholds_by_bucket(intervals, stats, ["avg_seconds", "stddev_seconds"])
    joined = rows.join(per_bucket, ["bus_id", "bucket"], "inner")
    flags = [
        F.when(
            F.col("time_diff") > F.col("avg_seconds") + F.lit(float(k)) * F.col("stddev_seconds"), F.lit(1)
        ).otherwise(F.lit(0)).alias(f"is_gap_{i}")
        for i, k in enumerate(ks)
    ]
    return joined.select("*", *flags)


def gap_totals(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``total_intervals, total_gaps, total_gap_seconds, gap_rate`` per group of flagged intervals."""
    agg = flagged.groupBy(*keys).agg(
        F.sum("weight").alias("total_intervals"),
        F.sum(F.col("is_gap") * F.col("weight")).cast("long").alias("total_gaps"),
        F.sum(F.when(F.col("is_gap") == 1, F.col("time_diff") * F.col("weight")).otherwise(F.lit(0))).cast("long").alias(
            "total_gap_seconds"
        ),
    )
    return agg.withColumn("gap_rate", ratio("total_gaps", "total_intervals"))


def gap_metrics_by_bus(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Per non-NULL bus with an interval: intervals, gaps, summed gap length and gap rate (a fraction)."""
    return gap_totals(flagged_intervals(intervals, k), ["bus_id"])


def gap_metrics_global(per_bus: DataFrame) -> DataFrame:
    """Fleet totals from :func:`gap_metrics_by_bus`; the rate is pooled, not a mean of bus rates.

    Always one row; with no intervals it is ``(0, NULL, NULL, NULL)``.
    """
    agg = per_bus.agg(
        F.coalesce(F.sum("total_intervals"), F.lit(0)).cast("long").alias("total_intervals"),
        F.sum("total_gaps").cast("long").alias("total_gaps"),
        F.sum("total_gap_seconds").cast("long").alias("total_gap_seconds"),
    )
    return agg.withColumn("gap_rate", ratio("total_gaps", "total_intervals"))


def fleet_gap_metrics(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Fleet totals straight from the flagged intervals (one global aggregate, no per-bus stage).

    Same row as ``gap_metrics_global(gap_metrics_by_bus(intervals))``.
    """
    flagged = flagged_intervals(intervals, k)
    agg = flagged.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_intervals"),
        F.sum(F.col("is_gap") * F.col("weight")).cast("long").alias("total_gaps"),
        F.sum(F.when(F.col("is_gap") == 1, F.col("time_diff") * F.col("weight")).otherwise(F.lit(0)))
        .cast("long")
        .alias("total_gap_seconds"),
    )
    return agg.withColumn("gap_rate", ratio("total_gaps", "total_intervals"))
