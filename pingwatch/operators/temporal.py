"""Temporal quality: how often vehicles report and when they fall silent.

All interval figures come from the weighted intervals of
:mod:`pingwatch.operators.intervals`, so every aggregate below sums
``weight`` rather than counting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import epoch_seconds, hhmmss, pct, utc_hour
from pingwatch.operators.intervals import Intervals

# Interval histogram buckets: (label, lowest whole second, highest or None for open-ended).
INTERVAL_BUCKETS = (
    ("0", 0, 0),
    ("1-9", 1, 9),
    ("10-29", 10, 29),
    ("30-59", 30, 59),
    ("60-299", 60, 299),
    ("300-1799", 300, 1799),
    ("1800-3599", 1800, 3599),
    ("3600+", 3600, None),
)


def avg_interval_by_bus(intervals: Intervals) -> DataFrame:
    """Per bus with an interval (NULL pseudo-bus included): ``bus_id, avg_seconds, avg_interval``."""
    agg = intervals.rows.groupBy("bus_id").agg(
        (F.sum(F.col("time_diff") * F.col("weight")).cast("double") / F.sum("weight")).alias("avg_seconds")
    )
    return agg.select("bus_id", "avg_seconds", hhmmss("avg_seconds").alias("avg_interval"))


def avg_interval_overall(intervals: Intervals) -> DataFrame:
    """One row: mean of all intervals pooled (not a mean of bus means), and as ``HH:MM:SS``.

    With no intervals both are NULL.
    """
    agg = intervals.rows.agg(
        F.try_divide(F.sum("time_diff").cast("double"), F.sum("weight")).alias("overall_avg_seconds")
    )
    return agg.select("overall_avg_seconds", hhmmss("overall_avg_seconds").alias("overall_avg"))


def hourly_interval_profile(intervals: Intervals) -> DataFrame:
    """Per UTC hour of the later ping: ``hour_of_day, intervals, avg_seconds, max_seconds``."""
    return (
        intervals.rows.groupBy(utc_hour("updated_at").alias("hour_of_day"))
        .agg(
            F.sum("weight").alias("intervals"),
            (F.sum("time_diff").cast("double") / F.sum("weight")).alias("avg_seconds"),
            F.max("time_diff").alias("max_seconds"),
        )
    )


def interval_histogram(intervals: Intervals, buckets: Sequence = INTERVAL_BUCKETS) -> DataFrame:
    """Intervals per fixed duration bucket, every bucket reported: ``bucket, intervals, percent``.

    One aggregate with a conditional sum per bucket, then unpivoted, so the
    empty buckets appear without a join.
    """
    d = F.col("time_diff")
    sums = []
    for i, (_, lo, hi) in enumerate(buckets):
        cond = d >= F.lit(lo) if hi is None else d.between(F.lit(lo), F.lit(hi))
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("weight"))), F.lit(0)).cast("long").alias(f"_b{i}"))
    agg = intervals.rows.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("_all"), *sums)
    stacked = F.array(
        *[F.struct(F.lit(label).alias("bucket"), F.col(f"_b{i}").alias("intervals")) for i, (label, _, _) in enumerate(buckets)]
    )
    return agg.select("_all", F.inline(stacked)).select(
        "bucket", "intervals", pct("intervals", "_all").alias("percent")
    )


def bus_activity_span(df: DataFrame, entity: str = "bus_id", time: str = "updated_at") -> DataFrame:
    """Per non-NULL bus: first and last report time, timed and untimed reports, span in whole seconds."""
    t = F.col(time)
    agg = (
        df.where(F.col(entity).isNotNull())
        .groupBy(F.col(entity).alias("bus_id"))
        .agg(
            F.min(t).alias("first_seen"),
            F.max(t).alias("last_seen"),
            F.count(t).alias("timed_reports"),
            F.count_if(t.isNull()).alias("untimed_reports"),
        )
    )
    return agg.withColumn("span_seconds", epoch_seconds("last_seen") - epoch_seconds("first_seen"))


def silent_at_end_buses(
    df: DataFrame, entity: str = "bus_id", time: str = "updated_at", min_silence_seconds: int = 3600
) -> DataFrame:
    """Buses whose last report is more than ``min_silence_seconds`` before the feed's last report.

    The feed's end time is a scalar subquery (one global aggregate), so no
    table is joined to the per-bus rows.
    """
    t = F.col(time)
    last = df.where(F.col(entity).isNotNull() & t.isNotNull()).groupBy(F.col(entity).alias("bus_id")).agg(
        F.max(t).alias("last_seen")
    )
    end = df.agg(F.max(t)).scalar()
    silent = (epoch_seconds(end) - epoch_seconds("last_seen")).alias("silent_seconds")
    return last.select("bus_id", "last_seen", silent).where(F.col("silent_seconds") > F.lit(min_silence_seconds))


def late_arrival_profile(
    df: DataFrame,
    by: str = "line_code",
    time: str = "updated_at",
    received: str = "recebido_em",
    late_seconds: float = 600,
) -> DataFrame:
    """Per line: how late timed reports reach the collector.

    ``delay`` is received minus taken time in seconds with microseconds.
    Output: ``line_code, timed_rows, late_rows, percent_late, ahead_rows,
    max_delay_seconds``.
    """
    delay = (F.unix_micros(F.col(received)) - F.unix_micros(F.col(time))).cast("double") / F.lit(1e6)
    agg = (
        df.where(F.col(time).isNotNull())
        .select(F.col(by).alias("line_code"), delay.alias("_delay"))
        .groupBy("line_code")
        .agg(
            F.count(F.lit(1)).alias("timed_rows"),
            F.count_if(F.col("_delay") > F.lit(float(late_seconds))).alias("late_rows"),
            F.count_if(F.col("_delay") < F.lit(0.0)).alias("ahead_rows"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )
    return agg.select(
        "line_code",
        "timed_rows",
        "late_rows",
        pct("late_rows", "timed_rows").alias("percent_late"),
        "ahead_rows",
        "max_delay_seconds",
    )
