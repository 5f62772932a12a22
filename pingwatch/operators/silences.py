"""Silence analyses built on the gap flags: where, when and how long vehicles go quiet."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import epoch_seconds, ratio, utc_date
from pingwatch.operators.gaps import (
    GAP_MULTIPLIER,
    _thresholds_by_bucket,
    flagged_intervals,
    gap_metrics_by_bus,
    gap_thresholds,
    gap_totals,
    multi_flagged_intervals,
)
from pingwatch.operators.intervals import Intervals

SWEEP_MULTIPLIERS = (2.0, 2.5, 3.0, 4.0, 5.0)


def daily_gap_metrics(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Fleet silence figures per UTC date of each interval's later ping.

    Thresholds come from each bus's whole history; a gap across midnight
    counts in full on the date it ends.
    """
    flagged = flagged_intervals(intervals, k).withColumn("report_date", utc_date("updated_at"))
    return gap_totals(flagged, ["report_date"])


def gap_metrics_by_line(intervals: Intervals, timed_rows_by_line: DataFrame, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Silence figures per line, each interval charged to the line of the ping that ends it.

    ``intervals`` must carry the line as ``label`` (the first copy's line
    when a bus has several pings at one time, lines ordered NULL first).
    Steps between distinct times are charged to that first copy's line; each
    further copy adds a 0-second interval on its own line. So a line's
    0-second repeats are its timed rows of non-NULL buses minus the distinct
    keys whose first copy is on it: ``timed_rows_by_line`` gives
    ``line_code, timed_rows`` and the key counts come from ``intervals.keys``.
    """
    flagged = flagged_intervals(intervals, k).where(~F.col("repeat"))
    steps = flagged.groupBy(F.col("label").alias("line_code")).agg(
        F.count(F.lit(1)).alias("_steps"),
        F.sum("is_gap").cast("long").alias("total_gaps"),
        F.sum(F.when(F.col("is_gap") == 1, F.col("time_diff")).otherwise(F.lit(0))).cast("long").alias(
            "total_gap_seconds"
        ),
    )
    keys = (
        intervals.keys.where(F.col("bus_id").isNotNull())
        .groupBy(F.col("label").alias("_kline"))
        .agg(F.count(F.lit(1)).alias("_keys"))
    )
    rows = timed_rows_by_line.select(F.col("line_code").alias("_rline"), "timed_rows")
    repeats = rows.join(keys, F.col("_rline").eqNullSafe(F.col("_kline")), "full").select(
        F.coalesce("_rline", "_kline").alias("_pline"),
        (F.coalesce("timed_rows", F.lit(0)) - F.coalesce("_keys", F.lit(0))).alias("_repeats"),
    )
    joined = steps.join(repeats, F.col("line_code").eqNullSafe(F.col("_pline")), "full").select(
        F.coalesce("line_code", "_pline").alias("line_code"),
        (F.coalesce("_steps", F.lit(0)) + F.coalesce("_repeats", F.lit(0))).cast("long").alias("total_intervals"),
        F.coalesce("total_gaps", F.lit(0)).cast("long").alias("total_gaps"),
        F.coalesce("total_gap_seconds", F.lit(0)).cast("long").alias("total_gap_seconds"),
    )
    return joined.where(F.col("total_intervals") > 0).withColumn("gap_rate", ratio("total_gaps", "total_intervals"))


def timed_rows_by_line(df: DataFrame) -> DataFrame:
    """``line_code, timed_rows``: pings with a time and a non-NULL bus, per line."""
    return (
        df.where(F.col("bus_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("line_code")
        .agg(F.count(F.lit(1)).alias("timed_rows"))
    )


def gap_threshold_sweep(intervals: Intervals, ks: Sequence[float] = SWEEP_MULTIPLIERS) -> DataFrame:
    """Fleet silence figures for several multipliers, computed in one pass over the intervals."""
    flagged = multi_flagged_intervals(intervals, ks)
    aggs = [F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("_n")]
    for i, _ in enumerate(ks):
        g = F.col(f"is_gap_{i}")
        aggs += [
            F.sum(g).cast("long").alias(f"_g{i}"),
            F.sum(F.when(g == 1, F.col("time_diff")).otherwise(F.lit(0))).cast("long").alias(f"_s{i}"),
        ]
    agg = flagged.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(float(k)).alias("k"),
                F.col(f"_g{i}").alias("total_gaps"),
                F.col(f"_s{i}").alias("total_gap_seconds"),
            )
            for i, k in enumerate(ks)
        ]
    )
    return agg.select("_n", F.inline(stacked)).select(
        "k",
        F.col("_n").alias("total_intervals"),
        "total_gaps",
        "total_gap_seconds",
        ratio("total_gaps", "_n").alias("gap_rate"),
    )


def top_gap_buses(intervals: Intervals, n: int = 20, k: float = GAP_MULTIPLIER) -> DataFrame:
    """The ``n`` buses with the most silent time (ties by bus id), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-n merged on the driver
    side of the shuffle, so only ``n`` rows per task move.
    """
    per_bus = gap_metrics_by_bus(intervals, k).where(F.col("total_gaps") > 0)
    top = per_bus.orderBy(F.col("total_gap_seconds").desc(), F.col("bus_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_gap_seconds").desc(), F.col("bus_id").asc())).cast("int"),
    )
    return ranked.select("rank", "bus_id", "total_gaps", "total_gap_seconds", "gap_rate")


def longest_gaps(intervals: Intervals, n: int = 100, k: float = GAP_MULTIPLIER) -> DataFrame:
    """The ``n`` longest individual silences of the fleet, ranked from 1 (ties by bus, then end time)."""
    gaps = flagged_intervals(intervals, k).where(F.col("is_gap") == 1)
    order = [F.col("time_diff").desc(), F.col("bus_id").asc(), F.col("updated_at").asc()]
    top = gaps.select("bus_id", "prev_time", "updated_at", "time_diff", "gap_threshold").orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bus_id", "prev_time", "updated_at", "time_diff", "gap_threshold")


def gap_segments(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Continuous reporting stretches of each non-NULL bus, cut before every ping that ends a gap.

    The stretch number of a timed key is 1 + the gaps ending at or before
    it: a running sum inside each ``(bus, bucket)`` window partition plus
    the gaps of the bus's earlier buckets (a prefix sum over the small
    per-bucket table). Output: ``bus_id, segment_no, start_time, end_time,
    reports`` (timed pings, repeats included).
    """
    stats = gap_thresholds(intervals, k, include_null_bus=False)
    per_bucket = _thresholds_by_bucket(intervals, stats, ["gap_threshold"])
    keys = intervals.keys.where(F.col("bus_id").isNotNull()).join(per_bucket, ["bus_id", "bucket"], "left")
    ends_gap = F.when(
        F.col("prev_time").isNotNull()
        & ((epoch_seconds("updated_at") - epoch_seconds("prev_time")) > F.col("gap_threshold")),
        F.lit(1),
    ).otherwise(F.lit(0))
    flagged = keys.withColumn("_end", ends_gap)
    within = flagged.withColumn(
        "_run",
        F.sum("_end").over(
            Window.partitionBy("bus_id", "bucket")
            .orderBy("updated_at")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    offsets = (
        flagged.groupBy("bus_id", "bucket")
        .agg(F.sum("_end").alias("_in_bucket"), F.sum("copies").alias("_reports"))
        .where(F.col("_reports") > 0)  # always true; reads what the other branches read, so that they share one scan
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_in_bucket").over(
                    Window.partitionBy("bus_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("bus_id", "bucket", "_offset")
    )
    numbered = within.join(offsets, ["bus_id", "bucket"]).withColumn(
        "segment_no", (F.lit(1) + F.col("_offset") + F.col("_run")).cast("int")
    )
    return numbered.groupBy("bus_id", "segment_no").agg(
        F.min("updated_at").alias("start_time"),
        F.max("updated_at").alias("end_time"),
        F.sum("copies").cast("long").alias("reports"),
    )


ITERATIVE_SCHEMA = (
    "bus_id string, total_intervals long, robust_threshold double, total_gaps long, total_gap_seconds long"
)


def _iterate_histogram(k: float):
    """The per-bus fixed point over one bus's histogram of interval lengths (pandas, exact integer sums)."""

    def fit(hist: pd.DataFrame) -> pd.DataFrame:
        lengths = [int(v) for v in hist["time_diff"]]
        counts = [int(v) for v in hist["n"]]
        threshold, gaps = None, 0
        while True:
            kept = [(d, c) for d, c in zip(lengths, counts) if threshold is None or d <= threshold]
            m = sum(c for _, c in kept)
            if m < 2:
                break
            s = sum(d * c for d, c in kept)
            q = sum(d * d * c for d, c in kept)
            variance = float(m * q - s * s) / (float(m) * float(m - 1))
            new_threshold = float(s) / m + k * math.sqrt(max(variance, 0.0))
            new_gaps = sum(c for d, c in zip(lengths, counts) if d > new_threshold)
            changed = new_gaps != gaps
            threshold, gaps = new_threshold, new_gaps
            if not changed:
                break
        gap_seconds = sum(d * c for d, c in zip(lengths, counts) if threshold is not None and d > threshold)
        return pd.DataFrame(
            {
                "bus_id": [hist["bus_id"].iloc[0]],
                "total_intervals": [sum(counts)],
                "robust_threshold": [threshold],
                "total_gaps": [gaps],
                "total_gap_seconds": [gap_seconds],
            }
        )

    return fit


def iterative_gap_threshold(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """Per-bus threshold that excludes the silences themselves, iterated to a fixed point.

    Start with no gaps. Each round, over the intervals not yet gaps (at
    least two of them), threshold = mean + k * sample stddev and the gaps
    become all intervals strictly above it; a bus stops when its gap set no
    longer changes or fewer than two non-gap intervals remain.

    Spark reduces the intervals to a histogram per ``(bus, interval length)``
    (partial aggregation, so its size is bounded by the distinct lengths of a
    bus, not by its reports); each bus's fixed point is then found in one
    grouped pass over its histogram, with the same exact integer moments as
    :func:`interval_moments`. The rounds end by themselves, since the intervals
    that are no gaps only become fewer. Output: ``bus_id, total_intervals,
    robust_threshold, total_gaps, total_gap_seconds``.
    """
    hist = (
        intervals.rows.where(F.col("bus_id").isNotNull())
        .groupBy("bus_id", "time_diff")
        .agg(F.sum("weight").cast("long").alias("n"))
    )
    return hist.groupBy("bus_id").applyInPandas(_iterate_histogram(float(k)), ITERATIVE_SCHEMA)
