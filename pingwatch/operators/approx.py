"""Approximate figures for feeds too large for exact distinct counts or sorts.

All of them aggregate with fixed-size, mergeable sketches, so every task
folds its rows locally and only sketches are shuffled:

* distinct counts use Theta sketches, which are exact while a group has
  fewer distinct values than the sketch's nominal size and within about
  ``1 / sqrt(2^lg)`` relative standard error beyond it;
* quantiles use ``percentile_approx``, which returns one of the input values
  with a rank error of at most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.operators.intervals import Intervals, expand_weights

# Theta sketch size (log2 of nominal entries) for distinct vehicles per line: exact below 16,384.
VEHICLE_SKETCH_LG = 14
QUANTILE_ACCURACY = 10_000
FLEET_LEVELS = (0.5, 0.9, 0.99, 0.999)
BUS_LEVELS = (0.5, 0.9, 0.99)
SPEED_LEVELS = (0.5, 0.95)


def approx_distinct_buses_by_line(df: DataFrame, lg_entries: int = VEHICLE_SKETCH_LG) -> DataFrame:
    """Per line: exact ``total_rows`` and a sketch estimate of distinct non-NULL vehicles."""
    vehicle = F.concat(F.lit("v"), "bus_id")  # sketches skip empty strings
    return df.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(vehicle, lg_entries)), F.lit(0))
        .cast("long")
        .alias("vehicles_estimate"),
    )


def _unweighted(intervals: Intervals, keep_null_bus: bool = True) -> DataFrame:
    rows = intervals.rows if keep_null_bus else intervals.rows.where(F.col("bus_id").isNotNull())
    return expand_weights(rows.select("bus_id", "time_diff", "weight"))


def approx_interval_quantiles_by_bus(
    intervals: Intervals, levels: Sequence[float] = BUS_LEVELS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per non-NULL bus: exact interval count and approximate quantiles (``p50_seconds`` ...)."""
    rows = _unweighted(intervals, keep_null_bus=False)
    q = F.percentile_approx("time_diff", list(levels), accuracy)
    agg = rows.groupBy("bus_id").agg(F.count(F.lit(1)).alias("total_intervals"), q.alias("_q"))
    names = [f"p{int(round(level * 100))}_seconds" for level in levels]
    return agg.select(
        "bus_id", "total_intervals", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def approx_fleet_interval_quantiles(
    intervals: Intervals, levels: Sequence[float] = FLEET_LEVELS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per level: the approximate quantile of all intervals pooled (NULL bus included)."""
    rows = _unweighted(intervals)
    agg = rows.agg(F.percentile_approx("time_diff", list(levels), accuracy).alias("_q"))
    stacked = F.array(
        *[F.struct(F.lit(float(x)).alias("level"), F.col("_q")[i].alias("v")) for i, x in enumerate(levels)]
    )
    out = agg.select(F.inline(stacked))
    return out.select(F.col("level").cast("double"), F.col("v").cast("long").alias("interval_seconds"))


def approx_speed_quantiles_by_line(
    df: DataFrame, levels: Sequence[float] = SPEED_LEVELS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per line with a valid speed (present, not NaN, not negative): count and approximate quantiles."""
    v = F.col("bus_speed")
    valid = df.where(v.isNotNull() & ~F.isnan(v) & (v >= F.lit(0.0)))
    agg = valid.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("valid_speeds"), F.percentile_approx(v, list(levels), accuracy).alias("_q")
    )
    names = [f"p{int(round(level * 100))}_speed" for level in levels]
    return agg.select(
        "line_code", "valid_speeds", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
