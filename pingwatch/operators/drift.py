"""Days on which a line's missing or zero speeds rose clearly above its previous days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct, utc_date

BASELINE_DAYS = 7
DRIFT_Z = 3.0


def _rise(hits: str, rows: str, base_hits: str, base_rows: str) -> Column:
    """The z value of a two-proportion test; 0.0 if all rows or none are hits."""
    hit, n, base, m = F.col(hits), F.col(rows), F.col(base_hits), F.col(base_rows)
    pooled = (hit + base) / (n + m)
    z = (hit / n - base / m) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return F.when((hit + base == 0) | (hit + base == n + m), F.lit(0.0)).otherwise(z)


def line_quality_drift(pings: DataFrame, days: int = BASELINE_DAYS, limit: float = DRIFT_Z) -> DataFrame:
    """Per line and UTC date with reports on any of the ``days`` calendar days before it: both shares and their rise.

    The feed is reduced to one row per line and day with partial aggregation;
    the baseline is a range of days over those rows. NULL is a line of its own;
    reports without a time are left out. Only a rise beyond ``limit`` is drift.
    """
    speed = F.col("bus_speed")
    daily = (
        pings.where(F.col("updated_at").isNotNull())
        .groupBy("line_code", utc_date("updated_at").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(speed.isNull()).alias("nulls"),
            F.count_if(speed == 0).alias("zeros"),
        )
    )
    before = Window.partitionBy("line_code").orderBy(F.unix_date("report_date")).rangeBetween(-days, -1)
    compared = daily.select(
        "*",
        F.sum("total_rows").over(before).alias("baseline_rows"),
        F.sum("nulls").over(before).alias("base_nulls"),
        F.sum("zeros").over(before).alias("base_zeros"),
    ).where(F.col("baseline_rows").isNotNull())
    figures = compared.select(
        "line_code",
        "report_date",
        "total_rows",
        "baseline_rows",
        pct("nulls", "total_rows").alias("percent_null_speed"),
        pct("base_nulls", "baseline_rows").alias("baseline_percent_null"),
        _rise("nulls", "total_rows", "base_nulls", "baseline_rows").alias("null_z"),
        pct("zeros", "total_rows").alias("percent_zero_speed"),
        pct("base_zeros", "baseline_rows").alias("baseline_percent_zero"),
        _rise("zeros", "total_rows", "base_zeros", "baseline_rows").alias("zero_z"),
    )
    drifted = (F.col("null_z") > limit) | (F.col("zero_z") > limit)
    return figures.withColumn("has_drifted", drifted.cast("int"))
