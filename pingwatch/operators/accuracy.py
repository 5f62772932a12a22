"""Thematic accuracy: how often a line reports a speed of exactly zero.

A NULL ``line_code`` is a line of its own and codes compare exactly (case,
spaces and leading zeros count). Denominators are all of a line's rows, NULL
and NaN speeds included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct

ZERO_SHARE_THRESHOLD = 40.0


def zero_speed_counts(df: DataFrame, by: str = "line_code", value: str = "bus_speed") -> DataFrame:
    """Per line: ``line_code, total_rows, zero_rows``."""
    return df.groupBy(F.col(by).alias("line_code")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(value) == F.lit(0.0)).alias("zero_rows"),
    )


def zero_speed_by_line(df: DataFrame, by: str = "line_code", value: str = "bus_speed") -> DataFrame:
    """Per line: ``line_code, has_zero_speed`` (0/1, never NULL) and ``percent_zero_speed``."""
    c = zero_speed_counts(df, by, value)
    return c.select(
        "line_code",
        (F.col("zero_rows") > 0).cast("int").alias("has_zero_speed"),
        pct("zero_rows", "total_rows").alias("percent_zero_speed"),
    )


def zero_speed_summary(profile: DataFrame, threshold: float = ZERO_SHARE_THRESHOLD) -> DataFrame:
    """Summary over the lines that have a zero speed, as one row.

    ``avg_percent_zero`` is the unweighted mean of their percentages (NULL if
    there are none); ``lines_over_threshold`` counts those strictly above
    ``threshold``; ``percent_lines_over_threshold`` is that count's share.
    """
    with_zero = profile.where(F.col("has_zero_speed") == 1)
    agg = with_zero.agg(
        F.avg("percent_zero_speed").alias("avg_percent_zero"),
        F.count_if(F.col("percent_zero_speed") > F.lit(float(threshold))).alias("lines_over_threshold"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return agg.select(
        "avg_percent_zero",
        "lines_over_threshold",
        pct("lines_over_threshold", "_lines").alias("percent_lines_over_threshold"),
    )


def lines_over_zero_threshold(
    df: DataFrame, by: str = "line_code", value: str = "bus_speed", threshold: float = ZERO_SHARE_THRESHOLD
) -> DataFrame:
    """Lines whose zero-speed share is strictly above ``threshold``."""
    c = zero_speed_counts(df, by, value).withColumn("percent_zero_speed", pct("zero_rows", "total_rows"))
    return c.where(F.col("percent_zero_speed") > F.lit(float(threshold))).select(
        "line_code", "total_rows", "zero_rows", "percent_zero_speed"
    )
