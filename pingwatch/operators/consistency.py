"""Logical consistency: plausibility of reported speeds.

A speed is valid when present and not negative (0 is valid, -1 is a sensor
error). NaN follows Spark's ordering, in which it is greater than every
number, so it is valid and above every limit. Limits are strict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct

SPEED_LIMITS = (110, 140)
HIGH_SPEED_LIMIT = 140


def _limit_name(limit) -> str:
    return str(int(limit)) if float(limit).is_integer() else str(limit).replace(".", "_")


def valid_speed_pings(df: DataFrame, value: str = "bus_speed", minimum: float = 0) -> DataFrame:
    """Rows whose speed is present and at least ``minimum``; whole and unchanged."""
    v = F.col(value)
    return df.where(v.isNotNull() & (v >= F.lit(float(minimum))))


def speed_domain_summary(
    valid: DataFrame, value: str = "bus_speed", limits: Sequence[float] = SPEED_LIMITS
) -> DataFrame:
    """One row: ``total_valid`` and, per limit L, ``above_L`` and ``percent_above_L``.

    Bands overlap: a speed above the higher limit counts under both.
    """
    v = F.col(value)
    agg = valid.agg(
        F.count(F.lit(1)).alias("total_valid"),
        *[F.count_if(v > F.lit(float(limit))).alias(f"above_{_limit_name(limit)}") for limit in limits],
    )
    cols = [F.col("total_valid")]
    for limit in limits:
        name = _limit_name(limit)
        cols += [F.col(f"above_{name}"), pct(f"above_{name}", "total_valid").alias(f"percent_above_{name}")]
    return agg.select(*cols)


def high_speed_pings(df: DataFrame, value: str = "bus_speed", limit: float = HIGH_SPEED_LIMIT) -> DataFrame:
    """Rows whose speed is strictly above ``limit`` (NaN included), whole and unchanged."""
    return df.where(F.col(value) > F.lit(float(limit)))


def speed_band_counts(
    df: DataFrame, value: str = "bus_speed", width: int = 10, top: int = 200
) -> DataFrame:
    """Valid speeds in bands of ``width`` km/h; speeds of ``top`` or more and NaN share the last band.

    Every band from 0 to ``top`` is reported, empty ones included: the band
    list is a fixed 21-row table joined to the aggregated counts.
    """
    v = F.col(value)
    band = F.when(F.isnan(v) | (v >= F.lit(float(top))), F.lit(top)).otherwise(
        (F.floor(v / F.lit(float(width))) * F.lit(width)).cast("int")
    )
    counts = (
        valid_speed_pings(df, value)
        .groupBy(band.cast("int").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("speeds"))
    )
    spark = df.sparkSession
    bands = spark.range(0, top + width, width).select(F.col("id").cast("int").alias("band_start"))
    joined = bands.join(F.broadcast(counts), "band_start", "left").select(
        "band_start", F.coalesce("speeds", F.lit(0)).cast("long").alias("speeds")
    )
    total = F.sum("speeds").over(Window.partitionBy())
    return joined.select("band_start", "speeds", pct("speeds", total).alias("percent"))


def position_quality_by_line(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Per line: reports with a missing position, at (0, 0), or outside valid coordinates.

    ``out_of_range`` counts positions with ``|lat| > 90`` or ``|lon| > 180`` (NaN
    included, as above every number). Shares are over all the line's reports.
    """
    la, lo = F.col(lat), F.col(lon)
    present = la.isNotNull() & lo.isNotNull()
    agg = df.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~present).alias("missing_position"),
        F.count_if(present & (la == F.lit(0.0)) & (lo == F.lit(0.0))).alias("zero_position"),
        F.count_if(present & ((F.abs(la) > F.lit(90.0)) | (F.abs(lo) > F.lit(180.0)))).alias("out_of_range"),
    )
    return agg.select(
        "line_code",
        "total_rows",
        "missing_position",
        "zero_position",
        "out_of_range",
        pct("missing_position", "total_rows").alias("percent_missing_position"),
        pct("zero_position", "total_rows").alias("percent_zero_position"),
        pct("out_of_range", "total_rows").alias("percent_out_of_range"),
    )
