"""Side-by-side quality figures per line, vehicle, day, city and agency, or feed.

Each scorecard is a cascade of partial aggregations: rows are first reduced
to one row per finest key that a figure needs (for example ``(line, bus)``
for a distinct-vehicle count), then rolled up. Every level combines map-side,
so a hot line or vehicle never gathers its raw rows in one task, and no
``count(distinct)`` expands the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct, ratio, utc_date
from pingwatch.operators.completeness import null_category
from pingwatch.operators.gaps import flagged_intervals, gap_metrics_by_bus
from pingwatch.operators.intervals import Intervals

def line_quality_scorecard(df: DataFrame) -> DataFrame:
    """Per line: rows, vehicles, zero and missing speeds, null category, valid and high speeds.

    Input columns: ``line_code, bus_id, bus_speed``.
    """
    v = F.col("bus_speed")
    valid = v.isNotNull() & (v >= F.lit(0.0))
    per_bus = df.groupBy("line_code", "bus_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v == F.lit(0.0)).alias("zero"),
        F.count_if(v.isNull()).alias("null"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & (v > F.lit(110.0))).alias("a110"),
        F.count_if(valid & (v > F.lit(140.0))).alias("a140"),
    )
    agg = per_bus.groupBy("line_code").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.count("bus_id").alias("vehicles"),
        F.sum("zero").cast("long").alias("zero_rows"),
        F.sum("null").cast("long").alias("null_rows"),
        F.sum("valid").cast("long").alias("valid_speeds"),
        F.sum("a110").cast("long").alias("above_110"),
        F.sum("a140").cast("long").alias("above_140"),
    )
    return agg.select(
        "line_code",
        "total_rows",
        "vehicles",
        "zero_rows",
        "null_rows",
        pct("zero_rows", "total_rows").alias("percent_zero_speed"),
        pct("null_rows", "total_rows").alias("percent_null_speed"),
        null_category(pct("null_rows", "total_rows")).alias("null_category"),
        "valid_speeds",
        "above_110",
        "above_140",
    )


def daily_line_quality(df: DataFrame) -> DataFrame:
    """Per line and UTC report date (NULL time is its own date): zero and missing speed shares."""
    v = F.col("bus_speed")
    agg = df.groupBy("line_code", utc_date("updated_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(v == F.lit(0.0)).alias("zero_rows"),
        F.count_if(v.isNull()).alias("null_rows"),
    )
    return agg.select(
        "line_code",
        "report_date",
        "total_rows",
        "zero_rows",
        "null_rows",
        pct("zero_rows", "total_rows").alias("percent_zero_speed"),
        pct("null_rows", "total_rows").alias("percent_null_speed"),
    )


def quality_by_group(df: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: rows, vehicles, missing and zero speed shares, duplicate share.

    Duplicates are surplus copies of ``(bus_id, updated_at)`` keys within the
    group, NULL equal to NULL. Three partial aggregations: per key, per
    vehicle, per group.
    """
    v = F.col("bus_speed")
    per_key = df.groupBy(*groups, "bus_id", "updated_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null"),
        F.count_if(v == F.lit(0.0)).alias("zero"),
    )
    per_bus = per_key.groupBy(*groups, "bus_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("null").alias("null"),
        F.sum("zero").alias("zero"),
    )
    agg = per_bus.groupBy(*groups).agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.count("bus_id").alias("vehicles"),
        F.sum("keys").cast("long").alias("_keys"),
        F.sum("null").cast("long").alias("_null"),
        F.sum("zero").cast("long").alias("_zero"),
    )
    return agg.select(
        *groups,
        "total_rows",
        "vehicles",
        pct("_null", "total_rows").alias("percent_null_speed"),
        pct("_zero", "total_rows").alias("percent_zero_speed"),
        pct(F.col("total_rows") - F.col("_keys"), "total_rows").alias("percent_duplicates"),
    )


def bus_quality_scorecard(df: DataFrame, intervals: Intervals, k: float = 3.0) -> DataFrame:
    """Per non-NULL vehicle: duplicates, missing speeds, mean interval and silences side by side.

    ``duplicate_rows`` is rows minus distinct times, a NULL time counting as
    one value. Interval figures are NULL-free counts (0 without intervals)
    except the mean and the rate, which are NULL then.
    """
    per_key = (
        df.where(F.col("bus_id").isNotNull())
        .groupBy("bus_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bus_speed").isNull()).alias("null"))
    )
    rows = per_key.groupBy("bus_id").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.sum("null").cast("long").alias("null_speeds"),
    )
    return scorecard_from_counts(rows, intervals, k)


def scorecard_from_counts(rows: DataFrame, intervals: Intervals, k: float = 3.0) -> DataFrame:
    """The vehicle scorecard from ``bus_id, total_rows, distinct_times, null_speeds`` and the intervals."""
    flagged = flagged_intervals(intervals, k)
    seconds = F.col("time_diff") * F.col("weight")
    per_bus = flagged.groupBy("bus_id").agg(
        F.sum("weight").alias("total_intervals"),
        F.sum(seconds).alias("_seconds"),
        F.sum(F.col("is_gap") * F.col("weight")).alias("total_gaps"),
        F.sum(F.when(F.col("is_gap") == 1, seconds).otherwise(F.lit(0))).alias("total_gap_seconds"),
    )
    gaps = per_bus.select(
        "bus_id",
        "total_intervals",
        "total_gaps",
        "total_gap_seconds",
        ratio("total_gaps", "total_intervals").alias("gap_rate"),
        (F.col("_seconds").cast("double") / F.col("total_intervals")).alias("avg_seconds"),
    )
    joined = rows.join(gaps, "bus_id", "left")
    return joined.select(
        "bus_id",
        "total_rows",
        (F.col("total_rows") - F.col("distinct_times")).alias("duplicate_rows"),
        pct("null_speeds", "total_rows").alias("percent_null_speed"),
        F.coalesce("total_intervals", F.lit(0)).cast("long").alias("total_intervals"),
        F.col("avg_seconds").alias("avg_interval_seconds"),
        F.coalesce("total_gaps", F.lit(0)).cast("long").alias("total_gaps"),
        F.coalesce("total_gap_seconds", F.lit(0)).cast("long").alias("total_gap_seconds"),
        "gap_rate",
    )


def feed_headline(df: DataFrame, intervals: Intervals, feed: str, k: float = 3.0) -> DataFrame:
    """One row of headline figures for a feed mapped to roles, for comparing feeds side by side."""
    v = F.col("bus_speed")
    valid = v.isNotNull() & (v >= F.lit(0.0))
    per_key = df.groupBy("bus_id", "updated_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null"),
        F.count_if(v == F.lit(0.0)).alias("zero"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & (v > F.lit(110.0))).alias("a110"),
    )
    rows = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("_keys"),
        F.coalesce(F.sum("null"), F.lit(0)).alias("_null"),
        F.coalesce(F.sum("zero"), F.lit(0)).alias("_zero"),
        F.coalesce(F.sum("valid"), F.lit(0)).alias("_valid"),
        F.coalesce(F.sum("a110"), F.lit(0)).alias("_a110"),
    )
    fleet = gap_metrics_by_bus(intervals, k).agg(
        F.struct(
            F.coalesce(F.sum("total_intervals"), F.lit(0)).cast("long").alias("intervals"),
            F.sum("total_gaps").cast("long").alias("gaps"),
        )
    ).scalar()
    return rows.select(
        F.lit(feed).alias("feed"),
        "total_rows",
        pct("_null", "total_rows").alias("percent_null_speed"),
        pct("_zero", "total_rows").alias("percent_zero_speed"),
        pct(F.col("total_rows") - F.col("_keys"), "total_rows").alias("percent_duplicates"),
        pct("_a110", "_valid").alias("percent_above_110"),
        fleet.getField("intervals").alias("total_intervals"),
        fleet.getField("gaps").alias("total_gaps"),
        F.try_divide(fleet.getField("gaps").cast("double"), fleet.getField("intervals")).alias("gap_rate"),
    )
