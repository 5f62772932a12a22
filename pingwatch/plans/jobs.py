"""End-to-end jobs: read a feed, measure one quality dimension, store the results.

Each job reads operator A's feed with its declared schema, renames columns by
the role map, runs the operators, writes its outputs and returns the figures
as a ``DataFrame``. A job reads the feed once: its (small) result is stored
first and every written output and the returned figures derive from the
stored copy. Output folders default to
places under the session's output root (see :mod:`pingwatch.session`).
Profiles chain straight into their summaries in one plan; where a job also
stores the profile, the summary is computed from the stored copy, reloaded
with a header check so that a profile of the other kind is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pingwatch.functions.columns import hhmmss
from pingwatch.operators import accuracy, completeness, consistency, gaps
from pingwatch.operators.intervals import interval_moments, weighted_intervals
from pingwatch.plans.feeds import pings
from pingwatch.session import fresh_output, stable_output
from pingwatch.sources.sinks import read_metrics, read_profile, write_metrics, write_profile, write_report


def stored(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once into Parquet at ``path`` and return the stored copy.

    Jobs derive their written outputs and their returned figures from this
    copy, so the feed is read once per job however many outputs it has.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def zero_speed_profile_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-line zero-speed profile, stored as headed CSV (replacing earlier output) and returned as stored."""
    output = output or stable_output(spark, "zero_speed_profile", data_dir)
    write_profile(accuracy.zero_speed_by_line(pings(spark, data_dir)), output)
    return read_profile(spark, output, "zero")


def zero_speed_report_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Summary of lines with zero speeds, from the stored profile, written as a text report."""
    output = output or stable_output(spark, "zero_speed_report", data_dir)
    profile = zero_speed_profile_job(spark, data_dir, f"{output}/profile")
    summary = accuracy.zero_speed_summary(profile)
    write_report(summary, "zero", f"{output}/report")
    return summary


def null_speed_profile_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-line missing-speed profile, stored as headed CSV (replacing earlier output) and returned as stored."""
    output = output or stable_output(spark, "null_speed_profile", data_dir)
    write_profile(completeness.null_speed_by_line(pings(spark, data_dir)), output)
    return read_profile(spark, output, "null")


def null_speed_report_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lines per missing-speed class, from the stored profile, written as a text report."""
    output = output or stable_output(spark, "null_speed_report", data_dir)
    profile = null_speed_profile_job(spark, data_dir, f"{output}/profile")
    summary = completeness.null_speed_summary(completeness.null_speed_class_by_line(profile))
    write_report(summary, "null", f"{output}/report")
    return summary


def duplicate_rate_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Share of repeated vehicle-and-timestamp reports, written as a text report."""
    output = output or stable_output(spark, "duplicate_rate", data_dir)
    summary = stored(completeness.duplicate_rate(pings(spark, data_dir)), f"{output}/figures")
    write_report(summary, "duplicates", f"{output}/report")
    return summary


def speed_domain_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid speeds above 110 and 140 km/h, written as a text report."""
    output = output or stable_output(spark, "speed_domain", data_dir)
    summary = consistency.speed_domain_summary(consistency.valid_speed_pings(pings(spark, data_dir)))
    summary = stored(summary, f"{output}/figures")
    write_report(summary, "domain", f"{output}/report")
    return summary


AVG_INTERVAL_SCHEMA = StructType(
    [StructField("bus_id", StringType(), True), StructField("avg_interval", StringType(), True)]
)


def avg_interval_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean interval per bus and for the fleet.

    Writes ``bus_id, avg_interval`` and the pooled mean as ``HH:MM:SS``, each
    as one headed CSV file replacing earlier output; returns the per-bus
    figures with the numeric mean.
    """
    output = output or stable_output(spark, "avg_interval", data_dir)
    moments = interval_moments(weighted_intervals(pings(spark, data_dir)).rows, ["bus_id"])
    per_bus = stored(
        moments.select(
            "bus_id", "total_intervals", "total_seconds", "avg_seconds", hhmmss("avg_seconds").alias("avg_interval")
        ),
        f"{output}/per_bus_figures",
    )
    write_metrics(per_bus.select("bus_id", "avg_interval"), f"{output}/per_bus", mode="overwrite")
    pooled = per_bus.agg(
        F.try_divide(F.sum("total_seconds").cast("double"), F.sum("total_intervals")).alias("overall_avg_seconds")
    )
    write_metrics(pooled.select(hhmmss("overall_avg_seconds").alias("overall_avg")), f"{output}/overall", mode="overwrite")
    return per_bus.select("bus_id", "avg_seconds", "avg_interval")


GAP_BUS_SCHEMA = StructType(
    [
        StructField("bus_id", StringType(), True),
        StructField("total_intervals", LongType(), True),
        StructField("total_gaps", LongType(), True),
        StructField("total_gap_seconds", LongType(), True),
        StructField("gap_rate", DoubleType(), True),
    ]
)


def gap_rate_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-bus and fleet silence metrics, each written as one headed CSV file that must not exist yet.

    Without ``output`` every run takes a new folder. The per-bus figures are
    returned as stored.
    """
    output = output or fresh_output(spark, "gap_rate")
    per_bus = gaps.gap_metrics_by_bus(weighted_intervals(pings(spark, data_dir)))
    write_metrics(per_bus, f"{output}/per_bus", mode="errorifexists")
    per_bus_stored = read_metrics(spark, f"{output}/per_bus", GAP_BUS_SCHEMA)
    write_metrics(gaps.gap_metrics_global(per_bus_stored), f"{output}/fleet", mode="errorifexists")
    return per_bus_stored
