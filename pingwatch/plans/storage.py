"""Store-and-reload jobs for the profile, metrics and report sinks.

Each writes a result of operator A's feed to a new folder under the session's
output root and returns what a reader gets back, so a caller (or a test)
sees exactly what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwatch.operators import accuracy, completeness, consistency, gaps, temporal
from pingwatch.operators.intervals import weighted_intervals
from pingwatch.plans.feeds import pings
from pingwatch.plans.jobs import AVG_INTERVAL_SCHEMA, GAP_BUS_SCHEMA, null_speed_profile_job, zero_speed_profile_job
from pingwatch.session import fresh_output, stable_output
from pingwatch.sources.sinks import profile_kind, read_metrics, read_profile, write_metrics, write_profile, write_report


def stored_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing-speed profile written as multi-part headed CSV and reloaded as a ``null`` profile."""
    path = fresh_output(spark, "null_profile")
    write_profile(completeness.null_speed_by_line(pings(spark, data_dir)), path)
    return read_profile(spark, path, "null")


def stored_zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-speed profile written as headed CSV and reloaded as a ``zero`` profile."""
    path = fresh_output(spark, "zero_profile")
    write_profile(accuracy.zero_speed_by_line(pings(spark, data_dir)), path)
    return read_profile(spark, path, "zero")


def overwritten_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bus ``HH:MM:SS`` means written twice to one folder in overwrite mode, then reloaded."""
    path = fresh_output(spark, "interval_metrics")
    per_bus = temporal.avg_interval_by_bus(weighted_intervals(pings(spark, data_dir))).select("bus_id", "avg_interval")
    write_metrics(per_bus, path, mode="overwrite")
    write_metrics(per_bus, path, mode="overwrite")
    return read_metrics(spark, path, AVG_INTERVAL_SCHEMA)


def new_gap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bus gap metrics written once to a folder that must not exist yet, then reloaded."""
    path = fresh_output(spark, "gap_metrics")
    write_metrics(gaps.gap_metrics_by_bus(weighted_intervals(pings(spark, data_dir))), path, mode="errorifexists")
    return read_metrics(spark, path, GAP_BUS_SCHEMA)


def stored_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed-domain text report, written and read back line by line (``value``)."""
    path = fresh_output(spark, "domain_report")
    summary = consistency.speed_domain_summary(consistency.valid_speed_pings(pings(spark, data_dir)))
    write_report(summary, "domain", path)
    return spark.read.text(path)


def summarised_profiles(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``profile, metric, value`` of each stored profile in ``paths``, without reading any feed.

    The header tells a zero-speed from a missing-speed profile; any other
    table raises :class:`~pingwatch.sources.sinks.ProfileKindError`.
    """
    parts = []
    for path in paths:
        kind = profile_kind(spark, path)
        profile = read_profile(spark, path, kind)
        if kind == "zero":
            summary = accuracy.zero_speed_summary(profile)
        else:
            summary = completeness.null_speed_summary(completeness.null_speed_class_by_line(profile))
        metrics = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in summary.columns]
        parts.append(summary.select(F.lit(kind).alias("profile"), F.inline(F.array(*metrics))))
    return reduce(DataFrame.union, parts)


def stored_profile_summary_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store both speed profiles of operator A's feed, then summarise them from storage alone."""
    output = output or stable_output(spark, "stored_profiles", data_dir)
    zero_speed_profile_job(spark, data_dir, f"{output}/zero")
    null_speed_profile_job(spark, data_dir, f"{output}/null")
    return summarised_profiles(spark, [f"{output}/null", f"{output}/zero"])
