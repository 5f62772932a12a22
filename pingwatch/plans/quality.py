"""Table-level quality queries over a data folder.

Each function takes a ``SparkSession`` and the folder holding the feeds (see
:mod:`pingwatch.plans.feeds`) and returns a lazy ``DataFrame``; nothing is
collected. Operator A's feed is read with its declared schema; queries that
report in role terms map its columns by its role map first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingwatch.operators import accuracy, completeness, consistency, gaps, learned, scorecards, silences, temporal
from pingwatch.operators.approx import (
    approx_distinct_buses_by_line as _approx_distinct,
    approx_fleet_interval_quantiles as _approx_fleet,
    approx_interval_quantiles_by_bus as _approx_by_bus,
    approx_speed_quantiles_by_line as _approx_speed,
)
from pingwatch.operators.intervals import ping_intervals as _ping_intervals
from pingwatch.operators.intervals import expand_weights, weighted_intervals
from pingwatch.plans.feeds import pings, raw_pings
from pingwatch.plans.ingest import mapped_csv_feed
from pingwatch.session import ensure_checkpointing

RAW_KEY = ("id", "atualizado_em")


def _intervals(spark: SparkSession, data_dir: str, label: str | None = None):
    return weighted_intervals(pings(spark, data_dir), label=label)


# Accuracy -----------------------------------------------------------------


def zero_speed_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: whether any speed is exactly zero and zeros' share of all its rows."""
    return accuracy.zero_speed_by_line(pings(spark, data_dir))


def zero_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean zero share over lines with a zero, and how many exceed 40 %."""
    return accuracy.zero_speed_summary(accuracy.zero_speed_by_line(pings(spark, data_dir)))


def lines_over_zero_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose zero-speed share is strictly above 40 %."""
    return accuracy.lines_over_zero_threshold(pings(spark, data_dir))


# Completeness -------------------------------------------------------------


def null_speed_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: whether any speed is missing and missing speeds' share of all its rows."""
    return completeness.null_speed_by_line(pings(spark, data_dir))


def null_speed_class_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: the missing-speed profile and its class (all, no or partly null)."""
    return completeness.null_speed_class_by_line(completeness.null_speed_by_line(pings(spark, data_dir)))


def null_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of lines per missing-speed class."""
    return completeness.null_speed_summary(null_speed_class_by_line(spark, data_dir))


def dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per vehicle and timestamp, whole and unchanged."""
    return completeness.dedup_pings(raw_pings(spark, data_dir), RAW_KEY)


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports that repeat an earlier report's vehicle and timestamp."""
    return completeness.duplicate_rate(pings(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle-and-timestamp key reported more than once, with its distinct versions."""
    return completeness.duplicate_key_groups(raw_pings(spark, data_dir), RAW_KEY)


def completeness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of operator A's feed."""
    return completeness.completeness_by_column(raw_pings(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate rate from an estimated distinct-key count (no shuffle of the rows)."""
    return completeness.approx_duplicate_rate(pings(spark, data_dir))


# Consistency --------------------------------------------------------------


def valid_speed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose speed is present and not negative, whole and unchanged."""
    return consistency.valid_speed_pings(raw_pings(spark, data_dir), value="velocidade")


def speed_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of valid speeds above 110 and above 140 km/h."""
    p = pings(spark, data_dir)
    return consistency.speed_domain_summary(consistency.valid_speed_pings(p))


def high_speed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports faster than 140 km/h (NaN included), for inspection."""
    return consistency.high_speed_pings(raw_pings(spark, data_dir), value="velocidade")


def speed_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid speeds in 10 km/h bands up to a shared band for 200 and above."""
    return consistency.speed_band_counts(pings(spark, data_dir))


def position_quality_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: missing, (0, 0) and out-of-range positions."""
    return consistency.position_quality_by_line(pings(spark, data_dir))


def line_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: reports per direction of travel and their imbalance."""
    return completeness.line_direction_balance(pings(spark, data_dir))


# Temporal -----------------------------------------------------------------


def ping_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole seconds since the same bus's previous report, one row per interval."""
    return _ping_intervals(pings(spark, data_dir))


def avg_interval_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reporting interval per bus, in seconds and as HH:MM:SS."""
    return temporal.avg_interval_by_bus(_intervals(spark, data_dir))


def avg_interval_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide mean of all intervals pooled, in seconds and as HH:MM:SS."""
    return temporal.avg_interval_overall(_intervals(spark, data_dir))


def gap_threshold_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus: mean and sample deviation of its intervals and the silence threshold."""
    return gaps.gap_thresholds(_intervals(spark, data_dir)).drop("total_intervals")


def gap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval of a non-NULL bus with its bus's threshold and a 0/1 silence flag."""
    flagged = gaps.flagged_intervals(_intervals(spark, data_dir))
    rows = flagged.select("bus_id", "updated_at", "prev_time", "time_diff", "gap_threshold", "is_gap", "weight")
    return expand_weights(rows).drop("weight")


def gap_metrics_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus: intervals, silences, their summed length and the silence rate."""
    return gaps.gap_metrics_by_bus(_intervals(spark, data_dir))


def gap_metrics_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet totals of intervals, silences and silence time, with the pooled rate."""
    return gaps.fleet_gap_metrics(_intervals(spark, data_dir))


def gap_metrics_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bus silence figures after dropping repeated vehicle-and-timestamp reports."""
    distinct = completeness.dedup_pings(pings(spark, data_dir).select("bus_id", "updated_at"))
    return gaps.gap_metrics_by_bus(weighted_intervals(distinct, unique=True))


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet silence figures for multipliers 2, 2.5, 3, 4 and 5."""
    return silences.gap_threshold_sweep(_intervals(spark, data_dir))


def daily_gap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet silence figures per UTC day, thresholds from each bus's whole history."""
    return silences.daily_gap_metrics(_intervals(spark, data_dir))


def gap_metrics_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silence figures per line, charging each interval to the line of the report ending it."""
    p = pings(spark, data_dir)
    iv = weighted_intervals(p, label="line_code")
    return silences.gap_metrics_by_line(iv, silences.timed_rows_by_line(p))


def top_gap_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vehicles with the most silent time."""
    return silences.top_gap_buses(_intervals(spark, data_dir))


def longest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 longest single silences of the fleet."""
    return silences.longest_gaps(_intervals(spark, data_dir))


def gap_segments_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's continuous reporting stretches between silences."""
    return silences.gap_segments(_intervals(spark, data_dir))


def iterative_gap_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bus silence threshold recomputed without the silences until it settles."""
    return silences.iterative_gap_threshold(_intervals(spark, data_dir))


def interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet intervals in fixed duration buckets."""
    return temporal.interval_histogram(_intervals(spark, data_dir))


def hourly_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest interval by UTC hour of day."""
    return temporal.hourly_interval_profile(_intervals(spark, data_dir))


def bus_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: first and last report, timed and untimed reports, span in seconds."""
    return temporal.bus_activity_span(pings(spark, data_dir))


def silent_at_end_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles silent for over an hour at the end of the data."""
    return temporal.silent_at_end_buses(pings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: how late reports reach the collector."""
    return temporal.late_arrival_profile(pings(spark, data_dir))


# Approximate --------------------------------------------------------------


def approx_distinct_buses_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per line (exact for small lines)."""
    return _approx_distinct(pings(spark, data_dir))


def approx_interval_quantiles_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile interval per bus."""
    return _approx_by_bus(_intervals(spark, data_dir))


def approx_fleet_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fleet-wide interval quantiles."""
    return _approx_fleet(_intervals(spark, data_dir))


def approx_speed_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of valid speeds per line."""
    return _approx_speed(pings(spark, data_dir))


# Scorecards ---------------------------------------------------------------


def line_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: completeness, accuracy and consistency figures side by side."""
    return scorecards.line_quality_scorecard(pings(spark, data_dir))


def bus_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: duplicates, missing speeds, mean interval and silences side by side."""
    p = pings(spark, data_dir)
    return scorecards.bus_quality_scorecard(p, weighted_intervals(p))


def daily_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero and missing speed shares per line and UTC day."""
    return scorecards.daily_line_quality(pings(spark, data_dir))


def quality_by_city_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures per city and agency."""
    return scorecards.quality_by_group(pings(spark, data_dir), ["cidade", "agencia"])


def cross_feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline quality figures of both operators' feeds, mapped to the common roles.

    Operator B's raw lines feed several aggregations, so they are parsed once
    into a reliable checkpoint (in the shared checkpoint folder) first.
    """
    ensure_checkpointing(spark)
    a = pings(spark, data_dir)
    b = mapped_csv_feed(spark, data_dir).select("bus_id", "bus_speed", "updated_at").checkpoint()
    return scorecards.feed_headline(a, weighted_intervals(a), "a").unionByName(
        scorecards.feed_headline(b, weighted_intervals(b), "b")
    )


def map_columns_to_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator A's feed with its columns renamed to roles by its role map."""
    return pings(spark, data_dir)


# Learned --------------------------------------------------------------------


def learned_reporting_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals unusual for their line and hour, by a robust model learned from the feed."""
    return learned.reporting_anomalies(_intervals(spark, data_dir, label="line_code"))


def learned_speed_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's speed scored against its line-hour model and its previous report's position."""
    return learned.speed_plausibility(pings(spark, data_dir))
