"""Streaming jobs over operator A's reports, as they arrive.

Every job reads Parquet files landing under one folder, oldest first and a
few files per micro-batch, keeps its state in a checkpoint folder, and writes
to tables under an output folder. ``run_*`` starts the job with an
``availableNow`` trigger (process everything that has landed, then stop) and
returns the job's current result; calling it again with the same folders
after more files land resumes from the checkpoint. For a continuously
running service, start the same queries with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingwatch.operators import gaps, temporal
from pingwatch.operators.scorecards import scorecard_from_counts
from pingwatch.streaming import aggregates as agg
from pingwatch.streaming.dedup import clean_table, start_dedup_sink
from pingwatch.streaming.windows import current_windows, start_line_windows
from pingwatch.streaming.intervals import (
    BUCKET_SECONDS,
    current_alerts,
    current_intervals,
    start_interval_changes,
    tracked_intervals,
)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_zero_speed_by_line(spark: SparkSession, landing: str, schema: StructType, output: str,
                           checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Per-line zero-speed profile over every report received so far."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(agg.start_snapshot(agg.line_speed_counts(stream), output, checkpoint))
    return agg.zero_profile_from_counts(spark.read.parquet(output))


def run_null_speed_by_line(spark: SparkSession, landing: str, schema: StructType, output: str,
                           checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Per-line missing-speed profile over every report received so far."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(agg.start_snapshot(agg.line_speed_counts(stream), output, checkpoint))
    return agg.null_profile_from_counts(spark.read.parquet(output))


def run_speed_domain(spark: SparkSession, landing: str, schema: StructType, output: str,
                     checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Valid and implausibly high speed counts over every report received so far."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(agg.start_snapshot(agg.speed_domain_counts(stream), output, checkpoint))
    return agg.speed_domain_from_counts(spark.read.parquet(output))


def run_duplicate_rate(spark: SparkSession, landing: str, schema: StructType, output: str,
                       checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Share of repeated vehicle-and-timestamp keys over every report received so far."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(agg.start_key_counts(stream, output, checkpoint))
    return agg.duplicate_rate_from_counts(spark.read.parquet(f"{output}/totals"))


def run_dedup_sink(spark: SparkSession, landing: str, schema: StructType, output: str,
                   checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The clean table: the first received copy of every key."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(start_dedup_sink(stream, output, checkpoint))
    return clean_table(spark, schema, output)


def track_intervals(spark: SparkSession, landing: str, schema: StructType, output: str,
                    checkpoint: str, files_per_trigger: int | None = 1, bucket_seconds: int = BUCKET_SECONDS) -> None:
    """Bring the interval tables under ``output`` up to date with every landed file."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(start_interval_changes(stream, output, checkpoint, bucket_seconds=bucket_seconds))


def run_ping_intervals(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Every current interval, late reports placed in time order."""
    track_intervals(spark, landing, schema, output, checkpoint, files_per_trigger)
    return current_intervals(spark, output)


def run_avg_interval_by_bus(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Each bus's current mean reporting interval."""
    track_intervals(spark, landing, schema, output, checkpoint, files_per_trigger)
    return temporal.avg_interval_by_bus(tracked_intervals(spark, output))


def run_gap_metrics_by_bus(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Per-bus silence metrics with thresholds over each bus's whole current history."""
    track_intervals(spark, landing, schema, output, checkpoint, files_per_trigger)
    return gaps.gap_metrics_by_bus(tracked_intervals(spark, output))


def current_bus_scorecard(spark: SparkSession, output: str) -> DataFrame:
    """One row per vehicle seen so far, from the row counts and intervals as they stand under ``output``.

    A vehicle's distinct times are its timed rows less the 0-second intervals
    that its repeated times give.
    """
    counts = agg.current_bus_counts(spark, f"{output}/counts")
    intervals = tracked_intervals(spark, output)
    repeats = intervals.rows.where("repeat").groupBy("bus_id").agg(F.sum("weight").alias("repeats"))
    untimed = F.least(F.col("untimed_rows"), F.lit(1))
    distinct = F.col("total_rows") - F.col("untimed_rows") - F.coalesce("repeats", F.lit(0)) + untimed
    rows = counts.join(repeats, "bus_id", "left").select("bus_id", "total_rows", distinct.alias("distinct_times"), "null_speeds")
    return scorecard_from_counts(rows, intervals)


def run_bus_scorecard(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Every vehicle's current scorecard: duplicates, missing speeds, intervals and silences, late reports included."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(agg.start_bus_counts(stream, f"{output}/counts", f"{checkpoint}/counts"))
    track_intervals(spark, landing, schema, output, checkpoint, files_per_trigger)
    return current_bus_scorecard(spark, output)


def run_silence_alerts(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Silences longer than 30 minutes that still stand after late reports."""
    track_intervals(spark, landing, schema, output, checkpoint, files_per_trigger)
    return current_alerts(spark, output)


def run_line_quality_windows(spark, landing, schema, output, checkpoint, files_per_trigger: int | None = 1) -> DataFrame:
    """Per-line zero and missing speed shares in five-minute windows, late reports dropped."""
    stream = agg.ping_stream(spark, landing, schema, files_per_trigger)
    _await(start_line_windows(stream, output, checkpoint))
    return current_windows(spark, output)
