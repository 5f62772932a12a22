"""Jobs that clean the feed, follow its vehicles and watch its quality over time.

Each job reads operator A's feed, writes its tables under ``output`` (by
default a folder of its own below the session's output root) and returns its
main table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwatch.functions.columns import utc_date
from pingwatch.operators import areas, attributes, cleaning, coverage, drift, movement, shared_silences, trips
from pingwatch.operators.intervals import weighted_intervals
from pingwatch.plans.feeds import pings, raw_pings
from pingwatch.plans.jobs import stored
from pingwatch.session import stable_output


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's unbroken runs on one line in one direction."""
    return trips.vehicle_trips(pings(spark, data_dir))


def position_in_city_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's reports that lie outside its usual area."""
    return areas.positions_outside_usual_area(raw_pings(spark, data_dir))


def clean_feed_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One sound report per vehicle and time in ``clean``; every other report with its reason in ``quarantine``."""
    output = output or stable_output(spark, "clean_feed", data_dir)
    split = cleaning.split_feed(raw_pings(spark, data_dir))
    split.held_back.write.mode("overwrite").parquet(f"{output}/quarantine")
    return stored(split.clean, f"{output}/clean")


def line_quality_drift_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily missing and zero speed shares of each line against its previous week; ``alerts`` holds the clear rises."""
    output = output or stable_output(spark, "line_quality_drift", data_dir)
    figures = stored(drift.line_quality_drift(pings(spark, data_dir)), f"{output}/figures")
    figures.where(F.col("has_drifted") == 1).write.mode("overwrite").parquet(f"{output}/alerts")
    return figures


def report_coverage_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many reports each vehicle sent per day and how many more its usual rhythm would have given."""
    output = output or stable_output(spark, "report_coverage", data_dir)
    return stored(coverage.report_coverage(weighted_intervals(pings(spark, data_dir))), f"{output}/coverage")


def attribute_consistency_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Attributes that contradict themselves, per checked pair; ``conflicts`` lists every contradicting value."""
    output = output or stable_output(spark, "attribute_consistency", data_dir)
    values = stored(attributes.attribute_values(raw_pings(spark, data_dir)), f"{output}/values")
    attributes.conflicting_values(values).write.mode("overwrite").parquet(f"{output}/conflicts")
    return stored(attributes.attribute_consistency(values), f"{output}/figures")


def code_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stray spellings of vehicle, line, city and agency codes with the main spelling of each."""
    return attributes.spelling_repairs(raw_pings(spark, data_dir))


def speed_movement_check_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per vehicle, how often its speeds contradict how far it moved; ``contradictions`` lists every such move."""
    output = output or stable_output(spark, "speed_movement", data_dir)
    moves = movement.vehicle_moves(pings(spark, data_dir))
    moves.where(F.size("kinds") > 0).write.mode("overwrite").parquet(f"{output}/contradictions")
    return stored(movement.speed_movement_by_bus(moves), f"{output}/figures")


def positions_by_minute_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One position per vehicle and minute, in a table partitioned by UTC date (``date``)."""
    output = output or stable_output(spark, "positions_by_minute", data_dir)
    positions = movement.positions_by_minute(pings(spark, data_dir))
    # Gathers each date into few files and splits busy dates over several tasks.
    dated = positions.withColumn("date", utc_date("minute")).hint("rebalance", "date")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(output)
    return spark.read.schema(dated.schema).parquet(output).select(*positions.columns)


def shared_silence_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every silence with the share of the other vehicles in service that were silent too."""
    output = output or stable_output(spark, "shared_silences", data_dir)
    feed = pings(spark, data_dir)
    silent = stored(shared_silences.silences(weighted_intervals(feed)), f"{output}/silences")
    spans = stored(shared_silences.service_spans(feed), f"{output}/service")
    return stored(shared_silences.shared_silences(silent, spans), f"{output}/shared")
