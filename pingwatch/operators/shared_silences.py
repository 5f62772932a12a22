"""Silences that much of the fleet shares, such as nights and collector outages.

Each silence is judged at its middle second: how many other vehicles were in
service then, and how many of those were silent too. Both are running totals
of starts less ends over the seconds of the feed, so no silence is compared
with another, and the work follows the number of silences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import epoch_seconds, pct
from pingwatch.operators.gaps import GAP_MULTIPLIER, flagged_intervals
from pingwatch.operators.intervals import BUCKET_SECONDS, Intervals
from pingwatch.operators.large_groups import running_total

SHARED_PERCENT = 50.0


def silences(intervals: Intervals, k: float = GAP_MULTIPLIER) -> DataFrame:
    """``bus_id, silent_from, silent_until, silent_seconds`` of every interval unusually long for its vehicle."""
    return flagged_intervals(intervals, k).where(F.col("is_gap") == 1).select(
        "bus_id",
        F.col("prev_time").alias("silent_from"),
        F.col("updated_at").alias("silent_until"),
        F.col("time_diff").alias("silent_seconds"),
    )


def service_spans(pings: DataFrame) -> DataFrame:
    """``bus_id, first_second, last_second`` of every vehicle with a timed report."""
    second = epoch_seconds("updated_at")
    timed = pings.where(F.col("bus_id").isNotNull() & F.col("updated_at").isNotNull())
    return timed.groupBy("bus_id").agg(F.min(second).alias("first_second"), F.max(second).alias("last_second"))


def shared_silences(silent: DataFrame, spans: DataFrame, shared_percent: float = SHARED_PERCENT) -> DataFrame:
    """``silent`` plus ``others_in_service, others_silent, percent_silent, is_shared``.

    A silence is shared if strictly more than ``shared_percent`` of the other
    vehicles in service were silent at its middle. Both inputs are read
    several times, so pass stored tables.
    """
    start, end = epoch_seconds("silent_from"), epoch_seconds("silent_until")
    judged = silent.withColumn("_middle", F.floor((start + end) / F.lit(2)))

    def change(rows: DataFrame, second, in_service: int, silent_now: int) -> DataFrame:
        return rows.select(second.alias("_middle"), F.lit(in_service).alias("in_service"), F.lit(silent_now).alias("silent_now"))

    changes = (
        change(spans, F.col("first_second"), 1, 0)
        .union(change(spans, F.col("last_second"), -1, 0))
        .union(change(silent, start, 0, 1))
        .union(change(silent, end, 0, -1))
        .union(change(judged, F.col("_middle"), 0, 0))
    )
    seconds = changes.groupBy("_middle").agg(F.sum("in_service").alias("in_service"), F.sum("silent_now").alias("silent_now"))
    by_hour = seconds.withColumn("_hour", F.floor(F.col("_middle") / F.lit(BUCKET_SECONDS)))
    serving = running_total(by_hour, [], "_hour", ["_middle"], "in_service", "_serving", "_all_serving")
    both = running_total(serving, [], "_hour", ["_middle"], "silent_now", "_silent", "_all_silent")
    # The silent vehicle itself is in service and silent at that second.
    others = both.select("_middle", (F.col("_serving") - 1).alias("others_in_service"), (F.col("_silent") - 1).alias("others_silent"))
    percent = pct("others_silent", "others_in_service")
    return judged.join(others, "_middle").select(
        *silent.columns,
        "others_in_service",
        "others_silent",
        percent.alias("percent_silent"),
        (percent > F.lit(float(shared_percent))).cast("int").alias("is_shared"),
    )
