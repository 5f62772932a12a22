"""Reports that vehicles should have sent but that never came.

A vehicle's typical interval is the median of the intervals between its
distinct report times. An interval several times as long stands for missing
reports, unless it is longer than ``off_duty`` seconds. Intervals are first
counted by vehicle, day and length; a vehicle has few different whole-second
lengths a day, so even a placeholder code with a third of all reports leaves
few rows to add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct, utc_date
from pingwatch.operators.intervals import Intervals

OFF_DUTY = 3600


def report_coverage(intervals: Intervals, off_duty: int = OFF_DUTY) -> DataFrame:
    """Per non-NULL vehicle and UTC date: its typical interval, received and missing reports and the share received.

    Repeated times change nothing. Off-duty intervals count for the median only.
    """
    steps = intervals.rows.where(F.col("bus_id").isNotNull() & ~F.col("repeat"))
    counted = steps.groupBy("bus_id", utc_date("updated_at").alias("report_date"), "time_diff").agg(F.sum("weight").alias("n"))
    typical = counted.groupBy("bus_id").agg(
        F.greatest(F.lit(1.0), F.percentile("time_diff", 0.5, F.col("n"))).alias("typical_seconds")
    )
    missing = F.greatest(F.lit(0), F.floor(F.col("time_diff") / F.col("typical_seconds") + 0.5) - 1)
    per_day = (
        counted.where(F.col("time_diff") <= off_duty)
        .join(typical, "bus_id")
        .groupBy("bus_id", "report_date", "typical_seconds")
        .agg(F.sum("n").alias("received_reports"), F.sum(F.col("n") * missing).cast("long").alias("missing_reports"))
    )
    return per_day.withColumn("percent_received", pct("received_reports", F.col("received_reports") + F.col("missing_reports")))
