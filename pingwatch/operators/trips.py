"""Trips: a vehicle's unbroken runs on one line in one direction.

Reports without a vehicle, line, direction or time neither join nor end a
trip. A vehicle's other reports run by time, then line code, then direction; a
trip starts at the first one, where the line or direction changes, and after a
pause longer than ``longest_pause``.

Copies of a report collapse before the first shuffle. Histories are cut into
hours: each hour knows the last report before it, and trip numbers are running
totals over the hours, so a placeholder vehicle code with a third of all
reports spreads over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import epoch_seconds
from pingwatch.operators.intervals import BUCKET_SECONDS
from pingwatch.operators.large_groups import running_total

PARTS = ("bus_id", "updated_at", "line_code", "line_direction")
LONGEST_PAUSE = 1800


def vehicle_trips(pings: DataFrame, longest_pause: int = LONGEST_PAUSE, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``bus_id, trip_no, line_code, line_direction, start_time, end_time, reports`` per trip.

    ``longest_pause`` is in whole seconds. ``bucket_seconds`` bounds how much of
    one vehicle's history a task sorts and never changes the result.
    """
    reports = pings.dropna(subset=PARTS).groupBy(*PARTS).agg(F.count(F.lit(1)).alias("reports"))
    stops = reports.select(
        "bus_id",
        F.floor(epoch_seconds("updated_at") / F.lit(bucket_seconds)).alias("bucket"),
        F.struct("updated_at", "line_code", "line_direction", "reports").alias("stop"),
    )
    last = stops.groupBy("bus_id", "bucket").agg(F.max("stop").alias("stop"))
    carried = last.select("bus_id", "bucket", F.lag("stop").over(Window.partitionBy("bus_id").orderBy("bucket")).alias("stop"))
    both = stops.withColumn("own", F.lit(True)).union(carried.dropna().withColumn("own", F.lit(False)))

    before = F.lag("stop").over(Window.partitionBy("bus_id", "bucket").orderBy("stop"))
    seen = both.withColumn("before", before).where("own")
    pause = epoch_seconds("stop.updated_at") - epoch_seconds("before.updated_at")
    goes_on = (
        (F.col("stop.line_code") == F.col("before.line_code"))
        & (F.col("stop.line_direction") == F.col("before.line_direction"))
        & (pause <= F.lit(longest_pause))
    )
    starts = seen.select("bus_id", "bucket", "stop", F.when(goes_on, 0).otherwise(1).alias("starts"))
    numbered = running_total(starts, ["bus_id"], "bucket", ["stop"], "starts", "trip_no")
    return (
        numbered.select("bus_id", "trip_no", "stop.*")
        .groupBy("bus_id", "trip_no", "line_code", "line_direction")
        .agg(F.min("updated_at").alias("start_time"), F.max("updated_at").alias("end_time"), F.sum("reports").alias("reports"))
    )
