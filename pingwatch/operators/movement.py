"""How vehicles move between reports.

Only reports with a vehicle, a time and a usable position count: coordinates
present, in range and not (0, 0). A time at which a vehicle's reports
contradict each other is left out; re-sent copies count once.

Copies collapse before the first shuffle, and histories are cut into hours
(see :mod:`pingwatch.operators.intervals`), so a placeholder vehicle code
with a third of all reports spreads over its hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct
from pingwatch.operators.intervals import BUCKET_SECONDS, with_previous

EARTH_RADIUS_KM = 6371.0
LONGEST_STEP = 300
LEAST_KM = 0.1
HIGHEST_SPEED = 140.0
MINUTE = 60_000_000  # microseconds
CONTRADICTIONS = ("zero_but_moved", "speed_but_still", "impossible_moves")


def usable_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether both coordinates are present, in range (NaN is not) and not (0, 0)."""
    la, lo = F.col(lat), F.col(lon)
    in_range = (F.abs(la) <= F.lit(90.0)) & (F.abs(lo) <= F.lit(180.0))
    return F.coalesce(in_range & ~((la == F.lit(0.0)) & (lo == F.lit(0.0))), F.lit(False))


def distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half_lat, half_lon = F.radians(to_lat - lat) / 2, F.radians(to_lon - lon) / 2
    chord = F.pow(F.sin(half_lat), F.lit(2.0)) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.pow(
        F.sin(half_lon), F.lit(2.0)
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def settled_reports(pings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``bus_id, updated_at, *columns``: one row per vehicle and time whose usable reports agree in ``columns``.

    NULL and NaN are values like any other.
    """
    usable = pings.where(F.col("bus_id").isNotNull() & F.col("updated_at").isNotNull() & usable_position())
    # Plain minima and maxima keep this a hash aggregation, which structs would not.
    spread = usable.groupBy("bus_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[f(c).alias(f"{name}{c}") for c in columns for f, name in ((F.min, ""), (F.max, "_most_"), (F.count, "_known_"))],
    )
    agree = [F.col(c).eqNullSafe(F.col(f"_most_{c}")) & F.col(f"_known_{c}").isin(F.lit(0), F.col("_rows")) for c in columns]
    return spread.where(reduce(and_, agree)).select("bus_id", "updated_at", *columns)


def _elapsed() -> Column:
    """Microseconds since the vehicle's previous report; NULL for its first."""
    return F.unix_micros("updated_at") - F.unix_micros("prev_time")


def vehicle_moves(
    pings: DataFrame,
    longest_step: float = LONGEST_STEP,
    least_km: float = LEAST_KM,
    highest_speed: float = HIGHEST_SPEED,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """``bus_id, from_time, to_time, kinds`` per pair of consecutive reports at most ``longest_step`` seconds apart.

    ``kinds`` lists how the reported speeds contradict the movement:
    ``zero_but_moved`` (speed 0 at both ends, over ``least_km`` apart),
    ``speed_but_still`` (speed above 0 at both ends, same position) and
    ``impossible_moves`` (faster than ``highest_speed`` km/h).
    """
    state = ["lat", "lon", "bus_speed"]
    steps = with_previous(settled_reports(pings, state), state, bucket_seconds).where(
        _elapsed() <= F.lit(int(longest_step * 1_000_000))
    )
    speed, before = F.col("bus_speed"), F.col("prev_bus_speed")
    km = distance_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    still = (F.col("lat") == F.col("prev_lat")) & (F.col("lon") == F.col("prev_lon"))
    tests = (
        (speed == 0) & (before == 0) & (km > F.lit(float(least_km))),
        (speed > 0) & (before > 0) & still,
        km / (_elapsed() / F.lit(3_600_000_000.0)) > F.lit(float(highest_speed)),
    )
    kinds = F.array_compact(F.array(*[F.when(test, F.lit(kind)) for kind, test in zip(CONTRADICTIONS, tests)]))
    return steps.select("bus_id", F.col("prev_time").alias("from_time"), F.col("updated_at").alias("to_time"), kinds.alias("kinds"))


def speed_movement_by_bus(moves: DataFrame) -> DataFrame:
    """Per vehicle with a move: moves, how many contradict their speeds in each way, and the share that do in any."""
    counted = moves.groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("moves"),
        *[F.count_if(F.array_contains("kinds", kind)).alias(kind) for kind in CONTRADICTIONS],
        F.count_if(F.size("kinds") > 0).alias("_any"),
    )
    return counted.select("bus_id", "moves", *CONTRADICTIONS, pct("_any", "moves").alias("percent_contradictory"))


def positions_by_minute(pings: DataFrame, longest_step: float = LONGEST_STEP, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``bus_id, minute, lat, lon``: each vehicle's position at every whole minute that its reports cover.

    A report exactly on the minute gives its own position. Between two reports
    at most ``longest_step`` seconds apart, latitude and longitude run linearly
    in time. Longer silences stay open.
    """
    steps = with_previous(settled_reports(pings, ["lat", "lon"]), ["lat", "lon"], bucket_seconds)
    now, before = F.unix_micros("updated_at"), F.unix_micros("prev_time")
    last = now - F.pmod(now, F.lit(MINUTE))
    # From the first minute after the previous report; after a silence, only a report on the minute itself counts.
    first = F.when(_elapsed() <= F.lit(int(longest_step * 1_000_000)), before - F.pmod(before, F.lit(MINUTE)) + F.lit(MINUTE)).otherwise(now)
    on_time = F.when(first <= last, F.sequence(first, last, F.lit(MINUTE).cast("long")))
    placed = steps.withColumn("_at", F.explode(on_time))
    share = (F.col("_at") - before) / _elapsed()

    def position(c: str) -> Column:
        between = F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share
        return F.when(F.col("_at") == now, F.col(c)).otherwise(between).alias(c)

    return placed.select("bus_id", F.timestamp_micros("_at").alias("minute"), position("lat"), position("lon"))
