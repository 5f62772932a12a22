"""Data-driven checks: what is usual for a line at an hour, learned from the feed itself.

Both models are robust location/scale estimates (median and median absolute
deviation, MAD) per ``(line, UTC hour)``, fitted with ``percentile_approx``
(mergeable sketches, so fitting is two partial aggregations and never
gathers a group). Scores are robust z-scores ``(x - median) / (1.4826 *
MAD)``; 1.4826 makes the MAD a consistent estimate of a normal standard
deviation. Every group's estimates are averaged with the fleet-wide ones of
that hour, which weigh as much as ``prior_rows`` observations: small groups
lean on the fleet, large ones on themselves, without a jump between. Every
scale has a floor so that a perfectly regular group still scores departures.

* Reporting rhythm: the model is fitted on ``log1p(interval seconds)`` of
  every interval charged to the line of its later report; an interval is
  anomalous when its robust z-score exceeds ``z`` in either direction (a
  silence, or a burst of reports far denser than usual).
* Speed plausibility: a report's speed is scored against its line-hour model
  and against the speed implied by the distance and time from the bus's
  previous distinct report time (copies at one time share their mean
  position). Neighbours are taken over distinct keys, cut into hours as for
  intervals, so no window partition holds a flood of copies or a whole
  history. The plausibility is ``exp(-s^2 / 2)`` for the larger of the two
  scores ``s``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import utc_hour
from pingwatch.operators.intervals import BUCKET_SECONDS, Intervals, expand_weights, with_previous
from pingwatch.session import ensure_checkpointing

MAD_SCALE = 1.4826
ANOMALY_Z = 3.5
# How many observations the fleet-wide model of an hour counts for in each line's model.
PRIOR_ROWS = 30
# Most (line, hour) models that are broadcast, some 100 MB; more are joined by shuffle.
BROADCAST_MODELS = 1_000_000
# Smallest scale a model may have, so that a perfectly regular group still scores departures:
# 0.1 in log-seconds (about 10 %) for intervals, 2 km/h for speeds.
MIN_INTERVAL_SCALE = 0.1
MIN_SPEED_SCALE = 2.0
EARTH_RADIUS_KM = 6371.0088


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` with NULL equal to NULL (a NULL line is a line of its own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def _checked(models: DataFrame) -> DataFrame:
    """Checkpointed ``models``, marked for broadcast if they are few, so that reports are not shuffled by hour."""
    ensure_checkpointing(models.sparkSession)
    stored = models.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_MODELS else stored


def _robust_model(values: DataFrame, keys: list[str], x: str) -> DataFrame:
    """Median and scaled MAD of ``x`` per ``keys``."""
    med = _checked(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(x, 0.5).alias("_med")))
    dev = _join_null_safe(values, med, keys).select(*keys, F.abs(F.col(x) - F.col("_med")).alias("_dev"))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5).alias("_mad"))
    return _join_null_safe(med, mad, keys).select(
        *keys, "_n", "_med", (F.col("_mad") * F.lit(MAD_SCALE)).alias("_scale")
    )


def _fit_model(values: DataFrame, x: str, prior_rows: int, min_scale: float) -> DataFrame:
    """``line_code, hour_of_day, median, scale`` learned from ``values``."""
    by_line = _robust_model(values, ["line_code", "hour_of_day"], x)
    by_hour = _robust_model(values, ["hour_of_day"], x).select(
        "hour_of_day", F.col("_med").alias("_hmed"), F.col("_scale").alias("_hscale")
    )

    def blend(own: str, fleet: str) -> Column:
        n = F.col("_n")
        return (n * F.col(own) + F.lit(prior_rows) * F.col(fleet)) / (n + F.lit(prior_rows))

    return _checked(
        by_line.join(by_hour, "hour_of_day").select(
            "line_code",
            "hour_of_day",
            blend("_med", "_hmed").alias("median"),
            F.greatest(blend("_scale", "_hscale"), F.lit(float(min_scale))).alias("scale"),
        )
    )


def _with_model(values: DataFrame, x: str, prior_rows: int, min_scale: float) -> DataFrame:
    return _join_null_safe(values, _fit_model(values, x, prior_rows, min_scale), ["line_code", "hour_of_day"])


def _z(x: Column, median: Column, scale: Column) -> Column:
    return F.when(scale > 0, (x - median) / scale).otherwise(F.lit(0.0))


def reporting_anomalies(intervals: Intervals, z: float = ANOMALY_Z, prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """Every interval of a non-NULL bus with its line-hour expectation, robust z-score and flag.

    ``intervals`` must carry the line as ``label``. Output: ``bus_id,
    line_code, hour_of_day, prev_time, updated_at, time_diff,
    expected_seconds, robust_z, is_anomaly`` (1 too long, -1 too dense, 0 usual).
    """
    rows = expand_weights(
        intervals.rows.where(F.col("bus_id").isNotNull()).select(
            "bus_id", F.col("label").alias("line_code"), "prev_time", "updated_at", "time_diff", "weight"
        )
    )
    ensure_checkpointing(rows.sparkSession)
    # Fitting reads the intervals several times; materialise them once in the shared checkpoint folder.
    values = (
        rows.withColumn("hour_of_day", utc_hour("updated_at")).withColumn("_x", F.log1p("time_diff")).checkpoint()
    )
    scored = _with_model(values, "_x", prior_rows, MIN_INTERVAL_SCALE)
    score = _z(F.col("_x"), F.col("median"), F.col("scale"))
    return scored.select(
        "bus_id",
        "line_code",
        "hour_of_day",
        "prev_time",
        "updated_at",
        "time_diff",
        F.expm1("median").alias("expected_seconds"),
        score.alias("robust_z"),
        F.when(score > F.lit(z), F.lit(1)).when(score < F.lit(-z), F.lit(-1)).otherwise(F.lit(0)).alias("is_anomaly"),
    )


def _haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def speed_plausibility(
    df: DataFrame, prior_rows: int = PRIOR_ROWS, plausible: float = 0.01, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Every report with a valid speed and a time, scored for plausibility.

    Input columns: ``bus_id, line_code, bus_speed, updated_at, lat, lon``.
    Output: ``bus_id, line_code, updated_at, bus_speed, expected_speed,
    line_z, implied_speed, neighbour_z, plausibility, is_plausible``.
    Positions at (0, 0) or missing give no implied speed.
    """
    v = F.col("bus_speed")
    valid = df.where(v.isNotNull() & ~F.isnan(v) & (v >= F.lit(0.0)) & F.col("updated_at").isNotNull())
    base = valid.select(
        "bus_id",
        "line_code",
        "updated_at",
        "bus_speed",
        F.when((F.col("lat") != 0) | (F.col("lon") != 0), F.col("lat")).alias("lat"),
        F.when((F.col("lat") != 0) | (F.col("lon") != 0), F.col("lon")).alias("lon"),
        utc_hour("updated_at").alias("hour_of_day"),
    )
    # Neighbours come from distinct (bus, time) keys: copies collapse map-side
    # (their position is the mean of the copies'), and the previous key's time
    # and position join back.
    keys = (
        base.where(F.col("bus_id").isNotNull())
        .groupBy("bus_id", "updated_at")
        .agg(F.avg("lat").alias("klat"), F.avg("lon").alias("klon"))
    )
    previous = with_previous(keys, ["klat", "klon"], bucket_seconds).select(
        "bus_id",
        "updated_at",
        F.col("prev_time").alias("_prev_time"),
        F.col("prev_klat").alias("_prev_lat"),
        F.col("prev_klon").alias("_prev_lon"),
    )
    joined = base.join(previous, ["bus_id", "updated_at"], "left")
    seconds = (F.unix_micros("updated_at") - F.unix_micros("_prev_time")) / F.lit(1e6)
    km = _haversine_km(F.col("_prev_lat"), F.col("_prev_lon"), F.col("lat"), F.col("lon"))
    with_neighbour = joined.withColumn(
        "implied_speed", F.when(seconds >= F.lit(1.0), km / seconds * F.lit(3600.0))
    ).drop("_prev_time", "_prev_lat", "_prev_lon")
    # The model needs only line, hour and speed: fit it on the reports, not on
    # the neighbour pipeline, and attach it once.
    model = _fit_model(base, "bus_speed", prior_rows, MIN_SPEED_SCALE)
    scored = _join_null_safe(with_neighbour, model, ["line_code", "hour_of_day"])
    line_z = _z(F.col("bus_speed"), F.col("median"), F.col("scale"))
    neighbour_z = F.when(
        F.col("implied_speed").isNotNull(),
        _z(F.col("bus_speed"), F.col("implied_speed"), F.col("scale")),
    )
    worst = F.greatest(F.abs(line_z), F.coalesce(F.abs(neighbour_z), F.lit(0.0)))
    plaus = F.exp(-F.pow(worst, 2) / 2)
    return scored.select(
        "bus_id",
        "line_code",
        "updated_at",
        "bus_speed",
        F.col("median").alias("expected_speed"),
        line_z.alias("line_z"),
        "implied_speed",
        neighbour_z.alias("neighbour_z"),
        plaus.alias("plausibility"),
        (plaus >= F.lit(plausible)).alias("is_plausible"),
    )
