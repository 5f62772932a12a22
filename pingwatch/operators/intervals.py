"""Reporting intervals of each vehicle, built to survive skewed feeds.

A bus's interval sequence is its timed pings in time order; each ping after
the first gives an interval = its whole epoch seconds minus the previous
ping's (fractions are dropped before subtracting, so 00.9 -> 01.1 is 1 s).
Repeated pings are kept and add 0-second intervals. A NULL ``bus_id`` is one
pseudo-bus of its own; NULL times give no interval.

The plain formulation is ``lag(t) over (partition by bus order by t)``, which
sorts each bus's whole history in one task. Real feeds break that: a
placeholder vehicle id sent by many units at once, or one ping re-sent
millions of times, can hold a large share of all rows. This module therefore

1. collapses repeated ``(bus, time)`` keys into one row with a ``copies``
   count before anything is shuffled by bus (map-side partial aggregation, so
   a flood of identical copies never reaches one task);
2. cuts every bus's history into calendar hours and takes the lag inside each
   ``(bus, hour)`` window partition. Hours need no look at the data first, and
   a report with a wrong clock only adds an hour of its own. The first ping of
   an hour gets its predecessor from an *edge row*: the last ping of the bus's
   previous non-empty hour, unioned in before the sort;
3. emits *weighted* intervals: one row per step between distinct times
   (weight 1) and one row carrying the ``copies - 1`` zero-second repeats of a
   time (weight ``copies - 1``). Every aggregate sums ``weight``; only
   :func:`expand_intervals` turns weights back into one row per interval.

The result stays hash-partitioned by ``(bus_id, bucket)``, so per-bus
statistics can be joined back through the bucket key without re-shuffling the
interval rows (see :mod:`pingwatch.operators.gaps`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import epoch_seconds

# Length of the time buckets that bound how much of one bus's history a task sorts.
BUCKET_SECONDS = 3600


@dataclass(frozen=True)
class Intervals:
    """Weighted intervals plus the time buckets they lie in.

    ``rows``: ``bus_id, bucket, updated_at, prev_time, time_diff, weight,
    repeat`` (and ``label`` when one is carried). ``buckets``: ``bus_id,
    bucket`` for every non-empty bucket. ``keys``: one row per distinct timed
    key, ``bus_id, bucket, updated_at, copies, prev_time`` (previous distinct
    time of the bus, NULL for its first), partitioned like ``rows``.

    Intervals may also be summed up per bus and length. Then ``rows`` holds
    ``bus_id, time_diff, weight, repeat``, and there are no buckets or keys.
    """

    rows: DataFrame
    buckets: DataFrame | None = None
    keys: DataFrame | None = None


def timed_keys(
    pings: DataFrame, entity: str = "bus_id", time: str = "updated_at", label: str | None = None, unique: bool = False
) -> DataFrame:
    """Distinct ``(bus_id, updated_at)`` keys with a non-NULL time and their number of copies.

    ``unique`` states that no key repeats in ``pings``, so that its rows need no grouping.

    With ``label``, each key also carries the label of its first copy when
    copies are ordered by label ascending, NULL first.
    """
    cols = [F.col(entity).alias("bus_id"), F.col(time).alias("updated_at")]
    aggs = [F.count(F.lit(1)).alias("copies")]
    if label is not None:
        cols.append(F.col(label).alias("_label"))
        aggs.append(F.min(F.struct(F.col("_label").isNotNull(), F.col("_label"))).getField("_label").alias("label"))
    timed = pings.select(*cols).where(F.col("updated_at").isNotNull())
    if unique:
        label_columns = [F.col("_label").alias("label")] if label is not None else []
        return timed.select("bus_id", "updated_at", F.lit(1).cast("long").alias("copies"), *label_columns)
    return (
        timed
        .groupBy("bus_id", "updated_at")
        .agg(*aggs)
    )


def _bucket_ends(keys: DataFrame, bucket_seconds: int, carried: Sequence[str] = ()) -> DataFrame:
    """The last key of every non-empty bucket: ``bus_id, bucket, updated_at`` and the ``carried`` columns."""
    others = [c for c in keys.columns if c not in ("bus_id", "updated_at")]
    ends = keys.groupBy("bus_id", _bucket(bucket_seconds).alias("bucket")).agg(
        F.max("updated_at").alias("updated_at"),
        *[F.max_by(c, "updated_at").alias(c) for c in carried],
        F.max(F.xxhash64(*others)).alias("_read"),
    )
    # Always true. Reading the same columns as the other users of ``keys`` lets Spark share their scan and shuffle.
    return ends.where(F.col("_read").isNotNull()).drop("_read")


def _bucket(bucket_seconds: int) -> Column:
    """The time bucket of a key; never NULL, as keys have a time."""
    return F.coalesce(F.floor(epoch_seconds("updated_at") / F.lit(bucket_seconds)).cast("long"), F.lit(0).cast("long"))


def with_previous(keys: DataFrame, carried: Sequence[str] = (), bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``keys`` plus their ``bucket`` and the bus's previous time, ``prev_time``.

    ``keys`` holds distinct ``(bus_id, updated_at)`` rows and at least one more
    column. Each column in ``carried`` also gives ``prev_<column>``, its value at
    the previous time. A bus's first key has NULL in all of them. How long the
    buckets are never changes the result.
    """
    seen = ["updated_at", *carried]
    by_bus = Window.partitionBy("bus_id").orderBy("bucket")
    ends = _bucket_ends(keys, bucket_seconds, carried)
    edges = ends.select(
        "bus_id", "bucket", *[F.lag(c).over(by_bus).alias(c) for c in seen], F.lit(True).alias("_edge")
    ).where(F.col("updated_at").isNotNull())
    rows = keys.withColumn("bucket", _bucket(bucket_seconds)).withColumn("_edge", F.lit(False))
    by_time = Window.partitionBy("bus_id", "bucket").orderBy("updated_at")
    return (
        rows.unionByName(edges, allowMissingColumns=True)
        .select(
            "*",
            F.lag("updated_at").over(by_time).alias("prev_time"),
            *[F.lag(c).over(by_time).alias(f"prev_{c}") for c in carried],
        )
        .where(~F.col("_edge"))
        .drop("_edge")
    )


def weighted_intervals(
    pings: DataFrame,
    entity: str = "bus_id",
    time: str = "updated_at",
    label: str | None = None,
    bucket_seconds: int = BUCKET_SECONDS,
    unique: bool = False,
) -> Intervals:
    """Weighted reporting intervals of every bus (NULL bus included); see the module notes.

    ``label`` names a column to carry along: each interval gets the label of
    the first copy (label order, NULL first) of its later ping. ``unique``
    states that ``pings`` repeats no bus and time.
    """
    keys = timed_keys(pings, entity, time, label, unique)
    extra = ["label"] if label is not None else []
    lagged = with_previous(keys, bucket_seconds=bucket_seconds)

    step = F.struct(
        F.col("prev_time").alias("prev_time"),
        (epoch_seconds("updated_at") - epoch_seconds("prev_time")).alias("time_diff"),
        F.lit(1).cast("long").alias("weight"),
        F.lit(False).alias("repeat"),
    )
    repeats = F.struct(
        F.col("updated_at").alias("prev_time"),
        F.lit(0).cast("long").alias("time_diff"),
        (F.col("copies") - F.lit(1)).cast("long").alias("weight"),
        F.lit(True).alias("repeat"),
    )
    parts = F.array(F.when(F.col("prev_time").isNotNull(), step), F.when(F.col("copies") > 1, repeats))
    out = lagged.select(
        "bus_id", "bucket", "updated_at", *extra, F.inline(F.filter(parts, lambda p: p.isNotNull()))
    )

    return Intervals(out, _bucket_ends(keys, bucket_seconds).select("bus_id", "bucket"), lagged)


def expand_weights(df: DataFrame, weight: str = "weight", chunk: int = 4096) -> DataFrame:
    """Repeat each row ``weight`` times, in bounded memory.

    Weights are exploded in two levels (chunks of ``chunk``, then rows within
    a chunk), so no single array grows with a heavy weight.
    """
    w = F.col(weight)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((w - F.lit(1)) / F.lit(chunk)).cast("long")))
    )
    size = F.least(F.lit(chunk).cast("long"), w - F.col("_chunk") * F.lit(chunk))
    return chunks.withColumn("_one", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_one")


def expand_intervals(intervals: Intervals | DataFrame) -> DataFrame:
    """One row per interval: ``bus_id, updated_at, prev_time, time_diff``."""
    rows = intervals.rows if isinstance(intervals, Intervals) else intervals
    return expand_weights(rows).select("bus_id", "updated_at", "prev_time", "time_diff")


def ping_intervals(pings: DataFrame, entity: str = "bus_id", time: str = "updated_at") -> DataFrame:
    """Whole seconds since the same bus's previous timed ping, one row per interval.

    The first timed ping of each bus gives no row, nor do pings without a
    time. Repeated times give 0-second intervals whose ``prev_time`` equals
    ``updated_at``, so equal timestamps give identical rows in any order.
    """
    return expand_intervals(weighted_intervals(pings, entity, time))


def interval_moments(rows: DataFrame, keys: list[str] | tuple[str, ...] = ("bus_id",)) -> DataFrame:
    """Per group of weighted intervals: count, mean and sample standard deviation.

    Output: ``*keys, total_intervals, total_seconds, avg_seconds,
    stddev_seconds``. The variance is computed exactly from integer sums
    (``n * sum(d^2) - sum(d)^2`` in 38-digit decimals) and rounded once, so it
    does not depend on row order or partitioning. The deviation is NULL with
    fewer than two intervals.
    """
    seconds = F.col("time_diff") * F.col("weight")
    wide = "decimal(19,0)"  # squares of intervals over 96 years exceed a long
    agg = rows.groupBy(*keys).agg(
        F.sum("weight").alias("total_intervals"),
        F.sum(seconds).alias("total_seconds"),
        F.sum(seconds.cast(wide) * F.col("time_diff").cast(wide)).alias("_sq"),
    )
    n = F.col("total_intervals")
    s = F.col("total_seconds").cast("decimal(38,0)")
    numerator = n.cast("decimal(38,0)") * F.col("_sq") - s * s
    variance = F.when(
        n >= 2, numerator.cast("double") / (n.cast("double") * (n - F.lit(1)).cast("double"))
    )
    return agg.select(
        *keys,
        "total_intervals",
        "total_seconds",
        (F.col("total_seconds").cast("double") / n).alias("avg_seconds"),
        F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("stddev_seconds"),
    )
