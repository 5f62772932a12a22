"""Reporting intervals kept current as reports stream in, late reports included.

Every micro-batch is reduced to its distinct ``(bus, report time)`` keys with
their copy counts, which are stored as the batch's own partition of the
``keys`` table. Compared with the keys of earlier batches they give the
*changes* to the intervals, stored as the batch's partition of ``changes``:
signed rows, in which an interval split by a late report is withdrawn (-1) and
its two halves are added (+1), and a repeated time adds 0-second intervals.

Keys lie in time buckets (one hour by default). Inside a bucket that the batch
touches, the keys are sorted once. Intervals that cross buckets follow from
the first and last time of each bucket alone, which every batch stores in the
small ``ends`` table. So no task sorts a vehicle's whole history, a placeholder
id flooding the feed spreads over its buckets, and of the earlier keys only
those in touched buckets are shuffled.

The current intervals are the signed rows taken together; the readers below
turn them into intervals, per-bus means, gap metrics (thresholds over each
bus's whole history) and silence alerts. A batch that is repeated after a stop
replaces its partitions, so no change is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pingwatch.functions.columns import epoch_seconds
from pingwatch.operators.intervals import Intervals, expand_weights, timed_keys
from pingwatch.operators.large_groups import broadcast_if_small

BUCKET_SECONDS = 3600
ALERT_SECONDS = 1800
BATCH = "batch_id"

# Times are microseconds since 1970.
KEY_SCHEMA = StructType(
    [
        StructField("bus_id", StringType(), True),
        StructField("bucket", LongType(), True),
        StructField("time", LongType(), True),
        StructField("copies", LongType(), True),
    ]
)
END_SCHEMA = StructType(
    [
        StructField("bus_id", StringType(), True),
        StructField("bucket", LongType(), True),
        StructField("first", LongType(), True),
        StructField("last", LongType(), True),
    ]
)
CHANGE_SCHEMA = StructType(
    [
        StructField("bus_id", StringType(), True),
        StructField("bucket", LongType(), True),
        StructField("updated_at", LongType(), True),
        StructField("prev_time", LongType(), True),
        StructField("change", LongType(), True),
    ]
)


def _change(later: Column, earlier: Column, change: Column | int) -> Column:
    change = F.lit(change) if isinstance(change, int) else change
    return F.struct(later.alias("updated_at"), earlier.alias("prev_time"), change.cast("long").alias("change"))


def _moved(later: Column, earlier: Column, old_later: Column, old_earlier: Column) -> list[Column]:
    """The new interval and the withdrawal of the old one, where they differ; NULL ends mean no interval."""
    is_now, was = later.isNotNull() & earlier.isNotNull(), old_later.isNotNull() & old_earlier.isNotNull()
    same = is_now & was & (later == old_later) & (earlier == old_earlier)
    return [F.when(is_now & ~same, _change(later, earlier, 1)), F.when(was & ~same, _change(old_later, old_earlier, -1))]


def _emit(rows: DataFrame, changes: list[Column]) -> DataFrame:
    # Dropping the empty ones afterwards keeps the work in compiled code, which a filter inside the array would leave.
    return rows.select("bus_id", "bucket", F.inline(F.array(*changes))).where(F.col("change").isNotNull())


def bucket_ends(keys: DataFrame) -> DataFrame:
    """The first and last time of every bucket: ``bus_id, bucket, first, last``."""
    return keys.groupBy("bus_id", "bucket").agg(F.min("time").alias("first"), F.max("time").alias("last"))


def _changes_across(known_ends: DataFrame, new_ends: DataFrame) -> DataFrame:
    """Signed changes to the intervals between the last time of a bucket and the first of the bus's next one."""
    none = F.lit(None).cast("long")
    ends = (
        known_ends.select("*", F.col("first").alias("old_first"), F.col("last").alias("old_last"))
        .union(new_ends.select("*", none, none))
        .groupBy("bus_id", "bucket")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.min("old_first").alias("old_first"), F.max("old_last").alias("old_last"),
        )
    )
    by_bus = Window.partitionBy("bus_id").orderBy("bucket")
    ends = ends.withColumn("prev", F.lag("last").over(by_bus)).withColumn(
        "old_prev", F.last("old_last", ignorenulls=True).over(by_bus.rowsBetween(Window.unboundedPreceding, -1))
    )
    return _emit(ends, _moved(F.col("first"), F.col("prev"), F.col("old_first"), F.col("old_prev")))


def _changes_inside(known: DataFrame, new: DataFrame, touched: DataFrame) -> DataFrame:
    """Signed changes to the intervals inside the ``touched`` buckets, which are those of the ``new`` keys."""
    t, old_time = F.col("time"), F.col("old_time")
    touched = touched.select(F.col("bus_id").alias("_bus"), F.col("bucket").alias("_bucket"))
    beside = known.join(touched, F.col("bus_id").eqNullSafe(F.col("_bus")) & (F.col("bucket") == F.col("_bucket")), "left_semi")
    merged = (
        beside.select("bus_id", "bucket", "time", F.col("time").alias("old_time"), F.lit(0).cast("long").alias("copies"))
        .union(new.select("bus_id", "bucket", "time", F.lit(None).cast("long"), "copies"))
        # Keys are distinct within a batch, so one shuffle serves both the grouping and the window.
        .repartition("bus_id", "bucket")
        .groupBy("bus_id", "bucket", "time")
        .agg(F.max("old_time").alias("old_time"), F.sum("copies").alias("copies"))
    )
    by_time = Window.partitionBy("bus_id", "bucket").orderBy("time")
    merged = merged.withColumn("prev", F.lag("time").over(by_time)).withColumn(
        "old_prev", F.last("old_time", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    )
    # Copies beyond the first of a time add 0-second intervals.
    repeats = F.col("copies") - F.when(old_time.isNull(), 1).otherwise(0)
    return _emit(merged, [*_moved(t, F.col("prev"), old_time, F.col("old_prev")), F.when(repeats > 0, _change(t, t, repeats))])


def _batches(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` that earlier batches stored, and those of this one."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(table)
    return rows.where(F.col(BATCH) < batch_id).drop(BATCH), rows.where(F.col(BATCH) == batch_id).drop(BATCH)


def write_interval_changes(batch: DataFrame, batch_id: int, output: str, entity: str = "id",
                           time: str = "atualizado_em", bucket_seconds: int = BUCKET_SECONDS,
                           spark: SparkSession | None = None) -> None:
    """Store the keys of ``batch`` and the changes that they make to the intervals of all earlier batches."""
    spark = spark or batch.sparkSession
    bucket = F.floor(epoch_seconds("updated_at") / F.lit(bucket_seconds)).cast("long")
    (
        timed_keys(batch, entity, time)
        .select("bus_id", bucket.alias("bucket"), F.unix_micros("updated_at").alias("time"), "copies")
        .write.mode("overwrite").parquet(f"{output}/keys/{BATCH}={batch_id}")
    )
    known, new = _batches(spark, f"{output}/keys", KEY_SCHEMA, batch_id)
    bucket_ends(new).write.mode("overwrite").parquet(f"{output}/ends/{BATCH}={batch_id}")
    known_ends, new_ends = _batches(spark, f"{output}/ends", END_SCHEMA, batch_id)
    changes = _changes_across(known_ends, new_ends).union(_changes_inside(known, new, broadcast_if_small(new_ends)))
    changes.write.mode("overwrite").parquet(f"{output}/changes/{BATCH}={batch_id}")


def start_interval_changes(stream: DataFrame, output: str, checkpoint: str, entity: str = "id",
                           time: str = "atualizado_em", available_now: bool = True,
                           bucket_seconds: int = BUCKET_SECONDS) -> StreamingQuery:
    """Keep the tables ``keys``, ``ends`` and ``changes`` under ``output`` up to date with the stream.

    ``bucket_seconds`` bounds how much of one vehicle's history a task sorts;
    shorten it when one id floods the feed. Keep it fixed for the life of a
    checkpoint.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_interval_changes(batch, batch_id, output, entity, time, bucket_seconds, spark)
    ).option("checkpointLocation", f"{checkpoint}/intervals")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _changes(spark: SparkSession, output: str) -> DataFrame:
    seconds = F.unix_seconds(F.timestamp_micros("updated_at")) - F.unix_seconds(F.timestamp_micros("prev_time"))
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{output}/changes").select(
        *CHANGE_SCHEMA.fieldNames(), seconds.alias("time_diff")
    )


def _net(changes: DataFrame) -> DataFrame:
    """The intervals that were added and not withdrawn since, with their number as ``weight``.

    A withdrawn interval has a report inside it and never returns, and
    0-second intervals are never withdrawn. So only the withdrawals, which late
    reports cause, are looked up, and the intervals themselves need no grouping.
    """
    ends = ["bus_id", "updated_at", "prev_time"]
    withdrawn = changes.where(F.col("change") < 0).select(*[F.col(c).alias(f"_{c}") for c in ends])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ends])
    return changes.where(F.col("change") > 0).join(broadcast_if_small(withdrawn), same, "left_anti").select(
        "bus_id",
        F.timestamp_micros("updated_at").alias("updated_at"),
        F.timestamp_micros("prev_time").alias("prev_time"),
        "time_diff",
        F.col("change").alias("weight"),
    )


def tracked_intervals(spark: SparkSession, output: str) -> Intervals:
    """How many current intervals of each length every bus has, for operators that need no times.

    Withdrawn intervals cancel out in the sums, so the signed rows are read
    once and only one row per bus and length is shuffled.
    """
    repeat = F.col("updated_at") == F.col("prev_time")
    lengths = _changes(spark, output).groupBy("bus_id", "time_diff", repeat.alias("repeat")).agg(F.sum("change").alias("weight"))
    return Intervals(lengths.where(F.col("weight") > 0))


def current_intervals(spark: SparkSession, output: str) -> DataFrame:
    """One row per current interval: ``bus_id, updated_at, prev_time, time_diff``."""
    return expand_weights(_net(_changes(spark, output))).select("bus_id", "updated_at", "prev_time", "time_diff")


def alert_changes(spark: SparkSession, output: str, alert_seconds: int = ALERT_SECONDS) -> DataFrame:
    """Raised (+1) and withdrawn (-1) silence alerts in the order the stages emitted them."""
    return _changes(spark, output).where(
        F.col("bus_id").isNotNull() & (F.col("time_diff") > F.lit(alert_seconds))
    )


def current_alerts(spark: SparkSession, output: str, alert_seconds: int = ALERT_SECONDS) -> DataFrame:
    """Silence alerts still standing after every withdrawal: ``bus_id, silent_from, silent_until, silent_seconds``."""
    return expand_weights(_net(alert_changes(spark, output, alert_seconds))).select(
        "bus_id",
        F.col("prev_time").alias("silent_from"),
        F.col("updated_at").alias("silent_until"),
        F.col("time_diff").alias("silent_seconds"),
    )
