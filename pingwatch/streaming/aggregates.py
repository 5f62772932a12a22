"""Streaming per-line profiles, speed-domain counts and the duplicate rate.

Reports are read as a stream (see :func:`ping_stream`). Each figure is a
Structured Streaming aggregation whose running counts live in Spark's state
store; no report is ever dropped as late, because no figure here depends on
event time. Every micro-batch writes the complete, small aggregate (one row
per line, or one row) over the previous snapshot, so replaying a batch after
a restart rewrites the same snapshot and nothing is counted twice. The
checkpoint folder holds offsets and state; restarting with the same folder
resumes where the query stopped. The duplicate rate needs every key seen so
far, and a scorecard every vehicle; those are kept in tables instead, one
partition per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pingwatch.functions.columns import pct
from pingwatch.operators.completeness import key_counts
from pingwatch.operators.consistency import SPEED_LIMITS

RECORD_KEY = ("id", "atualizado_em")
BUS_COUNTS = ("total_rows", "untimed_rows", "null_speeds")


def ping_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, oldest first, ``files_per_trigger`` per batch.

    With ``None`` a batch takes every file that has landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_snapshot(aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation, replacing the Parquet snapshot at ``sink`` after every batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def line_speed_counts(stream: DataFrame, by: str = "codigo_linha", value: str = "velocidade") -> DataFrame:
    """Running per-line row, zero-speed and missing-speed counts."""
    v = F.col(value)
    return stream.groupBy(F.col(by).alias("line_code")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(v == F.lit(0.0)).alias("zero_rows"),
        F.count_if(v.isNull()).alias("null_rows"),
    )


def zero_profile_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "line_code",
        (F.col("zero_rows") > 0).cast("int").alias("has_zero_speed"),
        pct("zero_rows", "total_rows").alias("percent_zero_speed"),
    )


def null_profile_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "line_code",
        (F.col("null_rows") > 0).cast("int").alias("has_null_speed"),
        pct("null_rows", "total_rows").alias("percent_null_speed"),
    )


def speed_domain_counts(stream: DataFrame, value: str = "velocidade", limits=SPEED_LIMITS) -> DataFrame:
    """Running counts of valid speeds (present, not negative; NaN valid) and of those above each limit."""
    v = F.col(value)
    return stream.where(v.isNotNull() & (v >= F.lit(0.0))).agg(
        F.count(F.lit(1)).alias("total_valid"),
        *[F.count_if(v > F.lit(float(limit))).alias(f"above_{int(limit)}") for limit in limits],
    )


def speed_domain_from_counts(counts: DataFrame, limits=SPEED_LIMITS) -> DataFrame:
    cols = [F.col("total_valid")]
    for limit in limits:
        name = f"above_{int(limit)}"
        cols += [F.col(name), pct(name, "total_valid").alias(f"percent_{name}")]
    return counts.select(*cols)


def write_key_counts(batch: DataFrame, batch_id: int, output: str, keys=RECORD_KEY, spark: SparkSession | None = None) -> None:
    """Store the rows of ``batch`` and the keys that no earlier batch had as its row of ``output/totals``.

    The batch's keys go to ``output/keys``, where later batches find them, however late a copy arrives.
    """
    spark = spark or batch.sparkSession
    counted = key_counts(batch, keys)
    counted.write.mode("overwrite").parquet(f"{output}/keys/batch_id={batch_id}")
    stored = spark.read.schema(StructType([*counted.schema.fields, StructField("batch_id", LongType())])).parquet(f"{output}/keys")
    own = stored.where(F.col("batch_id") == batch_id)
    seen = stored.where(F.col("batch_id") < batch_id).select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    totals = own.agg(F.sum("copies").alias("total_rows")).crossJoin(
        own.join(seen, same, "left_anti").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    totals.write.mode("overwrite").parquet(f"{output}/totals/batch_id={batch_id}")


def start_key_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the row and distinct-key counts under ``output`` current; a repeated batch replaces its own."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_key_counts(batch, batch_id, output, spark=spark)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def duplicate_rate_from_counts(totals: DataFrame) -> DataFrame:
    """The rate over the counts of all batches; an empty stream gives ``(0, 0, 0.0)``."""
    summed = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "distinct_rows")])
    return summed.select(
        "total_rows",
        "distinct_rows",
        pct(F.col("total_rows") - F.col("distinct_rows"), "total_rows").alias("percent_duplicates"),
    )


def bus_row_counts(reports: DataFrame, by: str = "id", time: str = "atualizado_em", value: str = "velocidade") -> DataFrame:
    """Row, missing-time and missing-speed counts of every vehicle with a code."""
    return reports.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("bus_id")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(time).isNull()).alias("untimed_rows"),
        F.count_if(F.col(value).isNull()).alias("null_speeds"),
    )


def _bus_counts(spark: SparkSession, output: str) -> DataFrame:
    counts = ", ".join(f"{c} long" for c in BUS_COUNTS)
    return spark.read.schema(f"bus_id string, {counts}, batch_id long").parquet(output)


def write_bus_counts(batch: DataFrame, batch_id: int, output: str) -> None:
    """Add the counts of ``batch`` to those that the batch before it stored; its partition has one row per vehicle so far."""
    counts = bus_row_counts(batch)
    if batch_id > 0:
        before = _bus_counts(batch.sparkSession, output).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        counts = counts.unionByName(before).groupBy("bus_id").agg(*[F.sum(c).alias(c) for c in BUS_COUNTS])
    counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def start_bus_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every vehicle's row counts under ``output`` current; a repeated batch replaces its own."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_bus_counts(batch, batch_id, output)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_bus_counts(spark: SparkSession, output: str) -> DataFrame:
    """One row per vehicle seen so far, as the latest batch stored it."""
    rows = _bus_counts(spark, output)
    latest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(latest).cast("long")).drop("batch_id")
