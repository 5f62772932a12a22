"""Per-line speed quality in five-minute event-time windows, closing windows as arrivals pass them.

A report belongs to the window ``[start, start + 5 min)`` of its report time
(aligned to whole five minutes UTC). It is late, and dropped, when it has no
report time or reached the collector more than ten minutes after its
window's end. So a window can no longer change once the collector's clock
(arrival time) is past ``end + 10 min``: the watermark follows arrival time,
not report time, because a vehicle whose clock runs ahead would otherwise
push an event-time watermark forward and drop reports that are on time. The
watermark trails the newest arrival by a day, since a day's arrivals may be
spread over many files that are read in any order.

Every micro-batch is counted per ``(line, window)`` and added to the windows
that the batch before it left open. Its partition of the table holds the
result: a final row for every window that can no longer change and the counts
so far of those still open. A batch that is repeated after a stop replaces its
partition, so no window is repeated. The current result takes the final rows
and the open windows of the latest batch. A report that was read more than a
day out of arrival order adds a final row of its own, and readers add them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from pingwatch.functions.columns import pct

WINDOW_SECONDS = 300
LATENESS_SECONDS = 600
# Arrival-time watermark delay: the files of one arrival day may be read in any order.
ARRIVAL_SLACK_SECONDS = 86_400
BATCH = "batch_id"
COUNTS = ("total_rows", "zero_rows", "null_rows")

OUTPUT_SCHEMA = StructType(
    [
        StructField("line_code", StringType(), True),
        StructField("window_start", TimestampType(), False),
        StructField("total_rows", LongType(), False),
        StructField("zero_rows", LongType(), False),
        StructField("null_rows", LongType(), False),
        StructField("final", BooleanType(), False),
    ]
)


def windowed_line_counts(reports: DataFrame, by: str = "codigo_linha", value: str = "velocidade",
                         time: str = "atualizado_em", received: str = "recebido_em") -> DataFrame:
    """Rows, zero and missing speeds per line and window, and the latest arrival; late reports are left out."""
    start = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col(time)) / F.lit(WINDOW_SECONDS)) * F.lit(WINDOW_SECONDS)
    )
    speed = F.col(value)
    return (
        reports.where(F.col(time).isNotNull())
        .withColumn("_start", start)
        .where(F.unix_micros(received) <= F.unix_micros("_start") + F.lit((WINDOW_SECONDS + LATENESS_SECONDS) * 1_000_000))
        .groupBy(F.col(by).alias("line_code"), F.col("_start").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(speed == F.lit(0.0)).alias("zero_rows"),
            F.count_if(speed.isNull()).alias("null_rows"),
            F.max(received).alias("arrived"),
        )
    )


def _table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(StructType([*OUTPUT_SCHEMA.fields, StructField(BATCH, LongType())])).parquet(output)


def write_windows(batch: DataFrame, batch_id: int, output: str) -> None:
    """Store the windows that ``batch`` closes and those that it leaves open as its partition of ``output``."""
    spark = batch.sparkSession
    counts = windowed_line_counts(batch).persist()
    try:
        newest = counts.agg(F.max(F.unix_seconds("arrived"))).first()[0]
        windows = counts.drop("arrived")
        if batch_id > 0:
            left_open = _table(spark, output).where((F.col(BATCH) == batch_id - 1) & ~F.col("final"))
            windows = windows.unionByName(left_open.select(*windows.columns))
        closes = F.unix_seconds("window_start") + F.lit(WINDOW_SECONDS + LATENESS_SECONDS + ARRIVAL_SLACK_SECONDS)
        merged = windows.groupBy("line_code", "window_start").agg(*[F.sum(c).alias(c) for c in COUNTS])
        merged = merged.withColumn("final", F.coalesce(closes < F.lit(newest).cast("long"), F.lit(False)))
        merged.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")
    finally:
        counts.unpersist()


def start_line_windows(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the windowed stream; each batch's rows become that batch's partition under ``output``."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_windows(batch, batch_id, output)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """Per (line, window): its counts so far, with the two shares."""
    rows = _table(spark, output)
    latest = rows.agg(F.max(BATCH)).first()[0]
    current = rows.where(F.col("final") | (F.col(BATCH) == F.lit(latest).cast("long")))
    return current.groupBy("line_code", "window_start").agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        "line_code",
        "window_start",
        *COUNTS,
        pct("zero_rows", "total_rows").alias("percent_zero"),
        pct("null_rows", "total_rows").alias("percent_null"),
    )
