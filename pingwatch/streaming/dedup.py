"""Writing each vehicle-and-timestamp report once to a clean table as the feed streams in.

Every micro-batch first finds, from the keys alone (``id, atualizado_em``;
NULL parts are values of their own), those that it holds more than once or
that earlier batches wrote. Only reports with such a key, and a few others
that a compact filter of those keys lets through, are shuffled: they are
reduced to the earliest received copy of each key, with partial aggregation,
so a key copied millions of times reaches its task as a few rows, and keys
already written are left out. With all other reports they become the batch's
own partition of the table. A batch that is repeated after a stop replaces its
partition, so no key is lost or written twice. With the stream read in arrival
order the table holds the first copy received. Rows never leave Spark and keep
every value, NaN included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pingwatch.operators.completeness import dedup_pings
from pingwatch.operators.large_groups import with_possible_members
from pingwatch.session import path_exists

RECORD_KEY = ("id", "atualizado_em")
RECEIVED = "recebido_em"
BATCH = "batch_id"


def write_first_copies(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str] = RECORD_KEY) -> None:
    """Store the first copy of each key of ``batch`` that no other batch wrote to ``table``."""
    spark, columns = batch.sparkSession, batch.columns
    reports = batch.select(*keys, F.lit(False).alias("_written"))
    if path_exists(spark, table):
        stored = spark.read.schema(StructType([*batch.schema.fields, StructField(BATCH, LongType())])).parquet(table)
        reports = reports.union(stored.where(F.col(BATCH) != batch_id).select(*keys, F.lit(True)))
    counted = reports.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"), F.bool_or("_written").alias("_written"))
    repeated = counted.where("_copies > 1").persist()
    try:
        marked = with_possible_members(batch, repeated, keys, "_compared")
        first = dedup_pings(marked.where("_compared").select(*columns), keys, order_by=[RECEIVED])
        seen = repeated.where("_written").select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [first[k].eqNullSafe(seen[f"_{k}"]) for k in keys])
        single = marked.where(~F.col("_compared")).select(*columns)
        single.union(first.join(seen, same, "left_anti")).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")
    finally:
        repeated.unpersist()


def clean_table(spark: SparkSession, schema: StructType, table: str) -> DataFrame:
    """The reports written so far, with the feed's own columns."""
    return spark.read.schema(schema).parquet(table).drop(BATCH)


def start_dedup_sink(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each key's first copy to the Parquet table at ``sink`` exactly once."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_first_copies(batch, batch_id, sink)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
